"""mintwatch: token-ledger analytics on Spark.

The package turns a token-transfer ledger spread over several chains into
weekly supply, staking and report tables:

* ``sources``   reading the ledger and its registries with declared schemas,
                validating deliveries and writing tables and outboxes.
* ``functions`` column expressions: UTC calendar buckets, report number
                formats, safe ratios and symbol normalisation.
* ``operators`` reusable relational steps: tracked-flow selection, keyed
                running sums, percentage change, gap filling, top-k.
* ``plans``     the analytics themselves, each a function from DataFrames to
                a DataFrame, plus ``jobs`` that run them from a data folder.
* ``streaming`` Structured Streaming versions of the ingest and weekly jobs.

Every builder returns a lazy DataFrame; nothing is collected on the driver
except the small, size-checked token and vault registries.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
