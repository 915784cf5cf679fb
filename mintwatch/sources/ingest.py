"""Loading raw transfer deliveries into the ledger, with a quarantine.

A delivered row is bad when, checked in this order:

1. ``unknown_chain``: its chain has no row in the token registry;
2. ``bad_address``: a contract, sender or recipient is not ``0x`` followed by
   exactly forty lower-case hex digits;
3. ``arrived_before_block``: it reached the ledger before its block time.

Good rows keep every column, gain their UTC ``week``, and are written to the
ledger partitioned by load, ``chain`` and ``block_date``. Every load has an id, and
loading a delivery again under its id takes the place of all that it brought
before, also on days it no longer has rows for. Bad rows go to a quarantine
table, also by load, with the first rule they fail. Null amounts and symbols are not errors: downstream jobs treat them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintwatch.functions.time import utc_day, utc_week
from mintwatch.sources import schemas
from mintwatch.sources.registry import TokenRegistry
from mintwatch.sources.storage import RunTables

ADDRESS_PATTERN = r"^0x[0-9a-f]{40}\z"
LEDGER_COLUMNS = schemas.TRANSFER_COLUMNS + ["week"]
QUARANTINE_COLUMNS = ["chain", "tx_hash", "event_index", "inserted_timestamp", "reason"]

LEDGER_SCHEMA = T.StructType(
    [f for f in schemas.TRANSFERS.fields if f.name != "chain"]
    + [
        T.StructField("week", T.DateType()),
        T.StructField("chain", T.StringType()),
        T.StructField("block_date", T.DateType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("event_index", T.IntegerType()),
        T.StructField("inserted_timestamp", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _well_formed(c: str) -> Column:
    return F.coalesce(F.col(c).rlike(ADDRESS_PATTERN), F.lit(False))


def failing_rule(tokens: TokenRegistry) -> Column:
    """The first rule a row fails, or null for a good row."""
    known_chain = F.coalesce(F.col("chain").isin(tokens.chains), F.lit(False))
    addresses_ok = _well_formed("contract_address") & _well_formed("from_address") & _well_formed("to_address")
    early = F.coalesce(F.col("inserted_timestamp") < F.col("block_timestamp"), F.lit(False))
    return (
        F.when(~known_chain, F.lit("unknown_chain"))
        .when(~addresses_ok, F.lit("bad_address"))
        .when(early, F.lit("arrived_before_block"))
    )


def classify(delivery: DataFrame, tokens: TokenRegistry) -> DataFrame:
    """Delivery rows with ``reason`` (null when good)."""
    return delivery.withColumn("reason", failing_rule(tokens))


def good_rows(classified: DataFrame) -> DataFrame:
    """Good rows in ledger layout: every transfer column, ``week`` and ``block_date``."""
    return classified.where(F.col("reason").isNull()).select(
        *schemas.TRANSFER_COLUMNS,
        utc_week("block_timestamp").alias("week"),
        utc_day("block_timestamp").alias("block_date"),
    )


def bad_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def load(delivery: DataFrame, tokens: TokenRegistry, tables: RunTables, load_id: str) -> None:
    """Validate one delivery and write it; loading the same ``load_id`` again replaces it."""
    classified = classify(delivery, tokens)
    tables.replace(good_rows(classified), f"ledger/load={load_id}", ["chain", "block_date"], reopen=False)
    tables.replace(bad_rows(classified), f"quarantine/load={load_id}", reopen=False)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger with its declared schema; transfer columns plus ``week``."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(*QUARANTINE_COLUMNS)
