"""Run one job from the command line.

    spark-submit --py-files mintwatch.zip mintwatch/__main__.py weekly_supply s3://bucket/ledger
    python -m mintwatch top_holders /data/ledger --output /data/out/top_holders

The folder holds ``transfers.parquet``, ``tokens.parquet`` and
``vaults.parquet``. Without ``--output`` the first rows are shown; with it
the whole result is written as Parquet to a new folder, so nothing but the
shown rows reaches the driver. A folder that exists is left as it is, and the
run fails. A stream started again with the same ``--state`` folder goes on
where it stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mintwatch.plans import jobs
from mintwatch.streaming.feed import feed_ledger
from mintwatch.streaming.ledger_streams import STREAMS


def job_names() -> list[str]:
    """Every public job function in :mod:`mintwatch.plans.jobs`."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mintwatch", description="Run one ledger job.")
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="job name, e.g. weekly_supply")
    parser.add_argument("folder", help="folder with transfers, tokens and vaults Parquet tables")
    parser.add_argument("--output", help="write the result to this new folder as Parquet instead of showing it")
    parser.add_argument("--state", help="folder where a stream keeps its progress and tables between runs")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    if args.state and args.job not in STREAMS:
        parser.error(f"{args.job} is not a stream and keeps no state")

    spark = SparkSession.builder.appName(f"mintwatch-{args.job}").getOrCreate()
    result = STREAMS[args.job](feed_ledger(spark, args.folder), args.state) if args.state else getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        newest = [F.desc(c) for c in ("week", "day", "month") if c in result.columns]
        (result.orderBy(*newest) if newest else result).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
