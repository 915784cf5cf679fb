"""The transfer feed as a stream, and the tables that streams keep up to date.

The feed is a folder of delivered Parquet files, or one file, read with the declared
ledger schema (a streaming file source never infers). Files are taken in
arrival order, ``max_files`` per micro-batch.

Streaming aggregations emit absolute values (the whole weekly sum, not an
increment). A micro-batch adds its rows to the serving table, and the row of the
last batch counts for each key. So a batch costs as much as the rows it changes, and
one that is replayed after a failure changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mintwatch.sources import schemas
from mintwatch.sources.ledger import Ledger, open_folder


def transfer_feed(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files: int = 1000) -> DataFrame:
    """Streaming DataFrame of transfers delivered as Parquet files under ``folder``."""
    return (
        spark.readStream.schema(schemas.TRANSFERS)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def feed_ledger(spark: SparkSession, folder: str) -> Ledger:
    """The ledger in ``folder`` with its transfers as a stream."""
    return open_folder(spark, folder).with_transfers(transfer_feed(spark, f"{folder}/transfers.parque[t]"))


def run_to_end(query_writer, checkpoint: str):
    """Start a query over everything available now and wait for it to finish."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def checkpoint_path(root: str, name: str) -> str:
    return os.path.join(root, "_checkpoints", name)
