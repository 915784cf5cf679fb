"""Gapless positions for the rows of a table in a global order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.llm.frames import checkpointed


def numbered(df: DataFrame, *order: Column | str) -> DataFrame:
    """Adds ``position`` (from 0) and ``total``.

    Rows are dealt into sorted ranges and kept, each range is counted, and the
    counts of earlier ranges are added. Rows that compare equal are numbered in
    any order. Only the counts, one row for each range, meet in one task.
    """
    ranges = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    rows = ranges.withColumns({"_range": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND((1 << 33) - 1)})
    sizes = rows.groupBy("_range").agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy()).alias("total"),
    )
    return rows.join(F.broadcast(before), "_range").withColumn("position", F.col("_before") + F.col("_at")).drop("_range", "_at", "_before", "_size")
