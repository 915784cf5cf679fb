"""Passing whole rows through Arrow beside a text column.

The columns of a table travel as one struct, so an operator's own columns
never clash with those of its input, whatever they are called.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintwatch.sources.storage import ensure_checkpoint_dir

#: Whether Spark removes the shuffle files of a query when it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def packed(df: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (all of the input) and ``text`` (null becomes empty)."""
    return df.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def with_text(df: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """Unpack ``row`` with a new text; ``n_chars``, where present, follows it."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return df.select(*(new.get(c, F.col("row")[c]).alias(c) for c in columns))


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, kept in the cluster's shared checkpoint folder; shuffle files that were needed to make them are given up at once."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        return df.select("*").checkpoint()  # a new plan, as the setting counts when a plan is made
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
