"""Joining classes by links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.llm.frames import checkpointed


def merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (node, label) after joining all labels that ``links`` (a, b) connect; the least label stays.

    Each round every label takes the least one it is linked to, and links move
    along with their ends, until none is left between different labels.
    """
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("to")).select(F.col("a").alias("from"), F.least("a", "to").alias("to"))
        step = checkpointed(least)
        a, b = step.toDF("a", "new_a"), step.toDF("b", "new_b")
        links = checkpointed(links.join(a, "a").join(b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).where("a != b").distinct())
        classes = checkpointed(classes.join(step, F.col("label") == F.col("from"), "left").select("node", F.coalesce("to", "label").alias("label")))
    return classes
