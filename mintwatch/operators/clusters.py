"""Connected components of a graph of any shape and size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.sources.storage import ensure_checkpoint_dir


def _kept(links: DataFrame) -> DataFrame:
    return links.where("a != b").distinct().checkpoint()


def _with_least(links: DataFrame) -> DataFrame:
    """Adds ``least``, the smallest node that ``a`` is linked to.

    The least nodes are found by a grouping with partial sums and joined back,
    so a node with very many links can be split over tasks.
    """
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b); ``root`` is the smallest node it is connected to.

    In each round every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Paths get shorter by a constant factor
    each time, circles included, until all links lead straight to the root.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = _kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = None
    while True:
        both = _with_least(links.union(links.select("b", "a")))
        larger = both.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smaller = _with_least(larger).select(F.inline(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
        links = _kept(smaller.toDF("a", "b"))
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())
