"""Keyed time-series steps over small periodic tables.

These run on weekly or daily aggregates, never on raw transfers: a series has
one row per key and period, so a window partition holds one key's history
(a few hundred weeks) however large the ledger grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.functions.ratios import pct_change


def _history(keys: list[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def running_sum(value: str, keys: list[str], order: str) -> Column:
    """Sum of the non-null values up to and including the row; null only when all are null."""
    return F.sum(value).over(_history(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def previous(value: str, keys: list[str], order: str) -> Column:
    """The value of the key's nearest earlier row."""
    return F.lag(value).over(_history(keys, order))


def change_pct(value: str, keys: list[str], order: str) -> Column:
    """Percentage change from the key's previous row (null first, or after a zero)."""
    return pct_change(F.col(value), previous(value, keys, order))


def latest_value(df: DataFrame, period: str = "week") -> Column:
    """The largest period of ``df`` as a scalar subquery.

    The optimizer plans the subquery as its own scan of whatever ``df`` is
    built from, so use it only on stored or checkpointed tables; on a series
    computed from the ledger, :func:`with_latest` reuses the one scan.
    """
    return df.agg(F.max(period)).scalar()


def with_latest(df: DataFrame, period: str = "week", keys: list[str] | None = None) -> DataFrame:
    """Attach ``latest``: the largest period overall, or per key when ``keys`` are given.

    The maximum is a window over the series itself, so the series is computed
    once and the maximum rides along with it. Without keys the window has a
    single partition; a series has one row per key and period (chains or
    vaults times weeks), so that partition stays small however large the
    ledger grows.
    """
    return df.withColumn("latest", F.max(period).over(Window.partitionBy(*(keys or []))))


def latest_rows(df: DataFrame, period: str = "week", keys: list[str] | None = None) -> DataFrame:
    """All rows at the largest period (overall, or per key)."""
    return with_latest(df, period, keys).where(F.col(period) == F.col("latest")).drop("latest")


def earlier_rows(df: DataFrame, period: str = "week", keys: list[str] | None = None) -> DataFrame:
    """All rows strictly before the largest period (overall, or per key)."""
    return with_latest(df, period, keys).where(F.col(period) < F.col("latest")).drop("latest")


def fill_weeks(df: DataFrame, keys: list[str], last: Column | None = None, period: str = "week") -> DataFrame:
    """Every Monday from each key's first row to ``last`` (default: the key's own last row).

    Each row is expanded to the weeks before the key's next row (or up to
    ``last`` for its final row), so the series is read once and no grid is
    joined back to it. ``observed`` is true on the row's own week; the added
    quiet weeks repeat the row's other columns, which callers replace. A key
    gets one row per week it spans, however many transfers the ledger holds.
    """
    following = F.lead(period).over(Window.partitionBy(*keys).orderBy(period))
    end = F.coalesce(F.date_sub(following, 7), last if last is not None else F.col(period))
    bounded = df.withColumn("_end", end)
    weeks = F.sequence(F.col(period), F.col("_end"), F.expr("INTERVAL 7 DAYS"))
    expanded = bounded.select("*", F.explode(weeks).alias("_filled")).drop("_end")
    return expanded.withColumn("observed", F.col("_filled") == F.col(period)).drop(period).withColumnRenamed(
        "_filled", period
    )
