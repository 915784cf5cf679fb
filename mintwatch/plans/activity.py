"""Mint and burn activity summaries: months, all-time totals, counts, point-in-time supply, top mints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.functions.time import utc_month
from mintwatch.operators import flows
from mintwatch.sources.ledger import Ledger
from mintwatch.sources.schemas import AMOUNT

LARGEST_MINTS = 10
DEFAULT_AS_OF = dt.datetime(2025, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)


def _zero_if_null(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(AMOUNT)


def monthly_mint_burn(ledger: Ledger) -> DataFrame:
    """``label, month, minted, burned, net_minted`` per UTC calendar month (0 when none)."""
    rows = flows.mint_burn_rows(ledger).withColumn("month", utc_month("block_timestamp"))
    sums = flows.mint_burn_sums(rows, ["label", "month"])
    return sums.select(
        "label",
        "month",
        _zero_if_null("minted").alias("minted"),
        _zero_if_null("burned").alias("burned"),
        (_zero_if_null("minted") - _zero_if_null("burned")).cast(AMOUNT).alias("net_minted"),
    )


def mint_burn_totals(ledger: Ledger) -> DataFrame:
    """All-time mint and burn counts and sums per label, with the span of activity."""
    sums = flows.mint_burn_sums(flows.mint_burn_rows(ledger), ["label"])
    return sums.select(
        "label",
        "mint_rows",
        "burn_rows",
        _zero_if_null("minted").alias("minted"),
        _zero_if_null("burned").alias("burned"),
        (_zero_if_null("minted") - _zero_if_null("burned")).cast(AMOUNT).alias("supply"),
        "first_time",
        "last_time",
    )


def supply_as_of(ledger: Ledger, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``label, supply``: mints minus burns with block time at or before ``as_of``.

    The cut-off is a literal filter on ``block_timestamp`` and reaches the
    Parquet scan.
    """
    instant = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    cutoff = F.lit(instant).cast("timestamp")
    rows = flows.mint_burn_rows(ledger.with_transfers(ledger.transfers.where(F.col("block_timestamp") <= cutoff)))
    sums = flows.mint_burn_sums(rows, ["label"])
    return sums.select("label", F.coalesce(F.col("net_minted"), F.lit(0)).cast(AMOUNT).alias("supply"))


def weekly_mint_burn_counts(ledger: Ledger) -> DataFrame:
    """``label, week, mint_rows, burn_rows, mint_receivers`` (distinct mint recipients)."""
    rows = flows.mint_burn_rows(ledger)
    return rows.groupBy("label", "week").agg(
        F.count(F.when(F.col("is_mint"), F.lit(1))).alias("mint_rows"),
        F.count(F.when(F.col("is_burn"), F.lit(1))).alias("burn_rows"),
        F.count_distinct(F.when(F.col("is_mint"), F.col("to_address"))).alias("mint_receivers"),
    )


def largest_mints(ledger: Ledger, k: int = LARGEST_MINTS) -> DataFrame:
    """The ``k`` largest mints per label, each row occurrence a candidate.

    ``row_number() <= k`` lets Spark cut every partition to ``k`` rows per
    label before the shuffle, so the ranking moves ``k`` rows per task.
    """
    mints = flows.mint_burn_rows(ledger).where(F.col("is_mint") & F.col("amount").isNotNull())
    order = Window.partitionBy("label").orderBy(
        F.col("amount").desc(), "block_timestamp", "tx_hash", "event_index", "inserted_timestamp"
    )
    return (
        mints.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            "label",
            F.col("rank").cast("int").alias("rank"),
            "amount",
            "block_timestamp",
            "tx_hash",
            "event_index",
            "to_address",
        )
    )
