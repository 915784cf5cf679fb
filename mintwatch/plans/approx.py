"""Approximate statistics with mergeable sketches.

Distinct holders use HyperLogLog++ and transfer-size quantiles use Spark's
quantile summaries; both are built per partition and merged after the
shuffle, so a group of any size costs a fixed-size sketch. Heavy depositors
are found with an exact count per address: map-side partial aggregation
makes that as cheap as a sketch, and exact counts meet any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.functions.time import utc_week
from mintwatch.operators import flows
from mintwatch.sources.ledger import Ledger

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_SHARE = 0.01


def approx_weekly_active_holders(ledger: Ledger, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``label, week, active_holders``: distinct senders and recipients, zero address excluded."""
    rows = flows.tracked_transfers(ledger).withColumn("week", utc_week("block_timestamp"))
    sides = rows.select(
        "label", "week", "zero_address", F.explode(F.array("from_address", "to_address")).alias("address")
    )
    active = F.when(F.col("address") != F.col("zero_address"), F.col("address"))
    return sides.groupBy("label", "week").agg(F.approx_count_distinct(active, rsd).alias("active_holders"))


def approx_transfer_quantiles(ledger: Ledger, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``label, week, rows, p50, p90, p99`` of ordinary transfer amounts (no mints or burns)."""
    rows = flows.tracked_transfers(ledger)
    ordinary = rows.where(
        (F.col("from_address") != F.col("zero_address"))
        & (F.col("to_address") != F.col("zero_address"))
        & F.col("amount").isNotNull()
    ).withColumn("week", utc_week("block_timestamp"))
    value = F.col("amount").cast("double")
    q = F.percentile_approx(value, list(QUANTILES), accuracy)
    agg = ordinary.groupBy("label", "week").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    # Quantiles are found as doubles; the stored amount with that double is the answer.
    found = agg.select("label", "week", "rows", F.posexplode("q").alias("at", "value")).alias("found")
    amounts = ordinary.select("label", "week", "amount", value.alias("value")).alias("amounts")
    same = [F.col(f"found.{c}").eqNullSafe(F.col(f"amounts.{c}")) for c in ("label", "week", "value")]
    named = [F.min(F.when(F.col("at") == i, F.col("amount"))).alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    return found.join(amounts, same).groupBy("found.label", "found.week", "rows").agg(*named).select("label", "week", "rows", "p50", "p90", "p99")


def approx_vault_heavy_depositors(ledger: Ledger, share: float = HEAVY_SHARE) -> DataFrame:
    """``vault_id, address, deposits`` for addresses making at least ``share`` of a vault's deposits."""
    deposits = flows.staking_rows(ledger).where(F.col("is_in") & (F.col("from_address") != F.col("reward_address")))
    per_address = deposits.groupBy("vault_id", F.col("from_address").alias("address")).agg(
        F.count(F.lit(1)).alias("deposits")
    )
    totals = per_address.groupBy("vault_id").agg(F.sum("deposits").alias("n"))
    return (
        per_address.join(totals, "vault_id")
        .where(F.col("deposits") >= F.col("n") * F.lit(share))
        .select("vault_id", "address", "deposits")
    )
