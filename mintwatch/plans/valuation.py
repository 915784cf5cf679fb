"""Prices of the token and how much of it moves.

A price is what tracked rows were worth in dollars, divided by their amount.
Rows without a positive amount or a finite value have no say in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.functions.ratios import safe_ratio
from mintwatch.functions.time import utc_week
from mintwatch.operators import flows, series
from mintwatch.plans import staking, supply
from mintwatch.sources.ledger import Ledger
from mintwatch.sources.schemas import AMOUNT

PEG_LIMIT = 0.002
SECONDS_PER_HOUR = 3600


def _priced(rows: DataFrame) -> DataFrame:
    finite = ~F.isnan("amount_usd") & (F.abs("amount_usd") < float("inf"))
    return rows.where((F.col("amount") > 0) & finite)


def _weekly_staked(ledger: Ledger) -> DataFrame:
    """``label, week, change`` of what is staked in the label's own token."""
    vaults = ledger.vaults.frame(ledger.spark).select("vault_id", "chain", "contract_address")
    labels = vaults.join(ledger.tokens.frame(ledger.spark).select("chain", "contract_address", "label"), ["chain", "contract_address"])
    staked = F.coalesce("staked", F.lit(0))
    before = F.coalesce(F.lag(staked).over(Window.partitionBy("vault_id").orderBy("week")), F.lit(0))
    changes = staking.staked_balance(ledger).withColumn("change", staked - before)
    return changes.join(F.broadcast(labels), "vault_id").select("label", "week", "change")


def weekly_usd_value(ledger: Ledger) -> DataFrame:
    """``label, week, price_usd, supply, supply_usd, staked, staked_usd`` for every week of the gap-filled supply.

    The latest price and staked balance known in a week carry forward, from
    before the first supply row too. Supply, prices and stakes are laid on one
    time line for each label, so nothing is joined by ranges of weeks.
    """
    usd = _priced(flows.tracked_transfers(ledger)).groupBy("label", utc_week("block_timestamp").alias("week"))
    prices = usd.agg(safe_ratio(F.sum("amount_usd"), F.sum("amount")).alias("price"))
    rows = supply.gap_filled_supply(supply.weekly_net_minted(ledger)).select("label", "week", "supply", F.lit(True).alias("listed"))
    line = rows.unionByName(prices, allowMissingColumns=True).unionByName(_weekly_staked(ledger), allowMissingColumns=True)
    line = line.groupBy("label", "week").agg(F.max("supply").alias("supply"), F.max("listed").alias("listed"), F.max("price").alias("price"), F.sum("change").alias("change"))
    upto = Window.partitionBy("label").orderBy("week")
    known = line.withColumns(
        {"price_usd": F.last("price", ignorenulls=True).over(upto), "staked": F.coalesce(F.sum("change").over(upto), F.lit(0)).cast(AMOUNT)}
    )
    value = lambda c: F.col(c).cast("double") * F.col("price_usd")
    return known.where("listed").select(
        "label", "week", "price_usd", "supply", value("supply").alias("supply_usd"), "staked", value("staked").alias("staked_usd")
    )


def weekly_flow_velocity(ledger: Ledger) -> DataFrame:
    """``label, week, volume, average_supply, velocity``: how often the average token changed hands in a week."""
    minted, burned = F.col("from_address") == F.col("zero_address"), F.col("to_address") == F.col("zero_address")
    amount, zero = F.coalesce("amount", F.lit(0)), F.lit(0)
    net = F.when(minted, amount).otherwise(zero) - F.when(burned, amount).otherwise(zero)
    rows = flows.tracked_transfers(ledger).groupBy("label", utc_week("block_timestamp").alias("week"))
    weekly = rows.agg(F.sum(F.when(~minted & ~burned, amount).otherwise(zero)).alias("volume"), F.sum(net).alias("net"))
    weekly = weekly.withColumn("supply", series.running_sum("net", ["label"], "week"))
    filled = series.fill_weeks(series.with_latest(weekly), ["label"], F.col("latest"))
    start = F.col("supply") - F.when(F.col("observed"), F.col("net")).otherwise(zero)
    average = (start.cast("double") + F.col("supply").cast("double")) / 2
    volume = F.when(F.col("observed"), F.col("volume")).otherwise(zero).cast(AMOUNT)
    rows = filled.select("label", "week", volume.alias("volume"), average.alias("average_supply"))
    return rows.withColumn("velocity", F.when(F.col("average_supply") > 0, F.col("volume").cast("double") / F.col("average_supply")))


def peg_breaks(ledger: Ledger, limit: float = PEG_LIMIT) -> DataFrame:
    """``label, start_time, end_time, hours, worst_price, amount`` of every spell more than ``limit`` off one dollar.

    Prices are hourly, so the windows see one row for each label and hour.
    An hour without a price doesn't end a spell.
    """
    seconds = F.floor(F.unix_micros("block_timestamp") / 1_000_000)
    hour = ((seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR))) / SECONDS_PER_HOUR).cast("long")
    hourly = _priced(flows.tracked_transfers(ledger)).groupBy("label", hour.alias("hour")).agg(F.sum("amount_usd").alias("usd"), F.sum("amount").cast(AMOUNT).alias("amount"))
    priced = hourly.withColumn("price", safe_ratio("usd", "amount"))
    priced = priced.withColumn("off", F.abs(F.col("price") - 1) > limit)
    on_before = F.sum(F.when(~F.col("off"), 1).otherwise(0)).over(Window.partitionBy("label").orderBy("hour"))
    spells = priced.withColumn("spell", on_before).where("off").groupBy("label", "spell")
    worst = F.max(F.struct(F.abs(F.col("price") - 1).alias("off"), (-F.col("price")).alias("minus")))["minus"]
    return spells.agg(
        F.timestamp_seconds(F.min("hour") * SECONDS_PER_HOUR).alias("start_time"),
        F.timestamp_seconds((F.max("hour") + 1) * SECONDS_PER_HOUR).alias("end_time"),
        F.count("*").alias("hours"),
        (-worst).alias("worst_price"),
        F.sum("amount").cast(AMOUNT).alias("amount"),
    ).drop("spell")
