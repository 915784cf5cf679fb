"""Supply of the tracked token: mints, burns, running supply, totals and shares.

A chain's supply is the running total of what was minted minus what was
burned there. The weekly series has a row only for weeks with a mint or a
burn; a quiet chain drops out of that week's cross-chain total and shares,
and its "weekly" change can span several weeks. The gap-filled variants carry
each chain's balance through quiet weeks instead.

All series come from one scan of the ledger and one grouping with map-side
partial aggregation; windows then run over the weekly rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.functions.ratios import share_pct
from mintwatch.operators import flows, series
from mintwatch.sources.ledger import Ledger
from mintwatch.sources.schemas import AMOUNT


def daily_minted(ledger: Ledger) -> DataFrame:
    """Minted amount per label and UTC day, for days with at least one mint."""
    rows = flows.mint_burn_rows(ledger).where("is_mint")
    return rows.groupBy("label", "day").agg(F.sum("amount").cast(AMOUNT).alias("minted"))


def daily_burned(ledger: Ledger) -> DataFrame:
    """Negated burned amount per label and UTC day, for days with at least one burn."""
    rows = flows.mint_burn_rows(ledger).where("is_burn")
    return rows.groupBy("label", "day").agg((-F.sum("amount")).cast(AMOUNT).alias("burned"))


def weekly_net_minted(ledger: Ledger) -> DataFrame:
    """Mints minus burns per label and week, for weeks with a mint or a burn."""
    sums = flows.mint_burn_sums(flows.mint_burn_rows(ledger), ["label", "week"])
    return sums.select("label", "week", "net_minted")


def supply_from_net(net: DataFrame, key: str = "label", period: str = "week") -> DataFrame:
    """Running supply and its change per key over a net-minted series."""
    return net.withColumn("supply", series.running_sum("net_minted", [key], period).cast(AMOUNT)).withColumn(
        "supply_change_pct", series.change_pct("supply", [key], period)
    )


def weekly_supply(ledger: Ledger) -> DataFrame:
    """Weekly supply series: ``label, week, net_minted, supply, supply_change_pct``."""
    return supply_from_net(weekly_net_minted(ledger))


def daily_supply(ledger: Ledger) -> DataFrame:
    """Running supply per label at each UTC day with a mint or burn."""
    sums = flows.mint_burn_sums(flows.mint_burn_rows(ledger), ["label", "day"]).select("label", "day", "net_minted")
    return sums.withColumn("supply", series.running_sum("net_minted", ["label"], "day").cast(AMOUNT))


def total_supply(supply: DataFrame) -> DataFrame:
    """Cross-chain total per week over the labels that have a row that week (0 if all null)."""
    return supply.groupBy("week").agg(F.coalesce(F.sum("supply"), F.lit(0)).cast(AMOUNT).alias("total_supply"))


def latest_supply_rows(supply: DataFrame) -> DataFrame:
    """Supply rows of the latest week over all labels."""
    return series.latest_rows(supply)


def earlier_supply_rows(supply: DataFrame) -> DataFrame:
    """Supply rows strictly before the latest week over all labels."""
    return series.earlier_rows(supply)


def chain_dominance(supply: DataFrame) -> DataFrame:
    """Each label's percentage of the total in the latest week; quiet labels have no row."""
    total = F.coalesce(F.sum("supply").over(Window.partitionBy("week")), F.lit(0))
    return latest_supply_rows(supply).select("week", "label", "supply", share_pct(F.col("supply"), total).alias("share_pct"))


def latest_net_minted(supply: DataFrame) -> DataFrame:
    """Latest-week net minted of every label ever seen; 0 and ``absent`` when quiet then."""
    in_latest = F.col("week") == F.col("latest")
    per_label = series.with_latest(supply).groupBy("label").agg(
        F.max("latest").alias("week"),
        F.coalesce(F.sum(F.when(in_latest, F.col("net_minted"))), F.lit(0)).cast(AMOUNT).alias("net_minted"),
        (~F.bool_or(in_latest)).alias("absent"),
    )
    return per_label.select("label", "week", "net_minted", "absent")


def negative_supply_weeks(supply: DataFrame) -> DataFrame:
    """Supply rows whose running supply is below zero."""
    return supply.where(F.col("supply") < 0).select("label", "week", "net_minted", "supply")


def gap_filled_supply(net: DataFrame) -> DataFrame:
    """Weekly supply per label for every Monday from its first week to the latest week.

    A quiet week has net 0 and the supply of the week before, which is null until
    the label's first known amount; an observed null net stays null.
    """
    observed = net.withColumn("supply", series.running_sum("net_minted", ["label"], "week").cast(AMOUNT))
    filled = series.fill_weeks(series.with_latest(observed), ["label"], F.col("latest")).select(
        "label",
        "week",
        F.when(F.col("observed"), F.col("net_minted")).otherwise(F.lit(0)).cast(AMOUNT).alias("net_minted"),
        "supply",
    )
    return filled.withColumn("supply_change_pct", series.change_pct("supply", ["label"], "week"))


def gap_filled_total_supply(filled: DataFrame) -> DataFrame:
    """Total of every started label's carried supply per week, with the number of labels."""
    return filled.groupBy("week").agg(
        F.coalesce(F.sum("supply"), F.lit(0)).cast(AMOUNT).alias("total_supply"),
        F.count(F.lit(1)).cast("int").alias("chains"),
    )


def gap_filled_chain_dominance(filled: DataFrame) -> DataFrame:
    """Every started label's share of the gap-filled total in the latest week."""
    total = F.coalesce(F.sum("supply").over(Window.partitionBy("week")), F.lit(0))
    return series.latest_rows(filled).select("week", "label", "supply", share_pct(F.col("supply"), total).alias("share_pct"))


def supply_change(supply: DataFrame) -> DataFrame:
    return supply.select("label", "week", "supply", "supply_change_pct")
