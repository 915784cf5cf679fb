"""Forecasts and anomalies over the weekly series.

All three work on gap-filled weekly rows (one row per key and Monday), with
window frames over a key's own history, so they scale with the number of
weeks, not with the number of transfers.

* Net minted forecast: a least-squares line through all finished weeks of a
  label, extended over the open week and ``horizon`` weeks after it, with a
  band of two residual standard deviations.
* Staking forecast: next week's rewards and balance from the vault's mean
  rewards and mean net flow, and the yield and APY those imply.

The latest week of the series is open: more of it may still arrive, so it is
forecast and not fitted. Every earlier week counts, half as much for each
half-life further back; weeks without a flow or a payment count as 0.
* Anomalies: weeks whose net minted lies more than three population
  standard deviations from the mean of the eight weeks before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.functions.ratios import compounded_pct, safe_ratio
from mintwatch.sources.schemas import AMOUNT

FIT_HALF_LIFE = 12
HORIZON_WEEKS = 4
ANOMALY_WEEKS = 8
ANOMALY_SIGMAS = 3.0
REWARD_HALF_LIFE = 8


def _finished_weeks(filled: DataFrame, key: str, values: list[str], half_life: float) -> DataFrame:
    """``key, latest, x, weight`` and the values, for each week before the latest of all keys.

    ``x`` counts weeks from the latest one, so it is negative. A key's quiet
    weeks between its last row and the latest week are added with zeros.
    """
    known = filled.select(
        key,
        "week",
        *(F.coalesce(F.col(v).cast("double"), F.lit(0.0)).alias(v) for v in values),
        F.max("week").over(Window.partitionBy()).alias("latest"),
        F.max("week").over(Window.partitionBy(key)).alias("last"),
    )
    weeks = F.when(F.col("week") == F.col("last"), F.sequence("week", "latest", F.expr("INTERVAL 7 DAYS"))).otherwise(F.array("week"))
    every = known.select("*", F.explode(weeks).alias("at")).where("at < latest")
    x = F.datediff("at", "latest") / 7
    return every.select(
        key,
        "latest",
        x.alias("x"),
        F.pow(F.lit(2.0), x / half_life).alias("weight"),
        *(F.when(F.col("at") == F.col("week"), F.col(v)).otherwise(0.0).alias(v) for v in values),
    )


def forecast_weekly_net_minted(filled: DataFrame, half_life: float = FIT_HALF_LIFE, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """``label, week, horizon, forecast_net_minted, lower, upper, fitted_weeks`` for the open week (horizon 0) and those after it.

    ``filled`` is the gap-filled supply series. A label without a finished
    week has no forecast yet; with one, the line is level.
    """
    by_label = Window.partitionBy("label")
    weight = F.col("weight")
    mean = {c: F.sum(weight * F.col(c)).over(by_label) / F.sum(weight).over(by_label) for c in ("x", "net_minted")}
    weeks = _finished_weeks(filled, "label", ["net_minted"], half_life).withColumns({"mean_x": mean["x"], "mean_y": mean["net_minted"]})
    dx, dy = F.col("x") - F.col("mean_x"), F.col("net_minted") - F.col("mean_y")
    sums = weeks.groupBy("label", "latest", "mean_x", "mean_y").agg(
        F.count("*").cast("int").alias("fitted_weeks"),
        F.sum(weight).alias("total"),
        F.sum(weight * dx * dx).alias("xx"),
        F.sum(weight * dx * dy).alias("xy"),
        F.sum(weight * dy * dy).alias("yy"),
    )
    slope = F.when(F.col("fitted_weeks") > 1, F.col("xy") / F.col("xx")).otherwise(0.0)
    fit = sums.withColumn("slope", slope).withColumn("sd", F.sqrt(F.greatest(F.col("yy") - F.col("slope") * F.col("xy"), F.lit(0.0)) / F.col("total")))
    steps = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("horizon"))
    point = F.col("mean_y") + F.col("slope") * (F.col("horizon") - F.col("mean_x"))
    return steps.select(
        "label",
        F.date_add("latest", F.col("horizon") * 7).alias("week"),
        "horizon",
        point.alias("forecast_net_minted"),
        (point - 2 * F.col("sd")).alias("lower"),
        (point + 2 * F.col("sd")).alias("upper"),
        "fitted_weeks",
    )


def forecast_staking_apy(filled_staking: DataFrame, half_life: float = REWARD_HALF_LIFE) -> DataFrame:
    """``vault_id, week, forecast_staked, forecast_rewards, forecast_weekly_yield, forecast_apy_pct``.

    ``filled_staking`` is the gap-filled staking series. ``week`` is the
    Monday after the open week, so two mean flows are added to the balance of
    the last finished week. A vault without a finished week has no forecast yet.
    """
    weight = F.col("weight")
    summary = _finished_weeks(filled_staking, "vault_id", ["net_staked", "rewards"], half_life).groupBy("vault_id", "latest").agg(
        F.sum("net_staked").alias("staked"),
        (F.sum(weight * F.col("net_staked")) / F.sum(weight)).alias("mean_net"),
        (F.sum(weight * F.col("rewards")) / F.sum(weight)).alias("mean_rewards"),
    )
    staked = F.col("staked") + 2 * F.col("mean_net")
    yield_ = F.when(staked > 0, safe_ratio(F.col("mean_rewards"), staked))
    return summary.select(
        "vault_id",
        F.date_add("latest", 7).alias("week"),
        staked.alias("forecast_staked"),
        F.col("mean_rewards").alias("forecast_rewards"),
        yield_.alias("forecast_weekly_yield"),
        compounded_pct(yield_).alias("forecast_apy_pct"),
    )


def mint_anomaly_weeks(filled: DataFrame, weeks: int = ANOMALY_WEEKS, sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """``label, week, net_minted, mean, sd, z`` for weeks far from the previous ``weeks`` weeks."""
    y = F.coalesce(F.col("net_minted"), F.lit(0)).cast("double")
    before = Window.partitionBy("label").orderBy("week").rowsBetween(-weeks, -1)
    scored = filled.select(
        "label",
        "week",
        F.coalesce(F.col("net_minted"), F.lit(0)).cast(AMOUNT).alias("net_minted"),
        y.alias("y"),
        F.count(F.lit(1)).over(before).alias("n"),
        F.avg(y).over(before).alias("mean"),
        F.stddev_pop(y).over(before).alias("sd"),
    )
    return scored.where(
        (F.col("n") == weeks) & (F.col("sd") > 0) & (F.abs(F.col("y") - F.col("mean")) > F.lit(sigmas) * F.col("sd"))
    ).select("label", "week", "net_minted", "mean", "sd", ((F.col("y") - F.col("mean")) / F.col("sd")).alias("z"))
