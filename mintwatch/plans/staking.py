"""Staking: flows into and out of each vault, running balance, rewards, yield, APY.

Inflows are transfers to the vault address (reward payments included);
outflows are payments by the vault's exit address. The running staked
balance counts every week with a flow; weeks whose balance is not positive
are dropped from the published table after the running sum and before the
week-over-week change, so a change can span several weeks. Yield divides a
week's rewards by the end-of-week balance, rewards included, and APY
compounds it over 52 weeks. A week without a reward row has null rewards,
yield and APY. Vaults are independent series.

Inflows, outflows and rewards come from one scan and one grouping, so the
reward join of a naive formulation is folded into the same aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.functions.ratios import compounded_pct, safe_ratio, share_pct
from mintwatch.operators import flows, series
from mintwatch.sources.ledger import Ledger
from mintwatch.sources.schemas import AMOUNT, STAKING_COLUMNS

KEY = ["vault_id"]


def weekly_vault_flows(ledger: Ledger) -> DataFrame:
    """Per vault and week with a flow: net, inflow, outflow, rewards and presence flags."""
    return flows.vault_flow_sums(flows.staking_rows(ledger), ["vault_id", "week"])


def weekly_stake_inflow(ledger: Ledger) -> DataFrame:
    return weekly_vault_flows(ledger).where("has_in").select("vault_id", "week", "inflow")


def weekly_stake_outflow(ledger: Ledger) -> DataFrame:
    return (
        weekly_vault_flows(ledger)
        .where("has_out")
        .select("vault_id", "week", (-F.col("outflow")).cast(AMOUNT).alias("outflow"))
    )


def weekly_rewards(ledger: Ledger) -> DataFrame:
    return weekly_vault_flows(ledger).where("has_reward").select("vault_id", "week", "rewards")


def balance_from_flows(weekly: DataFrame) -> DataFrame:
    """Add the running ``staked`` balance to weekly flows (all weeks, before filtering)."""
    return weekly.withColumn("staked", series.running_sum("net_staked", KEY, "week").cast(AMOUNT))


def staked_balance(ledger: Ledger) -> DataFrame:
    return balance_from_flows(weekly_vault_flows(ledger)).select("vault_id", "week", "net_staked", "staked")


def staking_table_from_balance(balance: DataFrame) -> DataFrame:
    """Kept weeks (positive balance) with rewards, yield, APY and change since the previous kept week."""
    kept = balance.where(F.col("staked") > 0)
    rewards = F.when(F.col("has_reward"), F.col("rewards")).cast(AMOUNT)
    return (
        kept.withColumn("rewards", rewards)
        .withColumn("weekly_yield", safe_ratio(F.col("rewards"), F.col("staked")))
        .withColumn("apy_pct", compounded_pct(F.col("weekly_yield")))
        .withColumn("staked_change_pct", series.change_pct("staked", KEY, "week"))
        .select(*STAKING_COLUMNS)
    )


def weekly_staking_table(ledger: Ledger) -> DataFrame:
    """``vault_id, week, net_staked, staked, rewards, weekly_yield, apy_pct, staked_change_pct``."""
    return staking_table_from_balance(balance_from_flows(weekly_vault_flows(ledger)))


def dropped_staking_weeks(ledger: Ledger) -> DataFrame:
    """Weeks whose running balance is zero, negative or null."""
    balance = staked_balance(ledger)
    return balance.where(~F.coalesce(F.col("staked") > 0, F.lit(False)))


def reward_gap_weeks(ledger: Ledger) -> DataFrame:
    """Kept weeks without any reward payment (a null-amount payment still counts)."""
    balance = balance_from_flows(weekly_vault_flows(ledger))
    return balance.where((F.col("staked") > 0) & ~F.col("has_reward")).select("vault_id", "week", "staked")


def _snapshot(table: DataFrame, earliest: bool) -> DataFrame:
    """One aggregation per vault over its kept weeks.

    The latest week's values are ``max_by(..., week)``; the history values
    are picked over the earlier weeks only, by ordering on a week that is
    null for the latest row (``min_by``/``max_by`` skip null orderings), so
    the series is read once with no self-join.
    """
    earlier_week = F.when(F.col("week") < F.col("latest"), F.col("week"))
    pick = F.min_by if earliest else F.max_by
    return (
        series.with_latest(table, "week", KEY)
        .groupBy("vault_id")
        .agg(
            F.max("week").alias("latest_week"),
            F.max_by("staked", "week").alias("staked"),
            F.max_by("net_staked", "week").alias("net_staked"),
            F.max_by("staked_change_pct", "week").alias("staked_change_pct"),
            pick("week", earlier_week).alias("rewards_week"),
            pick("rewards", earlier_week).alias("rewards"),
            pick("apy_pct", earlier_week).alias("apy_pct"),
        )
    )


def staking_snapshot(table: DataFrame) -> DataFrame:
    """Latest kept week per vault; rewards and APY from the vault's earliest earlier kept week."""
    return _snapshot(table, earliest=True)


def staking_snapshot_previous_week(table: DataFrame) -> DataFrame:
    """Latest kept week per vault; rewards and APY from the kept week just before it."""
    return _snapshot(table, earliest=False)


def gap_filled_staking(ledger: Ledger) -> DataFrame:
    """Every Monday from a vault's first to last flow week, balances carried through quiet weeks."""
    weekly = weekly_vault_flows(ledger)
    filled = series.fill_weeks(weekly, KEY).select(
        "vault_id",
        "week",
        F.when(F.col("observed"), F.col("net_staked")).otherwise(F.lit(0)).cast(AMOUNT).alias("net_staked"),
        F.when(F.col("observed") & F.col("has_reward"), F.col("rewards")).cast(AMOUNT).alias("rewards"),
    )
    with_balance = filled.withColumn("staked", series.running_sum("net_staked", KEY, "week").cast(AMOUNT))
    yield_ = F.when(F.col("staked") > 0, safe_ratio(F.col("rewards"), F.col("staked")))
    return with_balance.select(
        "vault_id",
        "week",
        "net_staked",
        "staked",
        "rewards",
        yield_.alias("weekly_yield"),
        compounded_pct(yield_).alias("apy_pct"),
    )


def vault_flows_daily(ledger: Ledger) -> DataFrame:
    """Daily inflow, outflow and rewards per vault (0 when none), and their net."""
    daily = flows.vault_flow_sums(flows.staking_rows(ledger), ["vault_id", "day"])
    zero = F.lit(0)
    inflow = F.coalesce(F.col("inflow"), zero).cast(AMOUNT)
    outflow = F.coalesce(F.col("outflow"), zero).cast(AMOUNT)
    return daily.select(
        "vault_id",
        "day",
        inflow.alias("inflow"),
        outflow.alias("outflow"),
        F.coalesce(F.col("rewards"), zero).cast(AMOUNT).alias("rewards"),
        (inflow - outflow).cast(AMOUNT).alias("net_staked"),
    )


def staking_share_of_supply(table: DataFrame, filled_supply: DataFrame, ledger: Ledger) -> DataFrame:
    """Staked balance as a share of the gap-filled supply of the vault's chain."""
    vault_labels = ledger.vaults.frame(ledger.spark).select("vault_id", "chain").join(
        ledger.tokens.frame(ledger.spark).select("chain", "label"), "chain", "left"
    )
    chain_supply = filled_supply.select("label", "week", F.col("supply").alias("chain_supply"))
    return (
        table.join(F.broadcast(vault_labels), "vault_id", "left")
        .join(chain_supply, ["label", "week"], "left")
        .select(
            "vault_id",
            "week",
            "staked",
            "chain_supply",
            F.when(F.col("chain_supply") > 0, share_pct(F.col("staked"), F.col("chain_supply"))).alias(
                "staked_share_pct"
            ),
        )
    )


def vault_exit_reconciliation(ledger: Ledger) -> DataFrame:
    """Staked balance against what the vault and exit addresses hold, every week of a vault's span."""
    rows = flows.staking_rows(ledger, touching_only=False)
    amount = F.col("amount")
    weekly = rows.groupBy("vault_id", "week").agg(
        F.sum(F.when(F.col("is_in"), amount)).alias("in_sum"),
        F.sum(F.when(F.col("is_out"), amount)).alias("out_sum"),
        F.sum(F.when(F.col("vault_sends"), amount)).alias("vault_sent"),
        F.sum(F.when(F.col("exit_receives"), amount)).alias("exit_received"),
    )
    z = F.lit(0)

    def c(name: str):
        return F.when(F.col("observed"), F.coalesce(F.col(name), z)).otherwise(z)

    filled = series.fill_weeks(weekly, KEY).select(
        "vault_id",
        "week",
        (c("in_sum") - c("out_sum")).alias("d_staked"),
        (c("in_sum") - c("vault_sent")).alias("d_vault"),
        (c("exit_received") - c("out_sum")).alias("d_exit"),
    )
    staked = series.running_sum("d_staked", KEY, "week").cast(AMOUNT)
    vault_held = series.running_sum("d_vault", KEY, "week").cast(AMOUNT)
    exit_held = series.running_sum("d_exit", KEY, "week").cast(AMOUNT)
    out = filled.select("vault_id", "week", staked.alias("staked"), vault_held.alias("vault_held"), exit_held.alias("exit_held"))
    return out.withColumn("gap", (F.col("staked") - F.col("vault_held") - F.col("exit_held")).cast(AMOUNT))
