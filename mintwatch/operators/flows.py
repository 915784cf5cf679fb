"""Selecting the ledger rows a job cares about and signing their amounts.

Supply jobs look at mints (sent from the chain's zero address) and burns (sent
to it) of the tracked token contract on each chain. Staking jobs look at the
rows of a vault's chain, contract and symbol that enter the vault, leave
through its exit address or pay its rewards.

Each selection is one scan of the ledger. The registry's literal values are
applied first, as a filter Parquet can evaluate against row-group statistics
and dictionaries, so at scale most of the ledger is never decoded. The exact
per-chain or per-vault match is then a broadcast hash join against the
registry, whose size is bounded when it is loaded.

A row can be a mint and a burn at once, or an inflow and an outflow at once.
Such a row adds and subtracts its amount, so it nets to zero but still makes
its period appear. Amounts are summed as DECIMAL(38,6); a null amount adds
nothing, and a group whose amounts are all null sums to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintwatch.functions.time import utc_day, utc_week
from mintwatch.sources import schemas
from mintwatch.sources.ledger import Ledger
from mintwatch.sources.schemas import AMOUNT


def _signed(is_plus: Column, is_minus: Column, amount: Column) -> Column:
    """Amount with a sign: +amount, -amount, or amount - amount (zero, or null) for both."""
    return (
        F.when(is_plus & is_minus, amount - amount)
        .when(is_plus, amount)
        .when(is_minus, -amount)
        .cast(AMOUNT)
    )


def tracked_transfers(ledger: Ledger, extra_scan_filter: Column | None = None) -> DataFrame:
    """Rows of the tracked token, with ``label`` and ``zero_address`` of their chain.

    Contract addresses are compared as stored against the lower-cased
    registry value, so a row delivered with upper-case hex is not tracked.
    """
    reg = ledger.tokens
    scan = reg.scan_filter()
    if extra_scan_filter is not None:
        scan = scan & extra_scan_filter
    tokens = reg.frame(ledger.spark).select("chain", "contract_address", "label", "zero_address")
    return ledger.transfers.where(scan).join(tokens, ["chain", "contract_address"])


def mint_burn_rows(ledger: Ledger) -> DataFrame:
    """Tracked rows that mint or burn, with ``is_mint``, ``is_burn``, ``signed_amount``,
    ``day`` and ``week`` (UTC)."""
    zeros = ledger.tokens.zero_addresses
    touches_zero = F.col("from_address").isin(zeros) | F.col("to_address").isin(zeros)
    rows = tracked_transfers(ledger, touches_zero)
    is_mint = F.col("from_address") == F.col("zero_address")
    is_burn = F.col("to_address") == F.col("zero_address")
    return (
        rows.withColumn("is_mint", is_mint)
        .withColumn("is_burn", is_burn)
        .where(F.col("is_mint") | F.col("is_burn"))
        .withColumn("signed_amount", _signed(F.col("is_mint"), F.col("is_burn"), F.col("amount")))
        .withColumn("day", utc_day("block_timestamp"))
        .withColumn("week", utc_week("block_timestamp"))
    )


def mint_burn_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mint and burn totals per key, one grouping with map-side partial aggregation.

    Columns: the keys, ``net_minted`` (mints minus burns, null when every
    amount is null), ``minted`` and ``burned`` (positive sums, null without
    a non-null amount), ``mint_rows``, ``burn_rows``, ``null_rows`` and
    ``first_time`` / ``last_time``. Unused columns are pruned by Catalyst.
    """
    amount = F.col("amount")
    return rows.groupBy(*keys).agg(
        F.sum("signed_amount").cast(AMOUNT).alias("net_minted"),
        F.sum(F.when(F.col("is_mint"), amount)).cast(AMOUNT).alias("minted"),
        F.sum(F.when(F.col("is_burn"), amount)).cast(AMOUNT).alias("burned"),
        F.count(F.when(F.col("is_mint"), F.lit(1))).alias("mint_rows"),
        F.count(F.when(F.col("is_burn"), F.lit(1))).alias("burn_rows"),
        F.count(F.when(amount.isNull(), F.lit(1))).alias("null_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.min("block_timestamp").alias("first_time"),
        F.max("block_timestamp").alias("last_time"),
    )


def staking_rows(ledger: Ledger, touching_only: bool = True) -> DataFrame:
    """Rows of each vault's chain, contract and symbol that move its stake.

    Flags: ``is_in`` (to the vault, rewards included), ``is_out`` (paid out by
    the exit address), ``is_reward`` (from the reward address to the vault),
    ``vault_sends`` / ``exit_receives`` / ``exit_sends`` for holdings, plus
    ``signed_amount`` (inflow minus outflow), ``day`` and ``week``.
    Symbols compare exactly; a null symbol never matches. With
    ``touching_only`` off, every row of the vault's token is kept.
    """
    reg = ledger.vaults
    vaults = reg.frame(ledger.spark)
    rows = ledger.transfers.where(reg.scan_filter(touching_only)).join(vaults, ["chain", "contract_address", "symbol"])
    is_in = F.col("to_address") == F.col("vault_address")
    is_out = F.col("from_address") == F.col("exit_address")
    return (
        rows.withColumn("is_in", is_in)
        .withColumn("is_out", is_out)
        .withColumn("is_reward", is_in & (F.col("from_address") == F.col("reward_address")))
        .withColumn("vault_sends", F.col("from_address") == F.col("vault_address"))
        .withColumn("exit_receives", F.col("to_address") == F.col("exit_address"))
        .withColumn("signed_amount", _signed(F.col("is_in"), F.col("is_out"), F.col("amount")))
        .withColumn("day", utc_day("block_timestamp"))
        .withColumn("week", utc_week("block_timestamp"))
    )


def vault_flow_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Staking flows per key over rows that enter or leave the stake.

    Columns: the keys, ``net_staked`` (null when every amount is null),
    ``inflow`` / ``outflow`` / ``rewards`` (positive sums, null without a
    non-null amount), and ``has_in`` / ``has_out`` / ``has_reward`` telling
    whether any such row exists.
    """
    amount = F.col("amount")
    return (
        rows.where(F.col("is_in") | F.col("is_out"))
        .groupBy(*keys)
        .agg(
            F.sum("signed_amount").cast(AMOUNT).alias("net_staked"),
            F.sum(F.when(F.col("is_in"), amount)).cast(AMOUNT).alias("inflow"),
            F.sum(F.when(F.col("is_out"), amount)).cast(AMOUNT).alias("outflow"),
            F.sum(F.when(F.col("is_reward"), amount)).cast(AMOUNT).alias("rewards"),
            F.bool_or("is_in").alias("has_in"),
            F.bool_or("is_out").alias("has_out"),
            F.bool_or("is_reward").alias("has_reward"),
        )
    )


def registry_addresses(ledger: Ledger) -> list[str]:
    """Every address a supply or staking rule compares with: zero, vault, exit and reward addresses."""
    vaults = ledger.vaults
    found = set(ledger.tokens.zero_addresses)
    for column in ("vault_address", "exit_address", "reward_address"):
        found |= set(vaults.values(column))
    return sorted(found)


def compact_for_series(ledger: Ledger) -> Ledger:
    """The ledger reduced, in one scan, to what the supply and staking series read.

    Rows of a tracked token or a vault token that touch a registry address
    are grouped by chain, contract, symbol, UTC day, sender and recipient,
    where every address that is not a registry address becomes the empty
    string. ``amount`` is the group's sum (null when all its amounts are
    null) and ``block_timestamp`` the start of the day. Comparisons with
    registry addresses, signed sums and whether a day has a row are all
    unchanged, so daily and weekly supply and staking series computed from
    the result equal those from the full ledger. Row counts, exact times and
    holder addresses are not kept, so holder, count and audit jobs must read
    the full ledger. The result has one row per chain, token, day and pair
    of roles, however many transfers there are, which lets a report run scan
    the ledger once for both series.
    """
    roles = registry_addresses(ledger)

    def role(column: str) -> Column:
        return F.when(F.col(column).isin(roles), F.col(column)).otherwise(F.lit("")).alias(column)

    scan = ledger.tokens.scan_filter() | ledger.vaults.scan_filter(touching_only=True)
    touches = F.col("from_address").isin(roles) | F.col("to_address").isin(roles)
    grouped = (
        ledger.transfers.where(scan & touches)
        .groupBy(
            "chain",
            "contract_address",
            "symbol",
            utc_day("block_timestamp").alias("day"),
            role("from_address"),
            role("to_address"),
        )
        .agg(F.sum("amount").cast(AMOUNT).alias("amount"))
    )
    day_start = F.timestamp_seconds(F.unix_date("day").cast("long") * F.lit(86_400))
    columns = []
    for field in schemas.TRANSFERS.fields:
        if field.name == "block_timestamp":
            columns.append(day_start.alias(field.name))
        elif field.name in grouped.columns:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return ledger.with_transfers(grouped.select(*columns))
