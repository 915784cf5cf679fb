"""Merging newly arrived transfers into stored weekly tables.

Recomputing all history each week rescans the whole ledger. A store instead
keeps, per delivered batch, the weekly partial sums of that batch (one row
per key and week it touches), under the name of the batch.
Merging a batch scans only that batch and adds its partial sums. Each sum of a
batch counts once, so merging a batch twice changes nothing and a stopped merge
can be restarted. The weekly table follows from the
partial sums: they add up across batches, then running balances and
changes are recomputed over the weekly rows. A late row lands in its own old
week, and every later week of its key is corrected by the recomputation.
The work after the batch scan grows with the number of weekly rows, not with
the ledger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintwatch.operators import flows
from mintwatch.plans import staking, supply
from mintwatch.sources import schemas
from mintwatch.sources.ledger import Ledger
from mintwatch.sources.schemas import AMOUNT
from mintwatch.sources.storage import append, appended


SUPPLY_PARTIALS = T.StructType().add("label", "string").add("week", "date").add("net_minted", AMOUNT)
STAKING_PARTIALS = (
    T.StructType().add("vault_id", "string").add("week", "date").add("net_staked", AMOUNT).add("rewards", AMOUNT).add("has_reward", "boolean")
)


class WeeklySupplyStore:
    """Weekly supply table maintained from per-batch partial sums."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.partials_path = os.path.join(root, "supply_partials")

    @staticmethod
    def partials(batch: Ledger) -> DataFrame:
        sums = flows.mint_burn_sums(flows.mint_burn_rows(batch), ["label", "week"])
        return sums.select("label", "week", "net_minted")

    def merge(self, batch: Ledger, batch_id: str) -> DataFrame:
        """Add one batch (idempotent per ``batch_id``) and return the weekly table."""
        append(self.partials(batch), self.partials_path, batch_id)
        return self.table()

    def table(self) -> DataFrame:
        parts = appended(self.spark, self.partials_path, SUPPLY_PARTIALS, ["label", "week"])
        net = parts.groupBy("label", "week").agg(F.sum("net_minted").cast(AMOUNT).alias("net_minted"))
        return supply.supply_from_net(net).select(*schemas.SUPPLY_COLUMNS)


class WeeklyStakingStore:
    """Weekly staking table maintained from per-batch partial flows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.partials_path = os.path.join(root, "staking_partials")

    @staticmethod
    def partials(batch: Ledger) -> DataFrame:
        return staking.weekly_vault_flows(batch).select("vault_id", "week", "net_staked", "rewards", "has_reward")

    def merge(self, batch: Ledger, batch_id: str) -> DataFrame:
        append(self.partials(batch), self.partials_path, batch_id)
        return self.table()

    def table(self) -> DataFrame:
        parts = appended(self.spark, self.partials_path, STAKING_PARTIALS, ["vault_id", "week"])
        weekly = parts.groupBy("vault_id", "week").agg(
            F.sum("net_staked").cast(AMOUNT).alias("net_staked"),
            F.sum("rewards").cast(AMOUNT).alias("rewards"),
            F.bool_or("has_reward").alias("has_reward"),
        )
        table = staking.staking_table_from_balance(staking.balance_from_flows(weekly))
        return table.select(*schemas.STAKING_COLUMNS)


def split_by_arrival(ledger: Ledger, cutoff) -> tuple[Ledger, Ledger]:
    """Rows that arrived before ``cutoff`` and the batch that arrived at or after it."""
    at = F.lit(cutoff).cast("timestamp")
    before = ledger.with_transfers(ledger.transfers.where(F.col("inserted_timestamp") < at))
    after = ledger.with_transfers(ledger.transfers.where(F.col("inserted_timestamp") >= at))
    return before, after
