"""Other shapes of the same ledger give the same series: role-compacted, and one table per chain."""

import os

import pytest
from pyspark.sql import functions as F

from mintwatch.operators import flows
from mintwatch.plans import staking, supply
from mintwatch.sources.ledger import open_folder, read_chain_tables
from tests.ledgers import GOLDEN, ledger_from


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _same_series(ledger):
    compact = flows.compact_for_series(ledger)
    for build in (
        supply.weekly_supply,
        supply.daily_supply,
        supply.daily_minted,
        supply.daily_burned,
        staking.weekly_staking_table,
        staking.staked_balance,
        staking.gap_filled_staking,
        staking.vault_flows_daily,
    ):
        assert _rows(build(compact)) == _rows(build(ledger)), build.__name__
    return compact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compact_series_equal_full_series(spark, folder):
    ledger = open_folder(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    compact = _same_series(ledger)
    assert compact.transfers.count() < ledger.transfers.count()


def test_compact_keeps_null_amounts_and_both_leg_rows(spark):
    # Made-up rows: a mint with a null amount, a zero-to-zero row, a vault
    # inflow with a null amount next to one with an amount, and a row of
    # another symbol that staking must ignore.
    extra = [
        ("ethereum", "2024-01-03 10:00:00", "tok_ethereum", "zero", "h9", "TKN", None),
        ("ethereum", "2024-01-03 11:00:00", "tok_ethereum", "zero", "zero", "TKN", "5"),
        ("ethereum", "2024-01-17 09:00:00", "tok_ethereum", "h8", "vault", "TKN", None),
        ("ethereum", "2024-01-17 10:00:00", "tok_ethereum", "h8", "vault", "TKN", "12"),
        ("ethereum", "2024-01-18 10:00:00", "tok_ethereum", "h8", "vault", "tkn", "3"),
    ]
    _same_series(ledger_from(spark, GOLDEN + extra))


def test_per_chain_tables_read_as_one_ledger(spark, tmp_path):
    ledger = open_folder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    chains = [r[0] for r in ledger.transfers.select("chain").distinct().collect()]
    paths = {}
    for chain in chains:
        paths[chain] = str(tmp_path / chain)
        ledger.transfers.where(F.col("chain") == chain).drop("chain").write.parquet(paths[chain])
    combined = ledger.with_transfers(read_chain_tables(spark, paths))
    assert combined.transfers.columns == ledger.transfers.columns
    assert _rows(supply.weekly_supply(combined)) == _rows(supply.weekly_supply(ledger))
    assert _rows(staking.weekly_staking_table(combined)) == _rows(staking.weekly_staking_table(ledger))
