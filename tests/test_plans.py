"""Plan checks over the Parquet ledger: one scan, pushed filters, pruned columns, no Python, no raw windows."""

import os
import re

import pytest

from mintwatch.plans import holders, jobs

WEEKLY_JOBS = [
    "weekly_supply",
    "chain_dominance",
    "latest_net_minted",
    "gap_filled_supply",
    "gap_filled_chain_dominance",
    "staked_balance",
    "staking_yield",
    "staking_snapshot",
    "gap_filled_staking",
    "supply_change_lines",
    "dominance_lines",
    "staking_change_lines",
    "mint_anomaly_weeks",
    "forecast_weekly_net_minted",
    "holder_concentration",
]


def final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def folder(spark):
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    spark.conf.set(key, before)


@pytest.mark.parametrize("name", WEEKLY_JOBS)
def test_weekly_jobs_scan_the_ledger_once_with_pushed_filters(spark, folder, name):
    plan = final_plan(getattr(jobs, name)(spark, folder))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "transfers" in line]
    assert len(scans) == 1, plan
    scan = scans[0]
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", scan).group(1)
    assert "In(chain" in pushed and "In(contract_address" in pushed
    read_schema = re.search(r"ReadSchema: struct<([^>]*)", scan).group(1)
    for unused in ("tx_hash", "block_number", "raw_amount_precise", "amount_usd", "inserted_timestamp"):
        assert unused not in read_schema
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", WEEKLY_JOBS)
def test_windows_run_over_aggregates_not_raw_transfers(spark, folder, name):
    lines = final_plan(getattr(jobs, name)(spark, folder)).splitlines()
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        below = [x for x in lines[i + 1 :] if any(k in x for k in ("HashAggregate", "FileScan", "ReusedExchange"))]
        # A reused exchange is printed, and checked, where it first appears.
        assert below and "FileScan" not in below[0], "\n".join(lines)


def test_lookalike_symbols_use_arrow_batches_only(spark, folder):
    plan = final_plan(jobs.lookalike_tokens(spark, folder))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" in plan


def test_balances_of_all_weeks_are_shuffled_once(spark, folder, monkeypatch):
    plans, materialize = [], holders.materialize

    def seen(*frames):
        plans.extend(final_plan(f) for f in frames)
        return materialize(*frames)

    monkeypatch.setattr(holders, "materialize", seen)
    plans.append(final_plan(jobs.holder_concentration_history(spark, folder)))
    # From the totals of a bucket down to where each balance gets a row for every week.
    below = [re.search(r"HashAggregate\(keys=\[label#\d+, week#\d+, bucket#\d+\](.*?)Generate explode\(sequence", plan, re.DOTALL) for plan in plans]
    assert [len(re.findall(r"(?<!Reused)Exchange hashpartitioning", found[1])) for found in below if found] == [1]
