"""Hand-derived results over a 21-row ledger that exercises every supply and staking rule."""

from decimal import Decimal

import pytest

from mintwatch.plans import report, staking, supply
from tests.ledgers import d, golden


@pytest.fixture(scope="module")
def ledger(spark):
    return golden(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_weekly_supply_keeps_quiet_weeks_out(ledger):
    got = rows(supply.weekly_supply(ledger), "label", "week", "net_minted", "supply", "supply_change_pct")
    want = [
        ("@base", d("2024-01-01"), Decimal("50000"), Decimal("50000"), None),
        ("@base", d("2024-01-08"), Decimal("-50000"), Decimal("0"), -100.0),
        ("@base", d("2024-01-29"), Decimal("100000"), Decimal("100000"), None),
        ("@blast", d("2024-01-01"), Decimal("250000"), Decimal("250000"), None),
        ("@blast", d("2024-01-15"), Decimal("0"), Decimal("250000"), 0.0),
        ("@ethereum", d("2024-01-01"), Decimal("800000"), Decimal("800000"), None),
        ("@ethereum", d("2024-01-08"), Decimal("400000"), Decimal("1200000"), 50.0),
        ("@ethereum", d("2024-01-29"), Decimal("-300000"), Decimal("900000"), -25.0),
    ]
    assert got == want


def test_weekly_staking_table(ledger):
    got = rows(
        staking.weekly_staking_table(ledger),
        "week",
        "net_staked",
        "staked",
        "rewards",
        "weekly_yield",
        "apy_pct",
        "staked_change_pct",
    )
    assert [g[:4] for g in got] == [
        (d("2024-01-01"), Decimal("10000"), Decimal("10000"), Decimal("100")),
        (d("2024-01-15"), Decimal("15000"), Decimal("15000"), None),
        (d("2024-01-22"), Decimal("5000"), Decimal("20000"), Decimal("40")),
        (d("2024-01-29"), Decimal("-5000"), Decimal("15000"), None),
    ]
    assert got[0][4] == pytest.approx(0.01) and got[0][5] == pytest.approx(67.768892, abs=1e-6)
    assert got[2][4] == pytest.approx(0.002) and got[2][5] == pytest.approx(10.948522, abs=1e-6)
    assert got[1][4] is None and got[3][5] is None
    assert [g[6] for g in got][0] is None
    assert [round(g[6], 6) for g in got[1:]] == [50.0, 33.333333, -25.0]


def test_totals_and_shares(ledger):
    weekly = supply.weekly_supply(ledger)
    totals = dict(rows(supply.total_supply(weekly), "week", "total_supply"))
    assert totals == {
        d("2024-01-01"): Decimal("1100000"),
        d("2024-01-08"): Decimal("1200000"),
        d("2024-01-15"): Decimal("250000"),
        d("2024-01-29"): Decimal("1000000"),
    }
    shares = rows(supply.chain_dominance(weekly), "label", "share_pct")
    assert shares == [("@base", 10.0), ("@ethereum", 90.0)]


def test_gap_filled_totals_and_shares(ledger):
    filled = supply.gap_filled_supply(supply.weekly_net_minted(ledger))
    totals = rows(supply.gap_filled_total_supply(filled), "week", "total_supply")
    assert [t[1] for t in totals] == [Decimal(x) for x in ("1100000", "1450000", "1450000", "1450000", "1250000")]
    shares = dict(rows(supply.gap_filled_chain_dominance(filled), "label", "share_pct"))
    assert shares == pytest.approx({"@base": 8.0, "@blast": 20.0, "@ethereum": 72.0})


def test_latest_net_minted_marks_quiet_chains(ledger):
    got = rows(supply.latest_net_minted(supply.weekly_supply(ledger)), "label", "net_minted", "absent")
    assert got == [("@base", Decimal("100000"), False), ("@blast", Decimal("0"), True), ("@ethereum", Decimal("-300000"), False)]


def test_report_messages(ledger):
    msgs = report.weekly_report(supply.weekly_supply(ledger), staking.weekly_staking_table(ledger), vault_id="v1")
    by_seq = {r["seq"]: r for r in msgs.collect()}
    assert sorted(by_seq) == list(range(1, 8))
    assert {r["report_week"] for r in by_seq.values()} == {d("2024-01-29")}
    assert [by_seq[s]["reply_to_seq"] for s in range(1, 8)] == [None, 1, 2, 3, 4, 5, 6]
    assert by_seq[1]["lines"] == ["1.0M", "@base: 10.0%", "@ethereum: 90.0%"]
    assert by_seq[2]["lines"] == [
        "@base: n/a",
        "@base: -100.0%",
        "@blast: n/a",
        "@blast: 0.0%",
        "@ethereum: n/a",
        "@ethereum: 50.0%",
    ]
    assert by_seq[3]["lines"] == ["@base: 100.0k", "@blast: 0", "@ethereum: -300000.0"]
    assert by_seq[4]["lines"] == ["15.0k"]
    assert by_seq[5]["lines"] == ["-5000.0", "Week 2024-01-01: n/a", "Week 2024-01-15: 50.0%", "Week 2024-01-22: 33.33%"]
    assert by_seq[6]["lines"] == ["100.0"]
    assert by_seq[7]["lines"] == ["67.77%"]
    assert all(r["text"].endswith("\n".join(r["lines"])) for r in by_seq.values())


def test_report_with_previous_week_history(ledger):
    msgs = report.weekly_report(
        supply.weekly_supply(ledger), staking.weekly_staking_table(ledger), vault_id="v1", previous_week_only=True
    )
    by_seq = {r["seq"]: r["lines"] for r in msgs.collect()}
    assert by_seq[2] == ["@blast: 0.0%"]
    assert by_seq[5] == ["-5000.0", "Week 2024-01-22: 33.33%"]
    assert by_seq[6] == ["40.0"]
    assert by_seq[7] == ["10.95%"]


def test_backfill_latest_week_equals_weekly_report(ledger):
    weekly = supply.weekly_supply(ledger)
    table = staking.weekly_staking_table(ledger)
    back = {(r["report_week"], r["seq"]): r["lines"] for r in report.report_backfill(weekly, table, "v1").collect()}
    latest = {(r["report_week"], r["seq"]): r["lines"] for r in report.weekly_report(weekly, table, "v1").collect()}
    assert len(back) == 7 * 4
    for key, lines in latest.items():
        assert back[key] == lines


def test_backfill_equals_report_on_truncated_ledger(spark, ledger):
    """Each backfilled week equals the report computed only from rows before that week's end."""
    from pyspark.sql import functions as F

    weekly = supply.weekly_supply(ledger)
    table = staking.weekly_staking_table(ledger)
    back = {(r["report_week"], r["seq"]): r["lines"] for r in report.report_backfill(weekly, table, "v1").collect()}
    for week in ["2024-01-01", "2024-01-08", "2024-01-15"]:
        end = F.date_add(F.lit(week).cast("date"), 7).cast("timestamp")
        cut = ledger.with_transfers(ledger.transfers.where(F.col("block_timestamp") < end))
        one = report.weekly_report(supply.weekly_supply(cut), staking.weekly_staking_table(cut), "v1")
        for r in one.collect():
            assert back[(r["report_week"], r["seq"])] == r["lines"], (week, r["seq"])
