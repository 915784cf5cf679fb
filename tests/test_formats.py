"""Compact and percent text against the report's rules, plus a brute-force check against Python."""

import math
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mintwatch.functions.format import absent_or_compact, compact_text, percent_text
from mintwatch.functions.time import utc_week
from mintwatch.plans import jobs


def _compact_python(x):
    """The report's compact rule written directly in Python."""
    if x is None:
        return "n/a"
    for unit, suffix in ((1e9, "B"), (1e6, "M"), (1e3, "k")):
        if x >= unit:
            return f"{x / unit:.1f}{suffix}"
    text = repr(float(x))
    if "e" in text or "E" in text:
        text = f"{x:.20f}".rstrip("0")
        text = text + "0" if text.endswith(".") else text
    return text


def _percent_python(x):
    if x is None or math.isnan(x):
        return "n/a"
    body = repr(abs(round(x, 2)))
    if "e+" in body:
        body = f"{Decimal(body):f}.0"
    return ("-" if x < 0 else "") + body + "%"


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [r[0] for r in df.select(fn("x")).collect()]


@pytest.mark.parametrize(
    "value,text",
    [
        (999.0, "999.0"),
        (1000.0, "1.0k"),
        (1150.0, "1.1k"),
        (1250.0, "1.2k"),
        (999999.0, "1000.0k"),
        (1e6, "1.0M"),
        (1e9, "1.0B"),
        (1e12, "1000.0B"),
        (-25000000.0, "-25000000.0"),
        (0.0, "0.0"),
        (None, "n/a"),
    ],
)
def test_compact_examples(spark, value, text):
    assert _apply(spark, compact_text, [value]) == [text]


@pytest.mark.parametrize(
    "value,text",
    [(5.0, "5.0%"), (12.3456, "12.35%"), (-0.001, "-0.0%"), (33.333333, "33.33%"), (2.675, "2.67%"), (7.34360807124754e16, "73436080712475400.0%"), (-math.inf, "-inf%"), (None, "n/a")],
)
def test_percent_examples(spark, value, text):
    assert _apply(spark, percent_text, [value]) == [text]


def test_absent_prints_zero(spark):
    df = spark.createDataFrame([(None, True), (None, False), (0.0, False)], "x double, absent boolean")
    assert [r[0] for r in df.select(absent_or_compact("x", "absent")).collect()] == ["0", "0.0", "0.0"]


def test_formats_match_python_on_random_values(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-2e6, 2e9), rng.randint(0, 6)) for _ in range(3000)]
    values += [rng.uniform(-500, 500) for _ in range(2000)]
    assert _apply(spark, compact_text, values) == [_compact_python(v) for v in values]
    values += [rng.choice((-1, 1)) * rng.random() * 10 ** rng.randint(10, 36) for _ in range(20000)]
    values += [rng.uniform(1e15, 9e15) for _ in range(5000)] + [10.0**n for n in range(14, 36)]
    wrong = [(v, text) for v, text in zip(values, _apply(spark, percent_text, values), strict=True) if text != _percent_python(v)]
    assert not wrong, (len(wrong), wrong[:5])


def test_week_is_utc_monday_whatever_the_session_zone(spark):
    import datetime as dt

    rows = [
        (dt.datetime(2024, 1, 7, 23, 59, 59, tzinfo=dt.timezone.utc),),
        (dt.datetime(2024, 1, 8, 0, 0, 0, tzinfo=dt.timezone.utc),),
        (dt.datetime(1969, 12, 31, 12, 0, 0, tzinfo=dt.timezone.utc),),
    ]
    df = spark.createDataFrame(rows, "ts timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        got = [r[0] for r in df.select(utc_week("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(1969, 12, 29)]


def test_sum_over_null_amounts_stays_null(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "k int, a decimal(38,6)")
    assert df.groupBy("k").agg(F.sum("a")).collect()[0][1] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staking_change_lines_match_a_loop_over_the_table(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = jobs.weekly_staking_table(spark, path).collect()
    want = {}
    for vault in {r["vault_id"] for r in table}:
        rows = sorted((r for r in table if r["vault_id"] == vault), key=lambda r: r["week"])
        last = rows[-1]
        net = None if last["net_staked"] is None else float(last["net_staked"])
        want[(vault, 1)] = _compact_python(net)
        for pos, r in enumerate(rows[:-1], start=2):
            want[(vault, pos)] = f"Week {r['week'].isoformat()}: {_percent_python(r['staked_change_pct'])}"
    got = {(r["vault_id"], r["pos"]): r["line"] for r in jobs.staking_change_lines(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dominance_lines_match_a_loop_over_the_latest_week(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    weekly = jobs.weekly_supply(spark, path).collect()
    latest = max(r["week"] for r in weekly)
    rows = sorted((r for r in weekly if r["week"] == latest), key=lambda r: r["label"])
    supplies = [r["supply"] for r in rows if r["supply"] is not None]
    total = float(sum(supplies)) if supplies else 0.0
    want = {1: _compact_python(total)}
    for pos, r in enumerate(rows, start=2):
        share = None if r["supply"] is None or total == 0 else float(r["supply"]) / total * 100
        want[pos] = f"{r['label']}: {_percent_python(share)}"
    got = {r["pos"]: r["line"] for r in jobs.dominance_lines(spark, path).collect()}
    assert got == want
