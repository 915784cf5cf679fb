"""Approximate statistics, forecasts and look-alike symbols against brute force.

These jobs have no exact SQL twin. Sketch results are checked against exact
answers computed by DuckDB within their stated error bounds; forecasts are
checked against a direct NumPy/pandas computation over the same weekly
series; symbol matching against a plain Python loop over the raw rows.
"""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
import unicodedata
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from mintwatch.plans import approx, jobs
from tests.compare import duck
from tests.ledgers import ledger_from

FOLDERS = ["sf0.01", "odd"]

_DAY = "DATE '1970-01-01' + CAST(floor(epoch(t.block_timestamp) / 86400) AS INTEGER)"

TRACKED = f"""
WITH tok AS (
    SELECT chain, lower(contract_address) AS c, label, lower(zero_address) AS z FROM tokens
),
tr AS (
    SELECT k.label, k.z, t.from_address, t.to_address, t.amount,
           CAST(date_trunc('week', {_DAY}) AS DATE) AS week
    FROM transfers t JOIN tok k ON t.chain = k.chain AND t.contract_address = k.c
)
"""


def folder_path(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_active_holders_within_error_bounds(spark, folder):
    path = folder_path(folder)
    _, exact = duck(
        TRACKED
        + """,
sides AS (SELECT label, week, z, from_address AS a FROM tr UNION ALL SELECT label, week, z, to_address FROM tr)
SELECT label, week, count(DISTINCT CASE WHEN a <> z THEN a END) FROM sides GROUP BY label, week""",
        path,
    )
    want = {(label, week): n for label, week, n in exact}
    got = {(r["label"], r["week"]): r["active_holders"] for r in jobs.approx_weekly_active_holders(spark, path).collect()}
    assert set(got) == set(want)
    errors = []
    for key, n in want.items():
        if n == 0:
            assert got[key] == 0, key
            continue
        err = abs(got[key] - n) / n
        assert err <= 0.10, (key, got[key], n)
        errors.append(err)
    assert sum(errors) / len(errors) <= 0.03


def _rank_ok(sorted_values: list, value, q: float) -> bool:
    n = len(sorted_values)
    target = math.ceil(q * n)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    tolerance = 0.01 * n
    return lo <= hi and lo <= target + tolerance and hi >= target - tolerance


@pytest.mark.parametrize("folder", FOLDERS)
def test_transfer_quantiles_are_group_values_near_the_target_rank(spark, folder):
    path = folder_path(folder)
    _, exact = duck(
        TRACKED
        + """
SELECT label, week, list(amount ORDER BY amount) FROM tr
WHERE from_address <> z AND to_address <> z AND amount IS NOT NULL GROUP BY label, week""",
        path,
    )
    want = {(label, week): values for label, week, values in exact}
    got = jobs.approx_transfer_quantiles(spark, path).collect()
    assert {(r["label"], r["week"]) for r in got} == set(want)
    for r in got:
        values = want[(r["label"], r["week"])]
        assert r["rows"] == len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(values, r[col], q), (r["label"], r["week"], col, r[col])


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_depositors_meet_the_share_bounds(spark, folder):
    path = folder_path(folder)
    _, exact = duck(
        """
SELECT v.vault_id, t.from_address, count(*)
FROM transfers t
JOIN vaults v ON t.chain = v.chain AND t.contract_address = v.contract_address AND t.symbol = v.symbol
WHERE t.to_address = v.vault_address AND t.from_address <> v.reward_address
GROUP BY v.vault_id, t.from_address""",
        path,
    )
    counts = {(v, a): c for v, a, c in exact}
    totals: dict[str, int] = {}
    for (v, _), c in counts.items():
        totals[v] = totals.get(v, 0) + c
    got = {(r["vault_id"], r["address"]): r["deposits"] for r in jobs.approx_vault_heavy_depositors(spark, path).collect()}
    for key, c in counts.items():
        n = totals[key[0]]
        if c >= 0.01 * n:
            assert key in got, key
        if c < 0.005 * n:
            assert key not in got, key
    for key, estimate in got.items():
        n = totals[key[0]]
        assert counts[key] - 0.005 * n <= estimate <= counts[key], (key, estimate, counts[key])


def _finished(rows, column, latest):
    """Values of every week from the first to the one before ``latest``, oldest first; nothing known is 0."""
    known = {w: float(v) for w, v in zip(rows["week"], rows[column], strict=True) if not pd.isna(v)}
    weeks = range((latest - rows["week"].min()).days // 7, 0, -1)
    return np.array([known.get(latest - dt.timedelta(days=7 * back), 0.0) for back in weeks])


@pytest.mark.parametrize("folder", FOLDERS)
def test_net_minted_forecast_is_a_line_through_all_finished_weeks(spark, folder):
    path = folder_path(folder)
    filled = jobs.gap_filled_supply(spark, path).toPandas()
    got = jobs.forecast_weekly_net_minted(spark, path).toPandas()
    latest = filled["week"].max()
    assert set(got["label"]) == set(filled.loc[filled["week"] < latest, "label"])
    for label, mine in got.groupby("label"):
        y = _finished(filled[filled["label"] == label], "net_minted", latest)
        x = np.arange(-len(y), 0, dtype=float)
        weight = 0.5 ** (-x / 12)
        slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(weight)) if len(y) > 1 else (0.0, y[0])
        sd = math.sqrt(np.average((y - intercept - slope * x) ** 2, weights=weight))
        mine = mine.sort_values("horizon")
        assert list(mine["horizon"]) == [0, 1, 2, 3, 4]
        for _, r in mine.iterrows():
            point = intercept + slope * r["horizon"]
            scale = max(1.0, abs(point), float(np.abs(y).max()))
            assert r["week"] == latest + dt.timedelta(days=7 * int(r["horizon"]))
            assert abs(r["forecast_net_minted"] - point) <= 1e-6 * scale
            assert abs((r["upper"] - r["lower"]) - 4 * sd) <= 1e-6 * scale
            assert r["fitted_weeks"] == len(y)


@pytest.mark.parametrize("folder", FOLDERS)
def test_staking_forecast_weighs_all_finished_weeks(spark, folder):
    path = folder_path(folder)
    filled = jobs.gap_filled_staking(spark, path).toPandas()
    got = jobs.forecast_staking_apy(spark, path).toPandas().set_index("vault_id")
    latest = filled["week"].max()
    assert set(got.index) == set(filled.loc[filled["week"] < latest, "vault_id"])
    for vault, r in got.iterrows():
        rows = filled[filled["vault_id"] == vault]
        net, rewards = (_finished(rows, c, latest) for c in ("net_staked", "rewards"))
        weight = 0.5 ** (np.arange(len(net), 0, -1) / 8)
        staked, paid = net.sum() + 2 * np.average(net, weights=weight), np.average(rewards, weights=weight)
        assert r["week"] == latest + dt.timedelta(days=7)
        assert math.isclose(r["forecast_staked"], staked, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(r["forecast_rewards"], paid, rel_tol=1e-9)
        if staked > 0:
            assert math.isclose(r["forecast_weekly_yield"], paid / staked, rel_tol=1e-9)
            assert math.isclose(r["forecast_apy_pct"], ((1 + paid / staked) ** 52 - 1) * 100, rel_tol=1e-6)


def _normalise(symbol: str) -> str:
    text = unicodedata.normalize("NFKC", symbol)
    text = "".join(ch for ch in text if ch not in "\u200b\u200c\u200d\u2060\ufeff" and not ch.isspace())
    return text.casefold()


def _lookalikes_by_loop(transfers: pd.DataFrame, tokens: pd.DataFrame) -> dict:
    tracked = {c.lower() for c in tokens["contract_address"]}
    wanted = {r.chain: _normalise(r.symbol) for r in tokens.itertuples()}
    out: dict = {}
    for r in transfers.itertuples():
        if r.chain not in wanted or r.contract_address in tracked or r.symbol is None:
            continue
        if _normalise(r.symbol) != wanted[r.chain]:
            continue
        rows, symbols = out.get((r.chain, r.contract_address), (0, set()))
        out[(r.chain, r.contract_address)] = (rows + 1, symbols | {r.symbol})
    return {k: (n, sorted(s)) for k, (n, s) in out.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_lookalike_tokens_match_a_loop_over_rows(spark, folder):
    path = folder_path(folder)
    transfers = pd.read_parquet(os.path.join(path, "transfers.parquet"), columns=["chain", "contract_address", "symbol"])
    transfers = transfers.astype(object).where(transfers.notna(), None)
    tokens = pd.read_parquet(os.path.join(path, "tokens.parquet"))
    want = _lookalikes_by_loop(transfers, tokens)
    got = {(r["chain"], r["contract_address"]): (r["rows"], list(r["symbols"])) for r in jobs.lookalike_tokens(spark, path).collect()}
    assert got == want


def test_quantiles_count_repeated_rows(spark):
    # Made-up transfers: one amount delivered three times outweighs two others.
    rows = [("ethereum", "2024-01-02 00:00:00", "tok_ethereum", "a", "b", "TKN", v) for v in ["5", "5", "5", "1", "9"]]
    ledger = ledger_from(spark, rows)
    r = approx.approx_transfer_quantiles(ledger).collect()[0]
    assert r["rows"] == 5
    assert r["p50"] == Decimal("5")
    assert r["p99"] == Decimal("9")


def test_quantiles_are_stored_amounts_beyond_double_precision(spark):
    # Made-up amount with more digits than a double holds.
    rows = [("ethereum", "2024-01-02 00:00:00", "tok_ethereum", "a", "b", "TKN", "98765432109.123457")]
    r = approx.approx_transfer_quantiles(ledger_from(spark, rows)).collect()[0]
    assert r["p50"] == r["p99"] == Decimal("98765432109.123457")
