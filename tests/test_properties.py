"""Properties of the supply series over generated ledgers.

Each example is a small made-up ledger of mints, burns, ordinary transfers
and transfers of an untracked contract on the four test chains. The checks:
final supply equals mints minus burns; daily legs add up to the weekly net;
shares add up to 100 when the total is non-zero; row order, partitioning and
unrelated transfers change nothing; gap filling leaves observed balances
unchanged, null ones included.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mintwatch.plans import supply
from tests.ledgers import TOKENS, ledger_from

CHAINS = [t[0] for t in TOKENS]
CONTRACT = {t[0]: t[1].lower() for t in TOKENS}
START = dt.datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(CHAINS),
        st.integers(min_value=0, max_value=24 * 70 - 1),
        st.sampled_from(["mint", "burn", "move", "other", "both"]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=10**9).map(lambda n: Decimal(n) / 100)),
    ),
    min_size=1,
    max_size=40,
)


def _as_rows(spec):
    rows = []
    for chain, hours, kind, amount in spec:
        when = (START + dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
        contract = "other_contract" if kind == "other" else CONTRACT[chain]
        sender = "zero" if kind in ("mint", "both") else "h1"
        recipient = "zero" if kind in ("burn", "both") else "h2"
        rows.append((chain, when, contract, sender, recipient, "TKN", None if amount is None else str(amount)))
    return rows


def _expected_final(spec):
    """Per label with a mint or burn row: the sum of signed non-null amounts, None when all are null."""
    label = {t[0]: t[2] for t in TOKENS}
    out: dict[str, Decimal | None] = {}
    for chain, _, kind, amount in spec:
        if kind not in ("mint", "burn", "both"):
            continue
        key = label[chain]
        out.setdefault(key, None)
        if amount is None:
            continue
        delta = amount if kind == "mint" else -amount if kind == "burn" else Decimal(0)
        out[key] = (out[key] or Decimal(0)) + delta
    return out


def _collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=rows_strategy)
def test_supply_properties(spark, spec):
    rows = _as_rows(spec)
    ledger = ledger_from(spark, rows)
    weekly = supply.weekly_supply(ledger).cache()

    final = {r["label"]: r["supply"] for r in supply.latest_supply_rows(weekly).collect()}
    last_per_label = {
        r["label"]: r["supply"]
        for r in weekly.groupBy("label").agg(F.max_by("supply", "week").alias("supply")).collect()
    }
    assert set(last_per_label) == set(_expected_final(spec))
    for label, value in _expected_final(spec).items():
        assert last_per_label[label] == value
    assert set(final) <= set(last_per_label)

    daily = supply.daily_minted(ledger).select("label", "day", F.col("minted").alias("v")).unionByName(
        supply.daily_burned(ledger).select("label", "day", F.col("burned").alias("v"))
    )
    from_days = {
        (r["label"], r["week"]): r["v"]
        for r in daily.groupBy("label", F.date_trunc("week", "day").cast("date").alias("week"))
        .agg(F.sum("v").alias("v"))
        .collect()
    }
    for label, week, net in _collect(weekly, "label", "week", "net_minted"):
        if net is not None:
            assert from_days[(label, week)] == net

    shares = [r["share_pct"] for r in supply.chain_dominance(weekly).collect()]
    latest_total = sum((v for v in final.values() if v is not None), Decimal(0))
    if latest_total != 0 and all(s is not None for s in shares):
        assert abs(sum(shares) - 100.0) <= 1e-9 * sum(abs(x) for x in shares) + 1e-6

    noise = [(c, "2024-01-05 00:00:00", "unrelated", "zero", "h3", "TKN", "7") for c in CHAINS]
    shuffled = ledger_from(spark, list(reversed(rows)) + noise)
    shuffled = shuffled.with_transfers(shuffled.transfers.repartition(3))
    cols = ("label", "week", "net_minted", "supply")
    assert _collect(supply.weekly_supply(shuffled), *cols) == _collect(weekly, *cols)

    filled = supply.gap_filled_supply(supply.weekly_net_minted(ledger))
    observed = dict(((r[0], r[1]), r[2]) for r in _collect(weekly, "label", "week", "supply"))
    for label, week, value in _collect(filled, "label", "week", "supply"):
        if (label, week) not in observed:
            continue
        assert observed[(label, week)] == value
    weekly.unpersist()
