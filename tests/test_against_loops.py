"""Jobs whose result is easier to state as a plain loop than in SQL, compared with that loop."""

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import ROUND_DOWN, Context, Decimal
from fractions import Fraction

import pytest

from mintwatch.plans import holders, jobs
from tests.compare import _equal, _norm
from tests.ledgers import ledger_from

FOLDERS = ["odd", "sf0.001"]
EPOCH = dt.datetime(1970, 1, 1)
WEEK = dt.timedelta(days=7)


def week(moment):
    return (moment - dt.timedelta(days=moment.weekday())).date()


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    read = lambda name: [{k: _norm(v) for k, v in r.asDict().items()} for r in spark.read.parquet(f"{path}/{name}.parquet").collect()]
    tokens = [dict(t, contract_address=t["contract_address"].lower(), zero_address=t["zero_address"].lower()) for t in read("tokens")]
    return path, read("transfers"), tokens, read("vaults")


def by_key(df, width):
    rows = [tuple(_norm(v) for v in row) for row in df.collect()]
    found = {row[:width]: row[width:] for row in rows}
    assert len(found) == len(rows), "repeated keys"
    return found


def assert_rows(df, expected, width, rel=1e-9):
    got = by_key(df, width)
    assert set(got) == set(expected)
    for key, row in expected.items():
        assert len(got[key]) == len(row)
    wrong = [(key, got[key], row) for key, row in expected.items() if not all(_equal(a, b, rel) for a, b in zip(got[key], row))]
    assert not wrong, (len(wrong), sorted(wrong, key=str)[:3])


def tracked(transfers, tokens):
    token_of = {(t["chain"], t["contract_address"]): t for t in tokens}
    for row in transfers:
        token = token_of.get((row["chain"], row["contract_address"]))
        if token:
            yield row, token


def staked(transfers, vaults):
    for row in transfers:
        for vault in vaults:
            if all(row[c] == vault[c] for c in ("chain", "contract_address", "symbol")):
                yield row, vault


def order(row):
    return tuple(row[c] for c in ("block_timestamp", "block_number", "event_index", "tx_hash", "inserted_timestamp"))


def plain_amount(row):
    raw, places = row["raw_amount_precise"], row["decimals"]
    if row["amount"] is not None or places is None or places < 0 or not raw or not set(raw) <= set("0123456789"):
        return row["amount"]
    exact = Context(prec=200, rounding=ROUND_DOWN)
    amount = exact.quantize(exact.scaleb(Decimal(raw), -places), Decimal("0.000001"))
    return amount if amount < Decimal(10) ** 32 else None


def plain_curated(transfers):
    upper = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    events = defaultdict(list)
    for row in transfers:
        events[row["chain"], row["tx_hash"], row["event_index"]].append(row)
    for rows in events.values():
        newest = max(rows, key=lambda r: r["inserted_timestamp"])
        clean = dict(newest, amount=plain_amount(newest), first_inserted=min(r["inserted_timestamp"] for r in rows))
        for column in ("contract_address", "from_address", "to_address"):
            clean[column] = clean[column].translate(upper)
        yield clean


def net(row, token):
    amount = row["amount"] or Decimal(0)
    return (row["from_address"] == token["zero_address"]) * amount - (row["to_address"] == token["zero_address"]) * amount


def is_mint_or_burn(row, token):
    return token["zero_address"] in (row["from_address"], row["to_address"])


def test_curated_ledger(spark, tables):
    path, transfers, _, _ = tables
    done = jobs.curated_ledger(spark, path)
    expected = {(r["chain"], r["tx_hash"], r["event_index"]): tuple(r[c] for c in done.columns) for r in plain_curated(transfers)}
    assert_rows(done.select("chain", "tx_hash", "event_index", *done.columns), expected, 3)
    again = jobs.curated_ledger(spark, path)
    assert again.exceptAll(done).isEmpty() and done.exceptAll(again).isEmpty()


def test_supply_restatement(spark, tables):
    path, transfers, tokens, _ = tables
    rows = [(r, t) for r, t in tracked(transfers, tokens) if is_mint_or_burn(r, t)]
    clean = [(r, t) for r, t in tracked(plain_curated(transfers), tokens) if is_mint_or_burn(r, t)]
    expected = {}
    for label, at in {(t["label"], week(r["block_timestamp"])) for r, t in rows}:
        end = dt.datetime.combine(at, dt.time()) + WEEK
        total = lambda some, known: sum((net(r, t) for r, t in some if t["label"] == label and r["block_timestamp"] < end and known(r)), Decimal(0))
        published = total(rows, lambda r: r["inserted_timestamp"] < end)
        corrected = total(clean, lambda r: True)
        expected[label, at] = (published, total(rows, lambda r: True), corrected, corrected - published)
    assert_rows(jobs.supply_restatement(spark, path), expected, 2)


def plain_exits(transfers, vaults):
    """Seconds that every exit waited, by vault and week of the exit."""
    queues, waits = defaultdict(list), defaultdict(list)
    for row, vault in sorted(staked(transfers, vaults), key=lambda both: order(both[0])):
        if not row["amount"] or row["amount"] < 0:
            continue
        queue = queues[vault["vault_id"]]
        if (row["from_address"], row["to_address"]) == (vault["vault_address"], vault["exit_address"]):
            wait = [None]
            waits[vault["vault_id"], week(row["block_timestamp"])].append(wait)
            queue.append([row["amount"], row["block_timestamp"], wait])
        elif row["from_address"] == vault["exit_address"]:
            left = row["amount"]
            while queue and left:
                paid = min(left, queue[0][0])
                left, queue[0][0] = left - paid, queue[0][0] - paid
                if not queue[0][0]:
                    _, since, wait = queue.pop(0)
                    wait[0] = (row["block_timestamp"] - since) // dt.timedelta(seconds=1)
    return {key: [w[0] for w in found] for key, found in waits.items()}


def test_exit_queue_latency(spark, tables):
    path, transfers, _, vaults = tables
    expected = {}
    for key, waits in plain_exits(transfers, vaults).items():
        ranked = sorted(waits, key=lambda w: (w is None, w))
        expected[key] = (len(waits), waits.count(None), *(ranked[-(-percent * len(waits) // 100) - 1] for percent in (50, 90, 99)))
    assert_rows(jobs.exit_queue_latency(spark, path), expected, 2)


def stake_moves(transfers, vaults):
    """Vault, address, week, signed amount and whether it is a deposit, and the rewards by vault and week."""
    moves, rewards = [], defaultdict(Decimal)
    for row, vault in staked(transfers, vaults):
        name, at, amount = vault["vault_id"], week(row["block_timestamp"]), row["amount"] or Decimal(0)
        if row["to_address"] == vault["vault_address"]:
            if row["from_address"] == vault["reward_address"]:
                rewards[name, at] += amount
            else:
                moves.append((name, row["from_address"], at, amount, True))
        if row["from_address"] == vault["exit_address"]:
            moves.append((name, row["to_address"], at, -amount, False))
    return moves, rewards


def test_staker_earnings(spark, tables):
    path, transfers, _, vaults = tables
    moves, rewards = stake_moves(transfers, vaults)
    earned, sums = defaultdict(float), defaultdict(lambda: [Decimal(0), Decimal(0)])
    for name, address, _, amount, deposit in moves:
        sums[name, address][not deposit] += abs(amount)
    for (name, at), reward in rewards.items():
        stakes = defaultdict(Decimal)
        for vault, address, since, amount, _ in moves:
            if vault == name and since <= at:
                stakes[address] += amount
        total = sum(s for s in stakes.values() if s > 0)
        for address, stake in stakes.items():
            if stake > 0:
                earned[name, address] += float(reward) * float(stake) / float(total)
    expected = {key: (paid_in, paid_out, paid_in - paid_out, earned[key]) for key, (paid_in, paid_out) in sums.items()}
    assert_rows(jobs.staker_earnings(spark, path), expected, 2)


def test_vault_depositor_retention(spark, tables):
    path, transfers, _, vaults = tables
    moves, _ = stake_moves(transfers, vaults)
    latest = max(r["block_timestamp"] for r in transfers).date()
    joined = {}
    for name, address, at, _, deposit in moves:
        if deposit:
            joined[name, address] = min(at, joined.get((name, address), at))
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for (name, address), first in joined.items():
        counts = expected[name, first]
        counts[0] += 1
        for i, weeks in enumerate((4, 8, 12), start=1):
            then = first + weeks * WEEK
            stake = sum(amount for vault, who, at, amount, _ in moves if (vault, who) == (name, address) and at <= then)
            counts[i] = None if then > latest else counts[i] + (stake > 0)
    assert_rows(jobs.vault_depositor_retention(spark, path), expected, 2)


def test_funding_clusters(spark, tables):
    path, transfers, tokens, vaults = tables
    exits = {(v["chain"], v["exit_address"]) for v in vaults}
    first, group = {}, {}
    for row, token in sorted(tracked(transfers, tokens), key=lambda both: order(both[0])):
        sender, receiver, zero = row["from_address"], row["to_address"], token["zero_address"]
        if not row["amount"] or row["amount"] < 0 or receiver in (zero, sender):
            continue
        for address in {sender, receiver} - {zero}:
            group.setdefault((token["label"], address), {(token["label"], address)})
        funder = None if sender == zero or (row["chain"], sender) in exits else sender
        first.setdefault((token["label"], receiver), funder)
    for (label, address), funder in first.items():
        a, b = group[label, address], group.get((label, funder))
        if funder and a is not b:
            a |= b
            for member in b:
                group[member] = a
    expected = {key: (min(members)[1], len(members)) for key, members in group.items()}
    assert_rows(jobs.funding_clusters(spark, path), expected, 2)


def test_holder_concentration_history(spark, tables):
    path, transfers, tokens, _ = tables
    moves = defaultdict(lambda: defaultdict(Decimal))
    for row, token in tracked(transfers, tokens):
        for address, sign in ((row["to_address"], 1), (row["from_address"], -1)):
            if address != token["zero_address"]:
                moves[token["label"], week(row["block_timestamp"])][address] += sign * (row["amount"] or Decimal(0))
    last, expected = max(at for _, at in moves), {}
    for label in {label for label, _ in moves}:
        at, balances = min(at for name, at in moves if name == label), defaultdict(Decimal)
        while at <= last:
            for address, amount in moves.get((label, at), {}).items():
                balances[address] += amount
            held = sorted((b for b in balances.values() if b > 0), reverse=True)
            n, total = len(held), sum(held, Decimal(0))
            if n:
                gini = 2 * sum(i * x for i, x in enumerate(reversed(held), start=1)) / (n * total) - Decimal(n + 1) / n
                shares = [float(sum(held[:k]) / total * 100) for k in (10, 100)]
            expected[label, at] = (n, total, *shares, round(float(gini), 6)) if n else (0, total, None, None, None)
            at += WEEK
    assert_rows(jobs.holder_concentration_history(spark, path), expected, 2)


def test_holder_concentration_history_counts_each_of_many_equal_balances(spark):
    mint = lambda day, to, amount: ("ethereum", f"2024-01-{day:02d} 12:00:00", "tok_ethereum", "zero", to, "TKN", amount)
    # Made-up holders: three get the same balance in different weeks, one amount is missing and one balance is spent.
    rows = [mint(1, "a", "10"), mint(1, "b", "4"), mint(2, "c", "4"), mint(9, "d", "4"), mint(9, "e", "0.000001"), mint(9, "f", None)]
    rows += [mint(1, "g", "7"), ("ethereum", "2024-01-16 12:00:00", "tok_ethereum", "g", "zero", "TKN", "7")]
    got = holders.holder_concentration_history(ledger_from(spark, rows), small=1, large=3).orderBy("week").collect()
    for row, balances in zip(got, ([10, 7, 4, 4], [10, 7, 4, 4, 4, 1e-6], [10, 4, 4, 4, 1e-6]), strict=True):
        n, held = len(balances), sum(balances)
        assert (row["holders"], float(row["held"])) == (n, pytest.approx(held))
        assert (row["top1_share_pct"], row["top3_share_pct"]) == pytest.approx((balances[0] / held * 100, sum(balances[:3]) / held * 100))
        gini = 2 * sum(i * x for i, x in enumerate(reversed(balances), start=1)) / (n * held) - (n + 1) / n
        assert row["gini"] == pytest.approx(gini, abs=1e-6)


def priced(transfers, tokens):
    for row, token in tracked(transfers, tokens):
        if row["amount"] and row["amount"] > 0 and row["amount_usd"] is not None and math.isfinite(row["amount_usd"]):
            yield row, token


def test_weekly_usd_value(spark, tables):
    path, transfers, tokens, vaults = tables
    usd = defaultdict(lambda: [0.0, Decimal(0)])
    for row, token in priced(transfers, tokens):
        sums = usd[token["label"], week(row["block_timestamp"])]
        sums[0] += row["amount_usd"]
        sums[1] += row["amount"]
    balances = [(r["vault_id"], r["week"], r["staked"]) for r in jobs.staked_balance(spark, path).collect()]
    own = {v["vault_id"]: t["label"] for v in vaults for t in tokens if (v["chain"], v["contract_address"].lower()) == (t["chain"], t["contract_address"])}
    expected = {}
    for row in jobs.gap_filled_supply(spark, path).collect():
        label, at, supply = row["label"], row["week"], row["supply"]
        known = [w for name, w in usd if name == label and w <= at]
        price = usd[label, max(known)][0] / float(usd[label, max(known)][1]) if known else None
        latest = {}
        for vault, w, amount in sorted(balances, key=lambda b: b[1]):
            if own.get(vault) == label and w <= at:
                latest[vault] = amount or Decimal(0)
        stake = sum(latest.values(), Decimal(0))
        value = lambda amount: None if amount is None or price is None else float(amount) * price
        expected[label, at] = (price, supply, value(supply), stake, value(stake))
    assert_rows(jobs.weekly_usd_value(spark, path), expected, 2)


def test_weekly_flow_velocity(spark, tables):
    path, transfers, tokens, _ = tables
    volumes, nets = defaultdict(Decimal), defaultdict(Decimal)
    for row, token in tracked(transfers, tokens):
        key = token["label"], week(row["block_timestamp"])
        volumes[key] += 0 if is_mint_or_burn(row, token) else row["amount"] or Decimal(0)
        nets[key] += net(row, token)
    expected, last = {}, max(at for _, at in nets)
    for label in {name for name, _ in nets}:
        at, supply = min(w for name, w in nets if name == label), Decimal(0)
        while at <= last:
            start, supply = supply, supply + nets.get((label, at), 0)
            average = float(start + supply) / 2
            volume = volumes.get((label, at), Decimal(0))
            expected[label, at] = (volume, average, float(volume) / average if average > 0 else None)
            at += WEEK
    assert_rows(jobs.weekly_flow_velocity(spark, path), expected, 2)


def test_peg_breaks(spark, tables):
    path, transfers, tokens, _ = tables
    hours = defaultdict(lambda: [0.0, Decimal(0)])
    for row, token in priced(transfers, tokens):
        sums = hours[token["label"], row["block_timestamp"].replace(minute=0, second=0, microsecond=0)]
        sums[0] += row["amount_usd"]
        sums[1] += row["amount"]
    expected, spell = {}, None
    for (label, hour), (usd, amount) in sorted(hours.items()):
        price = usd / float(amount)
        if abs(price - 1) <= 0.002:
            spell = None
            continue
        if spell is None or spell[0] != label:
            spell = (label, hour)
            expected[spell] = [None, 0, price, Decimal(0)]
        found = expected[spell]
        found[0] = hour + dt.timedelta(hours=1)
        found[1] += 1
        found[2] = min(found[2], price, key=lambda p: (-abs(p - 1), p))
        found[3] += amount
    assert_rows(jobs.peg_breaks(spark, path), expected, 2)


def test_supply_age(spark, tables):
    path, transfers, tokens, _ = tables
    now, ages = max(r["block_timestamp"] for r in transfers), (365, 90, 30, 7, 0)
    lots, sent = defaultdict(list), defaultdict(Decimal)
    for row, token in sorted(tracked(transfers, tokens), key=lambda both: order(both[0])):
        if row["amount"] and row["amount"] > 0 and row["from_address"] != row["to_address"]:
            lots[token["label"], row["to_address"]].append([row["amount"], row["block_timestamp"]])
            sent[token["label"], row["from_address"]] += row["amount"]
    zeros = {(t["label"], t["zero_address"]) for t in tokens}
    amounts, holders = defaultdict(Decimal), defaultdict(set)
    for key, received in lots.items():
        left = sum(amount for amount, _ in received) - sent[key]
        for amount, since in reversed(received):
            part = min(left, amount)
            if part <= 0 or key in zeros:
                break
            left -= part
            age = next(a for a in ages if (now - since) >= dt.timedelta(days=a))
            amounts[key[0], age] += part
            holders[key[0], age].add(key)
    expected = {}
    for label in {name for name, _ in lots}:
        total = sum(amounts[label, a] for a in ages)
        for a in ages:
            expected[label, a] = (amounts[label, a], len(holders[label, a]), float(amounts[label, a] / total * 100) if total else None)
    assert_rows(jobs.supply_age(spark, path), expected, 2)


def test_holder_payout(spark, tables):
    path, transfers, tokens, vaults = tables
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1)
    none = {(t["label"], t["zero_address"]) for t in tokens}
    none |= {(t["label"], v[c]) for t in tokens for v in vaults if v["chain"] == t["chain"] for c in ("vault_address", "exit_address", "reward_address")}
    moves = defaultdict(list)
    for row, token in tracked(plain_curated(transfers), tokens):
        if row["amount"] and row["amount"] > 0:
            moves[token["label"], row["to_address"]].append((row["block_timestamp"], row["amount"]))
            moves[token["label"], row["from_address"]].append((row["block_timestamp"], -row["amount"]))
    held = {}
    for key, changes in moves.items():
        balance, since, total = Decimal(0), start, Fraction(0)
        for at, amount in [*sorted(changes), (end, Decimal(0))]:
            until = min(max(at, start), end)
            total += Fraction(max(balance, Decimal(0))) * ((until - since) // dt.timedelta(seconds=1))
            balance, since = balance + amount, until
        if total > 0 and key not in none:
            held[key] = total
    whole, seconds = sum(held.values()), (end - start).total_seconds()
    expected = {key: (float(h) / seconds, Decimal(math.floor(10**12 * h / whole)) / 10**6) for key, h in held.items()}
    assert_rows(jobs.holder_payout(spark, path), expected, 2)


def test_token_provenance(spark, tables):
    path, transfers, tokens, _ = tables
    rows, expected = defaultdict(list), {}
    for row, token in tracked(plain_curated(transfers), tokens):
        if row["amount"] and row["amount"] > 0 and row["to_address"] != token["zero_address"]:
            at = tuple(row[c] for c in ("block_timestamp", "block_number", "event_index"))
            rows[token["label"]].append((at, None if row["from_address"] == token["zero_address"] else row["from_address"], row["to_address"]))
    for label, found in rows.items():
        reached, hops = {}, {}
        step, changed = 0, True
        while changed:  # the earliest arrival over at most ``step`` rows
            step, before, changed = step + 1, dict(reached), False
            for at, sender, receiver in found:
                if (sender is None or (sender in before and before[sender] < at)) and (receiver not in reached or at < reached[receiver]):
                    reached[receiver], changed = at, True
                    hops.setdefault(receiver, step)
        for address in {a for _, *both in found for a in both} - {None}:
            expected[label, address] = (reached[address][0], hops[address]) if address in reached else (None, None)
    assert_rows(jobs.token_provenance(spark, path), expected, 2)


def test_shared_users(spark, tables):
    path, transfers, tokens, _ = tables
    token_of, users = {t["chain"]: t for t in tokens}, defaultdict(set)
    for row in transfers:
        if row["chain"] in token_of:
            both = {row["from_address"].lower(), row["to_address"].lower()} - {token_of[row["chain"]]["zero_address"]}
            users[row["chain"], row["contract_address"].lower()] |= both
    expected = {}
    for (chain, contract), found in users.items():
        own = users.get((chain, token_of[chain]["contract_address"]), set())
        if contract != token_of[chain]["contract_address"] and found & own:
            everyone = set().union(*(u for (c, _), u in users.items() if c == chain))
            share = len(found & own) / len(found)
            expected[chain, contract] = (len(found), len(found & own), share * 100, share / (len(own) / len(everyone)))
    assert_rows(jobs.shared_users(spark, path), expected, 2)
