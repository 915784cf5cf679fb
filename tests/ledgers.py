"""Small hand-made ledgers for tests. Every address, contract and amount is made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mintwatch.sources import schemas
from mintwatch.sources.ledger import Ledger

UTC = dt.timezone.utc

TOKENS = [
    ("arbitrum", "tok_arbitrum", "@arbitrum", "zero", "TKN", 18),
    ("base", "TOK_BASE", "@base", "zero", "TKN", 18),
    ("blast", "tok_blast", "@blast", "zero", "TKN", 18),
    ("ethereum", "tok_ethereum", "@ethereum", "zero", "TKN", 18),
]

VAULTS = [("v1", "ethereum", "tok_ethereum", "TKN", "vault", "exit", "rewarder")]

# chain, block time, contract, from, to, symbol, amount; made up to exercise each rule.
GOLDEN = [
    ("ethereum", "2024-01-01 00:00:00", "tok_ethereum", "zero", "h1", "TKN", "1000000"),
    ("ethereum", "2024-01-07 23:59:59", "tok_ethereum", "h1", "zero", "TKN", "200000"),
    ("ethereum", "2024-01-08 00:00:00", "tok_ethereum", "zero", "h1", "OLD", "400000"),
    ("ethereum", "2024-01-30 12:00:00", "tok_ethereum", "h1", "zero", "TKN", "300000"),
    ("ethereum", "2024-01-02 12:00:00", "other", "zero", "h1", "TKN", "999"),
    ("base", "2024-01-02 12:00:00", "tok_base", "zero", "h2", "TKN", "50000"),
    ("base", "2024-01-09 12:00:00", "tok_base", "h2", "zero", "TKN", "50000"),
    ("base", "2024-01-31 12:00:00", "tok_base", "zero", "h2", "TKN", "50000"),
    ("base", "2024-01-31 12:00:00", "tok_base", "zero", "h2", "TKN", "50000"),
    ("blast", "2024-01-03 12:00:00", "tok_blast", "zero", "h3", "TKN", "250000"),
    ("blast", "2024-01-16 12:00:00", "tok_blast", "zero", "zero", "TKN", "7"),
    ("ethereum", "2024-01-02 13:00:00", "tok_ethereum", "h1", "vault", "TKN", "9900"),
    ("ethereum", "2024-01-05 12:00:00", "tok_ethereum", "rewarder", "vault", "TKN", "100"),
    ("ethereum", "2024-01-09 12:00:00", "tok_ethereum", "vault", "exit", "TKN", "10000"),
    ("ethereum", "2024-01-10 12:00:00", "tok_ethereum", "exit", "h1", "TKN", "10000"),
    ("ethereum", "2024-01-16 12:00:00", "tok_ethereum", "h1", "vault", "TKN", "15000"),
    ("ethereum", "2024-01-23 12:00:00", "tok_ethereum", "h1", "vault", "TKN", "4960"),
    ("ethereum", "2024-01-24 12:00:00", "tok_ethereum", "rewarder", "vault", "TKN", "40"),
    ("ethereum", "2024-01-30 13:00:00", "tok_ethereum", "exit", "h1", "TKN", "5000"),
    ("ethereum", "2024-01-30 14:00:00", "tok_ethereum", "h1", "vault", "OLD", "777"),
    ("base", "2024-01-30 12:00:00", "tok_base", "h2", "vault", "TKN", "555"),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


def transfer_row(chain, when, contract, sender, recipient, symbol, amount, index=0, inserted=None, tx=None):
    block = ts(when) if isinstance(when, str) else when
    return (
        tx or f"tx{index}",
        index,
        chain,
        index,
        block,
        contract,
        sender,
        recipient,
        symbol,
        18,
        str(amount),
        Decimal(amount) if amount is not None else None,
        None,
        inserted or block,
    )


def ledger_from(spark, rows, tokens=TOKENS, vaults=VAULTS) -> Ledger:
    transfers = spark.createDataFrame(
        [transfer_row(*r, index=i) for i, r in enumerate(rows)], schema=schemas.TRANSFERS
    )
    return Ledger(
        spark,
        transfers,
        spark.createDataFrame(tokens, schema=schemas.TOKENS),
        spark.createDataFrame(vaults, schema=schemas.VAULTS),
    )


def golden(spark) -> Ledger:
    return ledger_from(spark, GOLDEN)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
