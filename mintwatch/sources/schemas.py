"""Declared schemas of the ledger, its registries and the published tables.

Reading with a declared schema keeps a job independent of whatever a file
happens to contain and avoids a schema-inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(38, 6)

TRANSFERS = T.StructType(
    [
        T.StructField("tx_hash", T.StringType()),
        T.StructField("event_index", T.IntegerType()),
        T.StructField("chain", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.TimestampType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("raw_amount_precise", T.StringType()),
        T.StructField("amount", AMOUNT),
        T.StructField("amount_usd", T.DoubleType()),
        T.StructField("inserted_timestamp", T.TimestampType()),
    ]
)

TOKENS = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("zero_address", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
    ]
)

VAULTS = T.StructType(
    [
        T.StructField("vault_id", T.StringType()),
        T.StructField("chain", T.StringType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("vault_address", T.StringType()),
        T.StructField("exit_address", T.StringType()),
        T.StructField("reward_address", T.StringType()),
    ]
)

TRANSFER_COLUMNS = [f.name for f in TRANSFERS.fields]

SUPPLY_COLUMNS = ["label", "week", "net_minted", "supply", "supply_change_pct"]

STAKING_COLUMNS = [
    "vault_id",
    "week",
    "net_staked",
    "staked",
    "rewards",
    "weekly_yield",
    "apy_pct",
    "staked_change_pct",
]

REPORT_COLUMNS = ["report_week", "seq", "reply_to_seq", "lines", "text"]
