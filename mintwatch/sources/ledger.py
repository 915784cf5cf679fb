"""Reading the transfer ledger and its registries.

The ledger is read with its declared schema; a folder holding
``transfers.parquet``, ``tokens.parquet`` and ``vaults.parquet`` can be
opened at once with :func:`open_folder`.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintwatch.sources import schemas
from mintwatch.sources.registry import TokenRegistry, VaultRegistry


def read_transfers(spark: SparkSession, path: str) -> DataFrame:
    """The transfer ledger, read with its declared schema (no inference)."""
    return spark.read.schema(schemas.TRANSFERS).parquet(path)


def read_chain_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One transfers DataFrame from one table per chain, each row tagged with its chain.

    Each table has the transfer columns except ``chain`` (a ``chain`` column,
    if present, is replaced by the table's chain). The tables are read with
    the declared schema and combined with ``unionByName``, which appends
    their scans; every filter of a job is still pushed into each scan.
    """
    columns = [f for f in schemas.TRANSFERS.fields if f.name != "chain"]
    frames = [
        spark.read.schema(T.StructType(columns)).parquet(path).withColumn("chain", F.lit(chain))
        for chain, path in sorted(paths.items())
    ]
    if not frames:
        return spark.createDataFrame([], schemas.TRANSFERS)
    combined = reduce(DataFrame.unionByName, frames)
    return combined.select(*schemas.TRANSFER_COLUMNS)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TOKENS).parquet(path)


def read_vaults(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.VAULTS).parquet(path)


@dataclass
class Ledger:
    """A transfer ledger with the registries that say what to track in it."""

    spark: SparkSession
    transfers: DataFrame
    tokens_frame: DataFrame
    vaults_frame: DataFrame

    _tokens: TokenRegistry | None = None
    _vaults: VaultRegistry | None = None

    @property
    def tokens(self) -> TokenRegistry:
        if self._tokens is None:
            self._tokens = TokenRegistry.from_frame(self.tokens_frame)
        return self._tokens

    @property
    def vaults(self) -> VaultRegistry:
        if self._vaults is None:
            self._vaults = VaultRegistry.from_frame(self.vaults_frame)
        return self._vaults

    def with_transfers(self, transfers: DataFrame) -> Ledger:
        """The same registries over other transfer rows (a batch, a time slice)."""
        return Ledger(self.spark, transfers, self.tokens_frame, self.vaults_frame, self._tokens, self._vaults)


def open_folder(spark: SparkSession, folder: str) -> Ledger:
    """Open ``transfers``, ``tokens`` and ``vaults`` Parquet tables stored in one folder."""
    return Ledger(
        spark,
        read_transfers(spark, os.path.join(folder, "transfers.parquet")),
        read_tokens(spark, os.path.join(folder, "tokens.parquet")),
        read_vaults(spark, os.path.join(folder, "vaults.parquet")),
    )
