"""Token and vault registries: the hand-maintained configuration of a job.

A registry names what to track: one token contract per chain, and the
staking vaults of that token. Registries are tiny and do not grow with the
ledger, so they are validated and held on the driver. Their size is checked
before anything is broadcast, and their values become literal filters that
Spark pushes into the Parquet scan of the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintwatch.sources import schemas

# A registry larger than this is not configuration and must not be broadcast.
MAX_REGISTRY_ROWS = 10_000


class RegistryError(ValueError):
    """A registry that cannot be used as it is."""


def _bounded_rows(df: DataFrame, what: str) -> list[dict]:
    rows = df.limit(MAX_REGISTRY_ROWS + 1).collect()
    if len(rows) > MAX_REGISTRY_ROWS:
        raise RegistryError(f"{what} has more than {MAX_REGISTRY_ROWS} rows; it is not a registry")
    return [r.asDict() for r in rows]


def _lower(v: str | None) -> str | None:
    return v.lower() if v is not None else None


def _require(row: dict, columns: list[str], what: str) -> None:
    missing = [c for c in columns if row.get(c) is None]
    if missing:
        raise RegistryError(f"{what} row {row} has no value for {missing}")


@dataclass(frozen=True)
class TokenRegistry:
    """The tracked token: one contract per chain, with its label and zero address."""

    rows: tuple[dict, ...]

    @classmethod
    def from_frame(cls, tokens: DataFrame) -> TokenRegistry:
        rows = _bounded_rows(tokens.select(*schemas.TOKENS.fieldNames()), "tokens")
        seen: set[str] = set()
        clean = []
        for r in rows:
            _require(r, ["chain", "contract_address", "label", "zero_address"], "tokens")
            if r["chain"] in seen:
                raise RegistryError(f"tokens lists chain {r['chain']!r} twice")
            seen.add(r["chain"])
            clean.append(
                dict(
                    r,
                    contract_address=_lower(r["contract_address"]),
                    zero_address=_lower(r["zero_address"]),
                )
            )
        return cls(tuple(sorted(clean, key=lambda r: r["chain"])))

    @property
    def chains(self) -> list[str]:
        return [r["chain"] for r in self.rows]

    @property
    def contracts(self) -> list[str]:
        return sorted({r["contract_address"] for r in self.rows})

    @property
    def zero_addresses(self) -> list[str]:
        return sorted({r["zero_address"] for r in self.rows})

    def frame(self, spark: SparkSession) -> DataFrame:
        """The validated registry as a DataFrame, marked for broadcast (size is bounded)."""
        return F.broadcast(spark.createDataFrame(list(self.rows), schema=schemas.TOKENS))

    def scan_filter(self, chain: str = "chain", contract: str = "contract_address") -> Column:
        """Literal predicate on the ledger that Parquet can evaluate during the scan."""
        if not self.rows:
            return F.lit(False)
        return F.col(chain).isin(self.chains) & F.col(contract).isin(self.contracts)


@dataclass(frozen=True)
class VaultRegistry:
    """Staking vaults: the token they hold and the addresses that move it."""

    rows: tuple[dict, ...]

    ADDRESS_COLUMNS = ("contract_address", "vault_address", "exit_address", "reward_address")

    @classmethod
    def from_frame(cls, vaults: DataFrame) -> VaultRegistry:
        rows = _bounded_rows(vaults.select(*schemas.VAULTS.fieldNames()), "vaults")
        seen: set[str] = set()
        clean = []
        for r in rows:
            _require(r, schemas.VAULTS.fieldNames(), "vaults")
            if r["vault_id"] in seen:
                raise RegistryError(f"vaults lists vault_id {r['vault_id']!r} twice")
            seen.add(r["vault_id"])
            clean.append(dict(r, **{c: _lower(r[c]) for c in cls.ADDRESS_COLUMNS}))
        return cls(tuple(sorted(clean, key=lambda r: r["vault_id"])))

    def frame(self, spark: SparkSession) -> DataFrame:
        """The validated registry as a DataFrame, marked for broadcast (size is bounded)."""
        return F.broadcast(spark.createDataFrame(list(self.rows), schema=schemas.VAULTS))

    def values(self, column: str) -> list[str]:
        return sorted({r[column] for r in self.rows})

    def scan_filter(self, touching_only: bool = True) -> Column:
        """Literal predicate on the ledger that Parquet can evaluate during the scan.

        Keeps rows of a vault's chain, contract and symbol; with
        ``touching_only`` only those that touch a vault or exit address. The
        exact per-vault match is made after the scan.
        """
        if not self.rows:
            return F.lit(False)
        token = (
            F.col("chain").isin(self.values("chain"))
            & F.col("contract_address").isin(self.values("contract_address"))
            & F.col("symbol").isin(self.values("symbol"))
        )
        if not touching_only:
            return token
        addresses = sorted(set(self.values("vault_address")) | set(self.values("exit_address")))
        return token & (F.col("to_address").isin(addresses) | F.col("from_address").isin(addresses))
