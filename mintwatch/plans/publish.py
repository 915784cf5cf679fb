"""Publishing runs: weekly tables and the report outbox.

A run reads the ledger and registries once (see :func:`series_view`), writes
the weekly supply and staking tables, reads them back, and writes the seven
report messages to an outbox with one folder for each ``report_week``. Rewriting a
report week replaces its seven rows and leaves other weeks untouched, and a
stopped run can simply be started again. Reading the weekly tables back cuts
the lineage to the ledger scan before the report fans out into many small
aggregations over the same weekly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.operators import flows
from mintwatch.plans import report, staking, supply
from mintwatch.sources import schemas
from mintwatch.sources.ledger import Ledger
from mintwatch.sources.storage import RunTables, ensure_checkpoint_dir

def materialize(*frames: DataFrame) -> tuple[DataFrame, ...]:
    """Checkpoint small weekly tables to the shared folder before a report fans out over them.

    The report reads each weekly table in a dozen small aggregations; a
    reliable checkpoint computes the ledger scan once and cuts the lineage,
    so a lost executor recomputes nothing upstream.
    """
    if frames:
        ensure_checkpoint_dir(frames[0].sparkSession)
    return tuple(f.checkpoint(eager=True) for f in frames)


def series_view(ledger: Ledger) -> Ledger:
    """The role-compacted ledger, checkpointed to the shared folder.

    One scan of the ledger feeds both the supply and the staking tables of
    a run; everything after it reads a table with one row per chain, token,
    day and pair of registry roles.
    """
    compact = flows.compact_for_series(ledger)
    ensure_checkpoint_dir(ledger.spark)
    return compact.with_transfers(compact.transfers.checkpoint(eager=True))


def asset_name(ledger: Ledger) -> str:
    symbols = sorted({r["symbol"] for r in ledger.tokens.rows if r.get("symbol")})
    return symbols[0] if symbols else "token"


def write_supply_table(ledger: Ledger, tables: RunTables) -> DataFrame:
    """Compute and write the weekly supply table; return it as stored."""
    return tables.replace(supply.weekly_supply(ledger).select(*schemas.SUPPLY_COLUMNS), "weekly_supply")


def write_staking_table(ledger: Ledger, tables: RunTables) -> DataFrame:
    """Compute and write the weekly staking table; return it as stored."""
    return tables.replace(staking.weekly_staking_table(ledger).select(*schemas.STAKING_COLUMNS), "weekly_staking")


def write_outbox(messages: DataFrame, tables: RunTables) -> DataFrame:
    """Write report messages, replacing only the report weeks present in ``messages``; return the outbox."""
    return tables.replace_partitions(messages, "outbox", ["report_week"]).select(*schemas.REPORT_COLUMNS)


def weekly_thread(
    ledger: Ledger,
    tables: RunTables,
    vault_id: str = report.DEFAULT_VAULT,
    previous_week_only: bool = False,
) -> DataFrame:
    """The whole weekly run; returns the seven messages of the report week as stored."""
    view = series_view(ledger)
    supply_table = write_supply_table(view, tables)
    staking_table = write_staking_table(view, tables)
    wording = report.Wording(asset=asset_name(ledger))
    outbox = write_outbox(report.weekly_report(supply_table, staking_table, vault_id, wording, previous_week_only), tables)
    latest = supply_table.agg(F.max("week")).scalar()
    return outbox.where(F.col("report_week") == latest)


def report_backfill(ledger: Ledger, tables: RunTables, vault_id: str = report.DEFAULT_VAULT) -> DataFrame:
    """Rebuild the report of every supply week into the outbox; returns the outbox."""
    view = series_view(ledger)
    supply_table = write_supply_table(view, tables)
    staking_table = write_staking_table(view, tables)
    wording = report.Wording(asset=asset_name(ledger))
    return write_outbox(report.report_backfill(supply_table, staking_table, vault_id, wording), tables)
