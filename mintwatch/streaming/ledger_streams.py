"""Structured Streaming versions of the ledger jobs.

Each job reads the transfer feed (see :mod:`mintwatch.streaming.feed`),
applies the same row selection as the batch jobs (a stream-static broadcast
join with the registry), and keeps a serving table up to date:

* weekly net minted, weekly vault flows and current supply: a streaming
  aggregation without watermark, so late rows, however late, update their
  week; changed keys are emitted in update mode.
* watermarked weekly mints and burns: the aggregation is keyed by a
  Monday-aligned seven-day event-time window and a watermark, so rows later
  than the allowed delay are dropped and closed weeks leave the state store.
* ingestion: rows are validated and written by Spark's file sink, which counts the
  files of each micro-batch once, whatever happens in between.
* report on week close: the good rows of each micro-batch are merged
  into weekly supply and staking stores; when the latest block time seen
  passes the end of a week plus a grace period, that week's report is built
  from the stores and written to the outbox.

Every job checkpoints its progress, so a stopped job restarts where it
stopped without losing or double-counting rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintwatch.functions.time import MICROS_PER_DAY, utc_day, utc_week
from mintwatch.operators import flows
from mintwatch.plans import incremental, publish, report
from mintwatch.sources import ingest
from mintwatch.sources.ledger import Ledger
from mintwatch.sources.schemas import AMOUNT, REPORT_COLUMNS, TRANSFER_COLUMNS
from mintwatch.sources.storage import append, appended, newest
from mintwatch.streaming.feed import checkpoint_path, run_to_end

WATERMARK_DELAY = "14 days"
WEEK_CLOSE_GRACE_SECONDS = 2 * 86_400
HORIZON_SCHEMA = T.StructType().add("latest_block", "timestamp")
MESSAGES = (
    T.StructType()
    .add("report_week", T.DateType())
    .add("seq", T.IntegerType())
    .add("reply_to_seq", T.IntegerType())
    .add("lines", T.ArrayType(T.StringType()))
    .add("text", T.StringType())
)


def _serve(rows: DataFrame, out_root: str, name: str, keys: list[str]) -> DataFrame:
    """Run the stream ``rows`` to its end and return its serving table, one row per key."""
    table = os.path.join(out_root, name)
    writer = rows.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: append(batch, table, batch_id))
    run_to_end(writer, checkpoint_path(out_root, name))
    return newest(appended(rows.sparkSession, table, rows.schema, keys), keys)


def weekly_net_minted_stream(ledger: Ledger) -> DataFrame:
    """Streaming weekly net minted per label and week (no watermark: late rows always count)."""
    sums = flows.mint_burn_rows(ledger).groupBy("label", "week").agg(
        F.sum("signed_amount").cast(AMOUNT).alias("net_minted")
    )
    return sums


def run_weekly_net_minted(ledger: Ledger, out_root: str) -> DataFrame:
    return _serve(weekly_net_minted_stream(ledger), out_root, "weekly_net_minted", ["label", "week"])


def weekly_stake_flows_stream(ledger: Ledger) -> DataFrame:
    sums = flows.vault_flow_sums(flows.staking_rows(ledger), ["vault_id", "week"])
    return sums.select(
        "vault_id",
        "week",
        F.when(F.col("has_in"), F.col("inflow")).cast(AMOUNT).alias("inflow"),
        F.when(F.col("has_out"), -F.col("outflow")).cast(AMOUNT).alias("outflow"),
        F.when(F.col("has_reward"), F.col("rewards")).cast(AMOUNT).alias("rewards"),
    )


def run_weekly_stake_flows(ledger: Ledger, out_root: str) -> DataFrame:
    return _serve(weekly_stake_flows_stream(ledger), out_root, "weekly_stake_flows", ["vault_id", "week"])


def latest_supply_stream(ledger: Ledger) -> DataFrame:
    return flows.mint_burn_rows(ledger).groupBy("label").agg(
        F.max("week").alias("last_week"),
        F.coalesce(F.sum("signed_amount"), F.lit(0)).cast(AMOUNT).alias("supply"),
    )


def run_latest_supply(ledger: Ledger, out_root: str) -> DataFrame:
    return _serve(latest_supply_stream(ledger), out_root, "latest_supply", ["label"])


def mint_burn_watermarked_stream(ledger: Ledger, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Weekly mints and burns keyed by a Monday-aligned event-time window, late rows dropped.

    A row is late when it arrived more than ``delay`` after the end of its
    week. That doesn't depend on how the feed is cut into files; the watermark
    also lets closed weeks leave the state store.
    """
    week_end = F.timestamp_micros((F.unix_date(utc_week("block_timestamp")).cast("long") + 7) * MICROS_PER_DAY)
    in_time = F.coalesce(F.col("inserted_timestamp") <= week_end + F.expr(f"interval {delay}"), F.lit(True))
    timed = ledger.with_transfers(ledger.transfers.where(in_time).withWatermark("block_timestamp", delay))
    rows = flows.mint_burn_rows(timed)
    week_window = F.window("block_timestamp", "7 days", "7 days", "4 days")
    sums = rows.groupBy("label", week_window.alias("w")).agg(
        F.sum(F.when(F.col("is_mint"), F.col("amount"))).cast(AMOUNT).alias("minted"),
        F.sum(F.when(F.col("is_burn"), F.col("amount"))).cast(AMOUNT).alias("burned"),
        F.sum("signed_amount").cast(AMOUNT).alias("net_minted"),
        F.count(F.when(F.col("is_mint"), F.lit(1))).alias("mint_rows"),
        F.count(F.when(F.col("is_burn"), F.lit(1))).alias("burn_rows"),
    )
    return sums.select(
        "label",
        utc_day(F.col("w.start")).alias("week"),
        "minted",
        "burned",
        "net_minted",
        "mint_rows",
        "burn_rows",
    )


def run_mint_burn_watermarked(ledger: Ledger, out_root: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    return _serve(mint_burn_watermarked_stream(ledger, delay), out_root, "mint_burn_watermarked", ["label", "week"])


def run_ingest(ledger: Ledger, out_root: str) -> DataFrame:
    """Write good rows to ``ledger`` and bad ones to ``quarantine`` under ``out_root``; returns the ledger as stored."""
    classified = ingest.classify(ledger.transfers, ledger.tokens)
    days = ["chain", "block_date"]
    for name, rows, parts in (("ledger", ingest.good_rows(classified).repartition(*days), days), ("quarantine", ingest.bad_rows(classified), [])):
        writer = rows.writeStream.format("parquet").partitionBy(*parts).option("path", os.path.join(out_root, name))
        run_to_end(writer, checkpoint_path(out_root, name))
    return ingest.read_ledger(ledger.spark, os.path.join(out_root, "ledger"))


def closed_report_weeks(weekly: DataFrame, horizon: DataFrame, grace_seconds: int) -> DataFrame:
    """Supply weeks whose end plus the grace period lies at or before the latest block time loaded.

    ``horizon`` holds the latest block time of each loaded micro-batch.
    """
    latest = F.unix_micros(horizon.agg(F.max("latest_block")).scalar())
    week_end = (F.unix_date("week").cast("long") + F.lit(7)) * F.lit(MICROS_PER_DAY) + F.lit(grace_seconds * 1_000_000)
    return weekly.where(week_end <= latest).select(F.col("week").alias("report_week")).distinct()


def run_report_on_week_close(
    ledger: Ledger, out_root: str, vault_id: str = report.DEFAULT_VAULT, grace_seconds: int = WEEK_CLOSE_GRACE_SECONDS
) -> DataFrame:
    """Load the feed and write each week's report once the week is judged closed.

    A week is closed when the latest block time loaded is at least seven days
    plus ``grace_seconds`` after the week's Monday (weeks are UTC). Each
    micro-batch is validated, and its good rows
    are merged into weekly supply and staking stores (per-batch partial sums,
    so a batch costs a scan of that batch, not of the history). Each closed
    week without a report yet gets one, built from the stores as they stand
    then, counting the rows of that week and earlier; reports of earlier
    batches are kept. What a batch writes counts once, so a replayed
    micro-batch changes nothing.
    """
    spark = ledger.spark
    outbox = os.path.join(out_root, "outbox")
    horizon_path = os.path.join(out_root, "horizon")
    supply_store = incremental.WeeklySupplyStore(spark, out_root)
    staking_store = incremental.WeeklyStakingStore(spark, out_root)
    tokens = ledger.tokens
    wording = report.Wording(asset=publish.asset_name(ledger))

    def messages(before: int | None = None) -> DataFrame:
        sent = appended(spark, outbox, MESSAGES, ["report_week", "seq"])
        return sent if before is None else sent.where(F.col("batch").cast("long") < before)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        good = ingest.good_rows(ingest.classify(batch, tokens)).select(*TRANSFER_COLUMNS).persist()
        append(good.agg(F.max("block_timestamp").alias("latest_block")), horizon_path, batch_id)
        view = ledger.with_transfers(good)
        weekly, table = publish.materialize(supply_store.merge(view, batch_id), staking_store.merge(view, batch_id))
        good.unpersist()
        horizon = appended(spark, horizon_path, HORIZON_SCHEMA, [])
        closed = closed_report_weeks(weekly, horizon, grace_seconds).join(messages(batch_id), "report_week", "left_anti")
        append(report.report_backfill(weekly, table, vault_id, wording, report_weeks=closed).select(*REPORT_COLUMNS), outbox, batch_id)

    writer = ledger.transfers.writeStream.foreachBatch(on_batch)
    run_to_end(writer, checkpoint_path(out_root, "report_on_week_close"))
    return messages().select(*REPORT_COLUMNS)


#: Streams by the name of their job; each takes a ledger with a stream of transfers and the folder where it keeps its state.
STREAMS = {
    "stream_weekly_net_minted": run_weekly_net_minted,
    "stream_weekly_stake_flows": run_weekly_stake_flows,
    "stream_latest_supply": run_latest_supply,
    "stream_mint_burn_watermarked": run_mint_burn_watermarked,
    "stream_ingest_transfers": run_ingest,
    "stream_report_on_week_close": run_report_on_week_close,
}
