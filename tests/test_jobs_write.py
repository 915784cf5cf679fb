"""Writing jobs: ingestion rules, idempotent outbox and loads, incremental merges, stream restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from mintwatch.plans import incremental, jobs, publish, report, staking, supply
from mintwatch.sources import ingest, schemas
from mintwatch.sources.ledger import open_folder
from mintwatch.sources.registry import RegistryError, TokenRegistry
from mintwatch.sources.storage import RunTables
from mintwatch.streaming import ledger_streams
from mintwatch.streaming.feed import feed_ledger
from tests.compare import spark_rows
from tests.ledgers import GOLDEN, TOKENS, golden, ledger_from, transfer_row

HEX = "0x" + "ab" * 20
ZERO = "0x" + "0" * 40


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"mintwatch-{prefix}-")


def test_registry_rejects_duplicate_chain(spark):
    dup = spark.createDataFrame(TOKENS + [TOKENS[0]], schema=schemas.TOKENS)
    with pytest.raises(RegistryError):
        TokenRegistry.from_frame(dup)


def test_registry_lower_cases_contracts(spark):
    reg = TokenRegistry.from_frame(spark.createDataFrame(TOKENS, schema=schemas.TOKENS))
    assert "tok_base" in reg.contracts and "TOK_BASE" not in reg.contracts


def test_ingest_rules_and_idempotent_reload(spark):
    tokens = [("ethereum", HEX, "@ethereum", ZERO, "TKN", 18)]
    base = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)
    later = base + dt.timedelta(days=2)
    rows = [
        ("ethereum", base, HEX, ZERO, HEX, "TKN", "1"),  # good
        ("ethereum", base, HEX, ZERO, HEX, "TKN", "1"),  # identical copy, kept
        ("solana", base, HEX, ZERO, HEX, "TKN", "1"),  # unknown chain
        ("ethereum", base, "0x" + "AB" * 20, ZERO, HEX, "TKN", "1"),  # upper-case hex
        ("ethereum", base, HEX, ZERO, "0x123", "TKN", None),  # short address
    ]
    made = [transfer_row(*r, index=i) for i, r in enumerate(rows)]
    made.append(transfer_row("ethereum", later, HEX, ZERO, HEX, None, "2", index=9, inserted=base))  # arrived early
    delivery = spark.createDataFrame(made, schema=schemas.TRANSFERS)
    reg = TokenRegistry.from_frame(spark.createDataFrame(tokens, schema=schemas.TOKENS))
    tables = RunTables(spark, "ingest")
    for _ in range(2):
        ingest.load(delivery, reg, tables, "d1")
    good = ingest.read_ledger(spark, tables.path("ledger"))
    assert good.count() == 2
    assert good.columns == ingest.LEDGER_COLUMNS
    reasons = sorted(r["reason"] for r in ingest.read_quarantine(spark, tables.path("quarantine")).collect())
    assert reasons == ["arrived_before_block", "bad_address", "bad_address", "unknown_chain"]


def test_loading_a_corrected_delivery_leaves_only_its_rows(spark):
    tokens = TokenRegistry.from_frame(spark.createDataFrame([("ethereum", HEX, "@ethereum", ZERO, "TKN", 18)], schema=schemas.TOKENS))

    def delivery(*rows):
        """Made-up mints: day of March 2024, recipient and amount."""
        made = [transfer_row("ethereum", f"2024-03-{day:02d} 12:00:00", HEX, ZERO, to, "TKN", n, index=i) for i, (day, to, n) in enumerate(rows)]
        return spark.createDataFrame(made, schema=schemas.TRANSFERS)

    run = RunTables(spark, "reload")
    ingest.load(delivery((1, HEX, 7)), tokens, run, "other")
    ingest.load(delivery((4, HEX, 1), (5, HEX, 2), (5, "0xBAD", 3)), tokens, run, "d1")
    ingest.load(delivery((5, HEX, 4)), tokens, run, "d1")
    assert sorted(r["amount"] for r in ingest.read_ledger(spark, run.path("ledger")).collect()) == [4, 7]
    assert ingest.read_quarantine(spark, run.path("quarantine")).count() == 0
    ingest.load(delivery((5, HEX, 4)).limit(0), tokens, run, "d1")
    assert [r["amount"] for r in ingest.read_ledger(spark, run.path("ledger")).collect()] == [7]


def test_a_load_does_not_list_the_folders_it_wrote(spark):
    tokens = TokenRegistry.from_frame(spark.createDataFrame([("ethereum", HEX, "@ethereum", ZERO, "TKN", 18)], schema=schemas.TOKENS))
    start = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)
    # Made-up mints on more days than Spark lists without a job of its own.
    made = [transfer_row("ethereum", start + dt.timedelta(days=i), HEX, ZERO, HEX, "TKN", "1", index=i) for i in range(40)]
    run, listings = RunTables(spark, "listed"), spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_PARALLEL_LISTING_JOB_COUNT()
    before = listings.getCount()
    ingest.load(spark.createDataFrame(made, schema=schemas.TRANSFERS), tokens, run, "d1")
    assert listings.getCount() == before
    assert ingest.read_ledger(spark, run.path("ledger")).count() == 40
    assert listings.getCount() == before + 1


def test_running_a_job_again_serves_one_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = sorted(spark_rows(jobs.weekly_supply_table(spark, folder)))
    assert first and sorted(spark_rows(jobs.weekly_supply_table(spark, folder))) == first


def test_a_stopped_batch_counts_once_when_the_stream_goes_on(spark, monkeypatch):
    folder, state = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), fresh("stopped")
    wrote = ledger_streams.append

    def stop_after_writing(*args):
        wrote(*args)
        raise OSError("stopped for the test")

    monkeypatch.setattr(ledger_streams, "append", stop_after_writing)
    with pytest.raises(StreamingQueryException):
        ledger_streams.run_weekly_net_minted(feed_ledger(spark, folder), state)
    monkeypatch.setattr(ledger_streams, "append", wrote)
    got = sorted(spark_rows(ledger_streams.run_weekly_net_minted(feed_ledger(spark, folder), state)))
    assert got == sorted(spark_rows(jobs.weekly_net_minted(spark, folder)))


def test_outbox_rewrite_replaces_only_its_week(spark):
    ledger = golden(spark)
    weekly, table = publish.materialize(supply.weekly_supply(ledger), staking.weekly_staking_table(ledger))
    tables = RunTables(spark, "outbox")
    first = sorted(spark_rows(publish.write_outbox(report.report_backfill(weekly, table, "v1"), tables)))
    changed = report.weekly_report(weekly, table, "v1").withColumn("text", F.lit("rewritten"))
    publish.write_outbox(changed, tables)
    again = sorted(spark_rows(publish.write_outbox(changed, tables)))
    latest = max(row[0] for row in first)
    assert len(again) == len(first) == 28
    assert [row for row in again if row[0] != latest] == [row for row in first if row[0] != latest]
    assert {row[4] for row in again if row[0] == latest} == {"rewritten"}
    plain = spark.read.parquet(tables.path("outbox"))
    assert sorted(spark_rows(plain.select(*schemas.REPORT_COLUMNS))) == again
    assert f"report_week={latest}" in os.listdir(tables.path("outbox"))


def test_weekly_thread_rerun_gives_same_result(spark):
    ledger, tables = golden(spark), RunTables(spark, "thread")
    a = sorted(spark_rows(publish.weekly_thread(ledger, tables, vault_id="v1")))
    b = sorted(spark_rows(publish.weekly_thread(ledger, tables, vault_id="v1")))
    assert a == b and len(a) == 7


def _late_split(spark):
    rows = [transfer_row(*r, index=i) for i, r in enumerate(GOLDEN)]
    # Made-up arrival times: three rows arrive late, after the cut-off, into old weeks.
    cutoff = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    shifted = []
    for i, r in enumerate(rows):
        inserted = cutoff + dt.timedelta(hours=i) if i in (1, 6, 15) else r[4]
        shifted.append(r[:13] + (inserted,))
    return ledger_from(spark, GOLDEN).with_transfers(spark.createDataFrame(shifted, schema=schemas.TRANSFERS)), cutoff


def test_supply_merge_equals_full_recompute_and_is_idempotent(spark):
    ledger, cutoff = _late_split(spark)
    before, after = incremental.split_by_arrival(ledger, cutoff)
    store = incremental.WeeklySupplyStore(spark, fresh("supply-merge"))
    stored = sorted(spark_rows(store.merge(before, "b0")))
    assert stored == sorted(spark_rows(supply.weekly_supply(before).select(*schemas.SUPPLY_COLUMNS)))
    once = sorted(spark_rows(store.merge(after, "b1")))
    twice = sorted(spark_rows(store.merge(after, "b1")))
    full = sorted(spark_rows(supply.weekly_supply(ledger).select(*schemas.SUPPLY_COLUMNS)))
    assert once == twice == full


def test_staking_merge_equals_full_recompute(spark):
    ledger, cutoff = _late_split(spark)
    before, after = incremental.split_by_arrival(ledger, cutoff)
    store = incremental.WeeklyStakingStore(spark, fresh("staking-merge"))
    store.merge(before, "b0")
    once = sorted(spark_rows(store.merge(after, "b1")))
    assert once == sorted(spark_rows(store.merge(after, "b1")))
    assert once == sorted(spark_rows(staking.weekly_staking_table(ledger).select(*schemas.STAKING_COLUMNS)))


def _deliveries(ledger, parts=3):
    """Split the ledger into delivery slices in arrival order."""
    order = Window.orderBy("inserted_timestamp", "event_index")
    t = ledger.transfers.withColumn("part", F.ntile(parts).over(order))
    return [t.where(F.col("part") == p).drop("part") for p in range(1, parts + 1)]


def _deliver(slice_df, feed, name):
    slice_df.coalesce(1).write.parquet(os.path.join(feed, name))


def _recursive_feed(spark, folder):
    return (
        spark.readStream.schema(schemas.TRANSFERS)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1)
        .parquet(folder)
    )


def test_stream_weekly_net_minted_survives_restart(spark):
    ledger = golden(spark)
    feed, out = fresh("feed"), fresh("stream")
    first, *rest = _deliveries(ledger)
    _deliver(first, feed, "delivery-1")
    ledger_streams.run_weekly_net_minted(ledger.with_transfers(_recursive_feed(spark, feed)), out)
    for i, part in enumerate(rest, start=2):
        _deliver(part, feed, f"delivery-{i}")
    restarted = ledger.with_transfers(_recursive_feed(spark, feed))
    got = sorted(spark_rows(ledger_streams.run_weekly_net_minted(restarted, out)))
    assert got == sorted(spark_rows(supply.weekly_net_minted(ledger)))


def test_stream_ingest_restart_writes_no_row_twice(spark):
    tokens = [("ethereum", HEX, "@ethereum", ZERO, "TKN", 18)]
    base = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)
    made = [
        transfer_row("ethereum", base + dt.timedelta(days=i), HEX, ZERO if i % 3 else "0xBAD", HEX, "TKN", str(i), index=i)
        for i in range(12)
    ]
    ledger = ledger_from(spark, [], tokens=tokens).with_transfers(spark.createDataFrame(made, schema=schemas.TRANSFERS))
    feed, out = fresh("feed-ingest"), fresh("stream-ingest")
    first, *rest = _deliveries(ledger)
    _deliver(first, feed, "delivery-1")
    ledger_streams.run_ingest(ledger.with_transfers(_recursive_feed(spark, feed)), out)
    for i, part in enumerate(rest, start=2):
        _deliver(part, feed, f"delivery-{i}")
    good = ledger_streams.run_ingest(ledger.with_transfers(_recursive_feed(spark, feed)), out)
    bad = ingest.read_quarantine(spark, os.path.join(out, "quarantine"))
    assert good.count() == 8 and bad.count() == 4
    assert sorted(r["amount"] for r in good.collect()) == sorted(r[11] for r in made if r[6] == ZERO)


def test_stream_report_on_week_close_equals_batch_backfill(spark):
    ledger = open_folder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    feed, out = fresh("feed-close"), fresh("stream-close")
    _deliver(ledger.transfers, feed, "delivery-1")
    stream_view = ledger.with_transfers(_recursive_feed(spark, feed))
    got = sorted(spark_rows(ledger_streams.run_report_on_week_close(stream_view, out)))

    good = ingest.good_rows(ingest.classify(ledger.transfers, ledger.tokens)).select(*schemas.TRANSFER_COLUMNS)
    view = ledger.with_transfers(good)
    weekly = supply.weekly_supply(view)
    horizon = good.agg(F.max(F.unix_micros("block_timestamp"))).first()[0]
    epoch = dt.date(1970, 1, 1)
    closed = [
        (w,)
        for (w,) in weekly.select("week").distinct().collect()
        if ((w - epoch).days + 7) * 86_400_000_000 + ledger_streams.WEEK_CLOSE_GRACE_SECONDS * 1_000_000 <= horizon
    ]
    report_weeks = spark.createDataFrame(closed, "report_week date")
    wording = report.Wording(asset=publish.asset_name(ledger))
    want = report.report_backfill(weekly, staking.weekly_staking_table(view), report.DEFAULT_VAULT, wording, report_weeks)
    assert closed and got == sorted(spark_rows(want.select(*schemas.REPORT_COLUMNS)))

    again = sorted(spark_rows(ledger_streams.run_report_on_week_close(stream_view, out)))
    assert again == got


def test_stream_latest_supply_and_stake_flows_survive_restart(spark):
    ledger = golden(spark)
    feed, out_supply, out_flows = fresh("feed-both"), fresh("stream-supply"), fresh("stream-flows")
    first, *rest = _deliveries(ledger)
    _deliver(first, feed, "delivery-1")
    ledger_streams.run_latest_supply(ledger.with_transfers(_recursive_feed(spark, feed)), out_supply)
    ledger_streams.run_weekly_stake_flows(ledger.with_transfers(_recursive_feed(spark, feed)), out_flows)
    for i, part in enumerate(rest, start=2):
        _deliver(part, feed, f"delivery-{i}")
    latest = ledger_streams.run_latest_supply(ledger.with_transfers(_recursive_feed(spark, feed)), out_supply)
    flows_table = ledger_streams.run_weekly_stake_flows(ledger.with_transfers(_recursive_feed(spark, feed)), out_flows)

    weekly = supply.weekly_supply(ledger)
    want_latest = weekly.groupBy("label").agg(
        F.max("week").alias("last_week"), F.max_by("supply", "week").alias("supply")
    )
    assert sorted(spark_rows(latest)) == sorted(spark_rows(want_latest.select("label", "last_week", "supply")))

    keys = ["vault_id", "week"]
    want_flows = (
        staking.weekly_stake_inflow(ledger)
        .join(staking.weekly_stake_outflow(ledger), keys, "full")
        .join(staking.weekly_rewards(ledger), keys, "full")
        .select("vault_id", "week", "inflow", "outflow", "rewards")
    )
    assert sorted(spark_rows(flows_table)) == sorted(spark_rows(want_flows))


def test_watermark_drops_rows_later_than_the_delay(spark):
    # Made-up mints: one per day of January 2024, then a second delivery with
    # a mint far behind the watermark and one inside it.
    on_time = [("ethereum", f"2024-01-{d:02d} 12:00:00", "tok_ethereum", "zero", "h1", "TKN", "1") for d in range(1, 32)]
    later = [
        ("ethereum", "2024-01-02 12:00:00", "tok_ethereum", "zero", "h1", "TKN", "100"),
        ("ethereum", "2024-01-30 12:00:00", "tok_ethereum", "zero", "h1", "TKN", "1000"),
    ]
    feed, out = fresh("feed-late"), fresh("stream-late")
    _deliver(ledger_from(spark, on_time).transfers, feed, "delivery-1")
    ledger = ledger_from(spark, on_time)
    ledger_streams.run_mint_burn_watermarked(ledger.with_transfers(_recursive_feed(spark, feed)), out)
    _deliver(ledger_from(spark, later).transfers, feed, "delivery-2")
    got = {
        r["week"]: (r["minted"], r["mint_rows"])
        for r in ledger_streams.run_mint_burn_watermarked(ledger.with_transfers(_recursive_feed(spark, feed)), out).collect()
    }
    assert got[dt.date(2024, 1, 1)] == (7, 7)
    assert got[dt.date(2024, 1, 29)] == (1003, 4)
