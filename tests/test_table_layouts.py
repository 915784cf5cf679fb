"""Feeds and values that arrive in less usual shapes."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from mintwatch.functions.format import percent_text
from mintwatch.plans import jobs
from mintwatch.sources.ingest import ADDRESS_PATTERN
from tests.conftest import data_root


def test_streams_read_a_table_of_several_files(spark):
    source = os.path.join(data_root(), "sf0.001")
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("tokens", "vaults"):
        shutil.copy(f"{source}/{name}.parquet", folder)
    spark.read.parquet(f"{source}/transfers.parquet").repartition(3).write.parquet(f"{folder}/transfers.parquet")
    whole = {tuple(r) for r in jobs.stream_mint_burn_watermarked(spark, source).collect()}
    assert whole == {tuple(r) for r in jobs.stream_mint_burn_watermarked(spark, folder).collect()}
    assert {tuple(r) for r in jobs.stream_latest_supply(spark, folder).collect()} == {tuple(r) for r in jobs.stream_latest_supply(spark, source).collect()}


def test_rows_that_arrive_long_after_their_week_are_late(spark):
    source = os.path.join(data_root(), "sf0.01")
    in_time = jobs.stream_mint_burn_watermarked(spark, source).agg(F.sum(F.col("mint_rows") + F.col("burn_rows"))).first()[0]
    everything = jobs.mint_burn_totals(spark, source)
    counts = [c for c in everything.columns if c.endswith(("mints", "burns", "mint_count", "burn_count", "mint_rows", "burn_rows"))]
    assert 0 < in_time < everything.agg(F.sum(sum(F.col(c) for c in counts))).first()[0]


def test_very_large_percentages_use_the_shortest_digits(spark):
    row = spark.createDataFrame([(450359962737049500.0, 12.3456)], "a double, b double").select(percent_text("a"), percent_text("b")).first()
    assert tuple(row) == ("450359962737049500.0%", "12.35%")


def test_an_address_followed_by_a_line_break_is_bad(spark):
    good = "0x" + "a" * 40
    rows = spark.createDataFrame([(good,), (good + "\n",)], "a string").select(F.col("a").rlike(ADDRESS_PATTERN)).collect()
    assert [r[0] for r in rows] == [True, False]
