"""The command-line runner."""

import os

import pytest
from pyspark.errors import AnalysisException

from mintwatch.__main__ import job_names, main
from mintwatch.plans import jobs


def test_every_job_is_listed():
    names = job_names()
    assert "weekly_supply" in names and "stream_report_on_week_close" in names
    assert not any(n.startswith("_") for n in names)


def test_writes_a_job_result_as_parquet(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "supply")
    assert main(["weekly_supply", folder, "--output", out]) == 0
    assert sorted(spark.read.parquet(out).collect()) == sorted(jobs.weekly_supply(spark, folder).collect())


def test_an_existing_folder_is_left_alone(spark, tmp_path):
    kept = tmp_path / "notes.txt"
    kept.write_text("mine")
    with pytest.raises(AnalysisException):
        main(["weekly_supply", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "--output", str(tmp_path)])
    assert kept.read_text() == "mine"


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
