"""Every job runs over the odd tables: nulls, repeated rows and repeated keys."""

import os

import pytest

from mintwatch.__main__ import job_names
from mintwatch.plans import jobs


@pytest.mark.parametrize("name", job_names())
def test_job_runs_on_odd_rows(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
