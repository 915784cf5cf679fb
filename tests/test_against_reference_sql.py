"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from tests.compare import assert_same
from mintwatch.plans import jobs, reference_sql

NAMES = sorted(n.lower() for n in dir(reference_sql) if n.isupper() and not n.startswith("_"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, getattr(reference_sql, name.upper()), path)
