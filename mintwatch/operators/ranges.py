"""Steps that follow a total order of rows, without one task seeing all rows of a key.

Rows are dealt into sorted ranges. Inside a range a window does the work; what
earlier or later ranges add is worked out from one row for each range and key.
A busy key is spread over as many ranges as it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.sources.storage import ensure_checkpoint_dir


def in_ranges(df: DataFrame, *order: str) -> DataFrame:
    """Adds ``range`` and ``place``: sorting by both gives ``order``, and rows that compare equal keep one place each.

    The rows are kept in the shared checkpoint folder, so a lost executor can't
    deal them anew.
    """
    ensure_checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return dealt.checkpoint().withColumn("range", F.shiftright("place", 33))
