"""Ratios in double precision that never raise and never return inf or NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKS_PER_YEAR = 52


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when either side is null or ``den`` is zero."""
    d = _col(den).cast("double")
    return F.when(d != F.lit(0.0), _col(num).cast("double") / d)


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """``(current / previous - 1) * 100``; null for a zero or missing previous value."""
    return (safe_ratio(current, previous) - F.lit(1.0)) * F.lit(100.0)


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100``; null for a zero or missing whole."""
    return safe_ratio(part, whole) * F.lit(100.0)


def compounded_pct(rate: Column | str, periods: int = WEEKS_PER_YEAR) -> Column:
    """``((1 + rate) ^ periods - 1) * 100``: a per-period rate compounded to a percentage."""
    return (F.pow(F.lit(1.0) + _col(rate).cast("double"), F.lit(float(periods))) - F.lit(1.0)) * F.lit(100.0)
