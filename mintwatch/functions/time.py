"""UTC calendar buckets computed from the instant itself.

``date_trunc`` and ``to_date`` follow the session time zone, so the same job
would bucket differently on clusters configured differently. These helpers
work on microseconds since the epoch instead, which keeps every bucket in
UTC whatever the session says, and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
# 1970-01-01 was a Thursday: adding 3 makes Monday congruent to 0 modulo 7.
MONDAY_SHIFT = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(ts: Column | str) -> Column:
    """Whole UTC days since 1970-01-01 (floor, also before 1970)."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_week(ts: Column | str) -> Column:
    """Monday on or before the instant, in UTC."""
    day = epoch_day(ts)
    return F.date_from_unix_date(day - F.pmod(day + F.lit(MONDAY_SHIFT), F.lit(7)))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_day(ts), "month")
