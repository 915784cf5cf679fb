"""Report number formats as native column expressions.

Two styles appear in the weekly report:

* compact: amounts of a thousand or more are scaled to one decimal with a
  ``k``, ``M`` or ``B`` suffix; smaller amounts (and every negative amount)
  are written out in plain decimal notation with at least one decimal.
* percent: the value rounded to two decimals, written with the digits that
  are needed and at least one decimal, then ``%``.

``format_number`` with a pattern is Java's DecimalFormat: it rounds half-even
on the exact binary value, prints the shortest digits of the double and never
switches to exponent notation, which is the behaviour the report wants.
Missing values print as ``n/a``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "n/a"

# Suffixes of the compact style with the threshold each one starts at.
COMPACT_UNITS = [(1e9, "B"), (1e6, "M"), (1e3, "k")]

# One decimal, always shown.
ONE_DECIMAL = "0.0"
# Plain notation: at least one decimal, as many more as the double needs.
PLAIN_DECIMALS = "0.0################"
# Two decimals at most, at least one.
PERCENT_DECIMALS = "0.0#"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pattern(x: Column, pattern: str) -> Column:
    return F.call_function("format_number", x, F.lit(pattern))


def compact_text(x: Column | str) -> Column:
    """Compact amount text: ``1.2M``, ``950.0k``, ``999.0``, ``-25000000.0``."""
    v = _col(x).cast("double")
    out = F.when(v.isNull(), F.lit(MISSING))
    for threshold, suffix in COMPACT_UNITS:
        out = out.when(v >= F.lit(threshold), F.concat(_pattern(v / F.lit(threshold), ONE_DECIMAL), F.lit(suffix)))
    return out.otherwise(_pattern(v, PLAIN_DECIMALS))


def _whole(v: Column) -> Column:
    """The exact value of a double from 2^53 to 1e36 as DECIMAL(38,0); a plain cast goes through rounded text."""
    unit = 1 << 60
    high = F.floor(v / float(unit))
    return high.cast("decimal(19,0)") * F.lit(unit).cast("decimal(19,0)") + (v - high.cast("double") * float(unit)).cast("long")


def _large_text(v: Column) -> Column:
    """Whole values from 2^53 without exponent: the fewest leading digits that read back as the same double, then zeros."""
    exact = _whole(v)
    tries = []
    for digits in (15, 16, 17):
        step = F.rpad(F.lit("1"), F.length(exact.cast("string")) - digits + 1, F.lit("0")).cast("decimal(38,0)")
        rounded = (exact + F.floor(step / 2)).cast("decimal(38,0)")
        rounded = (rounded - rounded % step).cast("decimal(38,0)").cast("string")
        tries.append(F.when(rounded.cast("double") == v, rounded))
    return F.concat(F.coalesce(*tries), F.lit(".0"))


def percent_text(x: Column | str) -> Column:
    """Percent text: ``12.35%``; a negative value keeps its sign even at ``-0.0%``, and infinity is ``inf%``."""
    v = _col(x).cast("double")
    size = F.abs(v)
    body = F.when(size == float("inf"), F.lit("inf")).when((size >= 2.0**53) & (size < 1e36), _large_text(size)).otherwise(_pattern(size, PERCENT_DECIMALS))
    signed = F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), body, F.lit("%"))
    return F.when(v.isNull() | F.isnan(v), F.lit(MISSING)).otherwise(signed)


def absent_or_compact(x: Column | str, absent: Column | str) -> Column:
    """Compact text, or ``0`` for a key that has no row at all."""
    return F.when(_col(absent), F.lit("0")).otherwise(compact_text(F.coalesce(_col(x).cast("double"), F.lit(0.0))))
