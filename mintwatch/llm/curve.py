"""Shards cut along a Hilbert curve, so that files can be skipped by several columns at once.

Each dimension is quantised into cells that hold about equally many rows. The
cell's place on the Hilbert curve orders the rows, because neighbours on the
curve are neighbours in every dimension, and equal runs of that order become
shards. A filter on any of the dimensions then meets few shards.

Nulls take the lowest cell. Equal rows lie next to each other. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mintwatch.llm.numbering import numbered


def curve_tables(dimensions: int) -> tuple[list[int], list[int]]:
    """For a state and the cell half taken in each dimension: the next state, and the order digit.

    A state is the corner where the curve enters a cube and the axis along
    which it leaves. Entry ``state << dimensions | halves`` is looked up.
    """
    n, mask = dimensions, (1 << dimensions) - 1

    def turn(x: int, by: int) -> int:
        by %= n
        return (x << by | x >> (n - by)) & mask

    def axis(digit: int) -> int:
        odd = digit if digit & 1 else digit - 1
        return 0 if digit == 0 else ((odd ^ (odd + 1)).bit_length() - 1) % n

    def corner(digit: int) -> int:
        even = (digit - 1) // 2 * 2
        return 0 if digit == 0 else even ^ even >> 1

    following, digits = [], []
    for state in range(n << n):
        enter, leave = divmod(state, n)
        for halves in range(1 << n):
            gray, digit = turn(halves ^ enter, -(leave + 1)), 0
            while gray:
                digit, gray = digit ^ gray, gray >> 1
            digits.append(digit)
            following.append((enter ^ turn(corner(digit), leave + 1)) * n + (leave + axis(digit) + 1) % n)
    return following, digits


def curve_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell, given its number of ``bits`` bits in each dimension."""
    following, digits = curve_tables(len(cells))

    def step(acc: Column, bit: Column) -> Column:
        at = F.shiftleft(acc["state"], len(cells))
        for i, cell in enumerate(cells):
            at = at + F.shiftleft(F.call_function("shiftright", cell, bit).bitwiseAND(1), i)
        return F.struct(
            F.get(F.lit(following), at).alias("state"),
            (F.shiftleft(acc["index"], len(cells)) + F.get(F.lit(digits), at)).alias("index"),
        )

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, step)["index"]


def _number(df: DataFrame, name: str) -> Column:
    """The column as a double in the same order; strings by their first six bytes."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return F.conv(F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")
    return F.col(name).cast("double")


def _cell(value: Column, cuts: list[float], first: int = 0) -> Column:
    """How many cuts lie below the value, by binary search; 0 for null."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(value > cuts[middle], _cell(value, cuts[middle + 1 :], first + middle + 1)).otherwise(_cell(value, cuts[:middle], first))


def assign_shards(df: DataFrame, dimensions: list[str], shards: int, tie_break: list[str], bits: int = 5) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1, row counts at most one apart) and the gapless ``slot`` in it."""
    values = [_number(df, name) for name in dimensions]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*(F.percentile_approx(v, shares, 10_000).alias(str(i)) for i, v in enumerate(values))).first()
    cells = [_cell(v, sorted(c or [])) for v, c in zip(values, cuts, strict=True)]
    rows = df.select(F.struct("*").alias("row"), curve_index(cells, bits).alias("curve"), *(F.col(c).alias(f"tie{i}") for i, c in enumerate(tie_break)))
    placed = numbered(rows, "curve", *(f"tie{i}" for i in range(len(tie_break))))
    shard = F.expr(f"position * {shards} div total")
    start = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("position") - start).select(
        *(F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder for each shard, its files in curve order, so that column statistics prune them."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
