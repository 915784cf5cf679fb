"""Quality rules: plain counts that fail broken texts, then a likelihood ratio that tells trusted prose from the rest.

Words lie between white space. Every word and every pair of neighbouring words
falls into one of 65,536 slots. How often a slot occurs in trusted texts and in
the whole corpus gives two multinomials, and the logarithm of their ratio is the
slot's weight. A text's score is the mean weight of its words and pairs, so long
and short texts compare. A text is kept if its score is above ``least``: the
default keeps it unless its words are a tenth less usual in trusted texts.

A null text has no words. A text of fewer than 20 words fails, and so does one
with more than 30 words in 100 inside repeated passages of eight words. Without
trusted texts every weight is 0. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintwatch.llm.frames import packed

SLOT_BITS = 16
#: Occurrences added to both sides of a ratio, so that rare slots weigh little.
PRIOR = 2.0

_SPACE = r"[\x20\x09-\x0D]+"


def _pairs(entries: Column, apart: int = 1) -> Column:
    """Hash of every two entries that lie ``apart``."""
    n = F.greatest(F.size(entries) - apart, F.lit(0))
    return F.zip_with(F.slice(entries, F.lit(1), n), F.slice(entries, F.lit(apart + 1), n), lambda a, b: F.xxhash64(a, b))


def _split(documents: DataFrame, text: str) -> DataFrame:
    """Adds ``words``, their hashes (``ones``) and those of neighbouring words (``twos``)."""
    rows = packed(documents, text).withColumn("words", F.array_remove(F.split("text", _SPACE), ""))
    rows = rows.withColumn("ones", F.transform("words", lambda word: F.xxhash64(word)))
    return rows.withColumn("twos", _pairs(F.col("ones")))


def _slot(entry: Column) -> Column:
    return F.shiftrightunsigned(entry, 64 - SLOT_BITS).cast("int")


def learn(documents: DataFrame, trusted: Column, *, text: str = "text") -> list[float]:
    """Weight of each slot, from all texts and from those where ``trusted`` holds."""
    rows = _split(documents.withColumn("_trusted", F.coalesce(trusted, F.lit(False))), text)
    entries = rows.select(F.col("row._trusted").alias("trusted"), F.explode(F.concat("ones", "twos")).alias("entry"))
    counted = entries.groupBy(_slot(F.col("entry")).alias("slot")).agg(F.count("*").alias("all"), F.count_if("trusted").alias("good"))
    counts = counted.collect()  # at most one row for each slot
    share = sum(c["good"] for c in counts) / max(1, sum(c["all"] for c in counts))
    weights = [0.0] * (1 << SLOT_BITS)
    for slot, all_, good in counts:
        weights[slot] = round(math.log((good + PRIOR) / (all_ * share + PRIOR)), 6)
    return weights


def _repeated_words(windows: Column, ordered: Column, length: int) -> Column:
    """Words covered by windows that occur twice, given the windows and their (hash, start) in order."""
    n = F.size(ordered) - 1
    equal = F.zip_with(F.slice(ordered, F.lit(1), n), F.slice(ordered, F.lit(2), n), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(equal, lambda both: both.isNotNull()))))
    zero = F.struct(F.lit(-length).alias("last"), F.lit(0).cast("long").alias("covered"))
    step = lambda acc, at: F.struct(at.alias("last"), (acc["covered"] + F.least(F.lit(length), at - acc["last"])).alias("covered"))
    return F.when(ordered.isNull(), F.lit(0).cast("long")).otherwise(F.aggregate(starts, zero, step)["covered"])


def judge(documents: DataFrame, weights: list[float], *, text: str = "text", least: float = -0.1) -> DataFrame:
    """``row`` (the input row) with its counts, ``base_failed``, ``score`` and whether it is ``kept``."""
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = _split(documents, text).withColumns({"lines": lines, "fours": _pairs(F.col("twos"), 2)})
    rows = rows.withColumn("windows", _pairs(F.col("fours"), 4))
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.array_sort(F.transform("windows", lambda window, at: F.struct(window.alias("hash"), at.alias("at"))))
    rows = rows.withColumn("ordered", F.when(again, ordered))
    entries = F.concat("ones", "twos")
    total = F.aggregate(entries, F.lit(0.0), lambda sum_, entry: sum_ + F.get(table, _slot(entry)))
    counted = rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows"), F.col("ordered"), 8).alias("n_repeat_words"),
        (total / F.greatest(F.size(entries), F.lit(1))).alias("score"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") > least))
