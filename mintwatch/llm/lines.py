"""Near-equal lines, found by an exact set-similarity join and removed after their first occurrence.

A line is the set of its words. Two lines match if their sets have a Jaccard
similarity of at least ``similarity``; every line with an earlier match goes.

Words of a line are ordered by length, longest first, as long words are mostly rare.
Matching lines then share two neighbouring words near the start of that order: a word
that only one of the lines has parts at most two such pairs. So only the first pairs
(the prefix) are indexed, as many as can be parted and one more. A pair of words is far
rarer than either word, also where a few thousand words make up all texts. The order only
affects speed, and a word alone decides its place, so no counts of words are needed.

Equal lines are first gathered, and one of each is kept with its pairs. These are dealt out
by pair in ``PARTS`` parts, one after the other, so that only a part of the index is on
disk at a time. Where lines meet on a pair, the length filter bounds their overlap. Each line
also has 128 parity bits, one for each slot of its words; every word that only one line has
turns one bit, so lines with too many different bits can't match. Unlike lines are told apart
by this before they are written anywhere. What is left is verified on the whole sets.

To remove lines, those that share a pair are first compared with the earliest of them,
which settles large groups of variants with one comparison each. Only lines that this
leaves open are compared with the rest. To count links, all lines that share a pair are
compared, so the work grows with the square of a group of variants.

Lines are ordered by document id, then position. Rows equal in id and text count
as one document, and rows without an id come last. Lines without words stay.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.llm.frames import checkpointed, packed, with_text

#: In how many parts the index of word pairs is dealt out. More take less disk and more time.
PARTS = 4

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_IN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _ordered(line: Column) -> Column:
    """The different words of a line as numbers, longest first."""
    shortness = lambda word: F.shiftleft((127 - F.least(F.octet_length(word), F.lit(127))).cast("long"), 56)
    numbers = F.transform(F.array_remove(F.split(F.lower(line), _GAP), ""), lambda word: shortness(word).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 8)))
    return F.sort_array(F.array_distinct(numbers))


def _parity(words: Column, counts: Callable[[Column], Column]) -> Column:
    """One bit for each of 64 slots: whether the number of words in it that count is odd; ``counts`` gives 1 or 0."""
    bit = lambda word: F.call_function("shiftleft", counts(word), word.bitwiseAND(63).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(bit(word)))


def _lines(texts: DataFrame, similarity: float) -> DataFrame:
    """Every line with words, whether an equal one is earlier (``again``), and for one of each its ``own`` data with the pairs of its prefix."""
    split = texts.select("doc", "key", F.posexplode(F.split("text", "\n")).alias("at", "text")).where(F.col("text").rlike(_IN_WORD))
    n, words = F.size("words"), F.col("words")
    parted = F.floor(n * (2 - 2 * similarity) + 1e-9).cast("int")
    pairs = F.zip_with(F.slice("words", F.lit(1), parted + 1), F.slice("words", F.lit(2), parted + 1), lambda a, b: F.xxhash64(a, b))
    pairs = F.when(n >= 4, pairs).otherwise(F.array().cast("array<long>"))
    bits, half = _parity(words, lambda word: F.lit(1).cast("long")), _parity(words, lambda word: F.shiftright(word, 6).bitwiseAND(1))
    lines = split.select("doc", "key", "at", _ordered(F.col("text")).alias("words"))
    lines = lines.select("doc", "key", "at", F.xxhash64("words").alias("line"), F.struct(n.alias("n"), bits.alias("bits"), half.alias("half"), pairs.alias("pairs")).alias("own"))
    equal = Window.partitionBy("line").orderBy("doc", "key", "at")
    lines = lines.withColumns({"again": F.rank().over(equal) > 1, "copy": F.row_number().over(equal)})
    return lines.select("line", "doc", "key", "at", "again", F.when(F.col("copy") == 1, F.col("own")).alias("own"))


def _members(index: DataFrame, part: int) -> DataFrame:
    """The lines of ``index`` under each of their pairs that belong to this part."""
    pairs = F.filter("own.pairs", lambda pair: F.pmod(pair, F.lit(PARTS)) == part)
    return index.select(F.explode(pairs).alias("spot"), F.struct("doc", "at", "line", "own.n", "own.bits", "own.half", "open").alias("one"))


def _near(a: Column, b: Column, similarity: float) -> Column:
    """Whether b is earlier, a still open, and the numbers of words and the parity bits allow a match."""
    total = a["n"] + b["n"]
    half = a["half"].bitwiseXOR(b["half"])
    turned = F.bit_count(half) + F.bit_count(a["bits"].bitwiseXOR(b["bits"]).bitwiseXOR(half))
    most = F.when(a["open"], total * ((1 - similarity) / (1 + similarity)) + 1e-9).otherwise(-1.0)  # one condition on both, so that both sides of a join are dealt out once
    return (turned <= most) & (F.least(a["n"], b["n"]) >= total * (similarity / (1 + similarity)) - 1e-9) & (b < a)


def line_matches(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8, links: bool = False) -> DataFrame:
    """One row per line with words: ``key`` and ``doc`` of its document, ``at``, and whether it is ``later`` than a match.

    ``line`` is the same number for all lines of the same words. With ``links``, every two matching sets of words are
    found, and ``n_links`` is how many others match; without, only what it takes to know which lines are later.
    ``similarity`` is 0.8 or more; below that, short lines can match without sharing a pair of neighbouring words.
    """
    if not 0.8 <= similarity <= 1:
        raise ValueError(f"similarity must be from 0.8 to 1, not {similarity}")
    texts = _keyed(documents, doc_id, text).select("doc", "key", "text")
    lines = checkpointed(_lines(texts, similarity))
    index = lines.where("own is not null").withColumn("open", F.lit(True))

    def with_earliest(part: int) -> DataFrame:
        """Each line and the earliest of those that share a pair with it."""
        return _members(index, part).select(F.col("one").alias("a"), F.min("one").over(Window.partitionBy("spot")).alias("b"))

    def with_all(part: int) -> DataFrame:
        """Each two lines that share a pair."""
        members = _members(index, part)
        return members.withColumnRenamed("one", "a").join(members.withColumnRenamed("one", "b"), "spot")

    def matches(meetings: Callable[[int], DataFrame]) -> DataFrame:
        """Pairs of a ``line`` and an ``earlier`` one that meet and whose whole sets match."""
        met = [meetings(part).where(_near(F.col("a"), F.col("b"), similarity)) for part in range(PARTS)]
        met = [checkpointed(pairs.select(F.col("a.line").alias("line"), F.col("b.line").alias("earlier")).distinct()) for pairs in met]
        pairs = checkpointed(reduce(DataFrame.union, met).distinct())
        ids = pairs.select(F.explode(F.array("line", "earlier")).alias("line")).distinct()
        wanted = index.select("line", "key", "at").join(ids, "line").groupBy("key").agg(F.collect_set("at").alias("ats"))
        read = texts.select("key", "text").join(wanted, "key")
        sets = read.select(F.explode(_lines_at(F.col("text"), F.col("ats"))).alias("line")).select(_ordered(F.col("line")).alias("words"))
        sets = checkpointed(sets.select(F.xxhash64("words").alias("id"), "words").dropDuplicates(["id"]))
        both = pairs.join(sets.toDF("line", "a"), "line").join(sets.toDF("earlier", "b"), "earlier")
        common = F.size(F.array_intersect("a", "b"))
        return checkpointed(both.where(common >= similarity * (F.size("a") + F.size("b") - common) - 1e-9).select("line", "earlier"))

    if links:
        found = matches(with_all)
        ends = found.select(F.explode(F.array("line", "earlier")).alias("line")).groupBy("line").agg(F.count("*").alias("n_links"))
        matched = found.select("line").distinct()
    else:
        settled = matches(with_earliest).select("line").distinct()
        index = checkpointed(index.drop("open").join(settled.withColumn("settled", F.lit(True)), "line", "left").withColumn("open", F.col("settled").isNull()))
        matched = settled.union(matches(with_all).select("line").distinct())
    known = lines.select("line", "doc", "key", "at", "again").join(matched.withColumn("matched", F.lit(True)), "line", "left")
    known = known.select("doc", "key", "at", "line", (F.col("again") | F.col("matched").isNotNull()).alias("later"))
    return known.join(ends, "line", "left").withColumn("n_links", F.coalesce("n_links", F.lit(0))) if links else known


def _keyed(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    doc = F.coalesce(F.col("row")[doc_id].cast("long"), F.lit((1 << 63) - 1))
    return packed(documents, text).withColumn("doc", doc).withColumn("key", F.xxhash64("doc", "text"))


def drop_later_lines(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """The documents without lines that match an earlier one; a text may become empty."""
    later = line_matches(documents, doc_id=doc_id, text=text, similarity=similarity).where("later").groupBy("key").agg(F.collect_set("at").alias("gone"))
    rows = _keyed(documents, doc_id, text).join(later, "key", "left")
    done = rows.select("row", F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(_without(F.col("text"), F.col("gone"))).alias("text"))
    return with_text(done, documents.columns, F.col("text"))  # the length is taken from the finished text


def _lines_at(text: Column, places: Column) -> Column:
    """The lines of a text with these numbers; the text is split once, not for each of them."""
    return F.flatten(F.transform(F.array(F.split(text, "\n")), lambda lines: F.transform(places, lambda at: F.get(lines, at))))


def _without(text: Column, gone: Column) -> Column:
    """Text without the lines of these numbers."""
    kept = F.array_except(F.sequence(F.lit(0), F.size(F.split(text, "\n")) - 1), gone)
    return F.array_join(_lines_at(text, kept), "\n")


def document_lines(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Per document: its id, ``n_lines`` with words, ``n_removed`` and the numbers of the ``removed`` lines, and what its lines match.

    ``classes`` has a number for each line with words, in order, equal where the sets of words are.
    ``n_links`` adds up how many other classes match each of the lines.
    """
    matches = line_matches(documents, doc_id=doc_id, text=text, similarity=similarity, links=True)
    matches = matches.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("at", "line", "later", "n_links"))).alias("lines")).select(
        "key",
        F.size("lines").cast("long").alias("n_lines"),
        F.transform(F.filter("lines", lambda line: line["later"]), lambda line: line["at"]).alias("removed"),
        F.col("lines.line").alias("classes"),
        F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["n_links"]).alias("n_links"),
    ).withColumn("n_removed", F.size("removed").cast("long"))
    rows = _keyed(documents, doc_id, text).select(F.col("row")[doc_id].alias(doc_id), "key").join(matches, "key", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_lines", "n_removed", "n_links")]
    return rows.select(doc_id, *counts[:2], F.coalesce("removed", F.array().cast("array<int>")).alias("removed"), F.coalesce("classes", F.array().cast("array<long>")).alias("classes"), counts[2])
