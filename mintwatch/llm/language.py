"""Language of whole texts by prediction by partial matching.

For each language, a context tree over bytes says how likely each byte is after
the two before it. Where a byte was never seen in a context, the model pays for
an escape and falls back to the shorter context. The trees are learned once and
frozen; a text then has an exact code length in bits under each language, and
the language that codes it (and its own name) in the fewest bits wins.

Letters compare without case; every run of other ASCII characters counts as one
space. A null text, or one without letters, is ``und``, with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintwatch.llm.frames import checkpointed, packed
from mintwatch.llm.words import slices, text_bytes

SYMBOLS = 96


def _alphabet() -> np.ndarray:
    """Symbol of each byte: 0 other ASCII, 1-26 letters, then UTF-8's 64 trailing bytes and 5 groups of leading ones."""
    byte = np.arange(256)
    letter = byte & 31
    out = np.where(((byte & 95) >= 65) & ((byte & 95) <= 90) & (byte < 128), letter, 0)
    out = np.where((byte >= 128) & (byte < 192), 27 + (byte & 63), out)
    return np.where(byte >= 192, 91 + np.minimum((byte - 192) // 8, 4), out).astype(np.int32)


_SYMBOL = _alphabet()


class LanguageModel(NamedTuple):
    names: list[str]
    #: Bits for a byte after two others, by ``(a * SYMBOLS + b) * SYMBOLS + byte`` and language.
    bits: np.ndarray
    #: Bits for the language's own name.
    name_bits: np.ndarray


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with the two before it, as one number, and where each text begins."""
    data, offsets = text_bytes(column)
    symbol = _SYMBOL[data]
    begins = offsets[:-1][np.diff(offsets) > 0]
    before = np.empty_like(symbol)
    before[1:] = symbol[:-1]
    before[begins] = 1
    keep = (symbol != 0) | (before != 0)
    offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
    symbol = symbol[keep]
    grams = symbol.copy()
    begins = offsets[:-1][np.diff(offsets) > 0]
    for width, scale in ((1, SYMBOLS), (2, SYMBOLS * SYMBOLS)):
        earlier = np.zeros_like(symbol)
        earlier[width:] = symbol[:-width]
        for i in range(width):  # a text begins as if after spaces
            earlier[np.minimum(begins + i, len(symbol) - 1)] = 0
        grams += earlier * scale
    return grams, offsets


def learn(labelled: DataFrame, *, text: str = "text", lang: str = "lang", texts_per_language: int = 4000) -> LanguageModel:
    """Learn the trees from about ``texts_per_language`` different texts of each language.

    Texts are chosen by their hash, so the choice is the same on every run.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    texts = rows.groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.count("*").alias("n"))
    found = texts.groupBy("lang").agg(F.sum("n").alias("rows"), F.count("*").alias("texts")).collect()
    sizes = {r["lang"]: r["rows"] for r in found}
    if not sizes:
        return LanguageModel([], np.zeros((SYMBOLS**3, 0), np.float32), np.zeros(0))
    chance = F.create_map(*(F.lit(x) for r in found for x in (r["lang"], texts_per_language / r["texts"])))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < chance[F.col("lang")] * 1_000_000).dropDuplicates()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in set(names):
                grams, n = np.unique(_grams(batch.column("text").filter(pa.array(names == name)))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), pa.array(grams, pa.int32()), pa.array(n, pa.int64())], ["lang", "gram", "n"])

    counts = chosen.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(set(counts["lang"]))
    bits = np.stack([_code_lengths(c["gram"].to_numpy(), c["n"].to_numpy()) for _, c in counts.groupby("lang")], axis=1) if names else np.zeros((SYMBOLS**3, 0), np.float32)
    share = np.array([sizes[name] for name in names], float)
    return LanguageModel(names, bits, -np.log2(share / share.sum()))


def _code_lengths(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits for each symbol after each two, with escapes to shorter contexts."""
    seen = np.zeros(SYMBOLS**3)
    seen[grams] = counts
    seen = seen.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for n in (seen.sum(axis=(0, 1)), seen.sum(axis=0), seen):
        total, kinds = n.sum(axis=-1, keepdims=True), (n > 0).sum(axis=-1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        chance = np.where(n > 0, n / np.maximum(total + kinds, 1), escape * chance)
    return -np.log2(chance).astype(np.float32).ravel()


def identify(documents: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """Columns ``row`` (the input row), ``lang_pred``, ``score`` (the winner's probability) and ``symbol_bits``.

    ``symbol_bits`` is the winner's average code length. A text in a language that
    was not learned costs more than ``usual_bits`` allows.
    """
    names, bits, name_bits = model

    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        """The text as a column of its own, taken from ``row`` here so that it is sent once."""
        row = batch.column("row")
        return pa.RecordBatch.from_arrays([row, row.field(text).fill_null(""), batch.column("letters")], ["row", "text", "letters"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(map(with_text, batches), "text", 1 << 20):
            grams, offsets = _grams(batch.column("text"))
            total = np.tile(name_bits, (len(batch), 1))
            full = np.flatnonzero(np.diff(offsets) > 0)
            for at in range(0, len(grams), 1 << 20):  # a long text in parts
                cut = slice(at, at + (1 << 20))
                inside = full[(offsets[full] < at + (1 << 20)) & (offsets[full + 1] > at)]
                total[inside] += np.add.reduceat(bits[grams[cut]], np.maximum(offsets[inside] - at, 0), axis=0)
            best = total.argmin(axis=1)
            least = total.min(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.array([names[i] if ok else "und" for i, ok in zip(best, batch.column("letters").to_pylist(), strict=True)]),
                    pa.array(1 / np.exp2(least[:, None] - total).sum(axis=1)),
                    pa.array((least - name_bits[best]) / np.maximum(np.diff(offsets), 1)),
                ],
                ["row", "lang_pred", "score", "symbol_bits"],
            )

    rows = packed(documents, text).withColumn("letters", F.col("text").rlike(r"\p{L}"))
    kind = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("symbol_bits")).schema
    if not names:
        return rows.select("row", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("symbol_bits"))
    return rows.select("row", "letters").mapInArrow(score, kind).withColumn("score", F.when(F.col("lang_pred") == "und", 0.0).otherwise(F.col("score")))


def usual_bits(labelled: DataFrame, *, text: str = "text", lang: str = "lang", share: float = 0.999, slack: float = 1.25) -> Column:
    """The most ``symbol_bits`` of a text in the language found for it, for the rows of ``identify``.

    Half of the different texts are held back from a model of the other half. A
    language's limit is the median of its held-back texts and a margin. Short
    texts vary more, so the margin goes by length: it is ``slack`` times what
    ``share`` of the held-back texts of that length, or of a greater one, need.
    """
    half = F.pmod(F.xxhash64(F.col(text), F.lit("held back")), F.lit(2))
    found = identify(labelled.where(half == 1).select(F.col(text).alias("text"), F.col(lang).alias("lang")), learn(labelled.where(half == 0), text=text, lang=lang))
    size = F.floor(F.log2(F.octet_length(F.col("row")["text"]) + 1)).cast("int")
    right = found.where((F.col("lang_pred") != "und") & (F.col("lang_pred") == F.col("row")["lang"]))
    bits = checkpointed(right.select("lang_pred", "symbol_bits", size.alias("size"), F.xxhash64(F.col("row")["text"]).alias("hash")).distinct())
    medians = {r[0]: r[1] for r in bits.groupBy("lang_pred").agg(F.percentile_approx("symbol_bits", 0.5)).collect()}
    if not medians:
        return F.lit(float(np.log2(SYMBOLS)))

    def median(name: Column) -> Column:
        return F.coalesce(F.create_map(*(F.lit(x) for pair in medians.items() for x in pair))[name], F.lit(max(medians.values())))

    over = F.percentile_approx(F.col("symbol_bits") - median(F.col("lang_pred")), share, 100_000)
    margins, most = [], 0.0
    for at, margin in sorted(bits.groupBy("size").agg(over).collect(), reverse=True):
        most = max(most, slack * margin)
        margins.append((at, most))
    own = F.floor(F.log2(F.octet_length(F.col("row")[text]) + 1))
    margin = F.lit(margins[-1][1])
    for at, most in reversed(margins):
        margin = F.when(own >= at, most).otherwise(margin)
    return median(F.col("lang_pred")) + margin
