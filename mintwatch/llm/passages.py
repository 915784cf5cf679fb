"""Passages that several documents share, removed from all but the first.

A text is cut into sentences and clauses, and a clause of many words also before
words picked by their hash, which are the same wherever the passage stands. From each
piece a run goes on over the next ones until it has at least ``min_words`` words. Runs are
hashed by their words, so case and punctuation don't matter, and the hashes are
joined over all documents. Pieces inside a run that an earlier document has
too are removed; within one text, the first of equal runs stays.

A character of Chinese, Japanese or Korean script counts as a word of its own.

Documents are ordered by id. Rows that share an id count as one document. Rows without
an id come last, in the order of a hash of their text, and equal ones count as one
document. Null and empty texts have no runs. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.llm.frames import packed
from mintwatch.llm.words import Words, find_words, mix, slices, spans, text_bytes

_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?;:,\n", np.uint8))
_WIDE_ENDS = "。！？；：，、．"
#: Words between a clause's ends and the first cut inside it; every ``CUT``-th word there is cut on average.
APART, CUT = 8, 4
#: Numbers from here on stand for documents without an id.
NO_ID = 1 << 62


def _wide(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters from U+3000 on start, and which of them end a clause."""
    at = np.flatnonzero((data >= 0xE3) & (data < 0xF8))
    code = np.zeros(len(at), np.int64)
    for i in range(3):
        code = code << 8 | data[np.minimum(at + i, len(data) - 1)]
    return at, np.isin(code, [int.from_bytes(c.encode()) for c in _WIDE_ENDS])


def _split_wide(words: Words, data: np.ndarray, at: np.ndarray, is_end: np.ndarray) -> Words:
    """The words with each character from U+3000 on as its own word, without those that end clauses."""
    behind = at + np.where(data[at] >= 0xF0, 4, 3)
    inside = behind < words.ends[np.searchsorted(words.starts, at, "right") - 1]
    starts = np.unique(np.concatenate((words.starts, at, behind[inside])))
    ends = np.minimum(np.append(starts[1:], len(data)), words.ends[np.searchsorted(words.starts, starts, "right") - 1])
    kept = ~np.isin(starts, at[is_end])
    starts, ends = starts[kept], ends[kept]
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    text_ends = np.append(words.starts, len(data))[words.first]
    return Words(starts, ends, spans(mix(lower.astype(np.uint64) + np.uint64(1)), starts, ends), np.searchsorted(starts, text_ends))


def _runs(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash, first and last-plus-one byte of each run of pieces."""
    words, ends = find_words(data, offsets), np.flatnonzero(_ENDS[data])
    wide, is_end = _wide(data)
    if len(wide):
        words = _split_wide(words, data, wide, is_end)
        ends = np.union1d(ends, wide[is_end])
    text = words.text_of()
    clause = np.searchsorted(ends, words.starts)
    new = (np.diff(clause, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)
    bounds = np.append(np.flatnonzero(new), len(text))
    number = np.cumsum(new) - 1
    place = np.arange(len(text))
    far = (place - bounds[number] >= APART) & (bounds[number + 1] - place >= APART) if len(text) else new
    begin = np.flatnonzero(new | (far & (words.hashes % np.uint64(CUT) == 0)))
    bounds = np.append(begin, len(text))
    stop = bounds[np.minimum(np.searchsorted(bounds, begin + min_words), len(begin))]
    whole = (stop - begin >= min_words) & (stop <= words.first[text[begin] + 1]) if len(begin) else np.empty(0, bool)
    begin, stop = begin[whole], stop[whole]
    return text[begin], spans(words.hashes, begin, stop), words.starts[begin], np.minimum(np.append(words.starts, len(data))[stop], offsets[text[begin] + 1])


def remove_repeated_passages(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_words: int = 20) -> DataFrame:
    """Columns ``row`` (the input row), ``text`` (what stays), ``n_removed`` (runs removed) and ``first_docs`` (earlier documents that have them)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owner, hashes, _, _ = _runs(*text_bytes(batch.column("text")), min_words)
            keep = np.unique(np.stack((owner.astype(np.uint64), hashes), axis=1), axis=0) if len(owner) else np.empty((0, 2), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(keep[:, 0].astype(np.int64))), pa.array(keep[:, 1].copy().view(np.int64))], ["doc", "run"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            owner, hashes, start, end = _runs(data, offsets, min_words)
            kept, removed = [], []
            at = np.searchsorted(owner, np.arange(len(batch) + 1))
            for i, earlier in enumerate(batch.column("runs")):
                own = slice(at[i], at[i + 1])
                first = np.zeros(at[i + 1] - at[i], bool)
                first[np.unique(hashes[own], return_index=True)[1]] = True
                gone = ~first
                if earlier.is_valid and len(earlier):
                    gone |= np.isin(hashes[own], earlier.values.to_numpy().view(np.uint64))
                cover = np.zeros(offsets[i + 1] - offsets[i] + 1, np.int32)
                np.add.at(cover, start[own][gone] - offsets[i], 1)
                np.add.at(cover, end[own][gone] - offsets[i], -1)
                kept.append(data[offsets[i] : offsets[i + 1]][np.cumsum(cover[:-1]) == 0].tobytes() if gone.any() else batch.column("text")[i].as_py().encode())
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(removed, pa.int64()), batch.column("first_docs")], ["row", "text", "n_removed", "first_docs"])

    without_id = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(NO_ID))
    rows = packed(documents, text).withColumn("doc", F.coalesce(F.col("row")[doc_id].cast("long"), without_id))
    found = rows.select("doc", "text").mapInArrow(cut, "doc long, run long")
    shared = found.groupBy("run").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")).where("first_doc < last_doc")
    later = found.join(shared, "run").where("doc > first_doc").groupBy("doc").agg(
        F.collect_set("run").alias("runs"), F.collect_set(F.when(F.col("first_doc") < NO_ID, F.col("first_doc"))).alias("first_docs")
    )
    joined = rows.join(later, "doc", "left").select("row", "text", "runs", F.coalesce("first_docs", F.array().cast("array<long>")).alias("first_docs"))
    return joined.mapInArrow(remove, joined.selectExpr("row", "text", "0L as n_removed", "first_docs").schema)
