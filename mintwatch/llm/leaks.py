"""Benchmark passages inside training documents, found with an FM-index.

Each shard of documents (a slice of one partition) gets a full-text index over
its words: suffixes are sorted, the word before each suffix goes into a wavelet
matrix, and all phrases are searched backwards at once by rank lookups. Matches
are located by walking to sampled suffix positions and merged into spans.

Words that occur in no phrase can't be part of a match. They only end a run of
indexed words, which keeps the index small without losing any occurrence.

Phrases are the runs of ``window`` consecutive words of a benchmark item, or
the whole item if it is shorter. They are searched in passes of at most
``PHRASES_PER_PASS``, so what each task receives stays bounded however large
the benchmark is. Null or empty texts have no words; a missing item id counts
as ``null``; repeated rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.llm.frames import checkpointed, packed, with_text
from mintwatch.llm.words import find_words, slices, text_bytes

PHRASES_PER_PASS = 200_000
SAMPLE_EVERY = 16

SPAN = "struct<first:bigint,last:bigint,start:bigint,end:bigint>"


class PhraseIndex:
    """FM-index over symbols; 0 ends each run, and the last symbol must be 0."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        order = _suffix_order(symbols)
        self.before = symbols[order - 1]
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        self.levels = []
        rest = self.before
        for bit in reversed(range(int(symbols.max()).bit_length())):
            up = (rest >> bit & 1).astype(bool)
            ones = np.concatenate(([0], np.cumsum(up)))
            self.levels.append((bit, ones, n - ones[-1]))
            rest = np.concatenate((rest[~up], rest[up]))
        sampled = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.sampled_rows, self.sampled_at = np.flatnonzero(sampled), order[sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before the suffixes above ``row``."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit & 1).astype(bool)
            row = np.where(up, zeros + ones[row], row - ones[row])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return row - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of equally long phrases: phrase number and position."""
        which = np.flatnonzero((phrases < len(self.smaller) - 1).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.before))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column]
            low = self.smaller[symbol] + self.rank(symbol, low)
            high = self.smaller[symbol] + self.rank(symbol, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step back word by word until a sampled one."""
        found, open_, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            slot = np.minimum(np.searchsorted(self.sampled_rows, rows), len(self.sampled_rows) - 1)
            hit = self.sampled_rows[slot] == rows
            found[open_[hit]] = self.sampled_at[slot[hit]] + steps
            open_, rows = open_[~hit], rows[~hit]
            symbol = self.before[rows]
            rows, steps = self.smaller[symbol] + self.rank(symbol, rows), steps + 1
        return found


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by doubling. Every 0 differs from the others, so no comparison leaves its run."""
    n, ends = len(symbols), symbols == 0
    rank = symbols.astype(np.int64) + ends.sum()
    rank[ends] = np.arange(ends.sum())
    width = 1
    while True:
        later = np.zeros(n, np.int64)
        later[: max(0, n - width)] = rank[width:]
        key = rank * (max(n, int(rank.max())) + 1) + later
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


def phrases_of(benchmark: DataFrame, window: int, item_id: str, text: str) -> DataFrame:
    """Distinct phrases as ``words`` (their hashes) with the ``item`` that holds them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(*text_bytes(batch.column("text")))
            for item, at, to in zip(batch.column("item").to_pylist(), words.first[:-1], words.first[1:], strict=True):
                found = {words.hashes[i : min(i + window, to)].tobytes() for i in range(at, max(at + 1, to - window + 1))} if to > at else set()
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array([item] * len(found), pa.string())], ["words", "item"])

    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    return items.mapInArrow(cut, "words binary, item string").distinct()


def _searcher(phrases: list) -> callable:
    """A function for ``mapInArrow`` that adds the matches of these phrases to those found before."""
    keys = sorted({p["words"] for p in phrases})
    number = {key: i for i, key in enumerate(keys)}
    names = sorted({p["item"] for p in phrases})
    name_of = {name: i for i, name in enumerate(names)}
    owner = np.array(sorted((number[p["words"]], name_of[p["item"]]) for p in phrases), np.int64).reshape(-1, 2)
    hashes = [np.frombuffer(key, np.uint64) for key in keys]
    lengths = np.array([len(h) for h in hashes], np.int64)
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64)
    groups = [(int(w), np.flatnonzero(lengths == w)) for w in np.unique(lengths)]
    groups = [(w, ids, np.searchsorted(vocabulary, np.stack([hashes[i] for i in ids])) + 1) for w, ids in groups]

    def occurrences(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase, first word and number of words of each match in these texts."""
        none = np.empty(0, np.int64)
        if not len(vocabulary) or not len(words.hashes):
            return none, none, none
        slot = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[slot] == words.hashes)
        text = np.searchsorted(words.first, known, side="right")
        breaks = np.flatnonzero((np.diff(known, prepend=-2) > 1) | (np.diff(text, prepend=-1) != 0))
        size = np.diff(np.append(breaks, len(known)))
        long_enough = np.repeat(size >= groups[0][0], size)
        run = np.repeat(np.arange(len(size)), size)[long_enough]
        known = known[long_enough]
        if not len(known):
            return none, none, none
        place = np.arange(len(known)) + np.unique(run, return_inverse=True)[1]
        symbols = np.zeros(place[-1] + 2, np.int64)
        symbols[place] = slot[known] + 1
        at = np.zeros(len(symbols), np.int64)
        at[place] = known
        index = PhraseIndex(symbols)
        found = [(ids[which], at[where], np.full(len(which), w)) for w, ids, table in groups for which, where in [index.search(table)]]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            words = find_words(data, offsets)
            phrase, where, length = occurrences(words)
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            if len(phrase):
                depth = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(depth, where, 1)
                np.add.at(depth, where + length, -1)
                hit = np.cumsum(depth[:-1]) > 0
                text = words.text_of()
                edge = np.diff(text, prepend=-1) != 0
                begin = np.flatnonzero(hit & (edge | ~np.append(False, hit[:-1])))
                stop = np.flatnonzero(hit & np.append(edge[1:] | ~hit[1:], True))
                for a, b in zip(begin.tolist(), stop.tolist(), strict=True):
                    i = int(text[a])
                    first, base = int(words.first[i]), int(offsets[i])
                    spans[i].append({"first": a - first, "last": b - first, "start": int(words.starts[a]) - base, "end": int(words.ends[b]) - base})
                at, to = np.searchsorted(owner[:, 0], phrase), np.searchsorted(owner[:, 0], phrase, side="right")
                counts = to - at
                owners = owner[np.repeat(at - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()), 1]
                for i, name in np.unique(np.stack((np.repeat(text[where], counts), owners), axis=1), axis=0).tolist():
                    items[i].append(names[name])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(np.diff(words.first)), pa.array(map(_merged, spans), batch.schema.field("spans").type), pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))],
                ["row", "text", "n_words", "spans", "items"],
            )

    return search


def _merged(spans: list[dict]) -> list[dict]:
    """Join spans that overlap or touch."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first"]):
        if out and span["first"] <= out[-1]["last"] + 1:
            if span["last"] > out[-1]["last"]:
                out[-1] |= {"last": span["last"], "end": span["end"]}
        else:
            out.append(dict(span))
    return out


def mark_leaks(documents: DataFrame, benchmark: DataFrame, *, window: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Columns ``row`` (the input row), ``text``, ``n_words``, ``spans`` to remove and the ``items`` they hold.

    Span ends are word numbers (inclusive) and byte offsets (exclusive end).
    """
    phrases = checkpointed(phrases_of(benchmark, window, item_id, item_text))
    passes = -(-phrases.count() // PHRASES_PER_PASS) or 1
    marked = packed(documents, text).withColumns(
        {"n_words": F.lit(0).cast("long"), "spans": F.array().cast(f"array<{SPAN}>"), "items": F.array().cast("array<string>")}
    )
    for i in range(passes):
        block = phrases.where(F.pmod(F.xxhash64("words", "item"), F.lit(passes)) == i).collect()
        marked = marked.mapInArrow(_searcher(block), marked.schema)
    return marked


def remove_leaks(documents: DataFrame, benchmark: DataFrame, *, window: int = 10) -> DataFrame:
    """The documents without their benchmark passages; all other text stays as it is."""
    marked = mark_leaks(documents, benchmark, window=window)
    kept = F.expr(
        "array_join(transform(sequence(0, size(spans)), i -> cast(substring(cast(text as binary),"
        " cast(if(i = 0, 0, spans[i - 1].end) as int) + 1,"
        " cast(if(i = size(spans), octet_length(text), spans[i].start) - if(i = 0, 0, spans[i - 1].end) as int)) as string)), '')"
    )
    return with_text(marked, documents.columns, F.when(F.size("spans") > 0, kept).otherwise(F.col("row")["text"]))
