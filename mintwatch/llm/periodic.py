"""Stretches of text that repeat themselves with a fixed period, such as one phrase over and over.

A run is a stretch of consecutive words, at least ``min_words`` long and at least
three times its smallest period, that neither neighbour extends. Words lie between
white space and compare as they are.

Candidates come from block convolution. At the scale of a block length B, the words
are cut into blocks, and each block is held against the words that follow it. The
sum of squared differences at every distance is a convolution, taken exactly with a
number-theoretic transform; where it is zero, the block occurs again. A run of
period q has a whole block that occurs again after q words, at B = 8 for periods
below 16 and at the power of two at or below q for longer ones, so no run is missed.
Only blocks in which every word comes again soon enough are transformed. Each
distance found is extended in both directions as far as the words agree.

Null and empty texts have no runs. Nothing is compared across texts. An empty table
gives an empty result. A text is handled whole, in memory in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mintwatch.llm.frames import packed
from mintwatch.llm.words import SPACED, find_words, slices, text_bytes

#: Prime with roots of unity of order 2**27; 31 generates its multiplicative group.
PRIME = 2013265921
_P = np.uint64(PRIME)
SMALLEST = 8

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row modulo ``PRIME``; the length is a power of two."""
    n = rows.shape[1]
    root = pow(31, (PRIME - 1) // n, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = _powers(root, max(1, n // 2))
    parts = rows[:, :, None]  # residue, then the values of its sub-sequence
    width = 1
    while width < n:
        half = parts.shape[1] // 2
        even, odd = parts[:, :half], parts[:, half:] * powers[:: n // 2 // width][:width] % _P
        parts = np.concatenate(((even + odd) % _P, (even + _P - odd) % _P), axis=2)
        width *= 2
    out = parts[:, 0]
    return out * np.uint64(pow(n, -1, PRIME)) % _P if inverse else out


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared, ... modulo ``PRIME``."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, PRIME))
        out[done : 2 * done] = out[: min(done, n - done)] * step % _P
        done *= 2
    return out


def block_distances(words: np.ndarray, starts: np.ndarray, size: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (by place in ``starts``) and distances from ``first`` to below ``2 * size`` at which the block occurs again.

    ``words`` are numbers below ``PRIME``. Places behind the last word hold 0, which no word has.
    """
    wide = 2 * size - first
    window = starts[:, None] + np.arange(first, first + wide + size - 1)
    block = words[starts[:, None] + np.arange(size)]
    after = np.where(window < len(words), words[np.minimum(window, len(words) - 1)], np.uint64(0))
    order = 1 << (after.shape[1] - 1).bit_length()
    padded = np.zeros((2, len(starts), order), np.uint64)
    padded[0, :, :size], padded[1, :, : after.shape[1]] = block[:, ::-1], after
    product = transform(transform(padded[0]) * transform(padded[1]) % _P, inverse=True)[:, size - 1 : size - 1 + wide]
    squares = np.cumsum(np.pad(after * after % _P, ((0, 0), (1, 0))), axis=1, dtype=np.uint64)
    own = (block * block % _P).sum(axis=1, dtype=np.uint64)[:, None]
    apart = (own + squares[:, size:] - squares[:, :wide] + 2 * (_P - product)) % _P
    where, distance = np.nonzero(apart == 0)
    return where, distance + first


class _Prefixes:
    """Tells how far words agree from two places on, by hashes of all prefixes modulo two primes."""

    def __init__(self, words: np.ndarray):
        self.sums = []
        for prime, base in ((PRIME, 1_000_003), (998_244_353, 69_069)):
            p = np.uint64(prime)
            power = np.ones(len(words) + 1, np.uint64)
            done = 1
            while done < len(power):
                power[done : 2 * done] = power[: min(done, len(power) - done)] * np.uint64(pow(base, done, prime)) % p
                done *= 2
            total = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words % p * power[:-1] % p, out=total[1:])
            self.sums.append((p, power, total % p))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` equal those from ``b``, where ``a`` is not after ``b``."""
        same = np.ones(len(a), bool)
        for p, power, total in self.sums:
            left = (total[a + length] + p - total[a]) % p * power[b - a] % p
            same &= left == (total[b + length] + p - total[b]) % p
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on, or before them, up to ``most``."""
        done = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step:
            longer = np.minimum(done + step, most)
            shift = -longer if back else 0
            fits = (done < most) & (done + step <= most)
            fits[fits] = self.equal((a + shift)[fits], (b + shift)[fits], longer[fits])
            done[fits] += step
            step //= 2
        return done


def find_runs(hashes: np.ndarray, first: np.ndarray, min_words: int = 24) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs of at least ``min_words`` (24 or more) words, in order of start and period.

    Text i has the words from ``first[i]`` to before ``first[i + 1]``.
    """
    n, none = len(hashes), np.empty(0, np.int64)
    if n < min_words:
        return none, none, none
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = np.unique(hashes, return_inverse=True)[1].astype(np.int64)
    order = np.lexsort((np.arange(n), words, text))
    again = np.full(n, n, np.int64)  # how far on each word comes again in its text
    same = (words[order[1:]] == words[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    again[order[:-1][same]] = np.diff(order)[same]
    codes, prefixes, found = (words + 1).astype(np.uint64), None, []
    size = SMALLEST
    while 3 * size <= n or size == SMALLEST:
        blocks = n // size
        near = again[: blocks * size].reshape(blocks, size).max(axis=1) < 2 * size
        starts = np.flatnonzero(near) * size
        starts = starts[text[starts] == text[starts + size - 1]]
        low = 1 if size == SMALLEST else size
        for part in np.array_split(starts, max(1, len(starts) * size >> 18)):
            if not len(part):
                continue
            where, period = block_distances(codes, part, size, low)
            at = part[where]
            inside = at + period < first[text[at] + 1]
            at, period = at[inside], period[inside]
            prefixes = prefixes or _Prefixes(codes)
            ahead = prefixes.reach(at, at + period, first[text[at] + 1] - at - period)
            behind = prefixes.reach(at, at + period, at - first[text[at]], back=True)
            length = ahead + behind + period
            long = (ahead >= size) & (length >= np.maximum(min_words, 3 * period))
            found.append(np.unique(np.stack((at - behind, length, period))[:, long], axis=1))
        size *= 2
    if not found:
        return none, none, none
    start, length, period = np.unique(np.concatenate(found, axis=1), axis=1)
    smallest = np.ones(len(start), bool)  # the same stretch also has multiples of its period
    smallest[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        words = find_words(data, offsets, SPACED)
        start, length, period = find_runs(words.hashes, words.first, min_words)
        repeated = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(repeated, start + period, 1)
        np.add.at(repeated, start + length, -1)
        kept = np.flatnonzero(np.cumsum(repeated[:-1]) == 0)
        lines = _joined(data, words.starts[kept], words.ends[kept], np.searchsorted(kept, words.first))
        owner = np.searchsorted(words.first, start, "right") - 1
        parts = [pa.array(start - words.first[owner]), pa.array(length), pa.array(period)]
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first).astype(np.int32)), pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.diff(words.first)), runs, lines], ["row", "n_words", "runs", "collapsed"])


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """Texts made of these words, with one space between them."""
    size = ends - starts + 1  # with the space behind it
    stop = np.cumsum(size)
    out = np.full(int(stop[-1]) if len(stop) else 0, 32, np.uint8)
    inside = np.ones(len(out), bool)
    inside[stop - 1] = False
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    np.add.at(edges, ends, -1)
    out[inside] = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    bounds = np.concatenate(([0], stop))[first]
    keep = np.ones(len(out), bool)
    keep[bounds[1:][np.diff(first) > 0] - 1] = False  # no space behind the last word
    offsets = bounds - np.concatenate(([0], np.cumsum(np.diff(first) > 0)))
    buffers = [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(out[keep].tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, buffers).cast(pa.string())


def collapse_runs(documents: DataFrame, *, text: str = "text", min_words: int = 24) -> DataFrame:
    """``row`` (the input row), ``n_words``, its ``runs`` by start and period, and the text ``collapsed``.

    The collapsed text keeps the first period of each run and joins words by one space.
    """
    if min_words < 24:
        raise ValueError(f"min_words must be 24 or more, not {min_words}")
    rows = packed(documents, text)
    schema = rows.selectExpr("row", "0L as n_words", f"cast(null as {RUNS}) as runs", "text as collapsed").schema
    return rows.mapInArrow(lambda batches: _collapse(batches, min_words), schema)
