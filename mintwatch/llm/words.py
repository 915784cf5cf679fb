"""Words of whole texts, read from Arrow buffers with numpy.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII
letters compare without case. In UTF-8 that is a property of single bytes, so
a column of texts is one byte array and its words are found without decoding.
Every word becomes a 64-bit hash. Work goes in blocks of about a megabyte,
which bounds memory whatever the length of a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20

_BYTES = np.arange(256, dtype=np.uint64)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + np.uint64(32), _BYTES)
IS_WORD = (_BYTES >= 128) | ((_LOWER >= 97) & (_LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly; equal inputs give equal outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = np.where(IS_WORD, mix(_LOWER + np.uint64(1)), np.uint64(0))
#: For words between white space, compared as they are.
SPACED = np.where((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)), np.uint64(0), mix(_BYTES + np.uint64(1)))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, BLOCK + 1), _powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)


class Words(NamedTuple):
    """Byte ranges and hashes of all words; text i has words first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without nulls, and where each text begins."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        offsets = text_bytes(batch.column(text))[1]
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def _block_end(data: np.ndarray, end: int, in_word: np.ndarray) -> int:
    """The first byte at or after ``end`` that is in no word, so that no word is cut."""
    while end < len(data):
        gaps = np.flatnonzero(~in_word[data[end : end + BLOCK]])
        if len(gaps):
            return end + int(gaps[0])
        end += BLOCK
    return len(data)


def find_words(data: np.ndarray, offsets: np.ndarray, value: np.ndarray = _VALUE) -> Words:
    """All words of the texts in ``data``; ``value`` gives what each byte adds to a word's hash, 0 for bytes between words."""
    starts, ends, hashes, at, in_word = [], [], [], 0, value != 0
    while at < len(data):
        end = _block_end(data, at + BLOCK, in_word)
        block = data[at:end]
        flags = np.zeros(len(block) + 2, np.int8)
        flags[1:-1] = in_word[block]
        edges = np.diff(flags)
        begin, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        borders = np.unique(offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end)]) - at
        borders = borders[(flags[borders] == 1) & (flags[borders + 1] == 1)]
        if len(borders):  # two texts meet without a gap
            begin, stop = np.sort(np.append(begin, borders)), np.sort(np.append(stop, borders))
        up, down = (_UP, _DOWN) if len(block) <= BLOCK else (_powers(_BASE, len(block)), _powers(pow(_BASE, -1, 1 << 64), len(block)))
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(value[block] * up[: len(block)], out=total[1:])
        hashes.append(mix((total[stop] - total[begin]) * down[begin]))
        starts.append(begin + at)
        ends.append(stop + at)
        at = end
    if not starts:
        none = np.empty(0, np.int64)
        return Words(none, none, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    first = np.concatenate(starts)
    return Words(first, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(first, offsets))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + hashes[i : i + n]
    return mix(total)


def spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch of entries from ``starts`` to before ``ends``."""
    n = len(hashes) + 1
    up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
    total = np.zeros(n, np.uint64)
    np.cumsum(hashes * up[: n - 1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def shingles(data: np.ndarray, offsets: np.ndarray, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``length`` words, repeats included.

    A shorter text is one run of all its words; a text without words is one run
    of its bytes, so it only matches equal texts.
    """
    words = find_words(data, offsets)
    count = np.diff(words.first)
    text = words.text_of()
    whole = np.flatnonzero(np.arange(len(text)) + length <= words.first[text + 1]) if len(text) else text
    short = np.flatnonzero(count < length)
    rest = spans(words.hashes, words.first[short], words.first[short + 1])
    for at, i in enumerate(short.tolist()):
        if not count[i]:
            rest[at] = hash_bytes(data[offsets[i] : offsets[i + 1]].tobytes())
    owner = np.concatenate((text[whole], short))
    return owner, np.concatenate((runs(words.hashes, length)[whole], rest))


def hash_bytes(value: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(value, digest_size=8).digest(), "little")
