"""Byte-level byte-pair encoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one encoding, so it has one last
token. Storing that token for each prefix is enough to read the encoding back,
to append bytes without redoing what came before, and to re-encode an edit by
going on from the prefix in front of it. The last token of a prefix is the one
that is still there when it is merged with the last token before it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from mintwatch.llm.frames import packed
from mintwatch.llm.words import slices

#: How byte_bpe rank files split a text before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces and token pairs remembered by a worker before it starts afresh.
REMEMBERED = 400_000


class BytePairEncoder:
    """Encodes single pieces; ``ranks`` holds lines of a base64 token and its id."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = [token for token, _ in sorted(self.ids.items(), key=lambda x: x[1])]
        self.longest = max(map(len, self.tokens))
        self._fits: dict[tuple[int, int], bool] = {}

    def merged(self, piece: bytes) -> list[int]:
        """The encoding by its definition: merge the pair of lowest rank until none is left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ids.get(a + b, len(self.ids)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ids):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[p] for p in parts]

    def fits(self, before: int, token: int) -> bool:
        """Whether the two stay apart when merged; ``before`` is -1 at the start."""
        known = self._fits.get((before, token))
        if known is None:
            if len(self._fits) >= REMEMBERED:
                self._fits.clear()
            pair = [token] if before < 0 else [before, token]
            known = self._fits[before, token] = self.merged(b"".join(self.tokens[t] for t in pair)) == pair
        return known

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Last tokens of all prefixes of ``piece``, given those of its first ``len(last)``."""
        last, ids, known = list(last), self.ids.get, self._fits.get
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = ids(piece[start:end])
                if token is None:
                    continue
                before = last[start - 1] if start else -1
                fits = known((before, token))
                if fits or (fits is None and self.fits(before, token)):
                    last.append(token)
                    break
        return last

    def replace(self, piece: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """The piece with bytes ``start`` to ``end`` replaced, keeping the prefixes in front of the edit."""
        piece = piece[:start] + new + piece[end:]
        return piece, self.extend(piece, last[:start])

    def read(self, last: list[int]) -> list[int]:
        """Token ids of the whole piece, read from its end."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ids.get(piece)
        return [whole] if whole is not None else self.read(self.extend(piece, []))


class _Pieces(dict):
    """Encoded pieces as little-endian 32-bit ids, worked out when first met."""

    def __init__(self, encoder: BytePairEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = np.array(self.encoder.encode(piece.encode()), "<u4").tobytes()
        return ids


@lru_cache(maxsize=1)
def _pieces(ranks: bytes) -> _Pieces:
    return _Pieces(BytePairEncoder(ranks))


def tokenize(documents: DataFrame, ranks: bytes, *, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Columns ``row`` (the input row), ``n_tokens``, ``ids`` (little-endian 32-bit) and ``decoded`` (the bytes of the ids).

    Null and empty texts have no tokens. Special tokens are ordinary text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = _pieces(ranks), regex.compile(pattern)
        tokens = np.array(known.encoder.tokens, object)
        for batch in slices(batches, "text", 2 << 20):
            ids, decoded = [], []
            for value in batch.column("text"):
                if len(known) > REMEMBERED:
                    known.clear()
                ids.append(b"".join([known[piece] for piece in split.findall(value.as_py())]))
                decoded.append(b"".join(tokens[np.frombuffer(ids[-1], "<u4")]))
            n = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), n, pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["row", "n_tokens", "ids", "decoded"])

    rows = packed(documents, text)
    kind = rows.selectExpr("row", "0L as n_tokens", "cast('' as binary) as ids", "cast('' as binary) as decoded").schema
    return rows.mapInArrow(run, kind)
