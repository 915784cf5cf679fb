"""Document scores from a masked language model trained on the corpus itself.

The model predicts a word from the two words before it and the two after it.
Every word that the corpus has at least twice is in the vocabulary, so that
grows with the corpus. Input words have fixed random vectors. One hidden layer
and the output steps are trained with numpy in every partition, and the weights
are averaged. That covers every document once in each round.

The output is a tree. Two steps choose one of the ``FREQUENT`` most frequent
words or one of ``SIDE`` classes, and further steps choose a word in its class.
Classes and their branches hold words from alike texts, so the surroundings tell
which branch fits; within that, branches weigh as much as their words occur.
Words that occur once share one place and pay for being one of many.

A document's score is its masked pseudo-log-likelihood: the sum over its words
of the log-probability given both sides. Texts without words score 0.

Every task holds the vocabulary, about 20 bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.llm.frames import checkpointed, packed
from mintwatch.llm.words import find_words, slices, text_bytes

SIDE = 32
#: Ids are group * SIDE + member; the last group holds the classes of all other words.
FREQUENT = SIDE * (SIDE - 1)
#: Steps inside a class choose among this many branches at most; more words make more steps.
BRANCHES = 64
INPUT, HIDDEN, BATCH = 8, 32, 4096
NEAR = (-2, -1, 1, 2)
PAD = SIDE * SIDE
_VECTORS = np.random.default_rng(1).standard_normal((PAD + 1, INPUT)).astype(np.float32)
_LANES = 4


class Vocabulary(NamedTuple):
    #: Sorted hashes of the words, and the place of each: an id below FREQUENT, or FREQUENT + its leaf below the classes.
    known: np.ndarray
    place: np.ndarray
    #: Place of all words that occur once, and the log-probability of one of them there.
    once: int
    one_of: float
    #: For each step inside a class, the log-count of every branch, by node.
    branches: list[np.ndarray]

    @property
    def width(self) -> int:
        return self.branches[0].shape[1] if self.branches else 1

    def shapes(self) -> list[tuple[int, int]]:
        return [(len(NEAR) * INPUT + 1, HIDDEN), (HIDDEN + 1, 2 * SIDE), (SIDE, SIDE), *((HIDDEN + 1, self.width) for _ in self.branches)]

    def views(self, weights: np.ndarray) -> list[np.ndarray]:
        edges = np.cumsum([0, *(a * b for a, b in self.shapes())])
        return [weights[a:b].reshape(shape) for a, b, shape in zip(edges[:-1], edges[1:], self.shapes(), strict=True)]

    def start(self) -> np.ndarray:
        weights = np.zeros(sum(a * b for a, b in self.shapes()), np.float32)
        first = self.views(weights)[0]
        first[:] = np.random.default_rng(2).standard_normal(first.shape) / np.sqrt(len(first))
        return weights


def _places(words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place and id of all words, and around each the ids of its neighbours in the same text."""
    place = np.full(len(words.hashes), vocabulary.once)
    if len(vocabulary.known):
        slot = np.minimum(np.searchsorted(vocabulary.known, words.hashes), len(vocabulary.known) - 1)
        place = np.where(vocabulary.known[slot] == words.hashes, vocabulary.place[slot], place)
    leaves = vocabulary.width ** len(vocabulary.branches)
    ids = np.where(place < FREQUENT, place, FREQUENT + (place - FREQUENT) // leaves)
    text = words.text_of()
    at = np.arange(len(ids))
    around = np.full((len(ids), len(NEAR)), PAD)
    for i, step in enumerate(NEAR):
        other = np.clip(at + step, 0, len(ids) - 1)
        inside = (other == at + step) & (text[other] == text)
        around[inside, i] = ids[other[inside]]
    return place, ids, around


def _predict(views: list[np.ndarray], ids: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, hidden values, and weights of all groups and of the members of the word's group, with a column for each word."""
    one = np.ones((len(ids), 1), np.float32)
    inputs = np.concatenate((_VECTORS.take(around, axis=0).reshape(len(ids), -1), one), axis=1)
    hidden = np.concatenate((np.tanh(inputs @ views[0]), one), axis=1)
    out = views[1].T @ hidden.T
    out[SIDE:] += views[2].T[:, ids // SIDE]
    return inputs, hidden, out


def _steps(vocabulary: Vocabulary, views: list[np.ndarray], leaf: np.ndarray, hidden: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each step inside the classes, the weights of the branches and the branch taken."""
    for i, counts in enumerate(vocabulary.branches):
        node, branch = np.divmod(leaf // vocabulary.width ** (len(vocabulary.branches) - 1 - i), vocabulary.width)
        yield views[3 + i].T @ hidden.T + counts.T[:, node], branch


def _chosen(x: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """Log-probability of each column's choice."""
    x -= x.max(axis=0)
    return x[choice, np.arange(len(choice))] - np.log(np.exp(x).sum(axis=0))


def _error(x: np.ndarray, choice: np.ndarray, n: int) -> np.ndarray:
    """Slope of the loss by ``x``, in place."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    x[choice, np.arange(len(choice))] -= 1
    x /= n
    return x


def _log_likelihood(vocabulary: Vocabulary, weights: np.ndarray, place: np.ndarray, ids: np.ndarray, around: np.ndarray) -> np.ndarray:
    views = vocabulary.views(weights)
    _, hidden, out = _predict(views, ids, around)
    found = _chosen(out[:SIDE], ids // SIDE) + _chosen(out[SIDE:], ids % SIDE)
    deep = np.flatnonzero(place >= FREQUENT)
    for x, branch in _steps(vocabulary, views, place[deep] - FREQUENT, hidden[deep]):
        found[deep] += _chosen(x, branch)
    return found + np.where(place == vocabulary.once, vocabulary.one_of, 0)


def _descend(vocabulary: Vocabulary, weights: np.ndarray, speed: np.ndarray, place: np.ndarray, ids: np.ndarray, around: np.ndarray, rate: float) -> None:
    """One Adagrad step on a batch, in place."""
    views = vocabulary.views(weights)
    inputs, hidden, error = _predict(views, ids, around)
    _error(error[:SIDE], ids // SIDE, len(ids))
    _error(error[SIDE:], ids % SIDE, len(ids))
    of_group = np.zeros((len(ids), SIDE), np.float32)
    of_group[np.arange(len(ids)), ids // SIDE] = 1
    back = error.T @ views[1][:-1].T
    slopes = [hidden.T @ error.T, of_group.T @ error[SIDE:].T]
    deep = np.flatnonzero(place >= FREQUENT)
    within = hidden[deep]
    for i, (x, branch) in enumerate(_steps(vocabulary, views, place[deep] - FREQUENT, within)):
        _error(x, branch, len(ids))
        back[deep] += x.T @ views[3 + i][:-1].T
        slopes.append(within.T @ x.T)
    back *= 1 - hidden[:, :-1] ** 2
    slope = np.concatenate([s.ravel() for s in (inputs.T @ back, *slopes)])
    speed += slope**2
    weights -= rate * slope / np.sqrt(speed + 1e-8)


def arrange(hashes: np.ndarray, counts: np.ndarray, company: np.ndarray, n_once: int) -> Vocabulary:
    """Places for words with their counts and the mean ``company`` of their texts; ``n_once`` more words occur once."""
    order = np.argsort(hashes)
    # The last entry stands for all words that occur once.
    hashes, counts = hashes[order], np.append(counts[order], max(1, n_once))
    company = np.append(company[order], np.full((1, _LANES), 1 << 15), axis=0)
    ranked = np.argsort(-counts, kind="stable")
    place = np.empty(len(counts), np.int64)
    place[ranked[:FREQUENT]] = np.arange(min(FREQUENT, len(ranked)))
    rest = ranked[FREQUENT:]
    steps = 0
    while SIDE * BRANCHES**steps < len(rest):
        steps += 1
    width = next(n for n in range(1, BRANCHES + 1) if SIDE * n**steps >= len(rest))
    node, branches = np.zeros(len(rest), np.int64), []
    for i, n in enumerate([SIDE, *[width] * steps]):
        by = np.lexsort((company[rest, i % _LANES], node))
        rest, node = rest[by], node[by]
        begin = np.searchsorted(node, node)
        size = np.searchsorted(node, node, side="right") - begin
        node = node * n + (np.arange(len(rest)) - begin) * n // size
        if i:
            with np.errstate(divide="ignore"):
                branches.append(np.log(np.bincount(node, counts[rest], SIDE * width**i)).astype(np.float32).reshape(-1, width))
    place[rest] = FREQUENT + node
    return Vocabulary(hashes, place[:-1], int(place[-1]), -float(np.log(max(1, n_once))), branches)


def read_vocabulary(texts: DataFrame) -> Vocabulary:
    """All words that the texts have at least twice.

    A text's company is the mean of numbers drawn from its words' hashes, so
    texts with the same common words, as of one language, have nearly the same.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 32 << 20):
            words = find_words(*text_bytes(batch.column("text")))
            hashes, which, n = np.unique(words.hashes, return_inverse=True, return_counts=True)
            sums, size = [], np.diff(words.first)
            for lane in range(_LANES):
                total = np.zeros(len(words.hashes) + 1, np.int64)
                np.cumsum((words.hashes >> np.uint64(16 * lane)) & np.uint64(0xFFFF), out=total[1:])
                mean = np.diff(total[words.first]) // np.maximum(size, 1)
                sums.append(pa.array(np.bincount(which, np.repeat(mean, size), len(hashes)).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n, pa.int64()), *sums], ["word", "n", *lanes])

    lanes = [f"lane{i}" for i in range(_LANES)]
    found = texts.mapInArrow(count, ", ".join(f"{c} long" for c in ("word", "n", *lanes)))
    counts = checkpointed(found.groupBy("word").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in lanes)))
    often = counts.where("n > 1").select("word", "n", *((F.col(c) / F.col("n")).cast("int").alias(c) for c in lanes)).toArrow()
    word, n, *company = (c.to_numpy() for c in often.columns)
    return arrange(word.astype(np.int64).view(np.uint64), n.astype(np.int64), np.stack(company, axis=1), counts.where("n = 1").count())


def train(documents: DataFrame, *, text: str = "text", rounds: int = 1, rate: float = 0.1) -> tuple[Broadcast[Vocabulary], np.ndarray]:
    """The vocabulary and the weights, trained on every document in each round."""
    texts = packed(documents, text).select("text")
    found = read_vocabulary(texts)
    vocabulary, weights = documents.sparkSession.sparkContext.broadcast(found), found.start()
    for _ in range(rounds):
        begin = weights

        def fit(batches: Iterator[pa.RecordBatch], begin: np.ndarray = begin) -> Iterator[pa.RecordBatch]:
            own, speed, seen = begin.copy(), np.zeros_like(begin), 0
            for batch in slices(batches, "text", 2 << 20):
                place, ids, around = _places(find_words(*text_bytes(batch.column("text"))), vocabulary.value)
                for at in range(0, len(ids), BATCH):
                    cut = slice(at, at + BATCH)
                    _descend(vocabulary.value, own, speed, place[cut], ids[cut], around[cut], rate)
                seen += len(ids)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own), dtype=np.int32)), pa.array(own.astype(float) * seen), pa.array(np.full(len(own), seen))], ["at", "weight", "seen"])

        mean = texts.mapInArrow(fit, "at int, weight double, seen long").groupBy("at").agg((F.sum("weight") / F.sum("seen")).alias("weight"))
        found = mean.orderBy("at").collect()
        weights = np.array([r["weight"] for r in found], np.float32) if found else weights
    return vocabulary, weights


def score(documents: DataFrame, vocabulary: Broadcast[Vocabulary], weights: np.ndarray, *, text: str = "text") -> DataFrame:
    """Columns ``row`` (the input row), ``n_words`` and ``log_likelihood``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            words = find_words(*text_bytes(batch.column("text")))
            place, ids, around = _places(words, vocabulary.value)
            each = np.zeros(len(ids) + 1)
            for at in range(0, len(ids), BATCH):
                cut = slice(at, at + BATCH)
                each[at + 1 : at + 1 + BATCH] = _log_likelihood(vocabulary.value, weights, place[cut], ids[cut], around[cut])
            total = np.cumsum(each)[words.first]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.diff(words.first)), pa.array(np.diff(total))], ["row", "n_words", "log_likelihood"])

    rows = packed(documents, text)
    return rows.mapInArrow(run, rows.selectExpr("row", "0L as n_words", "0D as log_likelihood").schema)
