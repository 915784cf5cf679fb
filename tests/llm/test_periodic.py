"""Runs of repeated words against a plain search, on texts made up for the test."""

import random
import re

import numpy as np
import pytest

from mintwatch.llm.periodic import PRIME, collapse_runs, transform


def plain_runs(words):
    """All runs (start, length, period), by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(24, 3 * q):
                found.setdefault((start, length), q)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def plain_collapse(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def texts():
    draw = random.Random(3)
    made = ["", " \n", "a", "a " * 23, "a " * 24, "a\t" * 500, "a b " * 12 + "a", "é\x0bü " * 40 + "ü"]
    for size in (30, 80, 300, 900):
        for letters in ("ab", "abc", "abcdefghijklmnop"):
            words = []
            while len(words) < size:
                phrase = [draw.choice(letters) for _ in range(draw.choice((1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 40)))]
                words += phrase * draw.choice((1, 1, 2, 3, 4, 9)) + phrase[: draw.randrange(len(phrase) + 1)]
            made.append(" ".join(words))
    morse = [bin(i).count("1") % 2 for i in range(2048)]  # repeats no stretch three times, but hashes modulo a power of two collide
    made.append(" ".join("xy"[i] for i in morse))
    made.append("p " * 700 + "q " + "p " * 700)
    return made


def test_runs_equal_a_plain_search(spark):
    made = texts()
    rows = [(i, text) for i, text in enumerate(made)] + [(len(made), None), (len(made), "a " * 30)]
    table = spark.createDataFrame([(i, text, "kept", 1) for i, text in rows], "doc_id long, text string, runs string, n_words int").repartition(3)
    done = collapse_runs(table).collect()
    assert len(done) == len(rows)
    assert {row["row"]["runs"] for row in done} == {"kept"}
    for row in done:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["row"]["text"] or "")
        expected = plain_runs(words)
        assert [tuple(run) for run in row["runs"]] == expected, row["row"]["doc_id"]
        assert row["n_words"] == len(words)
        assert row["collapsed"] == plain_collapse(words, expected)


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_shorter_runs_are_refused(spark):
    with pytest.raises(ValueError):
        collapse_runs(spark.createDataFrame([], "text string"), min_words=10)


@pytest.mark.parametrize("n", [1, 2, 8, 64])
def test_transform_multiplies_polynomials(n):
    rng = np.random.default_rng(n)
    a, b = rng.integers(0, PRIME, (2, 3, n)).astype(np.uint64)
    product = transform(transform(a) * transform(b) % np.uint64(PRIME), inverse=True)
    for row, x, y in zip(product.tolist(), a.tolist(), b.tolist(), strict=True):
        assert row == [sum(x[i] * y[(k - i) % n] for i in range(n)) % PRIME for k in range(n)]
