"""Counts of the quality rules against plain loops, and their verdict on texts that no label was learned from."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mintwatch.llm.quality import SLOT_BITS, judge, learn
from mintwatch.llm.queries import quality_verdicts

#: Made up for the test: white space of all kinds, repeats that overlap, symbols and repeated lines.
ODD = ["", None, " \n\t", "a", "same\nsame\n\nsame \nother", "a " * 9, "a b c d e f g h " * 2, "#tag *x* 50% $5 & <b>|</b>", "é 漢字\x0bü\x0c🙂 x", "one\x85two three", "w " * 30_000]
ODD += [" ".join(f"w{i % 90}" for i in range(200)), " ".join(f"w{i}" for i in range(100)) + " w3 w4 w5 w6 w7 w8 w9 w10 w11 end"]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_plain_loops(spark):
    table = spark.createDataFrame([(i, text, "own", True) for i, text in enumerate(ODD + ODD[:3])], "doc_id long, text string, n_words string, kept boolean")
    done = judge(table, [0.0] * (1 << SLOT_BITS)).collect()
    assert len(done) == len(ODD) + 3
    for row in done:
        got = tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
        assert got == plain_counts(row["row"]["text"]), row["row"]["doc_id"]
        assert row["kept"] == (not row["base_failed"]) and row["row"]["n_words"] == "own"


def test_nothing_to_learn_from_keeps_every_sound_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    weights = learn(none, F.lit(True))
    assert set(weights) == {0.0} and judge(none, weights).collect() == []
    texts = spark.createDataFrame([(" ".join(f"w{i}" for i in range(50)),)], "text string")
    assert set(learn(texts, F.lit(None).cast("boolean"))) == {0.0}
    assert judge(texts, learn(texts, F.lit(False))).first()["kept"]


@pytest.fixture(scope="module")
def labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return documents.select("doc_id", "text").join(labels, "doc_id", "left")


def test_verdicts_on_texts_whose_label_was_not_used(spark, labelled):
    weights = learn(labelled, (F.col("quality") == 1) & (F.col("doc_id") % 2 == 0))
    unseen = judge(labelled.where("quality is not null and doc_id % 2 = 1"), weights).where("not base_failed")
    kept = {row["quality"]: row["kept"] for row in unseen.groupBy("row.quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.995 and kept[0] < 0.05


def test_every_document_gets_a_verdict(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    done = quality_verdicts(spark, folder)
    assert done.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert done.where("kept is null or base_failed is null").isEmpty()
