"""Operators on shared text, against plain loops over small made-up documents."""

import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.llm.leaks import mark_leaks, remove_leaks
from mintwatch.llm.lines import PARTS, _keyed, _lines, _members, _near, document_lines, drop_later_lines
from mintwatch.llm.near_copies import drop_near_copies, near_copy_groups
from mintwatch.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, row string, n_words long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
STORY = [f"w{i % 41}x{i * 7 % 23}" for i in range(120)]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(at, n, change=()):
    return " ".join("changed" if i in change else STORY[i % 120] for i in range(at, at + n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, odd characters, empty, null and one long text."""
    return [
        prose(0, 60), prose(0, 60), prose(0, 60, {30}), None, "", "!!! ...", "É ß 漢字 " + prose(10, 30).upper(), "one", "one",
        prose(5, 50) + ".\n" + prose(70, 40), "x " * 30_000 + prose(70, 12), "\n\n" + prose(3, 9), prose(70, 40, {0, 39}) + "\none",
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)] + [(None, texts[0], None, None), (1, texts[1], "clash", 7)]
    return spark.createDataFrame(rows, SCHEMA)


def test_leaks_match_a_search_of_every_window(spark, documents, texts):
    items = [(1, prose(5, 14)), (2, prose(5, 12)), (3, "漢字"), (4, None), (5, "...")]
    found = mark_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).select("row.doc_id", "n_words", "spans", "items").collect()
    assert len(found) == len(texts) + 2
    windows = {tuple(w[k : k + 10]): set() for _, t in items for w in [words(t)] for k in range(max(1, len(w) - 9)) if w}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(str(item))
    for doc, n, spans, names in found:
        w = words(texts[doc or 0])
        hits = {k + j for v in windows for k in range(len(w) - len(v) + 1) if tuple(w[k : k + len(v)]) == v for j in range(len(v))}
        owners = set().union(*(o for v, o in windows.items() if any(tuple(w[k : k + len(v)]) == v for k in range(len(w) - len(v) + 1))))
        assert (n, names) == (len(w), sorted(owners))
        assert {i for s in spans for i in range(s["first"], s["last"] + 1)} == hits


def test_removing_leaks_leaves_other_text_alone(spark, documents, texts):
    out = remove_leaks(documents, spark.createDataFrame([(1, prose(8, 12))], "item_id long, text string"))
    assert out.columns == documents.columns
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert prose(8, 12) not in got[0] and got[0].startswith(prose(0, 8)) and got[0].endswith(prose(20, 40))
    assert [got[i] for i in (3, 4, 5, 7)] == [texts[i] for i in (3, 4, 5, 7)]


def test_near_copies_share_the_least_id(documents, texts):
    def bag(text):
        w = words(text)
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter([text or ""])

    bags = [bag(t) for t in texts]
    groups = {r["doc_id"]: r["group"] for r in near_copy_groups(documents).collect()}
    for i, a in enumerate(bags):
        alike = [j for j, b in enumerate(bags) if (a & b).total() >= 0.8 * (a | b).total()]
        assert groups[i] == min(alike)
    kept = [r["doc_id"] for r in drop_near_copies(documents).collect()]
    assert sorted(kept) == sorted(set(groups.values()))


@pytest.mark.parametrize(("variants", "changes", "copied", "classes"), [(150, 4, 1, 50), (300, 3, 4, 20)])
def test_close_pairs_are_found_in_a_crowd_of_similar_texts(spark, variants, changes, copied, classes):
    """Made-up variants of one text, too different from each other to be copies, each with one close copy."""
    draw, base = random.Random(5), [f"base{i}" for i in range(200)]
    texts = []
    for i in range(variants):
        own = list(base)
        for at in draw.sample(range(200), changes):
            own[at] = f"own{i}"
        copy = list(own)
        for at in draw.sample(range(200), copied):
            copy[at] = "copy"
        texts += [" ".join(own), " ".join(copy)]
    runs = [{tuple(w[i : i + 5]) for i in range(196)} for w in map(str.split, texts)]
    least = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j in range(i):
            if least[i] != least[j] and len(a & runs[j]) >= 0.8 * len(a | runs[j]):
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["group"] for r in near_copy_groups(documents).collect()}
    assert all(got[i] == got[i + 1] for i in range(0, len(texts), 2))
    assert all(least[group] == least[i] for i, group in got.items())
    assert len(set(least)) > classes
    assert sorted(r["doc_id"] for r in drop_near_copies(documents).collect()) == sorted(set(least))


def test_lines_match_a_comparison_of_all_pairs(documents, texts):
    seen, expected = [], {}
    for i, text in enumerate(texts):
        expected[i] = []
        for at, line in enumerate((text or "").split("\n")):
            own = set(words(line))
            if own and any(len(own & other) >= 0.8 * len(own | other) for other in seen):
                expected[i].append(at)
            if own:
                seen.append(own)
    got = {r["doc_id"]: r["removed"] for r in document_lines(documents).collect() if r["doc_id"] is not None}
    assert got == expected
    assert {r["doc_id"]: r["text"] for r in drop_later_lines(documents).collect()}[0] == texts[0]


def test_every_link_between_different_lines_is_counted(spark):
    """Made-up variants of one line: most match each other, not only the first."""
    draw, base = random.Random(7), [f"base{i}" for i in range(30)]
    lines = [" ".join(f"own{i}" if at in changed else word for at, word in enumerate(base)) for i in range(40) for changed in [draw.sample(range(30), i % 4)]]
    rows = [(i, f"{line}\n...\nalone{i}") for i, line in enumerate(lines)] + [(40, lines[3].upper()), (41, None)]
    sets = {frozenset(words(line)) for line in lines}
    got = {r["doc_id"]: r for r in document_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, line in enumerate(lines):
        own = set(words(line))
        assert got[i]["n_links"] == sum(own != other and len(own & other) >= 0.8 * len(own | other) for other in sets)
        assert len(got[i]["classes"]) == got[i]["n_lines"] == 2
    assert got[40]["classes"] == got[3]["classes"][:1] and got[40]["n_links"] == got[3]["n_links"] > 10
    assert (got[41]["classes"], got[41]["n_links"]) == ([], 0)


def test_long_unlike_lines_that_share_word_pairs_are_not_kept_as_pairs(spark):
    """Made-up lines of 150 words each, out of 600."""
    draw = random.Random(3)
    rows = [(i, " ".join(f"word{at}" for at in draw.sample(range(600), 150))) for i in range(300)]
    texts = _keyed(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    index = _lines(texts, 0.8).where("own is not null").withColumn("open", F.lit(True))
    entries = reduce(DataFrame.union, [_members(index, part) for part in range(PARTS)]).localCheckpoint()
    met = entries.toDF("spot", "a").join(entries.toDF("spot", "b"), "spot").where("a.line != b.line")
    assert met.count() > 1000
    assert met.where(_near(F.col("a"), F.col("b"), 0.8)).count() == 0


def test_plans_for_lines_hold_no_table_of_words(spark):
    """Every plan stays in the driver's memory for a while, and one with a large constant many times over."""
    texts = _keyed(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), "doc_id", "text")
    assert len(_lines(texts, 0.8)._jdf.queryExecution().toString()) < 100_000


def test_a_shared_passage_stays_in_the_first_document_only(spark):
    passage = prose(0, 30) + ". " + prose(30, 30) + "."
    rows = [(1, f"Own start here. {passage} Own end."), (2, f"Other start. {passage.upper()} Other end."), (3, None), (4, "short. text."), (5, passage + " | next")]
    got = {r["doc_id"]: (r["text"], r["first_docs"]) for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "text", "first_docs").collect()}
    assert got[1] == (rows[0][1], []) and got[3] == ("", []) and got[4][0] == rows[3][1]
    assert got[2] == ("Other start. Other end.", [1]) and STORY[3] not in got[5][0]


def test_passages_without_inner_punctuation(spark):
    """Made-up passages that no ASCII sentence end divides, in texts with different words around them."""
    long_clause = " ".join(f"w{i}q{i * i % 97}" for i in range(60))
    chinese = "".join("".join(chr(0x4E00 + (i * 37 + k * k * 11) % 900) for k in range(9)) + "。" for i in range(20))
    rows = [(i, f"own{i} begins here so {long_clause} and own{i} ends") for i in range(4)]
    rows += [(i, f"開始{chr(0x5B00 + i)}說，{chinese}其他{chr(0x5C00 + i)}文。") for i in range(4, 8)]
    rows += [(None, f"none{i} has {long_clause[:200]} too") for i in range(2)]
    done = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).select("row", "text", "first_docs").collect()
    got = {r["row"]["text"]: r for r in done}
    assert got[rows[0][1]]["text"] == rows[0][1] and got[rows[4][1]]["text"] == rows[4][1]
    for i in (1, 2, 3):
        left = got[rows[i][1]]["text"]
        assert left.startswith(f"own{i} begins here so") and left.endswith(f"own{i} ends") and len(left.split()) < 40
        assert got[rows[i][1]]["first_docs"] == [0]
    for i in (5, 6, 7):
        assert len(got[rows[i][1]]["text"]) < 40 and got[rows[i][1]]["first_docs"] == [4]


def test_runs_start_at_the_same_words_wherever_a_passage_stands():
    from mintwatch.llm.passages import _runs

    passage = prose(0, 90).encode()
    alone, moved = (set(_runs(np.frombuffer(text, np.uint8), np.array([0, len(text)]), 20)[1].tolist()) for text in (passage, b"some other words before it " + passage + b" and after"))
    assert len(alone & moved) > 5


@pytest.mark.parametrize("operator", [near_copy_groups, drop_near_copies, document_lines, drop_later_lines, remove_repeated_passages])
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
