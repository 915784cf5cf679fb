"""Queues and graphs that span many tasks, made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from mintwatch.operators.clusters import components
from mintwatch.operators.ranges import in_ranges
from mintwatch.plans.stakers import exit_latencies
from tests.ledgers import ledger_from


@pytest.fixture
def many_ranges(spark):
    """Keeps small partitions apart, as large ones would be."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, "true")


def test_ranges_keep_the_order(spark, many_ranges):
    rows = in_ranges(spark.range(1000).select((F.col("id") * 7919 % 1000).alias("x"), F.lit(1).alias("y")), "y", "x")
    assert rows.select("range").distinct().count() > 1
    assert [r["x"] for r in rows.orderBy("range", "place").collect()] == list(range(1000))


@pytest.mark.parametrize("seed", range(3))
def test_exits_of_one_busy_vault(spark, many_ranges, seed):
    draw, rows, queue, waits = random.Random(seed), [], [], []
    for minute in range(600):
        amount = draw.randint(1, 9) * (100 if draw.random() < 0.02 else 1)
        when = f"2024-01-{1 + minute // 60:02d} 10:{minute % 60:02d}:00"
        if draw.random() < (0.5, 0.4, 0.7)[seed]:
            rows.append(("ethereum", when, "tok_ethereum", "vault", "exit", "TKN", str(amount)))
            queue.append([amount, minute])
            continue
        rows.append(("ethereum", when, "tok_ethereum", "exit", "h1", "TKN", str(amount)))
        while queue and amount:
            paid = min(amount, queue[0][0])
            amount, queue[0][0] = amount - paid, queue[0][0] - paid
            if not queue[0][0]:
                since = queue.pop(0)[1]
                days = minute // 60 - since // 60
                waits.append(days * 86400 + (minute % 60 - since % 60) * 60)
    waits += [None] * len(queue)
    got = [r["seconds"] for r in exit_latencies(ledger_from(spark, rows)).collect()]
    known = lambda seconds: sorted(s for s in seconds if s is not None)
    assert len(got) == len(waits) and known(got) == known(waits)


def plain_roots(links):
    root = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def graphs():
    draw = random.Random(5)
    path = list(range(200))
    draw.shuffle(path)
    yield "path in order", [(i, i + 1) for i in range(200)]
    yield "shuffled circle", list(zip(path, path[1:] + path[:1]))
    yield "hubs and pairs", [(0, i) for i in range(1, 300)] + [(299, 400), (500, 501), (501, 500), (600, 600)]
    yield "random", [(draw.randrange(400), draw.randrange(400)) for _ in range(250)]
    yield "none", []


@pytest.mark.parametrize("links", [pytest.param(links, id=name) for name, links in graphs()])
def test_components(spark, links):
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = plain_roots([link for link in links if link[0] != link[1]])
    assert len(got) == len(expected) and dict(map(tuple, got)) == expected
