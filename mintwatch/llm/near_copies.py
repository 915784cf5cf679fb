"""Groups of near-equal documents by BagMinHash.

A text is the bag of its five-word runs, each weighing as often as it occurs.
Every run owns a random process of points for each doubling of the weight (up
to 1, 2, 4, ...); a text sees the points up to its own weight, and the earliest
point in each of the signature's slots is kept. Two texts agree in a slot with
a chance equal to their weighted Jaccard similarity. Points come in rising
order, so a text stops as soon as later ones can't change its signature.

Slots are cut into bands; texts that agree on a whole band are candidates, and
the exact similarity of their bags decides. First the members of a bucket are compared
with its hub, which joins most copies with one comparison each. Where a bucket then
still holds several classes, all its members of different classes are compared, in
blocks, so every candidate is settled. Only members outside the bucket's largest class
meet all others, so work grows with the bucket, unless most of it is in other classes.

Texts are long, so they are fetched only for pairs that agree in enough slots. With 20
bands of 4 slots, a pair of similarity 0.8 shares a band with a chance of 0.99997 and
agrees in too few slots with a chance of about 0.00001. Equal texts are always one
group; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintwatch.llm.components import merge_classes
from mintwatch.llm.frames import checkpointed
from mintwatch.llm.words import mix, shingles, slices, text_bytes

#: Members of a bucket are compared in blocks of about this many.
BLOCK = 512
#: About how many runs of words are paired at once, which bounds memory.
PAIRED = 1 << 19
#: A pair stays if it agrees in this many standard deviations fewer slots than expected.
SLACK = 4.5

_PAIR = ["a", "b", "label_a", "label_b"]
_PAIR_TYPE = ", ".join(f"{c} binary" for c in _PAIR)

_STEP = np.uint64(0x9E3779B97F4A7C15)


def bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of the different five-word runs of each text."""
    owner, hashes = shingles(data, offsets)
    _, first, weight = np.unique(mix(hashes + owner.astype(np.uint64) * _STEP), return_index=True, return_counts=True)
    return owner[first], hashes[first], weight


def signatures(owner: np.ndarray, hashes: np.ndarray, weight: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """BagMinHash signatures, one row of ``slots`` points for each text."""
    least = np.full(texts * slots, np.inf)
    limit = np.full(texts, np.inf)
    parts = []
    for level in range(int(weight.max(initial=1) - 1).bit_length() + 1):
        low = 0 if level == 0 else 1 << (level - 1)
        inside = np.flatnonzero(weight > low)
        parts.append((owner[inside], mix(hashes[inside] + np.uint64(level)), np.full(len(inside), max(low, 1)), weight[inside] - low))
    owner, seed, width, reach = (np.concatenate(p) for p in zip(*parts, strict=True))
    time, drawn = np.zeros(len(owner)), 0
    while len(owner):
        ahead = int(np.clip(1 << 14, len(owner), 64 * len(owner)) // len(owner))
        draw = mix(seed[:, None] + np.arange(drawn, drawn + ahead, dtype=np.uint64) * _STEP)
        wait = -np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width[:, None]
        wait[:, 0] += time
        when = np.cumsum(wait, axis=1)
        place = mix(draw ^ _STEP)
        seen = (when < limit[owner][:, None]) & ((place >> np.uint64(32)) % width[:, None].astype(np.uint64) < reach[:, None].astype(np.uint64))
        slot = owner[:, None] * slots + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(least, slot[seen], when[seen])
        limit = least.reshape(texts, slots).max(axis=1)
        time, drawn = when[:, -1], drawn + ahead
        going = time < limit[owner]
        owner, seed, width, reach, time = owner[going], seed[going], width[going], reach[going], time[going]
    return least.reshape(texts, slots)


def bag_similarity(a: tuple[np.ndarray, np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray, np.ndarray], texts: int) -> np.ndarray:
    """Weighted Jaccard similarity of text i of ``a`` and text i of ``b``."""
    keys = [mix(hashes + owner.astype(np.uint64) * _STEP) for owner, hashes, _ in (a, b)]
    _, at_a, at_b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    shared = np.bincount(a[0][at_a], np.minimum(a[2][at_a], b[2][at_b]), texts)
    return shared / (np.bincount(a[0], a[2], texts) + np.bincount(b[0], b[2], texts) - shared)


def _sketch(bands: int, rows: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            points = signatures(*bags(*text_bytes(batch.column("text"))), len(batch), bands * rows)
            parts = np.ascontiguousarray(points).view(np.uint64).reshape(len(batch), bands, rows)
            bucket = np.tile(np.arange(bands, dtype=np.uint64), (len(batch), 1))
            for i in range(rows):
                bucket = mix(bucket * _STEP + parts[:, :, i])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bucket.size + 1, bands, dtype=np.int32)), pa.array(bucket.view(np.int64).ravel()))
            marks = mix(parts.reshape(len(batch), bands * rows)).astype(np.uint8)
            marks = pa.array([row.tobytes() for row in marks], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("pick"), marks, lists], ["node", "pick", "marks", "buckets"])

    return run


def _enough(similarity: float, slots: int) -> float:
    """In how many slots a pair of this similarity agrees at least."""
    return slots * similarity - SLACK * (slots * similarity * (1 - similarity)) ** 0.5


def _promising(similarity: float, slots: int) -> callable:
    """Keep the pairs whose signatures, one byte for each slot, agree often enough."""
    enough = _enough(similarity, slots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (text_bytes(batch.column(c))[0].reshape(len(batch), slots) for c in ("marks_a", "marks_b"))
            yield batch.filter(pa.array((a == b).sum(axis=1) >= enough)).select(_PAIR)

    return run


def bag_overlaps(a: tuple[np.ndarray, np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray, np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Weighted Jaccard similarity of every text of ``a`` with every text of ``b``."""
    order = np.argsort(b[1])
    owner, hashes, weight = (part[order] for part in b)
    start, end = np.searchsorted(hashes, a[1]), np.searchsorted(hashes, a[1], side="right")
    met = end - start
    at_a = np.repeat(np.arange(len(met)), met)
    at_b = np.arange(len(at_a)) + np.repeat(start - np.cumsum(met) + met, met)
    shared = np.bincount(a[0][at_a] * shape[1] + owner[at_b], np.minimum(a[2][at_a], weight[at_b]), shape[0] * shape[1]).reshape(shape)
    return shared / (np.bincount(a[0], a[2], shape[0])[:, None] + np.bincount(owner, weight, shape[1]) - shared)


def _compare_blocks(similarity: float, slots: int) -> callable:
    """The labels of all similar texts among the ``members`` and ``others`` of each row, where they differ."""
    enough = _enough(similarity, slots)

    def links(members: pa.StructArray, others: pa.StructArray) -> Iterator[pa.RecordBatch]:
        marks = [text_bytes(side.field("marks"))[0].reshape(-1, slots) for side in (members, others)]
        labels = pa.concat_arrays([members.field("label"), others.field("label")]).dictionary_encode().indices.to_numpy()
        apart = labels[: len(members), None] != labels[None, len(members) :]
        hopeful = apart & (np.count_nonzero(marks[0][:, None] == marks[1][None], axis=2) >= enough)
        members, others = (side.take(pa.array(np.flatnonzero(hopeful.any(axis=axis)))) for side, axis in ((members, 1), (others, 0)))
        hopeful = hopeful[hopeful.any(axis=1)][:, hopeful.any(axis=0)]
        if not len(members):
            return
        bag = bags(*text_bytes(members.field("text")))
        step = max(1, PAIRED // len(bag[0]))
        for at in range(0, len(others), step):
            some = others.slice(at, step)
            alike = bag_overlaps(bag, bags(*text_bytes(some.field("text"))), (len(members), len(some))) >= similarity
            at_a, at_b = np.nonzero(alike & hopeful[:, at : at + step])
            yield pa.RecordBatch.from_arrays([members.field("label").take(pa.array(at_a)), some.field("label").take(pa.array(at_b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(side.values, side.offsets.to_pylist()) for side in (batch.column("members"), batch.column("others"))]
            for row in range(len(batch)):
                yield from links(*(values.slice(edges[row], edges[row + 1] - edges[row]) for values, edges in sides))

    return run


def _compare(similarity: float) -> callable:
    """Keep the pairs whose bags are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            a, b = (bags(*text_bytes(batch.column(c))) for c in ("text_a", "text_b"))
            yield batch.filter(pa.array(bag_similarity(a, b, len(batch)) >= similarity)).select(_PAIR)

    return run


def _texts(documents: DataFrame, text: str) -> DataFrame:
    """``node`` names a text, ``pick`` one of the documents that have it."""
    value = F.coalesce(F.col(text), F.lit(""))
    return documents.select(F.struct("*").alias("row"), F.unhex(F.md5(value.cast("binary"))).alias("node"), value.alias("text"))


def _members(crowd: DataFrame, *columns: str) -> DataFrame:
    """One row for each text and bucket that it shares with another text."""
    return crowd.select("node", "label", *columns, F.explode(F.array_compact("buckets")).alias("bucket"))


def _hub_pairs(crowd: DataFrame) -> DataFrame:
    """Members of each bucket with its hub: the one with the most company in all its buckets, which is the text that the others were copied from."""
    members = _members(crowd, "company")
    hubs = members.groupBy("bucket").agg(F.min(F.struct(-F.col("company"), "node", "label")).alias("hub"))
    met = members.join(hubs, "bucket").where("label != hub.label")
    a, b = F.struct("node", "label"), F.struct("hub.node", "hub.label")
    pairs = met.select(F.least(a, b).alias("x"), F.greatest(a, b).alias("y")).distinct()
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.label").alias("label_a"), F.col("y.label").alias("label_b"))


def _blocks(crowd: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``members`` and ``others`` in which all texts of a bucket meet that have different labels.

    Texts with the most common label of a bucket don't need to meet each other, so only the others meet every member.
    """
    members = _members(crowd, "marks")
    labels = members.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    mixed = labels.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    blocks = [F.ceil(n / BLOCK).cast("int") for n in (F.col("n"), F.col("n") - F.col("main.n"))]
    mixed = mixed.select("bucket", F.col("main.label").alias("main"), blocks[0].alias("rows"), blocks[1].alias("columns"))
    row, column = (F.pmod(F.xxhash64("node"), n).cast("int") for n in ("rows", "columns"))
    cell = lambda row, column, other: F.struct(row.alias("row"), column.alias("column"), F.lit(other).alias("other"))
    as_member = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda at: cell(row, at, False))
    as_other = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda at: cell(at, column, True))
    places = F.when(F.col("label") == F.col("main"), as_member).otherwise(F.concat(as_member, as_other))
    placed = members.join(mixed, "bucket").select("node", "label", "marks", "bucket", F.explode(places).alias("cell"))
    placed = placed.join(known, "node").select("bucket", "cell", F.struct("label", "marks", "text").alias("one"))
    sides = (F.collect_list(F.when(F.col("cell.other") == other, F.col("one"))).alias(name) for name, other in (("members", False), ("others", True)))
    return placed.groupBy("bucket", "cell.row", "cell.column").agg(*sides).select("members", "others")


def _with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Pairs with the value of each of their nodes."""
    return pairs.join(values.toDF("a", f"{name}_a"), "a").join(values.toDF("b", f"{name}_b"), "b")


def text_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8, bands: int = 20, rows: int = 4) -> DataFrame:
    """``node`` (the MD5 of a text), ``first`` (its least document id) and ``label`` (its group), one row for each different text."""
    texts = _texts(documents, text).select("node", F.xxhash64(F.col("row")[doc_id]).alias("pick"), F.col("row")[doc_id].alias("doc"), "text")
    kind = "node binary, pick long, marks binary, buckets array<long>"
    sketched = checkpointed(texts.select("node", "pick", "text").mapInArrow(_sketch(bands, rows), kind))
    nodes = sketched.dropDuplicates(["node"])
    members = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = members.join(crowded, "bucket").groupBy("node").agg(F.sum("n").alias("company"), F.map_from_entries(F.collect_list(F.struct("band", "bucket"))).alias("at"))
    places = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda band: F.col("at")[band])
    crowd = checkpointed(nodes.drop("buckets").join(shared.select("node", "company", places.alias("buckets")), "node"))
    known = checkpointed(texts.drop("doc").join(crowd.select("node", "pick"), ["node", "pick"]).dropDuplicates(["node", "pick"]).select("node", "text"))
    classes = crowd.select("node", F.col("node").alias("label"))
    met = _with_both(_hub_pairs(crowd.withColumn("label", F.col("node"))), crowd.select("node", "marks"), "marks")
    pairs = checkpointed(met.mapInArrow(_promising(similarity, bands * rows), _PAIR_TYPE))
    alike = _with_both(pairs, known, "text").mapInArrow(_compare(similarity), _PAIR_TYPE)
    classes = merge_classes(classes, checkpointed(alike.select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))))
    rest = _blocks(crowd.join(classes, "node"), known).mapInArrow(_compare_blocks(similarity, bands * rows), "a binary, b binary")
    classes = merge_classes(classes, checkpointed(rest.distinct()))
    first = texts.groupBy("node").agg(F.min("doc").alias("first"))
    return first.join(classes, "node", "left").select("node", "first", F.coalesce("label", "node").alias("label"))


def near_copy_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Each document's id with ``group``, the least id among its near copies."""
    groups = text_groups(documents, doc_id=doc_id, text=text, **options)
    least = groups.groupBy("label").agg(F.min("first").alias("group"))
    named = groups.join(least, "label").select("node", "group")
    return _texts(documents, text).select("node", F.col("row")[doc_id].alias(doc_id)).join(named, "node").select(doc_id, "group")


def drop_near_copies(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group: the one with the least id."""
    groups = text_groups(documents, doc_id=doc_id, text=text, **options)
    stay = groups.groupBy("label").agg(F.min(F.struct("first", "node")).alias("one")).select(F.col("one.node").alias("node"), F.col("one.first").alias("first"))
    rows = _texts(documents, text).select("row", "node").withColumn("id", F.xxhash64(F.col("row")[doc_id]))
    kept = rows.join(stay.select("node", F.xxhash64("first").alias("id")), ["node", "id"]).dropDuplicates(["node", "id"])
    return kept.select(*(F.col("row")[c].alias(c) for c in documents.columns))
