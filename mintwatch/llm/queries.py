"""Each operator applied to its whole table; all take (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and which items leaked."""
    from mintwatch.llm.leaks import mark_leaks

    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_leaks(documents, _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return marked.select(
        F.col("row")["doc_id"].alias("doc_id"),
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "items",
        "spans",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot along a Hilbert curve over language, source and size."""
    from mintwatch.llm.curve import assign_shards

    text = F.coalesce("text", F.lit(""))
    sizes = _table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = assign_shards(sizes, ["lang", "source", "size"], 40, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "lang", "source")


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds of them that aren't held out."""
    from mintwatch.llm.language import identify, learn

    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify(documents.select("doc_id", "text"), learn(documents.where(~held_out)))
    rows = found.select(F.col("row")["doc_id"].alias("doc_id"), "lang_pred", "score", "symbol_bits")
    return rows.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "symbol_bits")


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    from mintwatch.llm.tokens import tokenize

    done = tokenize(_table(spark, data_dir, "documents").select("doc_id", "text"), rank_file())
    return done.select(F.col("row")["doc_id"].alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the least id among its near copies."""
    from mintwatch.llm.near_copies import near_copy_groups

    return near_copy_groups(_table(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and which those are."""
    from mintwatch.llm.passages import remove_repeated_passages

    done = remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select(F.col("row")["doc_id"].alias("doc_id"), "n_removed", "first_docs", "text")


def matching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of lines, the lines (from 0) that match an earlier one, and the classes and links of its lines."""
    from mintwatch.llm.lines import document_lines

    return document_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-likelihood under a masked model of all documents, in total and for each word."""
    from mintwatch.llm.fluency import score, train

    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    done = score(documents, *train(documents))
    return done.select(F.col("row")["doc_id"].alias("doc_id"), "n_words", "log_likelihood", (F.col("log_likelihood") / F.greatest("n_words", F.lit(1))).alias("per_word"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's plain counts and whether it is kept, learned from the documents that ``labels`` call good."""
    from mintwatch.llm.quality import judge, learn

    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct().withColumn("good", F.lit(True))
    # Good ids grow with the documents, so they are never broadcast; hashing them spares the texts a sort.
    weights = learn(documents.join(good.hint("shuffle_hash"), "doc_id", "left"), F.col("good"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge(documents, weights).select(F.col("row")["doc_id"].alias("doc_id"), *counts, "base_failed", "kept", "score")
