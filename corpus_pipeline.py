"""Raw documents to training tokens, in five stages that each keep what the next one needs.

Every stage takes (spark, docs, folder) and returns a DataFrame with the columns
of ``documents``; the last one adds the tokens. ``run`` writes each result to the
cluster's shared folder and reads it again, so a later failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintwatch.llm.language import identify, learn, usual_bits
from mintwatch.llm.leaks import remove_leaks
from mintwatch.llm.lines import drop_later_lines
from mintwatch.llm.near_copies import drop_near_copies
from mintwatch.llm.queries import rank_file
from mintwatch.llm.tokens import tokenize
from mintwatch.sources.storage import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language found; drop texts without letters and those in a language that no label names."""
    found = identify(docs, learn(docs)).where((F.col("lang_pred") != "und") & (F.col("symbol_bits") <= usual_bits(docs)))
    return found.select(*((F.col("lang_pred") if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that match an earlier line of any document."""
    return drop_later_lines(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    return drop_near_copies(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of ``benchmark`` and keep the rest of the text."""
    return remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``n_tokens`` and ``ids`` (little-endian 32-bit token ids)."""
    own = [c for c in docs.columns if c not in ("n_tokens", "ids")]
    return tokenize(docs, rank_file()).select(*(F.col("row")[c].alias(c) for c in own), "n_tokens", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", remove_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the result of the last."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
