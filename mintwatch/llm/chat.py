"""Conversations as training text that reads back exactly.

A turn is ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` with a
line break. Each turn is first written as it is and read back by the parser.
Where that doesn't return the same turn, because its text or role holds control
strings or something that looks escaped, the turn is written escaped instead:
``<|`` in texts gets a backslash in between (``<\\|``, one more if there are some
already), and roles use percent codes. The parser always removes escapes, so it
needs no flag.

Null roles and texts count as empty. Turns sort by turn number; equal numbers
by role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_ROLE_CODES = (("%", "%25"), ("\n", "%0A"), ("<|", "%3C|"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    for plain, code in _ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, code in reversed(_ROLE_CODES):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_start\|>")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece))
        return F.struct(_unescape_role(role).alias("role"), unescape(F.substring_index(body, END, 1)).alias("text"))

    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_chats(turns: DataFrame, *, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text", learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and the ``loss_spans`` (start, length) that hold text to learn."""
    said = turns.select(
        F.col(conversation).alias("chat"), F.col(order).alias("at"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    same = parse(_written(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    written = said.withColumn("same", same).select(
        "chat", "at", "role", "text",
        F.when(F.col("same"), F.col("role")).otherwise(_escape_role(F.col("role"))).alias("head"),
        F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("body"),
    ).withColumn("piece", _written(F.col("head"), F.col("body")))
    so_far = Window.partitionBy("chat").orderBy("at", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = written.withColumn("start", F.sum(F.length("piece")).over(so_far) - F.length("piece"))
    body = F.struct((F.col("start") + len(START) + F.length("head") + 1).alias("start"), F.length("body").alias("length"))
    return placed.groupBy("chat").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "piece"))), lambda p: p["piece"]), "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("role") == learn_from, body))).alias("loss_spans"),
    ).withColumnRenamed("chat", conversation)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order, without escapes."""
    spans = F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"])))
    return F.array_join(spans, "")
