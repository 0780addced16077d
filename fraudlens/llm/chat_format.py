"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its reply is trainable. A turn is written as

    ### role: text</turn>

Marks inside a role or text are escaped with a backslash and come back exactly
on reading. A conversation that doesn't end with an assistant turn gets one
more example without a trainable part, so no turn is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN = "### "
CLOSE = "</turn>"
_ESCAPES = [("\\", "\\\\"), (OPEN, "#\\## "), (CLOSE, "<\\/turn>")]
_ROLE_ESCAPES = [*_ESCAPES, (": ", ":\\. ")]


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escaped(text: Column, role: bool = False) -> Column:
    """Text in which no mark of the template occurs."""
    return _replaced(text, _ROLE_ESCAPES if role else _ESCAPES)


def unescaped(text: Column, role: bool = False) -> Column:
    """The text that ``escaped`` was given."""
    return _replaced(text, [(new, old) for old, new in reversed(_ROLE_ESCAPES if role else _ESCAPES)])


def chat_examples(turns: DataFrame) -> DataFrame:
    """Training examples from the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``example_no``, ``text``, the trainable span
    ``loss_start`` and ``loss_end`` in characters (null where nothing is
    trainable), and ``whole``: whether it holds the whole conversation. Turns
    are taken by number, ties by role and text; null roles and texts are empty.
    """
    parts = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.concat(F.lit(OPEN), escaped(F.coalesce("role", F.lit("")), role=True), F.lit(": ")).alias("head"),
            escaped(F.coalesce("text", F.lit(""))).alias("body"),
        ).alias("t"),
    )
    talks = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    ends = "filter(sequence(1, size(turns)), i -> turns[i - 1].role = 'assistant' OR i = size(turns))"
    each = talks.select("conv_id", F.size("turns").alias("n"), "turns", F.posexplode(F.expr(ends)).alias("example_no", "last"))
    each = each.withColumn("target", F.expr("turns[last - 1]"))
    before = F.expr(f"array_join(transform(slice(turns, 1, last - 1), t -> concat(t.head, t.body, '{CLOSE}\\n')), '')")
    each = each.select("conv_id", "example_no", "target", (F.col("last") == F.col("n")).alias("whole"), F.concat(before, "target.head").alias("context"))
    start = F.when(F.col("target.role") == "assistant", F.length("context"))
    return each.select(
        "conv_id",
        "example_no",
        F.concat("context", "target.body", F.lit(CLOSE + "\n")).alias("text"),
        start.alias("loss_start"),
        (start + F.length("target.body")).alias("loss_end"),
        "whole",
    )


def chat_digest(examples: DataFrame) -> DataFrame:
    """What reading the examples back gives, one row per conversation.

    Turns come from the example that holds them all, the trainable text from
    each example's span in order.
    """
    reply = unescaped(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    talks = examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("whole"), F.col("text"))).alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("example_no", reply.alias("reply"))))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = F.transform(F.expr(f"filter(split(text, '{CLOSE}\\n'), t -> t != '')"), _read_turn)
    loss = F.array_join(F.expr("transform(replies, r -> r.reply)"), "")
    return talks.select("conv_id", turns.alias("turns"), loss.alias("loss"), "formatted_chars").select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _read_turn(turn: Column) -> Column:
    """Role and text of one written turn."""
    head = F.substring_index(F.substr(turn, F.lit(len(OPEN) + 1)), ": ", 1)
    body = F.substr(turn, F.length(head) + len(OPEN) + 3)
    return F.struct(unescaped(head, role=True).alias("role"), unescaped(body).alias("text"))
