"""Conversations as one training string each, with marks that texts cannot forge.

Every run of turns by one role becomes one block::

    <|turn|>role<|text|>first text<|next|>second text<|end|>

All marks begin with ``<|``. Wherever a role or text holds ``<``, any number of
backslashes and ``|``, it gets one more backslash, so ``<|`` never comes from
a text and taking one backslash away restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _piece(text: Column, loss: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, pieces``.

    ``pieces`` are the parts of ``formatted`` in order, each with its ``loss``
    mark: true for the texts of ``learned_role``, false for all else. Turns go
    by ``turn``, nulls first; turns of equal number by role, then text. A null
    role or text is empty. Rows without a ``conv_id`` form one conversation.
    Repeated rows are turns of their own. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def role(i: Column) -> Column:
        return F.get("turns", i)["role"]

    rows = rows.withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (role(i) != role(i - 1))))
    ends = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.size("turns")))
    blocks = F.zip_with("starts", ends, lambda a, b: F.slice("turns", a + 1, b - a))
    rows = rows.select("conv_id", blocks.alias("blocks"))

    def block(own: Column) -> Column:
        first = F.get(own, F.lit(0))
        texts = F.transform(own, lambda t, i: F.array(
            _piece(F.when(i == 0, F.concat(F.lit(TURN), escape(first["role"]), F.lit(TEXT)))
                   .otherwise(NEXT)),
            _piece(escape(t["text"]), t["role"] == learned_role)))
        return F.concat(F.flatten(texts), F.array(_piece(F.lit(END))))

    return (rows.select("conv_id", F.flatten(F.transform("blocks", block)).alias("pieces"))
            .select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "")
                    .alias("formatted"), "pieces"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    def quoted(mark: str) -> str:
        return mark.replace("|", r"\|")

    blocks = F.filter(F.split(formatted, quoted(END), -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, len(TURN) + 1, F.length(block)), quoted(TEXT), 2)
        return F.transform(F.split(F.get(parts, F.lit(1)), quoted(NEXT), -1), lambda text: F.struct(
            unescape(F.get(parts, F.lit(0))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from it.

    Digests of its turns and of the texts to learn let two exports be compared
    without moving the texts.
    """
    rows = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    written = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]),
                                       lambda p: unescape(p["text"])), "")
    return (rows.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars")))
