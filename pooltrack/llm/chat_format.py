"""Conversations as training text, with turns marked and losses masked.

The rows of a conversation are collected, sorted by turn, and adjacent turns
of one role are merged into one message. A message reads
``<|im_start|>role``, a new line, its texts with ``<|im_next|>`` between them,
and ``<|im_end|>``. Wherever a text holds ``<|`` itself, it is written as
``<|lt|>``, so no text can pass for a marker and every chat can be read back.
All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
OPENER, ESCAPED, NEW_LINE = "<|", "<|lt|>", "<|nl|>"

#: The role whose texts a model learns to write.
LEARNT = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit(OPENER), F.lit(ESCAPED))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit(ESCAPED), F.lit(OPENER))


def _split(text: Column, marker: str) -> Column:
    return F.split(text, rf"\Q{marker}\E", -1)


def merged_messages(turns: Column) -> Column:
    """``array<struct<role, texts>>`` of sorted ``turns``: one message per run of turns with equal roles."""
    first = F.filter(F.sequence(F.lit(0), F.size(turns) - 1),
                     lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))
    run = F.arrays_zip(first.alias("at"), F.concat(F.slice(first, 2, F.size(first)), F.array(F.size(turns))).alias("end"))
    return F.transform(run, lambda r: F.struct(
        F.get(turns, r["at"])["role"].alias("role"),
        F.transform(F.slice(turns, r["at"] + 1, r["end"] - r["at"]), lambda t: t["text"]).alias("texts")))


def _parts(message: Column) -> Column:
    """The message's markers and texts in order; ``loss`` is true for texts to learn from."""
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    opening = F.concat(F.lit(START), message["role"], F.lit("\n"))
    texts = F.transform(message["texts"], lambda text, i: F.array(
        part(F.when(i == 0, opening).otherwise(F.lit(NEXT)), F.lit(False)), part(text, message["role"] == LEARNT)))
    return F.concat(F.flatten(texts), F.array(part(F.lit(END), F.lit(False))))


def format_chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, chat, parts)``: each conversation's training text, whole and in parts with their loss mask.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns without a number come first, and those that share one are sorted by
    role and text. Null roles and texts count as empty ones. Repeated rows are
    turns like any other. Rows without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), text.alias("text"))
    chats = turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    marked = F.transform("turns", lambda t: F.struct(
        F.replace(escaped(t["role"]), F.lit("\n"), F.lit(NEW_LINE)).alias("role"), escaped(t["text"]).alias("text")))
    chats = chats.select("conv_id", marked.alias("turns")).select("conv_id", merged_messages(F.col("turns")).alias("messages"))
    chats = chats.select("conv_id", F.flatten(F.transform("messages", _parts)).alias("parts"))
    return chats.select("conv_id", F.array_join("parts.text", "").alias("chat"), "parts")


def read_turns(chat: Column) -> Column:
    """``array<struct<role, text>>``: the turns that a chat was formatted from."""
    def turns(message: Column) -> Column:
        role = F.substring_index(F.substr(message, F.lit(len(START) + 1)), "\n", 1)
        texts = _split(F.substr(message, F.length(role) + len(START) + 2), NEXT)
        name = unescaped(F.replace(role, F.lit(NEW_LINE), F.lit("\n")))
        return F.transform(texts, lambda text: F.struct(name.alias("role"), unescaped(text).alias("text")))

    messages = _split(chat, END)
    return F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), turns))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Sizes and digests of the turns and of the texts under the loss mask, as read back from ``chats``."""
    learnt = F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")
    turn = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    read = chats.select("conv_id", "chat", read_turns(F.col("chat")).alias("turns"), learnt.alias("learnt"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", turn), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"))
