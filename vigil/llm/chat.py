"""Chat logs to training text: events folded into messages, messages rendered with a template.

A chat service logs what happens, not what was said in the end: a message
begins, arrives in deltas, is edited or generated anew. ``final_messages``
replays these events per conversation; ``format_conversations`` renders each
conversation as one text with a loss mask over the assistant's part, and
``read_formatted`` turns such a text back into its messages.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings
inside roles and texts are made harmless by a backslash after their first
character, and a string that already has backslashes there gets one more, so
escaping can always be undone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat tokenizers turn into control tokens.
CONTROL = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_HEAD = "([" + "".join(re.escape(c) for c in sorted({s[0] for s in CONTROL})) + "])"
_REST = r"(?=\\*(?:" + "|".join(re.sub(r"([\[\]|])", r"\\\1", s[1:]) for s in CONTROL) + "))"


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` gives it back."""
    return F.regexp_replace(text, F.lit(_HEAD + _REST), F.lit(r"$1\\"))


def unescape(text: Column) -> Column:
    """The text that was given to ``escape``."""
    return F.regexp_replace(text, F.lit(_HEAD + r"\\" + _REST), F.lit("$1"))


def final_messages(events: DataFrame) -> DataFrame:
    """Replay a chat log: (conv_id, seq, message_id, kind, role, text) to (conv_id, position, role, text).

    Events count in the order of ``seq``. Their kinds are

    - ``begin``: the message exists from here on, with this role and first text
    - ``delta``: more text at its end
    - ``edit``: this text instead of all before
    - ``regenerate``: all text before is discarded; deltas follow
    - ``delete``: as if the message had never been

    A message takes the place of its first event and the role of the first event
    that has one. Null texts add nothing; a null role becomes the empty string.
    Events delivered twice (equal in every column) count once; events of other
    kinds, or without a conversation, message or ``seq``, are ignored.

    Messages are put together one by one before conversations are, so a very
    long conversation is spread over many tasks.
    """
    known = events.filter(
        F.col("kind").isin("begin", "delta", "edit", "regenerate", "delete")
        & F.col("conv_id").isNotNull() & F.col("message_id").isNotNull() & F.col("seq").isNotNull())
    restarts = F.when(F.col("kind").isin("edit", "regenerate", "delete"), F.col("seq"))
    log = known.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("first_seq"),
        F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"),
        F.max(restarts).alias("restart"),
        F.max(F.struct("seq", (F.col("kind") == "delete").alias("gone")))["gone"].alias("gone"),
        F.array_sort(F.collect_set(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"), "kind"))).alias("log"))
    counted = F.filter("log", lambda e: F.col("restart").isNull() | (e["seq"] >= F.col("restart")))
    text = F.array_join(F.transform(
        counted, lambda e: F.when(e["kind"].isin("begin", "delta", "edit"), e["text"]).otherwise("")), "")
    order = Window.partitionBy("conv_id").orderBy("first_seq", "message_id")
    return log.filter(~F.col("gone")).select(
        "conv_id", F.row_number().over(order).alias("position"), F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"))


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text, and ``loss_mask`` with what a model should learn to say.

    ``messages`` has (conv_id, position, role, text). The mask lists start and
    length, in characters of the formatted text from 0, of every text whose role
    is ``learn_from``; marks and other roles are never in it.
    """
    turn = messages.select("conv_id", "position", "role", escape(F.col("role")).alias("name"), escape(F.col("text")).alias("said"))
    turn = turn.withColumn("turn", F.concat(F.lit(START), "name", F.lit(SEPARATOR), "said", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = (F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0))
             + F.length("name") + len(START) + len(SEPARATOR))
    span = F.struct(start.cast("long").alias("start"), F.length("said").cast("long").alias("length"))
    placed = turn.withColumn("span", F.when(F.col("role") == learn_from, span))
    return placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "turn"))).alias("turns"),
        F.array_sort(F.collect_list("span")).alias("loss_mask"),
    ).select("conv_id", F.array_join(F.col("turns.turn"), "").alias("formatted"), "loss_mask")


def read_formatted(formatted: Column) -> Column:
    """The messages of a formatted conversation: an array of (role, text)."""
    turns = F.slice(F.split(formatted, re.escape(START)), 2, 1 << 30)

    def message(turn: Column) -> Column:
        parts = F.split(F.substring(turn, F.lit(1), F.length(turn) - len(END)), re.escape(SEPARATOR))
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(turns, message)


def masked_text(formatted: Column, mask: Column) -> Column:
    """All text under a loss mask, as it was said."""
    return F.array_join(F.transform(mask, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
