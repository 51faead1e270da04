"""Chat transcripts as training text, with Spark expressions only.

A conversation's turns are collected into one sorted array.  Adjacent turns of one role share a
message, and each message reads::

    <|im_start|>ROLE<|im_sep|>TEXT<|im_sep|>NEXT TEXT<|im_end|>

A control string inside a role or text gets a backslash after its first character, so that it
stays ordinary text; reading a transcript back takes it out again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings with a meaning in this template or in other common ones.
CONTROL = [START, SEP, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_FIRST = "([<\\[])"
_REST = "(" + "|".join(re.escape(mark[1:]) for mark in CONTROL) + ")"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def _segment(text: Column, loss: Column | bool) -> Column:
    return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, formatted, segments``.  ``segments`` cuts ``formatted`` into pieces of
    text, each with its loss mask: true for the texts of ``trained_role``, false for other texts
    and all marks.  Turns without a number come first, those with the same number are ordered by
    role and text, repeated rows are repeated turns, null roles and texts are empty, a null ``conv_id`` is a conversation of its
    own, and other columns are ignored.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = filled.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get("turns", i - 1)["role"] != turn["role"])
        closes = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != turn["role"])
        return F.array(
            _segment(F.when(opens, F.concat(F.lit(START), escape(turn["role"]), F.lit(SEP))).otherwise(F.lit(SEP)), False),
            _segment(escape(turn["text"]), turn["role"] == trained_role),
            _segment(F.when(closes, F.lit(END)).otherwise(F.lit("")), False),
        )

    segments = ordered.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    messages = F.split(formatted, re.escape(END))
    messages = F.slice(messages, 1, F.size(messages) - 1)
    parts = F.transform(messages, lambda m: F.split(F.substr(m, F.lit(len(START) + 1)), re.escape(SEP)))
    spoken = F.transform(
        parts, lambda p: F.struct(unescape(p[0]).alias("role"), F.slice(p, F.lit(2), F.size(p) - 1).alias("texts"))
    )
    return F.flatten(
        F.transform(spoken, lambda m: F.transform(m["texts"], lambda t: F.struct(m["role"].alias("role"), unescape(t).alias("text"))))
    )


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
