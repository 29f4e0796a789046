"""Chat formatting: conversations as one string each, with the trained parts marked.

The turns of a conversation are collected, sorted by turn number and joined into::

    <|start|>user<|message|>first text<|next|>second text<|end|><|start|>assistant...

Neighbouring turns of one role share a ``<|start|>...<|end|>`` block. Control strings that
occur inside a text or a role are made harmless by a tilde after their first character
(``</s>`` becomes ``<~/s>``, and ``<~/s>`` becomes ``<~~/s>``), which `read_turns` takes out
again, so every text survives unchanged. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"

# Control strings of common chat templates: <|anything|>, <s>, </s>, [INST], [/INST].
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, rf"(<|\[)(~*){_CONTROL}", "$1~$2$3")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, rf"(<|\[)~(~*){_CONTROL}", "$1$2$3")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text",
                         trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` is ``formatted`` cut into ``struct<text, trained>`` pieces; those with
    ``trained`` true are the texts of ``trained_role``, and nothing else.

    Null texts and roles count as empty ones. Turns without a number come first; turns with
    equal numbers are ordered by role, then text, and repeated rows are kept. Rows with a
    null id form one conversation. Other columns are ignored. A conversation is one value of
    the result, so its turns meet in one task; different conversations do not.
    """
    ordered = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")))).alias("turns"))

    def segments_of(x: Column, i: Column) -> Column:
        before, after = (F.get(F.col("turns"), i + d)["role"] for d in (-1, 1))
        opening = F.when(before == x["role"], F.lit(NEXT)).otherwise(
            F.concat(F.lit(START), escape(x["role"]), F.lit(MESSAGE)))
        closing = F.when(after == x["role"], F.lit("")).otherwise(F.lit(END))
        pieces = ((opening, F.lit(False)), (escape(x["text"]), x["role"] == trained_role), (closing, F.lit(False)))
        return F.array(*(F.struct(t.alias("text"), m.alias("trained")) for t, m in pieces))

    return (ordered
            .select(conversation, F.flatten(F.transform("turns", segments_of)).alias("segments"))
            .select(conversation, F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: ``array<struct<role, text>>``."""
    def quoted(marker: str) -> str:
        return rf"\Q{marker}\E"

    def turns_of(block: Column) -> Column:
        parts = F.split(block, quoted(MESSAGE))
        texts = F.split(F.get(parts, F.lit(1)), quoted(NEXT))
        return F.transform(texts, lambda t: F.struct(
            unescape(F.substring(F.get(parts, F.lit(0)), len(START) + 1, 2**31 - 1)).alias("role"),
            unescape(t).alias("text")))

    blocks = F.filter(F.split(formatted, quoted(END)), lambda b: b != "")
    return F.flatten(F.transform(blocks, turns_of))


def trained_text(segments: Column) -> Column:
    """All text under the training mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per formatted conversation, counts and SHA-256 digests of what can be read back from it."""
    read = formatted.select(conversation, "formatted", read_turns(F.col("formatted")).alias("turns"),
                            trained_text(F.col("segments")).alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
