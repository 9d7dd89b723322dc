"""Conversations as training strings, with a loss mask.

Turns of a conversation are collected, sorted and written one after another:

    <|im_start|>user
    Hello<|im_end|>
    <|im_start|>assistant
    Hi<|im_next|>How can I help?<|im_end|>

Adjacent turns of one role share a block and are separated inside it, so the
turns can be read back exactly. Control strings inside texts are escaped by a
backslash after ``<``; ``unescape`` takes it away again.

A conversation is an array of pieces. Joined, they are the training string;
the pieces with ``learn`` set are the loss mask: the assistant's words alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text without control strings: ``<|`` becomes ``<\\|``, and a text
    that holds ``<\\|`` gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _role_name(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_from_name(name: Column) -> Column:
    plain = F.transform(F.split(unescape(name), r"\\\\", -1), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return F.array_join(plain, "\\")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``pieces`` and the ``formatted`` string.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out. Turns are ordered by number, then role and text, NULL first.
    A NULL role or text is empty. Repeated rows are turns of their own. Rows
    without ``conv_id`` form one conversation.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("__turns"))

    def mark(t: Column, i: Column) -> Column:
        """What stands between the text before and this one."""
        opened = F.concat(F.lit(START), _role_name(t["role"]), F.lit("\n"))
        same_role = F.get("__turns", i - 1)["role"] == t["role"]
        return F.when(i == 0, opened).when(same_role, F.lit(NEXT)).otherwise(F.concat(F.lit(END), opened))

    def piece(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    pieces = F.flatten(
        F.transform(
            "__turns",
            lambda t, i: F.array(piece(mark(t, i), F.lit(False)), piece(escape(t["text"]), t["role"] == LEARNED_ROLE)),
        )
    )
    return collected.select("conv_id", F.concat(pieces, F.array(piece(F.lit(END), F.lit(False)))).alias("pieces")).withColumn(
        "formatted", F.array_join(F.col("pieces.text"), "")
    )


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted string, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        cut = F.instr(block, "\n")
        texts = F.split(block.substr(cut + 1, F.length(block) - cut - len(END)), r"<\|im_next\|>", -1)
        role = _role_from_name(block.substr(F.lit(1), cut - 1))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its loss mask, both read
    back from the formatted output."""
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p["learn"]), lambda p: unescape(p["text"])), "")
    said = F.transform("__read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        format_conversations(turns)
        .withColumn("__read", parse_conversation(F.col("formatted")))
        .withColumn("__learned", learned)
        .select(
            "conv_id",
            F.size("__read").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
            F.length("__learned").cast("bigint").alias("loss_chars"),
            F.sha2("__learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
