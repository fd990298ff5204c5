"""Conversations as training texts, from messages made of typed content parts.

A message holds parts of type text, image, audio or document. Formatting flattens them in order:
texts are escaped, and every other part becomes a numbered placeholder, with its reference and the
tokens it will take in the model listed beside the text. Control strings look like ``<|name|>``;
inside texts each ``<|`` gets a backslash, and one that had backslashes gets one more, so reading
gives back the very text. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
ROLE_LINE = "<|role_line|>"
PARTS = "array<struct<type:string,text:string,ref:string,units:double>>"
#: Tokens for each unit of a part: an image's tile, a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 800.0}


def escaped(text: Column) -> Column:
    """The text without control strings; ``unescaped`` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """The parts of a message that is only a text; a null text is empty."""
    none = F.lit(None)
    part = F.struct(
        F.lit("text").alias("type"),
        F.coalesce(text.cast("string"), F.lit("")).alias("text"),
        none.cast("string").alias("ref"),
        none.cast("double").alias("units"),
    )
    return F.array(part).cast(PARTS)


def _placeholder(part: Column) -> Column:
    """What stands for a part that isn't text; one of unknown type is a document."""
    kind = F.when(part["type"].isin(*TOKENS_PER_UNIT), part["type"]).otherwise("document")
    return F.concat(F.lit("<|"), kind, F.lit("|>"))


def _content(parts: Column) -> Column:
    """All parts in a row. Neighbouring texts are escaped as one, as a control string could be split over them."""

    def add(seen: Column, part: Column) -> Column:
        is_text = F.coalesce(part["type"] == "text", F.lit(False))
        done = F.when(is_text, seen["done"]).otherwise(F.concat(seen["done"], escaped(seen["text"]), _placeholder(part)))
        text = F.when(is_text, F.concat(seen["text"], F.coalesce(part["text"], F.lit("")))).otherwise("")
        return F.struct(done.alias("done"), text.alias("text"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, add, lambda seen: F.concat(seen["done"], escaped(seen["text"])))


def _attachments(parts: Column) -> Column:
    """Type, reference and expanded tokens of the parts that aren't text, in order."""
    rate = F.lit(TOKENS_PER_UNIT["document"])
    others = F.filter(parts, lambda p: F.coalesce(p["type"], F.lit("")) != "text")

    def listed(p: Column) -> Column:
        per_unit = rate
        for kind, tokens in TOKENS_PER_UNIT.items():
            per_unit = F.when(p["type"] == kind, F.lit(tokens)).otherwise(per_unit)
        count = F.ceil(F.coalesce(p["units"], F.lit(1.0)) * per_unit)
        return F.struct(p["type"].alias("type"), p["ref"].alias("ref"), count.cast("long").alias("tokens"))

    return F.transform(others, listed)


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation from messages (conv_id, turn, role, parts).

    Returns conv_id, formatted, loss and attachments. ``loss`` lists, for each message of the role
    to learn from, its number in the conversation and where its content begins in its own stretch of
    the formatted text, and how long it is, in code points. Messages are ordered by turn, null
    first, then by role and content; repeated rows are repeated messages. A null role is empty.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    head = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(ROLE_LINE)), F.lit("\n"))
    content = F.coalesce(_content(F.col("parts")), F.lit(""))
    turns = messages.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            head.alias("head"),
            content.alias("content"),
            (role == learn_from).alias("learn"),
            _attachments(F.col("parts")).alias("attachments"),
        ).alias("message"),
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("m"))
    whole = F.array_join(F.transform("m", lambda m: F.concat(m["head"], m["content"], F.lit(END))), "")

    def place(m: Column, i: Column) -> Column:
        size = F.when(m["learn"], F.length(m["content"]))
        return F.struct(i.alias("message"), F.length(m["head"]).alias("start"), size.alias("length"))

    loss = F.filter(F.transform("m", place), lambda s: s["length"].isNotNull())
    attachments = F.flatten(F.transform("m", lambda m: m["attachments"]))
    return grouped.select("conv_id", whole.alias("formatted"), loss.alias("loss"), attachments.alias("attachments"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """conv_id, turns (role and text of each message) and learnt (all text under the loss mask), unescaped."""
    stretches = F.split("formatted", r"<\|im_end\|>\n")
    messages = F.slice(stretches, F.lit(1), F.size(stretches) - 1)

    def message(m: Column) -> Column:
        line = F.instr(m, "\n")
        role = F.replace(F.substring(m, F.lit(len(START) + 1), line - len(START) - 1), F.lit(ROLE_LINE), F.lit("\n"))
        return F.struct(
            unescaped(role).alias("role"), unescaped(F.substring(m, line + 1, F.length(m))).alias("text")
        )

    split = formatted.withColumn("messages", messages)
    learnt = F.transform(
        "loss", lambda s: unescaped(F.substring(F.get("messages", s["message"]), s["start"] + 1, s["length"]))
    )
    return split.select(
        "conv_id", F.transform("messages", message).alias("turns"), F.array_join(learnt, "").alias("learnt"), "formatted"
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), read them back, and digest what was read."""
    parts = messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = read_conversations(format_conversations(parts))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
