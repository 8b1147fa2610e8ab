"""Chat formatting: conversations with typed content parts as one training text each.

Every turn is a list of parts. A visitor turns text parts into escaped text and
images, audio and documents into placeholders, in order, and records what each
placeholder stands for and how many tokens it will expand to. The template
``<|im_start|>role, newline, content, <|im_end|>, newline`` marks the turns; the loss
mask covers what the assistant says.

A text can never forge a mark: every ``<|`` in it gets a ``~`` in between, and texts that
already look like that get one more, so reading back restores them exactly.

Null texts and roles count as empty, a conversation's rows are ordered by turn and
then by role and text, and repeated rows are repeated turns. Everything is DataFrame
expressions.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet.session import shared_path

START, END = "<|im_start|>", "<|im_end|>\n"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
PART_TYPE = "array<struct<kind:string,text:string,ref:string,tokens:int>>"
"""A text part has ``text``; the other kinds have ``ref``, where the attachment lies, and the ``tokens`` it expands to."""


def text_parts(text: Column) -> Column:
    """Plain text as a list with one part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens"))).cast(PART_TYPE)


def escape(text: Column) -> Column:
    """Break up control strings so that ``<|`` never occurs."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(~*)\|", r"<~$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    # A doubled backslash is set aside while \n is read.
    aside = F.replace(role, F.lit("\\\\"), F.lit("<|"))
    return unescape(F.replace(F.replace(aside, F.lit("\\n"), F.lit("\n")), F.lit("<|"), F.lit("\\")))


def _flattened(parts: Column) -> Column:
    """The parts as one text. Neighbouring text parts are escaped together, so that they can't form a mark where they meet."""
    def visit(seen: Column, part: Column) -> Column:
        shown = F.lit(None).cast("string")
        for kind, placeholder in PLACEHOLDERS.items():
            shown = F.when(part["kind"] == kind, F.lit(placeholder)).otherwise(shown)
        text = F.coalesce(part["text"], F.lit(""))
        return F.struct(F.when(shown.isNull(), seen["done"]).otherwise(F.concat(seen["done"], escape(seen["text"]), shown)).alias("done"),
                        F.when(shown.isNull(), F.concat(seen["text"], text)).otherwise(F.lit("")).alias("text"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(F.coalesce(parts, F.array().cast(PART_TYPE)), start, visit, lambda seen: F.concat(seen["done"], escape(seen["text"])))


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PART_TYPE``). Returns
    ``conv_id``, ``formatted``, ``loss_spans`` (start and length of trained text, in code
    points) and ``attachments`` (turn number, kind, ref and tokens, in order).
    """
    placed = lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens"))
    flat = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), _flattened(F.col("parts")).alias("content"),
        F.transform(F.filter("parts", lambda p: p["kind"].isin(*PLACEHOLDERS)), placed).alias("attached"))
    flat = flat.withColumns({"shown": F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"), "content", F.lit(END)), "trained": F.col("role") == trained_role})
    chats = flat.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", "role", "shown", "trained", F.length("shown").alias("length"), F.length("content").alias("spoken"), "attached"))).alias("turns"))
    span = lambda at, t: F.struct((at + t["length"] - t["spoken"] - len(END)).alias("start"), t["spoken"].alias("length"))
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda a, t: F.struct((a["at"] + t["length"]).alias("at"), F.when(t["trained"], F.array_append(a["spans"], span(a["at"], t))).otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    attachments = F.flatten(F.transform("turns", lambda t, i: F.transform(t["attached"], lambda p: F.struct(
        i.alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))))
    return chats.select("conv_id", F.array_join(F.transform("turns", lambda t: t["shown"]), "").alias("formatted"), spans.alias("loss_spans"), attachments.alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``, unescaped."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    pieces = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    return F.transform(pieces, lambda p: F.struct(
        _unescape_role(F.substring(p, F.lit(len(START) + 1), F.instr(p, "\n") - len(START) - 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text")))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def write_chats(chats: DataFrame) -> DataFrame:
    """Write formatted chats to a new folder below the shared one and read them back."""
    path = posixpath.join(shared_path(chats.sparkSession, "chats"), uuid.uuid4().hex)
    chats.write.option("compression", "zstd").parquet(path)
    return chats.sparkSession.read.parquet(path)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, write them, and describe what the written texts hold.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    chats = write_chats(format_chats(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))))
    chats = chats.withColumns({"turns": read_turns(F.col("formatted")), "trained": trained_text(F.col("formatted"), F.col("loss_spans"))})
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
