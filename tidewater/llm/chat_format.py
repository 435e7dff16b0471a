"""Chat formatting: typed content parts become one training text per conversation.

A turn's content is an ordered list of parts. Text parts are escaped and written out; image, audio
and document parts become placeholders, while their references and token costs are recorded in the
same order. Control strings all begin with ``<|``, which never occurs in escaped text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Tokens that a model spends on one unit: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
PART_TYPE = "struct<type:string,text:string,ref:string,units:double>"

# Strings that this template or the tokenizers of common chat models treat as control strings.
# None holds a further "<" or "[", so escaping one can't make or break another.
_OPEN, _REST = r"(<|\[)", r"(\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, after those that are there already."""
    return F.regexp_replace(text, _OPEN + r"(\\*)" + _REST, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped control string; undoes ``escape``."""
    return F.regexp_replace(text, _OPEN + r"(\\*)\\" + _REST, r"$1$2$3")


def text_part(text: Column) -> Column:
    """A content list with one text part; null text counts as empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))


def _visit(part: Column) -> Column:
    """What stands in the text for one part."""
    written = F.coalesce(escape(part["text"]), F.lit(""))
    for kind in TOKENS_PER_UNIT:
        written = F.when(part["type"] == kind, F.lit(f"<|{kind}|>")).otherwise(written)
    return written


def _tokens(part: Column) -> Column:
    cost = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        cost = F.when(part["type"] == kind, F.lit(tokens)).otherwise(cost)
    return F.ceil(F.coalesce(part["units"], F.lit(1.0)) * cost)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    Returns ``formatted``, ``loss_spans`` (start from 1 and length, in characters, of everything an
    assistant says) and ``attachments`` (type, reference, tokens) in order. Turns follow their
    number, those without one come last, and equal numbers follow role and content. A null role is
    empty; null parts say nothing; a part of an unknown type counts as text. Rows without a
    ``conv_id`` form one conversation. Repeated rows are turns of their own. Further columns are
    left out. No rows give no rows.
    """
    attached = F.filter(F.col("parts"), lambda p: p["type"].isin(*TOKENS_PER_UNIT))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(F.array_join(F.transform("parts", _visit), ""), F.lit("")).alias("content"),
        F.coalesce(F.transform(attached, lambda p: F.struct(p["type"], p["ref"], _tokens(p).alias("tokens"))),
                   F.expr("array()")).alias("attachments"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    rows = rows.select("*", head.alias("head"), F.concat("head", "content", F.lit(END)).alias("segment"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "content")
    rows = rows.select(
        "*", F.row_number().over(in_order).alias("place"),
        F.sum(F.length("segment")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("stop"))
    start = F.col("stop") - F.length("segment") + F.length("head") + 1
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("content").alias("length")))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "place", "segment", span.alias("span"), "attachments"))).alias("turns"))
    return whole.select(
        "conv_id", F.array_join("turns.segment", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of role and text, unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda s: s != "")
    said = F.transform(pieces, lambda s: F.split(F.substring(s, len(TURN) + 1, 2_000_000_000), r"<\|says\|>"))
    return F.transform(said, lambda t: F.struct(unescape(t[0]).alias("role"), unescape(t[1]).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format turns of plain ``text`` and digest what can be read back from the result.

    Per conversation: the number of turns, SHA-256 of every role and text each ended by a line feed,
    length and SHA-256 of the text under the loss mask, and the length of the formatted text.
    """
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(
            F.col("formatted").substr(s["start"].cast("int"), s["length"]))), "").alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
