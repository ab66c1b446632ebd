"""Chat transcripts as single training strings, with a loss mask, in Spark expressions only.

The template marks turns with control strings that all begin with ``<|``::

    <|user|>first text<|next|>second text<|end|><|assistant|>answer<|end|>

Adjacent turns of one role share a block; ``<|next|>`` keeps them apart, so the original
turns can be read back. Where a text or a role name itself holds a control string, of this
template or of the common ``<s>``, ``[INST]`` and ``<<SYS>>`` templates, a backslash after
its first character defuses it; reading back removes that backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import bind, read_table

OPEN, CLOSE, NEXT, END = "<|", "|>", "<|next|>", "<|end|>"
#: What follows the first character of a control string, after any backslashes.
CONTROL_REST = r"(?=\||/?s>|/?INST\]|<?/?SYS>>)"


def escape(text: Column) -> Column:
    """Defuse control strings: ``[INST]`` becomes ``[\\INST]``, ``[\\INST]`` gets one more."""
    return F.regexp_replace(text, F.lit(r"([<\[])(\\*)" + CONTROL_REST), F.lit(r"$1\\$2"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"([<\[])\\(\\*)" + CONTROL_REST), F.lit("$1$2"))


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has conv_id, turn, role and text. Turns are sorted by turn, then role, then
    text; repeated rows are kept as turns of their own. A null role or text is empty, null
    turns come first, rows with a null conv_id form one conversation. ``loss_spans`` lists
    the code points (start, end exclusive) of each text of the role ``learn``.
    """
    empty = F.lit("")
    collected = turns.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))
        ).alias("turns")
    )
    # First turn of each run of one role.
    starts = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i).getField("role") != F.get("turns", F.greatest(i - 1, F.lit(0))).getField("role")),
    )

    def merged(first: Column) -> Column:
        def block(at: Column, k: Column) -> Column:
            upto = F.coalesce(F.get(first, k + 1), F.size("turns"))
            return F.struct(
                F.get("turns", at).getField("role").alias("role"),
                F.transform(F.slice("turns", at + 1, upto - at), lambda t: escape(t.getField("text"))).alias("texts"),
            )

        return F.transform(first, block)

    blocks = collected.select("conv_id", bind(starts, merged).alias("blocks"))

    # Each text is preceded by its block's opening or by the separator, and the last of a
    # block is followed by the end mark.
    def pieces(b: Column) -> Column:
        return F.transform(
            b.getField("texts"),
            lambda text, k: F.struct(
                F.when(k == 0, F.concat(F.lit(OPEN), escape(b.getField("role")), F.lit(CLOSE))).otherwise(F.lit(NEXT)).alias("before"),
                text.alias("text"),
                F.when(k == F.size(b.getField("texts")) - 1, F.lit(END)).otherwise(empty).alias("after"),
                (b.getField("role") == learn).alias("loss"),
            ),
        )

    parts = blocks.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("parts"))

    def advance(state: Column, p: Column) -> Column:
        start = state.getField("at") + F.char_length(p.getField("before"))
        end = start + F.char_length(p.getField("text"))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = state.getField("spans")
        return F.struct(
            (end + F.char_length(p.getField("after"))).alias("at"), F.when(p.getField("loss"), F.concat(spans, span)).otherwise(spans).alias("spans")
        )

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return parts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p.getField("before"), p.getField("text"), p.getField("after"))), "").alias("formatted"),
        F.aggregate("parts", none, advance, lambda s: s.getField("spans")).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted string was made from."""
    end, close, following = (rf"\Q{x}\E" for x in (END, CLOSE, NEXT))
    blocks = F.filter(F.split(formatted, end), lambda b: b != "")

    def turns(block: Column) -> Column:
        return bind(
            F.split(block, close, 2),
            lambda halves: F.transform(
                F.split(F.get(halves, F.lit(1)), following),
                lambda text: F.struct(
                    unescape(F.substring(F.get(halves, F.lit(0)), len(OPEN) + 1, 2**31 - 1)).alias("role"), unescape(text).alias("text")
                ),
            ),
        )

    return F.flatten(F.transform(blocks, turns))


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, joined."""
    return F.array_join(
        F.transform(
            spans, lambda s: unescape(F.substring(formatted, s.getField("start") + 1, s.getField("end") - s.getField("start")))
        ),
        "",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what reads back from the formatted string."""
    back = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    lines = F.transform("turns", lambda t: F.concat(t.getField("role"), F.lit("\n"), t.getField("text"), F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def conversation_training_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Formatted string and loss spans of every conversation."""
    return format_conversations(read_table(spark, source_dir, "conversations"))
