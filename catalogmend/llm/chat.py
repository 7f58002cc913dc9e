"""Chat formatting: conversations become training texts with a loss mask.

Everything is a Spark expression. The template is::

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi<|next|>there<|end|>

Neighbouring turns of one role share a ``<|turn|>`` block, with ``<|next|>`` between them.
Inside roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so no text can
hold a mark, and reading a formatted text gives back every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogmend.llm.arrays import bound, chunks, running_totals

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _merge(blocks: Column, turn: Column) -> Column:
    """Add a turn to the last block if the role is the same, else as a new block."""
    last = F.try_element_at(blocks, F.lit(-1))
    grown = F.struct(turn["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
    new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    return F.when(last["role"] == turn["role"], F.concat(F.slice(blocks, F.lit(1), F.size(blocks) - 1), F.array(grown))).otherwise(
        F.concat(blocks, F.array(new))
    )


def _join(blocks: Column, more: Column) -> Column:
    """Two lists of blocks as one; blocks of one role that meet become one block."""
    last, first = F.try_element_at(blocks, F.lit(-1)), F.try_element_at(more, F.lit(1))
    grown = F.struct(last["role"].alias("role"), F.concat(last["texts"], first["texts"]).alias("texts"))
    return F.when(
        last["role"] == first["role"],
        F.concat(F.slice(blocks, F.lit(1), F.size(blocks) - 1), F.array(grown), F.slice(more, F.lit(2), F.size(more))),
    ).otherwise(F.concat(blocks, more))


def piece(text: Column, learn: Column) -> Column:
    return F.struct(text.alias("text"), learn.alias("learn"))


def _pieces(block: Column, learn_role: str) -> Column:
    """A block as pieces of text, each with the mark whether the loss counts there."""
    learn = block["role"] == F.lit(learn_role)
    texts = F.transform(
        block["texts"],
        lambda text, n: F.array(piece(F.when(n > 0, F.lit(NEXT)).otherwise(F.lit("")), F.lit(False)), piece(text, learn)),
    )
    head = piece(F.concat(F.lit(TURN), block["role"], F.lit(TEXT)), F.lit(False))
    return F.concat(F.array(head), F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))


def format_chats(
    turns: DataFrame, id_col="conv_id", turn_col="turn", role_col="role", text_col="text", learn_role="assistant"
) -> DataFrame:
    """``conv_id, formatted, loss_spans``: one row per conversation.

    ``loss_spans`` holds ``start, end`` (code points, end exclusive) of each text of
    ``learn_role`` inside ``formatted``. A NULL role or text is empty. Turns are ordered by
    turn number, NULL first, then by role and text; repeated rows stay. Rows without a
    conversation id form one conversation. Other columns are ignored.
    """
    clean = turns.select(
        F.col(id_col).alias("conv_id"),
        F.struct(
            F.col(turn_col).alias("turn"),
            escape(F.coalesce(F.col(role_col), F.lit(""))).alias("role"),
            escape(F.coalesce(F.col(text_col), F.lit(""))).alias("text"),
        ).alias("turn"),
    )
    ordered = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    nothing = F.expr("CAST(array() AS ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>)")
    merged = bound(F.col("turns"), lambda all_turns: F.transform(chunks(all_turns), lambda part: F.aggregate(part, nothing, _merge)))
    blocks = ordered.select("conv_id", F.aggregate(merged, nothing, _join).alias("blocks"))
    pieces = blocks.select("conv_id", F.flatten(F.transform("blocks", lambda b: _pieces(b, learn_role))).alias("pieces"))

    def loss_spans(all_pieces: Column) -> Column:
        ends = running_totals(F.transform(all_pieces, lambda p: F.char_length(p["text"]).cast("long")))
        placed = F.zip_with(
            all_pieces, ends, lambda p, end: F.struct(p["learn"].alias("learn"), (end - F.char_length(p["text"])).alias("start"), end.alias("end"))
        )
        return F.transform(F.filter(placed, lambda p: p["learn"]), lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end")))

    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        bound(F.col("pieces"), loss_spans).alias("loss_spans"),
    )


def split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"), -1)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``."""

    def turns(parts: Column) -> Column:
        return bound(
            unescape(parts[0]),
            lambda role: F.transform(split(parts[1], NEXT), lambda t: F.struct(role.alias("role"), unescape(t).alias("text"))),
        )

    def block_turns(block: Column) -> Column:
        return bound(split(F.replace(F.replace(block, F.lit(TURN)), F.lit(END)), TEXT), turns)

    return F.flatten(F.transform(split(formatted, END + TURN), block_turns))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""

    def cut(text: Column, start: Column, end: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    def section(text: Column, spans: Column) -> Column:
        # Places are counted from the start of a text, so neighbouring spans are cut from a short part of it.
        first = F.get(spans, F.lit(0))["start"]
        part = cut(text, first, F.try_element_at(spans, F.lit(-1))["end"])
        return bound(part, lambda near: F.array_join(F.transform(spans, lambda s: unescape(cut(near, s["start"] - first, s["end"] - first))), ""))

    return bound(
        formatted,
        lambda text: bound(loss_spans, lambda spans: F.array_join(F.transform(chunks(spans), lambda some: section(text, some)), "")),
    )
