"""Conversations as training text, built and read back with Spark expressions only.

``format_conversations`` sorts the turns of each conversation, merges adjacent
turns of one role into a block and renders the blocks with instruction marks::

    <<SYS>>Be brief.<</SYS>>[INST]Hello[TURN]Anyone there?[/INST]<s>Yes.</s>

``[TURN]`` parts the texts of merged turns, so each turn can be read back.  A
text that itself holds a control string gets one backslash after the string's
first bracket (``</s>`` becomes ``<\\/s>``, and ``<\\/s>`` becomes ``<\\\\/s>``);
taking one backslash away restores it.

A conversation becomes one row, so its turns are grouped in one task; memory is
bounded by the longest conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opening and closing mark of a block, by role; other roles are named in the block.
MARKS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_ROLE, OTHER_TEXT, OTHER_END = "[ROLE]", "[TEXT]", "[/ROLE]"
NEXT_TURN = "[TURN]"

#: What follows the first bracket, and any backslashes, of a control string.
_TAIL = r"(?=/?(?:INST|ROLE|TEXT|TURN)\]|/?s>|</?SYS>>)"
_BLOCK = (r"(?s)<<SYS>>.*?<</SYS>>|\[INST\].*?\[/INST\]|<s>.*?</s>"
          r"|\[ROLE\].*?\[/ROLE\]")


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` restores it."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _TAIL, "$1$2")


def _merged(turns: Column) -> Column:
    """Blocks (role, texts) of adjacent turns with one role."""

    def add(blocks: Column, turn: Column) -> Column:
        last = F.get(blocks, F.size(blocks) - 1)
        grown = F.struct(last["role"].alias("role"),
                         F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        fresh = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return F.when(last["role"] == turn["role"],
                      F.concat(F.slice(blocks, F.lit(1), F.size(blocks) - 1), F.array(grown)),
                      ).otherwise(F.concat(blocks, F.array(fresh)))

    empty = F.array().cast("array<struct<role:string,texts:array<string>>>")
    return F.aggregate(turns, empty, add)


def _by_role(role: Column, side: int, other: Column) -> Column:
    mark = other
    for name, marks in MARKS.items():
        mark = F.when(role == name, F.lit(marks[side])).otherwise(mark)
    return mark


def _pieces(blocks: Column) -> Column:
    """The formatted text in pieces (text, loss); loss marks what a model learns to write."""

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def render(block: Column) -> Column:
        role, no = block["role"], F.lit(False)
        opening = _by_role(role, 0, F.concat(F.lit(OTHER_ROLE), escape(role), F.lit(OTHER_TEXT)))
        texts = F.flatten(F.transform(block["texts"], lambda text, i: F.array(
            piece(F.when(i > 0, F.lit(NEXT_TURN)).otherwise(F.lit("")), no),
            piece(escape(text), role == "assistant"))))
        return F.concat(F.array(piece(opening, no)), texts,
                        F.array(piece(_by_role(role, 1, F.lit(OTHER_END)), no)))

    return F.flatten(F.transform(blocks, render))


def _loss_spans(pieces: Column) -> Column:
    """Start and end (exclusive), in code points, of each piece under the loss mask."""

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece["text"])
        span = F.struct(state["at"].alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            piece["loss"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(pieces, start, step, lambda state: state["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: conv_id, ``formatted`` text and ``loss_spans``.

    ``turns`` has conv_id, turn, role and text.  Turns sort by turn (NULL
    first), then role and text, so rows that repeat a turn all stay and the
    result does not depend on row order.  A NULL role or text counts as empty,
    a NULL conv_id is a conversation of its own, and other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    blocks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", _merged(F.col("turns")).alias("blocks"))
    pieces = blocks.select("conv_id", _pieces(F.col("blocks")).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        _loss_spans(F.col("pieces")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) in a formatted conversation, as an array."""

    def inside(block: Column, opening: Column | str, closing: str) -> Column:
        skip = F.length(F.lit(opening) if isinstance(opening, str) else opening)
        return F.substring(block, skip + 1, F.length(block) - skip - len(closing))

    def texts(role: Column, body: Column) -> Column:
        return F.transform(F.split(body, r"\[TURN\]", -1), lambda text: F.struct(
            role.alias("role"), unescape(text).alias("text")))

    def read(block: Column) -> Column:
        name = F.regexp_extract(block, r"(?s)^\[ROLE\](.*?)\[TEXT\]", 1)
        turns = texts(unescape(name), inside(
            block, F.concat(F.lit(OTHER_ROLE), name, F.lit(OTHER_TEXT)), OTHER_END))
        for role, (opening, closing) in MARKS.items():
            turns = F.when(block.startswith(opening), texts(F.lit(role), inside(block, opening, closing))
                           ).otherwise(turns)
        return turns

    return F.flatten(F.transform(F.regexp_extract_all(formatted, F.lit(_BLOCK), F.lit(0)), read))


def digest(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` holds, read back from it, per conversation.

    ``turns_sha256`` covers role, line end, text and line end of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the texts under the loss mask.
    """
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
            F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "").alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
