"""Conversations as training text, with the parts to learn from marked.

A ``ChatTemplate`` declares how a turn is written, which roles are learned from
and which role may follow which. Everything here is a column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, role, line break, text, ``end``, line break."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    # state (the last role, "" before the first turn): roles that may follow
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def __post_init__(self) -> None:
        for mark in (self.start, self.end):
            if len(mark) < 2 or mark[0] == mark[1] or "\\" in mark[:2] or "\n" in mark:
                raise ValueError(f"a mark needs two different characters first, no backslash there and no line break: {mark!r}")


def escape(text: Column, template: ChatTemplate) -> Column:
    """No mark of the template survives in ``text``: backslashes are doubled, and one
    parts the first two characters of every mark."""
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for one, two in sorted({(mark[0], mark[1]) for mark in (template.start, template.end)}):
        escaped = F.replace(escaped, F.lit(one + two), F.lit(f"{one}\\{two}"))
    return escaped


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_segments(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``(conv_id, position, part, segment, loss, in_order)``: three pieces of
    text per turn; all segments of a conversation in order are its training text,
    and ``loss`` marks those to learn from.

    ``in_order`` is false where the role may not follow the one before it. Null
    roles and texts count as empty. Turns with equal numbers follow by role and
    text; a null number comes first.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "_role", "_text")
    allowed = F.create_map(*[F.lit(x) for state, roles in template.order.items() for x in (state,)
                             for x in (x, "\n".join(("", *roles, "")))])
    turns = (
        conversations.select("conv_id", "turn", role.alias("_role"), text.alias("_text"))
        .withColumn("position", F.row_number().over(by_turn))
        .withColumn("_before", F.lag("_role", 1, "").over(by_turn))
        .withColumn("in_order", F.coalesce(F.contains(allowed[F.col("_before")], F.concat(F.lit("\n"), "_role", F.lit("\n"))), F.lit(False)))
    )
    head = F.concat(F.lit(template.start), F.replace(escape(F.col("_role"), template), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    learned = F.col("_role").isin(*template.learned)
    parts = [(head, F.lit(False)), (escape(F.col("_text"), template), learned), (F.lit(template.end + "\n"), F.lit(False))]
    pieces = F.array(*[F.struct(F.lit(i).alias("part"), s.alias("segment"), loss.alias("loss")) for i, (s, loss) in enumerate(parts)])
    return turns.select("conv_id", "position", "in_order", F.explode(pieces).alias("p")).select(
        "conv_id", "position", "p.part", "p.segment", "p.loss", "in_order")


def formatted_conversations(segments: DataFrame) -> DataFrame:
    """``(conv_id, formatted, learned, in_order)``: whole training texts, all text under
    the loss flag as it stands there, and whether every role may follow the one before."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "part", "segment", "loss")))
    whole = segments.groupBy("conv_id").agg(ordered.alias("s"), F.bool_and("in_order").alias("in_order"))
    return whole.select("conv_id", F.array_join("s.segment", "").alias("formatted"),
                        F.expr("array_join(filter(s, x -> x.loss).segment, '')").alias("learned"), "in_order")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a training text: an array of ``(role, text)`` as they were."""
    pattern = r"(?s)^((?:\\.|[^\\\n])*)\n(.*)" + re.escape(template.end) + r"\n$"
    turns = F.slice(F.split(formatted, re.escape(template.start)), 2, 1 << 30)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.regexp_extract(t, pattern, 1)).alias("role"), unescape(F.regexp_extract(t, pattern, 2)).alias("text")))
