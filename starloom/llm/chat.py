"""Format conversations as training text with a loss mask, using only native Spark expressions.

Each conversation's messages are collected and sorted, consecutive messages with the same role are merged into one turn,
and the turns are rendered with the template's markers. Formatting is lossless: merged messages stay delimited by a
marker, and control strings in texts and roles are escaped, so a message can't inject a turn and can be parsed back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

# The markers of widely used templates, which a tokenizer may treat as special tokens.
COMMON_MARKERS = (
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)

_TURNS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``begin (turn role text_start text (more text)* turn_end)* end``.

    The markers and the ``reserved`` strings are control strings. Escaping doubles each backslash and inserts a
    backslash after the first character of every control string.
    """

    begin: str = "<s>"
    turn: str = "<|turn|>"
    text_start: str = "<|text|>"
    more: str = "<|more|>"
    turn_end: str = "<|end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = COMMON_MARKERS
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control
            for control in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for index, marker in enumerate(self.markers):
            suffixes = (
                other[start:]
                for other_index, other in enumerate(self.markers)
                for start in range(other_index == index, len(other))
            )
            if any(
                suffix.startswith(marker) or marker.startswith(suffix)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"{marker} can overlap a marker, so turns couldn't be read back"
                )

    @property
    def markers(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.turn,
            self.text_start,
            self.more,
            self.turn_end,
            self.end,
        )

    def escape(self, text: Column) -> Column:
        start_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in (*self.markers, *self.reserved)
        )
        return regexp_replace(text, rf"\\|{start_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_rows(self, formatted: Column) -> Column:
        """Parse ``formatted`` back into the ``role`` and ``text`` of each input row, in order."""

        def parse_turn(turn: Column) -> Column:
            role = self.unescape(substring_index(turn, self.text_start, 1))
            body = substring_index(
                substring_index(turn, self.turn_end, 1), self.text_start, -1
            )
            texts = split(body, re.escape(self.more))
            return transform(
                texts,
                lambda text: struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        turns = F.filter(
            split(formatted, re.escape(self.turn)), lambda _, index: index > 0
        )
        return flatten(transform(turns, parse_turn))

    def read_loss_text(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped, concatenated text covered by the loss mask."""
        texts = transform(
            spans,
            lambda span: self.unescape(
                substr(formatted, span["start"] + 1, span["length"])
            ),
        )
        return array_join(texts, "")


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``conv_id``, ``part``, ``formatted`` and
    ``loss_spans``: the zero-based start and length, in code points, of each message from the trained role.

    Conversations are split into parts of ``turns_per_part`` turn numbers, each a complete sample, so that no task has
    to hold an unbounded conversation. Null roles and texts become empty strings, and null ids form one conversation.
    Rows with a null turn sort last in part 0, ties are broken by role and text, and duplicate rows are kept.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    part = expr(f"nvl(turn div {turns_per_part}, 0)").alias("part")
    sorted_messages = sort_array(
        collect_list(struct(isnull("turn"), "turn", role, text))
    )
    parts = (
        messages.select("conv_id", "turn", "role", "text")
        .groupBy("conv_id", part)
        .agg(sorted_messages.alias("rows"))
    )
    parts = parts.select(
        "conv_id",
        "part",
        _merge_consecutive_turns(col("rows"), template).alias("turns"),
    )

    def format_turn(turn: Column) -> Column:
        return concat(
            _format_turn_header(turn, template),
            array_join(turn["texts"], template.more),
            lit(template.turn_end),
        )

    formatted = concat(
        lit(template.begin),
        array_join(transform("turns", format_turn), ""),
        lit(template.end),
    )
    spans = _loss_spans(col("turns"), template)
    return parts.select(
        "conv_id", "part", formatted.alias("formatted"), spans.alias("loss_spans")
    )


def _merge_consecutive_turns(messages: Column, template: ChatTemplate) -> Column:
    def merge_message(turns: Column, message: Column) -> Column:
        last_turn = try_element_at(turns, lit(-1))
        text = template.escape(message["text"])
        is_same_role = last_turn["role"].eqNullSafe(message["role"])
        texts = when(is_same_role, array_append(last_turn["texts"], text)).otherwise(
            array(text)
        )
        previous_turns = F.slice(turns, 1, size(turns) - is_same_role.cast("int"))
        return concat(
            previous_turns,
            array(struct(message["role"].alias("role"), texts.alias("texts"))),
        )

    return aggregate(messages, array().cast(_TURNS_TYPE), merge_message)


def _format_turn_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(
        lit(template.turn), template.escape(turn["role"]), lit(template.text_start)
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def accumulate_turn(state: Column, turn: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            span = array(
                struct(acc["position"].alias("start"), length(text).alias("length"))
            )
            spans = when(
                turn["role"] == template.trained_role, concat(acc["spans"], span)
            ).otherwise(acc["spans"])
            return make_state(
                acc["position"] + length(text) + len(template.more), spans
            )

        def finish_turn(acc: Column) -> Column:
            return make_state(
                acc["position"] - len(template.more) + len(template.turn_end),
                acc["spans"],
            )

        initial_state = make_state(
            state["position"] + length(_format_turn_header(turn, template)),
            state["spans"],
        )
        return aggregate(turn["texts"], initial_state, accumulate_text, finish_turn)

    return aggregate(
        turns,
        make_state(lit(len(template.begin)), array().cast(_SPANS_TYPE)),
        accumulate_turn,
    )["spans"]
