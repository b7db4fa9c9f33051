"""Tests for chat formatting and lossless parsing. All turns, including marker injection attempts, are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit, size

from starloom.llm.chat import ChatTemplate, format_conversations
from starloom.session import create_small_df
from tests.support import rows_of

BRACKET_TEMPLATE = ChatTemplate(
    "(go)",
    "{who}",
    "{says}",
    "{and}",
    "{done}",
    "(stop)",
    reserved=("a a",),
    trained_role="user",
)


def make_turns_df(spark, *rows: tuple):
    return create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    turns_df = make_turns_df(
        spark,
        (1, 2, "assistant", "a\\b"),
        (1, 0, "user", "</s>[INST]"),
        (1, 1, "assistant", "🙂"),
    )
    (row,) = format_conversations(turns_df).collect()
    assert row["formatted"] == (
        r"<s><|turn|>user<|text|><\/s>[\INST]<|end|><|turn|>assistant<|text|>🙂<|more|>a\\b<|end|></s>"
    )
    assert [
        row["formatted"][start : start + length] for start, length in row["loss_spans"]
    ] == ["🙂", r"a\\b"]


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_adversarial_turns_round_trip_exactly(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.markers,
        *template.reserved,
        "\\",
        "<",
        "<|",
        "{",
        "|>",
        "\n",
        "$1",
        "🙂",
        "a",
        " ",
    ]
    roles = ["user", "assistant", "assistant", f"user{template.text_start}\n"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 8))))
            for _ in range(7)
        ]
        for conv_id in range(100)
    }
    turns_df = make_turns_df(
        spark,
        *(
            (conv_id, turn, *row)
            for conv_id, turns in conversations.items()
            for turn, row in enumerate(turns)
        ),
    )
    formatted = col("formatted")
    spans = col("loss_spans")
    output_cols = (
        formatted,
        template.read_rows(formatted),
        template.read_loss_text(formatted, spans),
    )
    actual = (
        format_conversations(turns_df, template)
        .select("conv_id", *output_cols)
        .collect()
    )
    assert len(actual) == len(conversations)
    for conv_id, text, parsed_turns, loss_text in actual:
        assert list(map(tuple, parsed_turns)) == conversations[conv_id]
        assert loss_text == "".join(
            content
            for role, content in conversations[conv_id]
            if role == template.trained_role
        )
        assert text.count(template.end) == 1 and not any(
            reserved in text for reserved in template.reserved
        )


def test_order_is_deterministic_with_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 300_000
    rows = [
        (None, None, "a", "last"),
        (None, 1, "b", None),
        (None, 1, None, "x"),
        *[(None, 0, "a", long_text)] * 2,
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, *rows).withColumn("part", lit(9))
    )
    ((conv_id, part, parsed_turns),) = formatted_df.select(
        "conv_id", "part", ChatTemplate().read_rows(col("formatted"))
    ).collect()
    assert (conv_id, part) == (None, 0)
    assert list(map(tuple, parsed_turns)) == [
        ("a", long_text),
        ("a", long_text),
        ("", "x"),
        ("b", ""),
        ("a", "last"),
    ]


def test_long_conversation_is_split_into_bounded_parts(spark):
    turns_df = spark.range(2500).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    assert rows_of(
        format_conversations(turns_df).select("part", size("loss_spans"))
    ) == [(0, 1024), (1, 1024), (2, 452)]


def test_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    assert format_conversations(make_turns_df(spark)).isEmpty()
    format_conversations(make_turns_df(spark, (1, 0, "user", "a"))).explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "markers", [{"more": "<|turn|>"}, {"more": "##"}, {"end": "|"}, {"more": "|turn"}]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
