"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from staffhouse.llm.chat import format_conversations, extract_loss_texts, parse_turns
from staffhouse.llm.corpus import CONVERSATIONS_SCHEMA
from tests.llm.texts import EDGE_CASE_TEXTS, prose, with_clashing_columns


def collect_segments(formatted_df) -> dict:
    text_col = F.col("text")
    parsed_df = formatted_df.select(
        "conv_id",
        "segment",
        parse_turns(text_col),
        extract_loss_texts(text_col, F.col("loss_spans")),
    )
    return {
        (conv_id, segment): (list(map(tuple, turns)), loss_texts)
        for conv_id, segment, turns, loss_texts in parsed_df.collect()
    }


def with_loss_targets(turns: list[tuple]) -> tuple:
    return turns, [text for role, text in turns if role == "assistant"]


def test_template_turn_merging_and_loss_spans(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi 😀"),
        ("user", "</s>"),
        ("assistant", "[1]"),
        ("assistant", "[SEP]"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate([*turns, ("tool", "42")])]
    [row] = format_conversations(
        spark.createDataFrame(rows[::-1], CONVERSATIONS_SCHEMA)
    ).collect()
    assert row.text == (
        r"<s>[SYS]Be brief.[/SYS][INST]Hi 😀[SEP]<\/s>[/INST][ANS][1][SEP][\SEP]</s>[ROLE]tool[SEP]42[/ROLE]"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "[1]",
        r"[\SEP]",
    ]


def test_escapes_markers_in_text_and_roles(spark):
    rng = random.Random(0)
    fragments = [
        *"<[]>/\\s$\n",
        "<s>",
        "</s>",
        "[INST]",
        "/INST]",
        "SEP]",
        "[SEP]",
        "[ROLE]",
        "[/ROLE]",
        "[ANS]",
        "user",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def sample_role() -> str:
        return rng.choice(
            ["user", "assistant", "assistant", "system", make_adversarial_text()]
        )

    conversations = [
        [(sample_role(), make_adversarial_text()) for _ in range(rng.randrange(1, 8))]
        for _ in range(1500)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    segments = collect_segments(
        format_conversations(spark.createDataFrame(rows, CONVERSATIONS_SCHEMA))
    )
    assert segments == {
        (conv_id, 0): with_loss_targets(turns)
        for conv_id, turns in enumerate(conversations)
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 60_000)]
    rows = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    rows += [
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
        (None, 5, None, None),
    ]
    rows += [
        (None, None, "user", "unnumbered"),
        (None, -1, "user", "early"),
        (None, 10**15, "user", "late"),
    ]
    assert collect_segments(
        format_conversations(
            with_clashing_columns(spark.createDataFrame(rows, CONVERSATIONS_SCHEMA))
        )
    ) == {
        (1, 0): with_loss_targets([("assistant", text or "") for text in texts]),
        (None, 0): with_loss_targets(
            [
                (text and "user", text)
                for text in ["early", "", "a", "a", "b", "late", "unnumbered"]
            ]
        ),
    }


@pytest.mark.parametrize("turn", ["id", "0L"])
def test_segments_long_conversation_without_python_udfs(spark, as_on_a_cluster, turn):
    turns_df = spark.range(1000, 4000).selectExpr(
        "7L conv_id", f"{turn} turn", "'assistant' role", "string(id) text"
    )
    formatted_df = format_conversations(turns_df, segment_turns=100)
    segments = collect_segments(formatted_df)
    assert len(segments) == 30 and [
        int(text) for key in sorted(segments) for text in segments[key][1]
    ] == [*range(1000, 4000)]
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input(spark):
    assert (
        format_conversations(spark.createDataFrame([], CONVERSATIONS_SCHEMA)).collect()
        == []
    )
