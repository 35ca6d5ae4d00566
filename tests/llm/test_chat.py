"""Tests for chat formatting. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lanewise.llm.chat import ChatTemplate, format_turns, build_training_examples
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import parametrize_join_strategies, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MARKDOWN_TEMPLATE = ChatTemplate(
    "### ", ":\n", "</s>", "\n\n", escape="^", train_on_turn_end=True
)


def create_turns_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA))


def test_loss_applies_only_to_assistant_text(spark):
    rows = [(1, 1, "assistant", "Hi \\ </turn>"), (1, 0, "user", None)]
    (example,) = build_training_examples(
        format_turns(create_turns_df(spark, rows))
    ).collect()
    assert (
        example.text
        == "<turn>user<text></turn>\n<turn>assistant<text>Hi \\0 \\3</turn>\n"
    )
    assert [segment.text for segment in example.segments if segment.loss] == [
        "Hi \\0 \\3"
    ]
    assert example.fault is None

    (example,) = build_training_examples(
        format_turns(create_turns_df(spark, rows), MARKDOWN_TEMPLATE)
    ).collect()
    assert [segment.text for segment in example.segments if segment.loss] == [
        "Hi \\ </turn>",
        "</s>",
    ]


@parametrize_join_strategies
def test_turn_validation_reports_first_error(spark, as_if_large):
    cases = [
        (
            None,
            [
                (0, "system"),
                (1, "user"),
                (2, "assistant"),
                (3, "tool"),
                (7, "assistant"),
            ],
        ),
        ("out_of_order", [(0, "assistant")]),
        ("out_of_order", [(0, "user"), (1, "assistant"), (2, "system"), (3, "user")]),
        ("unfinished", [(0, "user"), (1, "assistant"), (2, "user")]),
        ("unknown_role", [(0, "user"), (1, None), (2, "assistant")]),
        ("repeated_turn", [(0, "user"), (0, "user"), (1, "assistant")]),
        ("unnumbered_turn", [(None, "assistant"), (5, "user")]),
    ]
    rows = [
        (conv_id or None, *turn, "x")
        for conv_id, (_, turns) in enumerate(cases)
        for turn in turns
    ]
    examples_df = build_training_examples(format_turns(create_turns_df(spark, rows)))
    assert collect_sorted(examples_df, "conv_id", "fault", "size(segments) DIV 4") == [
        (conv_id or None, fault, len(turns))
        for conv_id, (fault, turns) in enumerate(cases)
    ]


@parametrize_join_strategies
@pytest.mark.parametrize(
    "template", [ChatTemplate(), MARKDOWN_TEMPLATE], ids=["tags", "markdown"]
)
def test_adversarial_text_round_trips(spark, as_if_large, template):
    rng = random.Random(1)
    fragments = [
        *"\\^013#:\n <é😀",
        "<turn>",
        "</turn>",
        "<text>",
        "### ",
        "</s>",
        "<|endoftext|>",
        "<tu",
        "rn>",
    ]
    rows = [
        (
            turn_number % 3 and turn_number % 40,
            turn_number,
            rng.choice(["user", "assistant", "<text>", "a:\nb"]),
            text,
        )
        for turn_number in range(300)
        for text in ["".join(rng.choices(fragments, k=rng.randint(0, 12)))]
    ] + [(99, 0, "user", "long " * 100_000)]
    parts_df = build_training_examples(
        format_turns(create_turns_df(spark, rows), template), part_chars=500
    )
    parsed = collect_sorted(
        parts_df.withColumn("turns", template.parsed(F.col("text"))),
        "conv_id",
        "part",
        "turns",
    )
    assert [(conv_id, *turn) for conv_id, _, turns in parsed for turn in turns] == [
        (conv_id, role, text) for conv_id, _, role, text in sorted(rows)
    ]
    assert sum(conv_id == 0 for conv_id, *_ in parsed) > 5


def test_handles_empty_input_and_plans_one_shuffle_without_python_udfs(spark, capsys):
    assert build_training_examples(format_turns(create_turns_df(spark, []))).isEmpty()
    build_training_examples(
        format_turns(create_turns_df(spark, [(1, 0, "user", "x")]))
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow", plan)
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "change", [{"escape": "ab"}, {"turn_end": "a\\"}, {"reserved": ("1st",)}]
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
