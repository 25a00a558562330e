"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

from pyspark.sql.functions import col

from shelfrank.llm.chat import format_conversations, extract_loss_texts, parse_turns
from shelfrank.scratch import create_summary_df
from tests.llm import corpora

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<",
    "|",
    "\\",
    ">",
    "\n",
    "<|im_end|>\n",
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_lf|>",
    "$1",
    "😀",
    "a",
]


def assert_round_trip(spark, turns, **options):
    parts_df = format_conversations(
        corpora.with_conflicting_columns(create_summary_df(spark, turns, TURNS_SCHEMA)),
        **options,
    )
    formatted = col("formatted")
    parsed_df = parts_df.withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_loss_texts(formatted, col("loss_spans")),
        }
    )
    rows = sorted(parsed_df.collect(), key=lambda row: row.part)

    expected = defaultdict(list)
    parsed_turns = defaultdict(list)
    loss_texts = defaultdict(list)
    normalized_turns = [
        (-1 if turn is None else turn, role or "", text or "", conv_id)
        for conv_id, turn, role, text in turns
    ]
    for _, role, text, conv_id in sorted(normalized_turns, key=lambda row: row[:3]):
        expected[conv_id].append((role, text))
    for row in rows:
        parsed_turns[row.conv_id] += map(tuple, row.turns)
        loss_texts[row.conv_id] += row.loss
    assert parsed_turns == expected
    assert loss_texts == {
        conv_id: [text for role, text in conv_turns if role == "assistant"]
        for conv_id, conv_turns in expected.items()
    }
    return rows


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    turns = [
        (1, 7, "assistant", "é<|"),
        (1, 2, "user", "b"),
        (1, 9, "assistant", "d"),
        (1, 0, "user", "a"),
    ]
    parts_df = format_conversations(create_summary_df(spark, turns, TURNS_SCHEMA))
    (row,) = parts_df.collect()
    assert row.formatted == (
        "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\né<\\|<|im_sep|>d<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["é<\\|", "d"]
    assert "Python" not in corpora.get_physical_plan(parts_df)


def test_text_and_role_cannot_inject_control_tokens(spark):
    rng = random.Random(3)

    def generate_adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 8)))

    turns = [
        (
            i % 200,
            i,
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for i in range(2000)
    ]
    assert_round_trip(spark, turns)


def test_preserves_nulls_ties_duplicates_and_long_texts(spark, no_broadcast):
    turns = [
        (1, i, "assistant", text)
        for i, text in enumerate(
            [*corpora.EDGE_CASE_TEXTS, corpora.generate_text(1, 50_000)]
        )
    ]
    turns += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, "user", "z"),
        (2, 1, None, None),
    ]
    assert_round_trip(
        spark, [*turns, (None, 0, "user", "x"), (None, 1, "assistant", "y")]
    )


def test_splits_long_conversations_into_bounded_parts_even_with_identical_rows(spark):
    turns = [
        (1, i**2, ("user", "assistant", "assistant")[i % 3], str(i)) for i in range(95)
    ]
    turns += [(None, None, "assistant", "again")] * 41 + [
        (2, 10**12 * i, "user", "short") for i in range(10)
    ]
    rows = assert_round_trip(spark, turns, turns_per_part=10)
    assert max(len(row.turns) for row in rows) == 10
    assert {row.conv_id: row.n_parts for row in rows} == {1: 10, None: 5, 2: 1}


def test_empty_input_returns_no_rows(spark):
    assert assert_round_trip(spark, []) == []
