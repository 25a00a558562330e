"""Format conversations for training and parse them back, using only DataFrame expressions.

Consecutive turns with the same role are merged into one message, delimited by a separator token::

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>
    <|im_start|>assistant
    third turn<|im_end|>

Every special token begins with ``<|``. Texts and roles are escaped by inserting a backslash between ``<`` and ``|``,
even if backslashes are already there. This prevents special token injection, and removing one backslash restores the
original content.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_sort,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from shelfrank.llm.rows import with_group_row_index
from shelfrank.llm.texts import text_or_empty
from shelfrank.operators.joins import skew_aware_join
from shelfrank.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# A newline terminates the role, so newlines within a role are replaced with this token.
ROLE_LINE_FEED = "<|im_lf|>"
TURNS_PER_PART = 256


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to (conv_id, turn, role, text) rows. Single-part conversation texts are shuffled once.

    Conversations longer than ``turns_per_part`` turns are split into parts that are built by separate tasks. Each part
    is well formed, and concatenating the parts in order gives the full conversation.

    Null texts and roles are treated as empty strings, and long texts are not truncated. Rows with a null conv_id form
    one conversation. Rows are sorted by turn (nulls first), role and text, and duplicates are kept. Other columns are
    ignored. Empty input produces empty output.

    Returns:
        A DataFrame with ``conv_id``, ``part`` (zero-based), ``n_parts``, ``formatted`` and ``loss_spans``: the
        (start, end) code point offsets in ``formatted`` of every text from ``trained_role``.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    turns = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sorted_turns = array_sort(collect_list(struct("turn", "role", "text")))
    parts_df = (
        _assign_parts(turns, turns_per_part)
        .groupBy("conv_id", "part", "n_parts")
        .agg(sorted_turns.alias("turns"))
    )
    return parts_df.withColumn(
        "messages", _merge_consecutive_turns(col("turns"))
    ).select(
        "conv_id",
        "part",
        "n_parts",
        array_join(transform("messages", _render_message), "").alias("formatted"),
        _compute_loss_spans(col("messages"), trained_role).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its (role, text) structs."""

    def parse_message(message: Column) -> Column:
        header = substring_index(message, "\n", 1)
        role = _unescape(
            replace(substr(header, lit(len(START) + 1)), lit(ROLE_LINE_FEED), lit("\n"))
        )
        texts = split(substr(message, length(header) + 2), re.escape(SEPARATOR))
        return transform(
            texts,
            lambda text: struct(role.alias("role"), _unescape(text).alias("text")),
        )

    return flatten(
        transform(array_remove(split(formatted, re.escape(END)), ""), parse_message)
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by ``loss_spans``, in order."""
    return transform(
        loss_spans,
        lambda span: _unescape(
            substr(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` columns. Only multi-part conversations need row numbering."""
    keyed_df = turns.withColumn("key", struct("conv_id"))
    part_counts_df = keyed_df.groupBy("key").agg(
        ceil(count("*") / turns_per_part).alias("n_parts")
    )
    multipart_df = materialize(part_counts_df.filter("n_parts > 1"))
    single_part_df = skew_aware_join(
        keyed_df, multipart_df, "key", "left_anti"
    ).selectExpr("*", "0L AS part", "1L AS n_parts")
    if multipart_df.isEmpty():
        return single_part_df
    indexed_df = with_group_row_index(
        skew_aware_join(keyed_df, multipart_df, "key"),
        "key",
        ["turn", "role", "text"],
        "place",
    )
    return single_part_df.unionByName(
        indexed_df.withColumn("part", expr(f"place DIV {turns_per_part}")).drop("place")
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (role, texts) messages, escaping each text."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        text = _escape(turn["text"])
        merged_message = struct(
            turn["role"].alias("role"), array_append(last["texts"], text).alias("texts")
        )
        new_message = struct(turn["role"].alias("role"), array(text).alias("texts"))
        return when(
            last["role"] == turn["role"],
            array_append(F.slice(messages, 1, size(messages) - 1), merged_message),
        ).otherwise(array_append(messages, new_message))

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_header(message: Column) -> Column:
    return concat(
        lit(START),
        replace(_escape(message["role"]), lit("\n"), lit(ROLE_LINE_FEED)),
        lit("\n"),
    )


def _render_message(message: Column) -> Column:
    return concat(
        _render_header(message), array_join(message["texts"], SEPARATOR), lit(END)
    )


def _compute_loss_spans(messages: Column, trained_role: str) -> Column:
    """Compute the rendered offsets of ``trained_role`` texts by folding over messages with (position, spans) state."""

    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def scan_message(state: Column, message: Column) -> Column:
        def scan_text(acc: Column, text: Column) -> Column:
            end = acc["position"] + length(text)
            new_spans = array_append(
                acc["spans"], struct(acc["position"].alias("start"), end.alias("end"))
            )
            return make_state(
                end + len(SEPARATOR),
                when(message["role"] == trained_role, new_spans).otherwise(
                    acc["spans"]
                ),
            )

        def finish_message(acc: Column) -> Column:
            return make_state(acc["position"] - len(SEPARATOR) + len(END), acc["spans"])

        after_header = make_state(
            state["position"] + length(_render_header(message)), state["spans"]
        )
        return aggregate(message["texts"], after_header, scan_text, finish_message)

    initial_state = make_state(
        lit(0), array().cast("array<struct<start: int, end: int>>")
    )
    return aggregate(messages, initial_state, scan_message, lambda acc: acc["spans"])


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")
