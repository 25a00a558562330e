from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.chunk_fingerprints import (
    GEAR,
    ChunkingConfig,
    chunk_fingerprint,
    containment,
    with_fingerprints,
)
from shelfrank.scratch import create_summary_df
from tests.llm import corpora


def reference_chunk_boundaries(data):
    boundaries, rolling_hash = [0], 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        size = end - boundaries[-1]
        threshold = 2**16 // 48 // 2 if size <= 64 else 2**16 // 48 * 2
        if size >= 16 and rolling_hash < threshold or size == 256 or end == len(data):
            boundaries.append(end)
            rolling_hash = 0
    return boundaries


def reference_chunks(text):
    data = (text or "").encode()
    return {
        data[start:end] for start, end in pairwise(reference_chunk_boundaries(data))
    }


def compute_containments(spark, pairs):
    pairs_df = create_summary_df(spark, pairs, "part string, whole string")
    fingerprints_df = pairs_df.select(
        *(chunk_fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    return [
        row[0] for row in fingerprints_df.select(containment("part", "whole")).collect()
    ]


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=300), st.integers(1, 400))
def test_boundaries_match_reference_rolling_hash(fragment, repeats):
    data = (fragment * repeats)[:2000]
    assert ChunkingConfig().boundaries(data) == reference_chunk_boundaries(data)


def test_normalization_keeps_chunks_near_target_size():
    sizes = np.diff(
        ChunkingConfig().boundaries(np.random.default_rng(1).bytes(500_000))
    )
    assert (
        sizes.mean() == pytest.approx(64, rel=0.1) and sizes.std() < 0.5 * sizes.mean()
    )


def test_containment_is_length_weighted_and_shift_resistant(spark):
    text = corpora.generate_text(1, 1500)
    other = corpora.generate_text(2, 1500, "xb")
    pairs = [
        (text, text),
        (text, "x" + text),
        (text, f"{other} {text} é"),
        (f"{other} {text}", text),
        (text, other),
    ]
    expected = [
        sum(map(len, reference_chunks(a) & reference_chunks(b)))
        / sum(map(len, reference_chunks(a)))
        for a, b in pairs
    ]
    assert compute_containments(spark, pairs) == pytest.approx(expected)
    assert expected == pytest.approx([1, 1, 1, 0.5, 0], abs=0.06)


def test_empty_texts_match_only_other_empty_texts(spark):
    assert compute_containments(spark, [(None, ""), ("", "word"), ("word", None)]) == [
        1,
        0,
        0,
    ]


def test_fingerprints_cover_full_text_of_edge_case_rows(spark):
    rows = with_fingerprints(
        corpora.with_conflicting_columns(
            corpora.create_documents_df(spark, corpora.make_edge_case_rows())
        )
    ).collect()
    assert len(rows) == len(corpora.make_edge_case_rows())
    for row in rows:
        assert sorted(chunk & 0xFFFF for chunk in row.fingerprint) == sorted(
            map(len, reference_chunks(row.text))
        )
    assert len({tuple(row.fingerprint) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    corpora.assert_preserves_conflicting_columns(rows)
    assert with_fingerprints(corpora.create_documents_df(spark, [])).isEmpty()


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(ValueError):
        ChunkingConfig(min_size=64, usual_size=64)
