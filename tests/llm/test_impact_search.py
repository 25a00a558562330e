from math import floor, inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shelfrank.llm.impact_search import build_index, quantize, search
from shelfrank.llm.impact_shard import build_shard, search_shard
from shelfrank.llm.jobs import nearest_neighbours, read_table
from shelfrank.llm.jobs_sql import NEAREST_NEIGHBOURS
from shelfrank.scratch import create_summary_df
from tests.helpers import assert_same_rows
from tests.llm import corpora

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, query_id, query, k):
    scores = [
        (-sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scores)[:k]]


def assert_matches_brute_force(vectors, n_queries, k):
    ids = np.arange(len(vectors))[::-1]
    shard = build_shard(ids, vectors)
    results = list(search_shard(shard, ids[:n_queries], vectors[:n_queries], k))
    assert sorted(result.query for result in results) == list(range(n_queries))
    rows = list(zip(ids, vectors.tolist()))
    for result in results:
        assert list(zip(result.ids, result.scores)) == brute_force_top_k(
            rows, *rows[result.query], k
        )
    return shard, results


@settings(max_examples=100, deadline=None)
@given(
    arrays(
        np.int64, (90, 4), elements=st.integers(-3, 3) | st.integers(-(10**8), 10**8)
    ),
    st.integers(1, 3),
)
def test_shard_search_matches_brute_force_top_k(vectors, k):
    assert_matches_brute_force(vectors, 6, k)


def test_postings_are_scanned_by_descending_impact_with_early_termination():
    vectors = np.floor(
        128 * np.random.default_rng(3).standard_normal((2000, 32))
    ).astype(np.int64)
    shard, results = assert_matches_brute_force(vectors, 20, 10)
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()
    assert all(result.postings_read < 0.9 * len(shard.postings) for result in results)


def test_raises_if_scores_could_overflow():
    with pytest.raises(OverflowError):
        assert_matches_brute_force(np.full((3, 2), 2**40), 1, 1)


def test_nearest_neighbours_matches_reference_sql(spark, medium_shop):
    expected = corpora.fetch_duckdb_rows(
        NEAREST_NEIGHBOURS, embeddings=read_table(spark, medium_shop, "embeddings")
    )
    assert expected
    assert_same_rows(nearest_neighbours(spark, medium_shop).collect(), expected)


def test_handles_edge_case_vectors_ties_and_duplicates_across_shards_and_blocks(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(4).standard_normal((100, 5)).tolist())
    )
    valid_rows += [(100 + i, valid_rows[0][1]) for i in range(50)]
    valid_rows += [
        (200, [0.0] * 5),
        (210, []),
        (220, [9.0]),
        (230, [-0.5] * 8),
        valid_rows[10],
        (20, [1.0, -1.0]),
    ]
    invalid_rows = [
        (300, None),
        (310, [1.0, None]),
        (320, [nan, 1.0]),
        (330, [-inf, 1.0]),
        (None, [99.0] * 5),
    ]
    vectors_df = quantize(
        corpora.with_conflicting_columns(
            create_summary_df(spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA)
        )
    )
    results_df = search(
        build_index(vectors_df, shard_rows=30),
        vectors_df.filter("vec_id % 10 = 0"),
        k=4,
        block_queries=8,
    )

    rows = [
        (vec_id, [floor(1024 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    reference_results = [
        (row[0], brute_force_top_k(rows, *row, 4)) for row in rows if row[0] % 10 == 0
    ]
    expected = [
        (query_id, rank, *hit)
        for query_id, top_k in reference_results
        for rank, hit in enumerate(top_k, 1)
    ]
    assert_same_rows(results_df.collect(), expected)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, n_rows):
    vectors_df = quantize(
        create_summary_df(
            spark, [(vec_id, []) for vec_id in range(n_rows)], EMBEDDINGS_SCHEMA
        )
    )
    assert len(search(build_index(vectors_df), vectors_df).collect()) == n_rows * (
        n_rows - 1
    )
