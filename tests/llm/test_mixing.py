import random
from collections import defaultdict
from math import log

import pytest
from pyspark.sql.functions import col

from shelfrank.llm.jobs import mix_manifest
from shelfrank.llm.mixing import assign_cyclic_weights, expand_copies, mix_sources
from shelfrank.scratch import create_summary_df
from tests.helpers import collect_sorted_rows
from tests.llm import corpora


def reference_source_targets(sizes, weights, budget, max_copies):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in targets
        }
        shares = {
            source: remaining_budget * weight / (sum(uncapped_weights.values()) or 1)
            for source, weight in uncapped_weights.items()
        }
        capped_targets = {
            source: max_copies * sizes[source]
            for source in shares
            if shares[source] > max_copies * sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets, remaining_budget = targets | capped_targets, remaining_budget - sum(
            capped_targets.values()
        )


def assert_balanced(
    rows_with_sources, weights=None, budget=1.5, max_copies=2, repeats=1
):
    rows_by_source = defaultdict(list)
    for row, source in rows_with_sources:
        rows_by_source[source].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    weights = weights or {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }

    for source, target in reference_source_targets(
        sizes, weights, budget, max_copies
    ).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-3
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= repeats * max(row.size for row in source_rows) / 2
        )
        assert all(
            abs(row.copies - row.rate) < 1 and row.copies <= max_copies
            for row in source_rows
        )
        tilts = [
            log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-300 < row.rate < max_copies
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_manifest_meets_redistributed_source_targets(spark, medium_shop):
    docs_by_id = {
        doc["doc_id"]: doc for doc in corpora.read_sample_rows(medium_shop, "documents")
    }
    rows = mix_manifest(spark, medium_shop).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(doc["text"].encode().split()) for doc_id, doc in docs_by_id.items()
    }
    assert all(row.taken == row.copies * row.size for row in rows)
    assert_balanced((row, docs_by_id[row.doc_id]["source"]) for row in rows)


def test_meets_targets_with_skewed_sources_and_weights_regardless_of_partitioning(
    spark,
):
    rng = random.Random(2)
    weights = {
        "hot": 3,
        "rare": 50,
        "cut": 0.01,
        "left out": 0,
        "raised": 4,
        "alike": 1,
    }
    sources = ["hot"] * 3000 + ["rare"] * 5 + ["cut", "left out", "raised"] * 700
    input_rows = [
        (doc_id, source, int(rng.lognormvariate(4, 1.5)))
        for doc_id, source in enumerate(sources)
    ]
    input_rows += [(-i, "alike", 100) for i in range(1, 900)]
    docs_df = create_summary_df(
        spark, input_rows, "doc_id long, source string, n_tokens long"
    )
    weights_df = create_summary_df(
        spark,
        [item for item in weights.items() if item[1]],
        "source string, weight double",
    )

    def run_mixing(df):
        return mix_sources(df, weights_df, col("n_tokens"), budget=0.8, max_copies=4)

    mixed_df = run_mixing(docs_df)
    assert_balanced(
        ((row, row.source) for row in mixed_df.collect()),
        weights,
        budget=0.8,
        max_copies=4,
    )
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(
        run_mixing(docs_df.repartition(7))
    )
    expected_copies = sorted(
        (row.doc_id, copy) for row in mixed_df.collect() for copy in range(row.copies)
    )
    assert (
        collect_sorted_rows(expand_copies(mixed_df).select("doc_id", "copy"))
        == expected_copies
    )
    assert "Python" not in corpora.get_physical_plan(mixed_df)


def test_mixes_edge_case_rows(spark, no_broadcast):
    input_rows = [
        *corpora.make_edge_case_rows(),
        (50, "", None, ""),
        (51, "a b", None, "é"),
        (52, "a b c", None, "Z"),
    ]
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, input_rows)
    )
    rows = mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))).collect()
    assert len(rows) == len(input_rows)
    assert all(row.copies == 1 for row in rows if not row.size)
    assert_balanced(((row, row.source) for row in rows), repeats=2)
    corpora.assert_preserves_conflicting_columns(rows)


def test_empty_input_returns_no_rows(spark):
    docs_df = corpora.create_documents_df(spark, [])
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, [1])).isEmpty()
