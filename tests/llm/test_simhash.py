import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit, shiftleft, xxhash64
from xxhash import xxh64_intdigest

from shelfrank.llm import hamming_links
from shelfrank.llm.components import find_component_roots
from shelfrank.llm.hamming_links import find_spanning_edges
from shelfrank.llm.jobs import near_duplicate_report
from shelfrank.llm.pigeonhole import (
    Partition,
    allocate_thresholds,
    choose_partitions,
    group_bits,
)
from shelfrank.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from shelfrank.scratch import create_summary_df
from tests.helpers import assert_same_rows
from tests.llm import corpora


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_components(fingerprints, max_distance=4):
    edges = [
        (a, b)
        for a, b in product(set(fingerprints), repeat=2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def expected_groups(docs):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in docs]
    components = brute_force_components(
        [fingerprint for _, fingerprint in fingerprints]
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        pair for pair in fingerprints if pair[0] is not None
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]


def make_chained_fingerprints():
    """Generate fingerprint chains with steps just within or beyond the Hamming threshold, plus one dense cluster."""
    rng, fingerprints = random.Random(5), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5]))
            )
            fingerprints.add(to_signed_int64(value))
    return [*fingerprints, *{rng.getrandbits(18) for _ in range(200)}]


def create_fingerprints_df(spark, fingerprints):
    return create_summary_df(spark, zip(fingerprints), "fingerprint long")


def test_near_duplicate_report_matches_brute_force(spark, medium_shop):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in corpora.read_sample_rows(medium_shop, "documents")
    ]
    expected = [
        (doc_id, f"{value % 2**64:016x}", group_id)
        for doc_id, value, group_id in expected_groups(docs)
    ]
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert_same_rows(near_duplicate_report(spark, medium_shop).collect(), expected)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    docs_df = corpora.create_documents_df(spark, [(1, " Two\tWORDS É ")])
    assert docs_df.select(simhash() == xxhash64(lit("two words É"))).first()[0]


def test_groups_and_deduplicates_edge_case_rows_and_near_duplicates(
    spark, no_broadcast
):
    near_duplicates = [
        (40 + i, f"{corpora.generate_text(9, 400)} {corpora.generate_text(i, i)}")
        for i in range(20)
    ]
    rows = corpora.make_edge_case_rows() + near_duplicates
    docs_df = corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    expected = expected_groups(rows)
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 40})
        > 5
    )
    assert_same_rows(near_duplicate_groups(docs_df).collect(), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    # Expect two shuffles: one for the document text and one for the keys of the rows to keep.
    assert corpora.get_physical_plan(deduplicated_df).count("Exchange") == 2
    actual = deduplicated_df.collect()
    components = brute_force_components([fingerprint for _, fingerprint, _ in expected])
    groups = {
        (components[fingerprint], group_id) for _, fingerprint, group_id in expected
    }
    assert_same_rows(
        [(components[reference_simhash(row.text)], row.doc_id) for row in actual],
        groups,
    )
    corpora.assert_preserves_conflicting_columns(actual)


def test_empty_input_returns_empty_output(spark):
    assert near_duplicate_groups(corpora.create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("thresholds", [(0, 0, 0, 0, 0), (1, 1, 0), (2, -1, 1)])
def test_small_tiles_preserve_components_across_threshold_allocations(
    spark, thresholds
):
    fingerprints = make_chained_fingerprints()
    partitions = [
        Partition(tuple(range(i, 64, len(thresholds))), threshold)
        for i, threshold in enumerate(thresholds)
    ]
    edges = find_spanning_edges(
        create_fingerprints_df(spark, fingerprints), partitions, 4, tile_size=32
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == brute_force_components(fingerprints)


def test_connects_dense_cluster_without_all_pairs_comparison(spark, monkeypatch):
    original_verified = hamming_links._verified
    comparison_counts = []

    def verified_spy(tiled_df, max_distance):
        tile_counts = (
            tiled_df.groupBy("tile")
            .agg(count_if("is_probe"), count_if(~col("is_probe")))
            .collect()
        )
        comparison_counts.extend(
            n_probes * n_stored for _, n_probes, n_stored in tile_counts
        )
        return original_verified(tiled_df, max_distance)

    monkeypatch.setattr(hamming_links, "_verified", verified_spy)
    # Two outliers share the cluster's buckets: `near` matches exactly one member and `far` matches none.
    cluster = range(4096)
    near = 0b1111 << 12
    far = 0b11111 << 16
    partitions = [
        Partition(tuple(range(start, min(start + 13, 64))), 0)
        for start in range(0, 64, 13)
    ]
    edges_df = find_spanning_edges(
        create_fingerprints_df(spark, [*cluster, near, far]),
        partitions,
        4,
        tile_size=64,
    )
    assert dict(find_component_roots(edges_df).collect()) == dict.fromkeys(
        [*cluster[1:], near], 0
    )
    assert sum(comparison_counts) < len(cluster) ** 2 / 10


def test_component_root_is_min_node_for_long_chains_and_large_stars(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (999, leaf) for leaf in range(200, 500)
    ]
    roots = dict(
        find_component_roots(
            create_summary_df(spark, edges, "node long, parent long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 500), 999], 200
    )


def test_allocate_thresholds_minimizes_cost():
    costs = np.random.default_rng(2).exponential(size=(4, 5)).cumsum(axis=1)
    valid_allocations = (
        alloc for alloc in product(range(-1, 5), repeat=4) if sum(alloc) == 4 - 4 + 1
    )
    optimal = min(
        valid_allocations,
        key=lambda alloc: sum(costs[i, t] for i, t in enumerate(alloc) if t >= 0),
    )
    assert allocate_thresholds(costs, 4)[1] == optimal


def test_correlated_bits_share_a_partition():
    correlation = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4) * -0.8
    assert [{bit % 4 for bit in group} for group in group_bits(correlation, 4)] == [
        {0},
        {1},
        {2},
        {3},
    ]


def test_low_entropy_partition_is_not_searched(spark):
    # The lowest 24 bits are all copies of a single bit.
    fingerprint = shiftleft(xxhash64("id"), 24).bitwiseOR(col("id") % 2 * (2**24 - 1))
    partitions = choose_partitions(
        spark.range(20_000).select(fingerprint.alias("fingerprint")), 4
    )
    assert sum(part.threshold + 1 for part in partitions) == 5
    assert sorted(bit for part in partitions for bit in part.bits) == list(range(64))
    assert [part.threshold for part in partitions if max(part.bits) < 24] == [-1]
