from collections import Counter, defaultdict
from zlib import crc32

import pytest

from shelfrank.llm.jobs import shard_manifest
from shelfrank.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    with_slots,
    write_shards,
)
from tests.llm import corpora

N_KEYS = 40_000


def collect_shard_assignments(spark, tree):
    return (
        assign_shards(spark.range(N_KEYS), tree, key="id")
        .toArrow()
        .sort_by("id")["shard"]
        .to_pylist()
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        Shard(0, 0, 0, 1),
        Shard(0, 0, 1, 3),
        Shard(0, 1, 2, 2),
        Shard(7, 0, 3, 4),
        Shard(7, 5, 4, 0),
    ]
    counts = Counter(collect_shard_assignments(spark, tree))
    assert 4 not in counts
    assert [counts[shard] / N_KEYS for shard in range(4)] == pytest.approx(
        [0.1, 0.3, 0.2, 0.4], abs=0.01
    )


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    tree = build_uniform_tree(16)
    reweighted = [
        leaf._replace(weight={4: 1.5, 5: 0.5}.get(leaf.shard, 1)) for leaf in tree
    ]
    moves = {
        move
        for move in zip(
            collect_shard_assignments(spark, tree),
            collect_shard_assignments(spark, reweighted),
        )
        if move[0] != move[1]
    }
    assert (5, 4) in moves
    assert {shard for move in moves for shard in move} <= {4, 5, 6, 7}


def test_increasing_region_weight_only_moves_rows_into_that_region(spark):
    tree = build_uniform_tree(24)
    reweighted = [
        leaf._replace(weight=2) if leaf.region == 1 else leaf for leaf in tree
    ]
    moves = [
        move
        for move in zip(
            collect_shard_assignments(spark, tree),
            collect_shard_assignments(spark, reweighted),
        )
        if move[0] != move[1]
    ]
    assert all(tree[old].region != 1 and tree[new].region == 1 for old, new in moves)
    assert len(moves) / N_KEYS == pytest.approx(1 / 2 - 1 / 3, abs=0.01)


def test_manifest_covers_all_documents_and_new_shard_gets_proportional_share(
    spark, medium_shop
):
    rows = shard_manifest(spark, medium_shop).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in corpora.read_sample_rows(medium_shop, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, crc32(text)) for doc_id, text in sorted(texts.items())
    ]
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == expected
    assert {row.shard for row in rows} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    assert sum(row.grown_shard == 16 for row in rows) / len(rows) == pytest.approx(
        1 / 17, abs=0.025
    )
    assert_contiguous_slots(rows)


def test_edge_case_and_hot_key_rows_get_unique_slots(spark, no_broadcast):
    input_rows = corpora.make_edge_case_rows() + [(5, "again")] * 300
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, input_rows)
    )
    rows = with_slots(assign_shards(docs_df, build_uniform_tree(5))).collect()
    assert len(rows) == len(input_rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert_contiguous_slots(rows)
    corpora.assert_preserves_conflicting_columns(rows)


def test_empty_input_returns_empty_output(spark):
    assert with_slots(
        assign_shards(corpora.create_documents_df(spark, []), build_uniform_tree(2))
    ).isEmpty()


def test_write_shards_partitions_all_rows_by_region_rack_and_shard(spark, tmp_path):
    write_shards(
        spark.range(200), build_uniform_tree(9), str(tmp_path / "shards"), key="id"
    )
    assert (tmp_path / "shards/region=1/rack=2/shard=8").is_dir()
    assert sorted(
        row.id for row in spark.read.parquet(str(tmp_path / "shards")).collect()
    ) == list(range(200))


@pytest.mark.parametrize(
    "tree",
    [[], [Shard(0, 0, 0, 0)], [Shard(0, 0, 0), Shard(1, 1, 0)], [Shard(0, 0, 0, -1)]],
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), tree, key="id")
