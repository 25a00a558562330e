"""Shard rows by weighted rendezvous hashing over a tree of regions, racks and shards (based on Weil et al., 2006).

At each level, every child of the current node is scored as ``ln(u) / weight``, where ``u`` is a hash of the row's key
and the child's id, and the highest score is selected. Selection probability is therefore proportional to weight, and a
child's score is independent of its siblings. When weights change, rows only move into or out of the reweighted subtrees.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, get, lit, ln, struct, transform

from shelfrank.functions.arrays import typed_literal
from shelfrank.llm.rows import (
    pack_payload,
    with_group_row_index,
    unpack_payload,
    hash_uniform,
)

LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    """A leaf of the shard tree. A rack or region's weight is the sum of its shards' weights; weight 0 drains a shard."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    When all regions are full, an added shard starts a new region and receives its proportional share of rows, and no
    other rows move. Adding a shard to an existing region also moves some rows to the other shards in that region.
    """
    racks = (shard // shards_per_rack for shard in range(n_shards))
    return [
        Shard(rack // racks_per_region, rack, shard) for shard, rack in enumerate(racks)
    ]


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard``, which depend only on the key and the tree. No shuffle is required.

    All rows are kept, regardless of their text. Rows with the same key, including null, go to the same shard. Other
    columns pass through unless they share a name with an output column. Empty input returns an empty result.
    """
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("shard ids must be distinct")
    if any(leaf.weight < 0 for leaf in tree) or not any(
        leaf.weight > 0 for leaf in tree
    ):
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )

    assigned = pack_payload(df, key=col(key), node=lit(0))
    for level, children in zip(LEVELS, _children_by_level(tree)):
        with_winner = assigned.withColumn(
            "winner", _select_rendezvous_child(level, children)
        )
        assigned = with_winner.withColumns(
            {level: col("winner.id"), "node": col("winner.node")}
        )
    return unpack_payload(assigned, *LEVELS)


def with_slots(sharded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``slot``, a contiguous zero-based row index per shard, ordered by key with nulls first. Ties get distinct slots."""
    packed = pack_payload(sharded, shard=col("shard"), key=col(key))
    return unpack_payload(
        with_group_row_index(packed, "shard", ["key"], "slot"), "slot"
    )


def write_shards(
    df: DataFrame, tree: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write Parquet to a new directory, partitioned by region, rack and shard. Large shards are split across tasks."""
    assign_shards(df, tree, key).hint("rebalance", "shard").write.partitionBy(
        *LEVELS
    ).parquet(path)


def _children_by_level(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return each level's nodes grouped by parent. A child's ``node`` is its index in the next level's list."""
    levels, parents = [], {(): 0}
    for depth in range(1, len(LEVELS) + 1):
        weights = Counter()
        for leaf in sorted(tree):
            if leaf.weight:
                weights[leaf[:depth]] += leaf.weight
        nodes = {path: node for node, path in enumerate(weights)}
        children = [[] for _ in parents]
        for path, node in nodes.items():
            children[parents[path[:-1]]].append(
                {"id": path[-1], "weight": weights[path], "node": node}
            )
        levels.append(children)
        parents = nodes
    return levels


def _select_rendezvous_child(level: str, children: list[list[dict]]) -> Column:
    """Select the child of the row's ``node`` with the highest rendezvous hash score for the row's ``key``."""

    def score_child(child: Column) -> Column:
        score = ln(hash_uniform(col("key"), lit(level), child["id"])) / child["weight"]
        return struct(
            score.alias("straw"), child["id"].alias("id"), child["node"].alias("node")
        )

    candidates = get(
        typed_literal(
            children, "array<array<struct<id: int, weight: double, node: int>>>"
        ),
        "node",
    )
    return array_max(transform(candidates, score_child))
