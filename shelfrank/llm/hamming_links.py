"""Link fingerprints within a Hamming distance by probing each bit partition's buckets and verifying the candidates.

Candidate pairs are never emitted. Each task verifies its candidates locally and returns only a spanning forest of the
matches, so the output for a dense cluster of near-duplicates in a tile is linear in the cluster size.

A bucket too large for one tile is first salted across several, with each entry assigned to exactly one. This connects
nearly all of a dense cluster, and entries that are already connected need no further comparison. A second pass compares
only the bucket's *outsiders* (entries not yet in its largest component) against all its other entries, so no edge
between components is missed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfrank.functions.arrays import typed_literal
from shelfrank.llm.components import find_component_roots
from shelfrank.llm.pigeonhole import Partition
from shelfrank.operators.joins import skew_aware_join
from shelfrank.scratch import materialize

# Approximate per-tile limit, applied separately to a bucket's stored fingerprints and its probes.
TILE_SIZE = 2048


def find_spanning_edges(
    fingerprints: DataFrame,
    partitions: Sequence[Partition],
    max_distance: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (node, parent) edges between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    entries = _build_bucket_entries(fingerprints, partitions)
    oversized = _find_oversized_buckets(entries, tile_size)
    edges = _verified(_assign_salted_tiles(entries, oversized), max_distance)
    if oversized.isEmpty():
        return edges

    roots = find_component_roots(edges)
    pending = _split_buckets_by_component(
        skew_aware_join(entries, oversized.select("bucket"), "bucket", "left_semi"),
        roots,
    )
    extra_edges = _verified(
        _expand_to_tile_grid(pending, _find_oversized_buckets(pending, tile_size)),
        max_distance,
    )
    return roots.withColumnRenamed("root", "parent").unionByName(extra_edges)


def _verified(tiled: DataFrame, max_distance: int) -> DataFrame:
    """Verify the candidates in each tile and return the edges of the resulting spanning forests."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield _build_spanning_forest(batch, max_distance)

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_partition, "node long, parent long")
    )


def _build_bucket_entries(
    fingerprints: DataFrame, partitions: Sequence[Partition]
) -> DataFrame:
    """For each fingerprint, emit one stored entry per searched bit partition and one probe entry per probed bucket."""
    stored = [
        {"mask": part.mask, "flip": 0, "is_probe": False}
        for part in partitions
        if part.threshold >= 0
    ]
    probes = [
        {"mask": part.mask, "flip": flip, "is_probe": True}
        for part in partitions
        for flip in part.flips
    ]
    entry_specs = typed_literal(
        stored + probes, "array<struct<mask: bigint, flip: bigint, is_probe: boolean>>"
    )
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    bucket_bits = masked_bits.bitwiseXOR(col("flip"))
    # Edges are undirected, so for each pair of neighbouring buckets only the higher one probes the lower.
    entries = fingerprints.select("fingerprint", inline(entry_specs)).filter(
        bucket_bits <= masked_bits
    )
    return entries.select(
        xxhash64("mask", bucket_bits).alias("bucket"), "fingerprint", "is_probe"
    )


def _find_oversized_buckets(entries: DataFrame, tile_size: int) -> DataFrame:
    """Return (bucket, stored_blocks, probe_blocks) for buckets that do not fit in a single tile."""
    is_probe = col("is_probe")
    block_counts = entries.groupBy("bucket").agg(
        ceil(count_if(~is_probe) / tile_size).alias("stored_blocks"),
        ceil(count_if(is_probe) / tile_size).alias("probe_blocks"),
    )
    return materialize(block_counts.filter("stored_blocks > 1 OR probe_blocks > 1"))


def _assign_salted_tiles(entries: DataFrame, oversized: DataFrame) -> DataFrame:
    """Assign each entry to one tile, salting oversized buckets.

    The salt depends on the bucket, so fingerprints separated in one bucket can still be connected through another.
    """
    salt = pmod(
        xxhash64("bucket", "fingerprint"),
        greatest("stored_blocks", "probe_blocks", lit(1)),
    )
    tiles = skew_aware_join(entries, oversized, "bucket", "left")
    return tiles.select(
        xxhash64("bucket", salt).alias("tile"), "fingerprint", "is_probe"
    )


def _split_buckets_by_component(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Split each bucket in two to skip comparisons within its largest component.

    One sub-bucket pairs outsider probes with all stored entries; the other pairs the remaining probes with stored
    outsiders only.
    """
    with_roots = skew_aware_join(
        entries, roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    sizes = with_roots.groupBy("bucket", "root").count()
    largest = materialize(
        sizes.groupBy("bucket").agg(
            F.max(struct("count", "root"))["root"].alias("largest")
        )
    )

    is_outsider = col("root") != col("largest")
    stored_sub_buckets = when(is_outsider, lit([True, False])).otherwise(lit([True]))
    sub_buckets = when(col("is_probe"), array(is_outsider)).otherwise(
        stored_sub_buckets
    )
    exploded = skew_aware_join(with_roots, largest, "bucket").withColumn(
        "outsiders_probe", explode(sub_buckets)
    )
    return exploded.select(
        xxhash64("bucket", "outsiders_probe").alias("bucket"), "fingerprint", "is_probe"
    )


def _expand_to_tile_grid(entries: DataFrame, oversized: DataFrame) -> DataFrame:
    """Replicate each oversized bucket's entries across a grid with one tile per (stored block, probe block) pair."""
    is_probe = col("is_probe")
    tiles = skew_aware_join(entries, oversized, "bucket", "left")
    for side, is_own_side in (("stored", ~is_probe), ("probe", is_probe)):
        n_blocks = greatest(f"{side}_blocks", lit(1))
        hashed_block = array(pmod(xxhash64("fingerprint"), n_blocks))
        target_blocks = when(is_own_side, hashed_block).otherwise(
            sequence(lit(0), n_blocks - 1)
        )
        tiles = tiles.withColumn(f"{side}_block", explode(target_blocks))
    return tiles.select(
        xxhash64("bucket", "stored_block", "probe_block").alias("tile"),
        "fingerprint",
        "is_probe",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no tile spans multiple batches. The input must be sorted by tile."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield combined.slice(0, last_tile_start)
        carryover = [combined.slice(last_tile_start)]
    yield from carryover


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each probe with its tile's stored entries, and link each fingerprint to the smallest in its component."""
    tiles = batch["tile"].to_numpy()
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    fingerprints, nodes = np.unique(
        batch["fingerprint"].to_numpy(), return_inverse=True
    )
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    stored, probes = nodes[~is_probe], nodes[is_probe]
    positions, ends = (
        np.searchsorted(tiles[~is_probe], tiles[is_probe], side)
        for side in ("left", "right")
    )
    # Advance all probes in lockstep, so only one candidate per probe is held in memory.
    while (is_active := positions < ends).any():
        probes = probes[is_active]
        positions = positions[is_active]
        ends = ends[is_active]
        candidates = stored[positions]
        is_match = np.bitwise_count(bits[probes] ^ bits[candidates]) <= max_distance
        _union_sets(roots, probes[is_match], candidates[is_match])
        positions += 1
    is_child = roots != np.arange(len(roots))
    return pa.record_batch(
        {"node": fingerprints[is_child], "parent": fingerprints[roots[is_child]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each node pair in place (vectorised union-find).

    On entry and on exit, ``roots`` maps every node to the smallest node in its set.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
