"""Exact top-k search by inner product over a sharded impact-ordered index.

Neither side is broadcast or collected. Rows are hash-partitioned into shards and queries into blocks, both of bounded
size. A task searches one (shard, block) tile and returns k rows per query.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.impact_shard import Shard, build_shard, search_shard
from shelfrank.llm.rows import with_row_ids
from shelfrank.operators.ranking import top_k

SCALE = 1024
SHARD_ROWS = 4096
BLOCK_QUERIES = 4096
# Number of queries that share one scan of the postings; their accumulators should fit in the CPU cache.
QUERIES_PER_PASS = 128
SHARD_SCHEMA = (
    "shard int, ids array<bigint>, vectors array<bigint>, step bigint, "
    "dimensions array<int>, impacts array<int>, ends array<int>, postings array<int>"
)


class ImpactIndex(NamedTuple):
    """A sharded index: a DataFrame with one row per non-empty shard, and the total shard count."""

    shards: DataFrame
    n_shards: int


def quantize(embeddings: DataFrame, scale: float = SCALE) -> DataFrame:
    """Return (vec_id, vector), quantising each component of ``embedding`` to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_embeddings = embeddings.where(isnotnull("vec_id") & is_finite)
    return valid_embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> ImpactIndex:
    """Index the output of :func:`quantize`. Duplicate vectors and ids are spread across shards like any other rows."""
    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def index_shard(table: pa.Table) -> pa.Table:
        shard = build_shard(
            table["vec_id"].to_numpy(),
            _to_padded_matrix(table["vector"].combine_chunks()),
        )
        fields = {
            "shard": table["shard"][0].as_py(),
            **shard._replace(vectors=shard.vectors.ravel())._asdict(),
        }
        return pa.Table.from_pylist([fields]).cast(schema)

    sharded_vectors, n_shards = _assign_groups(vectors, shard_rows, "shard")
    return ImpactIndex(
        sharded_vectors.groupBy("shard").applyInArrow(index_shard, SHARD_SCHEMA),
        n_shards,
    )


def search(
    index: ImpactIndex,
    queries: DataFrame,
    k: int = 10,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to ``k`` top matches per query, ranked by inner product.

    ``queries`` is the output of :func:`quantize`. Rows with the query's own id are excluded, and ties are broken by
    ascending id. Neither queries nor indexed rows are deduplicated. Shorter vectors, including empty ones, are
    zero-padded. The result is empty if there are no queries or the index is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                shard = _read_shard(tile)
                block = tile["queries"].values
                for start in range(0, len(block), QUERIES_PER_PASS):
                    yield _search_query_batch(
                        shard, block.slice(start, QUERIES_PER_PASS), k
                    )

    blocked_queries, n_blocks = _assign_groups(queries, block_queries, "block")
    blocks = blocked_queries.groupBy("block").agg(
        collect_list(struct("row", "vec_id", "vector")).alias("queries")
    )
    tiles = index.shards.withColumn("block", _explode_group_ids(n_blocks)).join(
        blocks.withColumn("shard", _explode_group_ids(index.n_shards)).hint("merge"),
        ["shard", "block"],
    )
    candidates = tiles.mapInArrow(
        search_tiles, "query_row long, query_id long, vec_id long, score long"
    )
    ranked = top_k(candidates, k, [desc("score"), "vec_id"], "rank", per=["query_row"])
    return ranked.select("query_id", "rank", "vec_id", "score")


def _assign_groups(
    vectors: DataFrame, group_size: int, group_col: str
) -> tuple[DataFrame, int]:
    """Hash rows into groups of about ``group_size`` by row id, not content. Return the rows and the group count."""
    df = with_row_ids(vectors.select("vec_id", "vector"), "row")
    n_groups = max(ceil(df.count() / group_size), 1)
    return (
        df.withColumn(group_col, pmod(xxhash64("row"), lit(n_groups)).cast("int")),
        n_groups,
    )


def _explode_group_ids(n_groups: int) -> Column:
    return explode(sequence(lit(0), lit(n_groups - 1)))


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _read_shard(tile: pa.StructScalar) -> Shard:
    arrays = {
        name: tile[name].values.to_numpy() for name in Shard._fields if name != "step"
    }
    flat_shard = Shard(step=tile["step"].as_py(), **arrays)
    return flat_shard._replace(
        vectors=flat_shard.vectors.reshape(len(flat_shard.ids), -1)
    )


def _search_query_batch(
    shard: Shard, queries: pa.StructArray, k: int
) -> pa.RecordBatch:
    row_ids, query_ids, vectors = queries.flatten()
    width = shard.vectors.shape[1]
    results = list(
        search_shard(
            shard, query_ids.to_numpy(), _to_padded_matrix(vectors, width)[:, :width], k
        )
    )
    query_indices = np.repeat(
        [result.query for result in results], [len(result.ids) for result in results]
    )
    return pa.record_batch(
        {
            "query_row": row_ids.take(query_indices),
            "query_id": query_ids.take(query_indices),
            "vec_id": np.concatenate([result.ids for result in results]),
            "score": np.concatenate([result.scores for result in results]),
        }
    )
