"""Exact top-N product scoring for a factor model, without a user-product cross join.

A score is bounded by the product of the two vector norms, and rarely sold products have small norms after training.
The *head* of the catalogue, a bounded set of the largest-norm vectors, is therefore broadcast and searched map-side.
The remaining *tail* is split into bands by norm, and each user searches only the bands that could improve their top N.
"""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType

from shelfrank.functions.arrays import (
    typed_literal,
    coalesce_to_empty_array,
    product_array,
)
from shelfrank.functions.kernels import BOUND_MARGIN, ProductBlock
from shelfrank.functions.vectors import norm
from shelfrank.operators.joins import skew_aware_join
from shelfrank.operators.ranking import with_global_row_number, top_k
from shelfrank.scratch import materialize

# Maximum number of product vectors, and of users, that one task holds at a time.
BLOCK_SIZE = 50_000
# All products tie for a zero vector, so this many of the smallest ids go in the head to let such users skip the tail.
NUM_TIE_BREAK_CANDIDATES = 1000
RECOMMENDATIONS_TYPE = "array<struct<product_id: string, score: double>>"


def with_top_products(
    users: DataFrame,
    products: DataFrame,
    n: int,
    history: DataFrame | None = None,
    avoid: Column | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Replace each user's ``features`` with ``picks``: up to ``n`` (product_id, score) structs, highest score first.

    Ties are broken by ascending product id. Users with null features get no recommendations.

    Args:
        users: One row per ``user_id``. Other columns are passed through.
        products: Product factors as (product_id, features).
        history: (user_id, product_id) pairs to exclude; duplicates are allowed.
        avoid: An array expression on ``users`` with additional products to exclude.
        block_size: See ``BLOCK_SIZE``.
    """
    users = users.withColumn("avoid", product_array([]) if avoid is None else avoid)
    products = products.select(
        "product_id", "features", norm("features").alias("length")
    )
    head = products.orderBy(desc("length"), "product_id").limit(block_size).toArrow()
    if head.num_rows < block_size:
        return _search_head(users, head, history, n, drop=["features", "avoid"])

    tie_candidates = (
        products.orderBy("product_id")
        .limit(min(NUM_TIE_BREAK_CANDIDATES, block_size))
        .toArrow()
    )
    is_in_head = pc.is_in(tie_candidates["product_id"], head["product_id"])
    head = pa.concat_tables([head, tie_candidates.filter(pc.invert(is_in_head))])
    head_results = _search_head(users, head, history, n, drop=[])

    tail = products.join(
        _broadcast_product_ids(head, users.sparkSession), "product_id", "left_anti"
    )
    tail, band_max_norms = _assign_norm_bands(tail, block_size)
    head_results = head_results.withColumn(
        "n_bands",
        count_bands_to_search(
            n, band_max_norms, pc.max(tie_candidates["product_id"]).as_py()
        ),
    )
    # Most users need no tail search, so null out their vectors and exclusions before materializing.
    tail_search_cols = {
        name: when(col("n_bands") > 0, col(name)) for name in ("features", "avoid")
    }
    head_results = materialize(head_results.withColumns(tail_search_cols))
    tail_results = _search_tail(
        head_results.filter("n_bands > 0"), tail, n, history, block_size
    )
    return (
        head_results.filter("n_bands = 0")
        .unionByName(tail_results)
        .drop("features", "avoid", "n_bands")
    )


def count_bands_to_search(
    n: int, band_max_norms: list[float], searched_up_to: str
) -> Column:
    """Count the bands that could improve a user's ``picks``, given their maximum norms in descending order.

    Assumes all products with ids up to ``searched_up_to`` have already been searched.
    """
    nth_best = get("picks", n - 1)
    user_norm = norm("features")
    required_norm = coalesce(
        try_divide(nth_best["score"], user_norm * (1 + BOUND_MARGIN)), lit(0.0)
    )
    can_skip_tail = user_norm.isNull() | (
        (user_norm == 0) & (nth_best["product_id"] <= searched_up_to)
    )
    bands = typed_literal(band_max_norms, "array<double>")
    # Bind the required norm as a lambda argument so it is evaluated once per user, not once per user and band.
    candidate_bands = transform(
        array(required_norm),
        lambda min_norm: F.filter(bands, lambda band_norm: band_norm >= min_norm),
    )
    return when(can_skip_tail, 0).otherwise(size(candidate_bands[0]))


def explode_recommendations(recommendations: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_top_products` into (user_id, slot, product_id, score) rows."""
    slots = recommendations.select(
        "user_id", posexplode("picks").alias("index", "pick")
    )
    return slots.select("user_id", (col("index") + 1).alias("slot"), "pick.*")


def get_top_users(
    products: DataFrame, users: DataFrame, n: int, history: DataFrame
) -> DataFrame:
    """Return each product's top ``n`` users, excluding ``history``, as user rows with product_id, slot and score.

    Reuses :func:`with_top_products` with users and products swapped. Products get numeric surrogate keys and users get
    string keys that preserve id order, so ties are broken by ascending user id.
    """
    user_key = lpad(F.hex(col("user_id").bitwiseXOR(-(2**63))), 16, "0")
    users = materialize(users.withColumn("name", user_key))
    products = materialize(products.withColumn("number", monotonically_increasing_id()))
    keyed_history = skew_aware_join(
        history, products.select("product_id", "number"), "product_id"
    )
    top_users = with_top_products(
        products.select(
            col("number").alias("user_id"), col("product_id").alias("asker"), "features"
        ),
        users.select(col("name").alias("product_id"), "features"),
        n,
        keyed_history.select(
            col("number").alias("user_id"), user_key.alias("product_id")
        ),
    )
    exploded = materialize(top_users).select(
        "asker", posexplode("picks").alias("index", "pick")
    )
    slots = exploded.selectExpr(
        "asker AS product_id",
        "index + 1 AS slot",
        "pick.product_id AS name",
        "pick.score",
    )
    return skew_aware_join(slots, users.drop("features"), "name").drop("name")


def _add_history_exclusions(
    users: DataFrame, history: DataFrame | None, join_keys: list[str]
) -> DataFrame:
    """Append ``history`` to ``avoid``. To bound the array size, it must be limited to one product block per key."""
    if history is None:
        return users
    purchased = history.groupBy(*join_keys).agg(
        collect_set("product_id").alias("bought")
    )
    return (
        users.join(purchased, join_keys, "left")
        .withColumn("avoid", concat("avoid", coalesce_to_empty_array("bought")))
        .drop("bought")
    )


def _broadcast_product_ids(head: pa.Table, spark: SparkSession) -> DataFrame:
    return broadcast(
        spark.createDataFrame(head.select(["product_id"]).combine_chunks())
    )


def _search_head(
    users: DataFrame, head: pa.Table, history: DataFrame | None, n: int, drop: list[str]
) -> DataFrame:
    if history is not None:
        history = history.join(
            _broadcast_product_ids(head, users.sparkSession), "product_id", "left_semi"
        )
    users = _add_history_exclusions(users, history, ["user_id"])
    broadcast_head = users.sparkSession.sparkContext.broadcast(head)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = ProductBlock(broadcast_head.value, n)
        for batch in batches:
            yield batch.drop_columns(drop).append_column(
                "picks", block.best(batch["features"], batch["avoid"], n)
            )

    schema = StructType(
        [
            *users.drop(*drop).schema,
            StructField("picks", DataType.fromDDL(RECOMMENDATIONS_TYPE)),
        ]
    )
    return users.mapInArrow(score_batches, schema)


def _assign_norm_bands(
    tail: DataFrame, block_size: int
) -> tuple[DataFrame, list[float]]:
    """Return the products with a 0-based ``band`` assigned by descending norm, and each band's maximum norm."""
    ranked = with_global_row_number(tail, [desc("length"), "product_id"], "place")
    banded = ranked.withColumn("band", expr(f"int((place - 1) DIV {block_size})"))
    band_max_norms = [
        max_norm
        for _, max_norm in sorted(banded.groupBy("band").agg(F.max("length")).collect())
    ]
    return banded.select("product_id", "features", "band"), band_max_norms


def _search_tail(
    users: DataFrame,
    tail: DataFrame,
    n: int,
    history: DataFrame | None,
    block_size: int,
) -> DataFrame:
    """Update each user's ``picks`` from their first ``n_bands`` bands. Each band's users are scored in blocks."""
    user_counts_by_depth = dict(users.groupBy("n_bands").count().collect())
    if not user_counts_by_depth:
        return users
    users_per_band = [
        sum(n_users for depth, n_users in user_counts_by_depth.items() if depth > band)
        for band in range(max(user_counts_by_depth))
    ]
    n_blocks = get(
        typed_literal(
            [ceil(n_users / block_size) for n_users in users_per_band], "array<int>"
        ),
        "band",
    )

    def score_tile(tile_users: pa.Table, tile_products: pa.Table) -> pa.Table:
        features, exclusions = (
            tile_users[name].combine_chunks() for name in ("features", "avoid")
        )
        recommendations = ProductBlock(tile_products, n).best(features, exclusions, n)
        return tile_users.select(["user_id"]).append_column("picks", recommendations)

    tile_keys = ["band", "block"]
    tail = tail.filter(col("band") < len(users_per_band))
    if history is not None:
        user_history = skew_aware_join(
            history.select("user_id", "product_id"),
            users.select("user_id"),
            "user_id",
            "left_semi",
        )
        history = skew_aware_join(user_history, tail.drop("features"), "product_id")
    band_col = explode(sequence(lit(0), col("n_bands") - 1)).alias("band")
    user_bands = _add_history_exclusions(
        users.select("user_id", "features", "avoid", band_col),
        history,
        ["user_id", "band"],
    )
    user_tiles = user_bands.withColumn(
        "block", pmod(xxhash64("user_id"), n_blocks).cast("int")
    ).groupBy(*tile_keys)
    product_tiles = tail.withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    ).groupBy(*tile_keys)
    tile_results = user_tiles.cogroup(product_tiles).applyInArrow(
        score_tile, f"user_id bigint, picks {RECOMMENDATIONS_TYPE}"
    )

    candidates = tile_results.unionByName(users.select("user_id", "picks")).select(
        "user_id", inline("picks")
    )
    top_products = top_k(
        candidates, n, [desc("score"), "product_id"], "place", per=["user_id"]
    )
    sorted_products = sort_array(
        collect_list(struct("place", struct("product_id", "score").alias("pick")))
    )
    updated = users.drop("picks").join(
        top_products.groupBy("user_id").agg(sorted_products["pick"].alias("picks")),
        "user_id",
        "left",
    )
    return updated.withColumn(
        "picks", coalesce("picks", array().cast(RECOMMENDATIONS_TYPE))
    )
