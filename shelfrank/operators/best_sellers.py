"""Build best-seller pools and recommend unpurchased products from them to each user."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    lit,
    when,
)

from shelfrank.functions.arrays import (
    typed_literal,
    coalesce_to_empty_array,
    product_array,
)
from shelfrank.functions.times import add_months, start_of_day_epoch
from shelfrank.operators.ranking import best_seller_order, top_k
from shelfrank.scratch import create_summary_df
from shelfrank.settings import (
    ACTIVE,
    BASELINE,
    INACTIVE,
    LIST_LENGTH,
    NEW_USER,
    OUTLIER,
)

# Maps each pool key to the period name used in reports.
PERIOD_NAMES = {"A": "all_time", "Q": "three_months", "W": "one_week"}

# Source pool for each of the five slots, by segment. The baseline is treated as a segment containing all users.
SLOT_POOLS = {
    BASELINE: "AAAAA",
    ACTIVE: "AQWQQ",
    OUTLIER: "AQWQQ",
    INACTIVE: "AQQQQ",
    NEW_USER: "AQQQQ",
}

# Bits used per 64-bit mask word. The high bits stay unset so that a full word still has a lowest unset bit.
BITS_PER_WORD = 62

Pools = Mapping[str, list[str]]


def pool_period_conditions(as_of: date) -> dict[str, Column]:
    """Return a predicate per pool that checks whether a purchase falls within the pool's period."""
    return {
        "A": lit(True),
        "Q": col("epoch_s") > start_of_day_epoch(add_months(as_of, -3)),
        "W": col("epoch_s") > start_of_day_epoch(as_of - timedelta(weeks=1)),
    }


def pool_counts(as_of: date, only: Column | None = None) -> list[Column]:
    """Return purchase count aggregates for each period, aliased by pool key and optionally filtered by ``only``."""
    conditions = pool_period_conditions(as_of)
    return [
        count_if(cond if only is None else cond & only).alias(pool)
        for pool, cond in conditions.items()
    ]


def pool_flags(as_of: date) -> dict[str, Column]:
    """Return an indicator column per pool: 1 if a purchase falls within the pool's period, otherwise 0."""
    return {
        pool: cond.cast("int") for pool, cond in pool_period_conditions(as_of).items()
    }


def pool_totals() -> list[Column]:
    """Return aggregates that sum the :func:`pool_counts` or :func:`pool_flags` columns."""
    return [F.sum(pool).alias(pool) for pool in PERIOD_NAMES]


def count_product_sales(purchases: DataFrame, as_of: date) -> DataFrame:
    """Return (product_id, A, Q, W) purchase counts for all three periods, using one scan and one shuffle."""
    return purchases.groupBy("product_id").agg(*pool_counts(as_of))


def rank_pools(sales: DataFrame, size: int) -> DataFrame:
    """Select the top ``size`` products per period from the output of :func:`count_product_sales`.

    Returns (pool, pool_rank, product_id, n_purchases).
    """
    counts = sales.unpivot(
        "product_id", list(PERIOD_NAMES), "pool", "n_purchases"
    ).filter(col("n_purchases") > 0)
    ranked = top_k(counts, size, best_seller_order(), "pool_rank", per=["pool"])
    return ranked.select("pool", "pool_rank", "product_id", "n_purchases")


def find_pools(sales: DataFrame, size: int) -> Pools:
    """Collect the pools as ranked lists. With at most 3 * ``size`` ids, they can be inlined in any query plan."""
    ranked = sorted(rank_pools(sales, size).collect())
    return {
        pool: [row.product_id for row in ranked if row.pool == pool]
        for pool in PERIOD_NAMES
    }


def slot_pools() -> Column:
    """Return an array column with the pool key of each best-seller slot, looked up by ``segment``."""
    patterns = {segment: list(pool_keys) for segment, pool_keys in SLOT_POOLS.items()}
    return typed_literal(patterns, "map<string, array<string>>")[col("segment")]


def best_seller_lists(users: DataFrame, history: DataFrame, pools: Pools) -> DataFrame:
    """Add a ``products`` array of five best-sellers, in slot order, to unique (user_id, segment) rows.

    Each slot gets the top-ranked product in its pool that is neither in the user's ``history`` nor in an earlier slot.
    If the pool is exhausted, the slot is null and later slots keep their positions.

    Excluded products are tracked in a bitmask with one bit per pool position. This reduces a history of any size to a
    few integers before the shuffle and avoids comparing product ids when filling a slot.
    """
    pool_keys = list(pools)
    patterns = {
        segment: [pool_keys.index(key) for key in pattern]
        for segment, pattern in SLOT_POOLS.items()
    }
    lists = users.join(_build_purchase_masks(history, pools), "user_id", "left")
    lists = lists.withColumn(
        "pattern", typed_literal(patterns, "map<string, array<int>>")[col("segment")]
    )

    # Each pick is an index into the concatenated pools. Every pool ends with a null sentinel, selected on exhaustion.
    entries = [product for pool in pools.values() for product in (*pool, None)]
    offsets = typed_literal(
        list(accumulate((len(pool) + 1 for pool in pools.values()), initial=0)),
        "array<int>",
    )
    entry_masks = typed_literal(
        [_product_bitmask(product, pools) for product in entries],
        "array<array<bigint>>",
    )
    n_words = _words_per_mask(pools)

    def get_excluded_bits(word_idx: Column, prior_pick_cols: Sequence[str]) -> Column:
        picked_bits = (
            get(get(entry_masks, col_name), word_idx) for col_name in prior_pick_cols
        )
        return reduce(
            lambda acc, x: acc.bitwiseOR(x),
            picked_bits,
            coalesce(get("masks", word_idx), lit(0)),
        )

    # Rebuild only the mask each slot needs. Propagating all three masks would be simpler, but the expression becomes
    # too large to compile when the optimizer inlines one slot into the next.
    pick_cols = [f"pick_{slot}" for slot in range(LIST_LENGTH)]
    for slot, pick_col in enumerate(pick_cols):
        pool_idx = get("pattern", slot)
        mask = [
            get_excluded_bits(pool_idx * n_words + word_idx, pick_cols[:slot])
            for word_idx in range(n_words)
        ]
        lists = lists.withColumn(
            pick_col, get(offsets, pool_idx) + _first_unset_bit(mask)
        )

    products = product_array(entries)
    return lists.select(
        *users.columns,
        array(*(get(products, pick_col) for pick_col in pick_cols)).alias("products"),
    )


def get_unpurchased_pool_products(
    users: DataFrame, history: DataFrame, pool: list[str]
) -> DataFrame:
    """Return (user_id, products) with all pool products not in each user's ``history``, preserving pool order."""
    pool_history = history.filter(col("product_id").isin(pool))
    purchased = pool_history.groupBy("user_id").agg(
        collect_set("product_id").alias("bought")
    )
    products = array_except(
        product_array(pool), coalesce_to_empty_array("bought")
    ).alias("products")
    return users.join(purchased, "user_id", "left").select("user_id", products)


def _words_per_mask(pools: Pools) -> int:
    return max(map(len, pools.values())) // BITS_PER_WORD + 1


def _build_purchase_masks(history: DataFrame, pools: Pools) -> DataFrame:
    """Return (user_id, masks) with the concatenated pool bitmasks of each user who purchased any pool product."""
    word_cols = [f"word_{i}" for i in range(len(pools) * _words_per_mask(pools))]
    rows = [
        (product, *_product_bitmask(product, pools))
        for product in sorted(set().union(*pools.values()))
    ]
    schema = ", ".join(
        ["product_id string", *(f"{col_name} bigint" for col_name in word_cols)]
    )
    purchase_masks = history.join(
        broadcast(create_summary_df(history.sparkSession, rows, schema)), "product_id"
    )
    return purchase_masks.groupBy("user_id").agg(
        array(*map(bit_or, word_cols)).alias("masks")
    )


def _product_bitmask(product: str | None, pools: Pools) -> list[int]:
    """Return the concatenated mask words of all pools with only this product's bits set."""
    n_words = _words_per_mask(pools)
    words = [0] * (len(pools) * n_words)
    for pool_idx, pool in enumerate(pools.values()):
        if product in pool:
            word_idx, bit_idx = divmod(pool.index(product), BITS_PER_WORD)
            words[pool_idx * n_words + word_idx] = 1 << bit_idx
    return words


def _first_unset_bit(mask: Sequence[Column]) -> Column:
    """Return the zero-based index of the first unset bit in a multi-word mask."""
    word, *rest = mask
    index = bit_count(word.bitwiseAND(bitwise_not(word + 1)))
    return (
        when(index < BITS_PER_WORD, index).otherwise(
            BITS_PER_WORD + _first_unset_bit(rest)
        )
        if rest
        else index
    )
