"""The three recommendation strategies, applied to all users in a log or to a given set of users.

A *list* is one row per user whose ``products`` array holds the five slots in order, with null for empty slots.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    get,
    lit,
    posexplode_outer,
    sequence,
    size,
    when,
)

from shelfrank.concurrency import locked_cached_property
from shelfrank.operators.best_sellers import (
    Pools,
    best_seller_lists,
    find_pools,
    pool_flags,
    pool_totals,
    slot_pools,
)
from shelfrank.operators.factorization import FactorModel
from shelfrank.operators.joins import prefilter, union_all
from shelfrank.operators.pairs import get_purchase_history
from shelfrank.operators.preparation import PreparedLog
from shelfrank.operators.scoring import RECOMMENDATIONS_TYPE, with_top_products
from shelfrank.scratch import create_summary_df
from shelfrank.settings import (
    ACTIVE,
    BASELINE,
    BY_SEGMENT,
    HYBRID,
    INACTIVE,
    LIST_LENGTH,
    NEW_USER,
)


def blend_recommendations(
    lists: DataFrame, history: DataFrame, model: FactorModel, n_slots: int
) -> DataFrame:
    """Prepend model recommendations to the best-seller lists of active and inactive users that have model factors.

    Model recommendations exclude the user's ``history`` and all five best-sellers, even those truncated from the list.
    They are also returned with their scores as ``picks``, and the original list as ``best_sellers``.
    """
    users = lists.withColumnRenamed("products", "best_sellers")
    users = users.join(model.users.select("user_id", "features"), "user_id", "left")
    users = users.withColumn(
        "features", when(col("segment").isin(ACTIVE, INACTIVE), col("features"))
    )
    scored = with_top_products(
        users, model.products, max(n_slots, 1), history, avoid=col("best_sellers")
    )
    return prepend_recommendations(scored, n_slots)


def prepend_recommendations(lists: DataFrame, n_slots: int) -> DataFrame:
    """Truncate ``picks`` to ``n_slots`` and fill ``products`` with them, followed by ``best_sellers``."""
    truncated = lists.withColumn("picks", F.slice("picks", 1, n_slots))
    return truncated.withColumn(
        "products", F.slice(concat("picks.product_id", "best_sellers"), 1, LIST_LENGTH)
    )


def explode_slots(
    lists: DataFrame, keep_cols: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Explode ``products`` into rows of ``keep_cols``, a 1-based ``slot`` and ``product_id``."""
    exploded = lists.select(
        *keep_cols, posexplode_outer("products").alias("slot", "product_id")
    )
    return exploded.withColumn("slot", col("slot") + 1)


def explode_slots_with_source(
    lists: DataFrame, model_label: str = "model"
) -> DataFrame:
    """Return (user_id, slot, segment, source, product_id, score); ``source`` is a pool letter or ``model_label``."""
    if "picks" not in lists.columns:
        lists = lists.withColumn("picks", array().cast(RECOMMENDATIONS_TYPE))
    lists = lists.withColumns({"scores": col("picks.score"), "letters": slot_pools()})
    slots = explode_slots(lists, ["user_id", "segment", "scores", "letters"])
    index = col("slot") - 1
    source = coalesce(get("letters", index - size("scores")), lit(model_label))
    score = get("scores", index)
    return slots.select(
        "user_id",
        "slot",
        "segment",
        source.alias("source"),
        "product_id",
        score.alias("score"),
    )


class RecommendationListBuilder:
    """Build lists from a prepared log, for all its users or for ``users`` (distinct ids, not necessarily in the log).

    With ``summarise=False``, the same lists are built from a few extra log scans instead of the pair summary. This
    avoids shuffling and materializing the whole log when only a small fraction of its users is needed.
    """

    def __init__(
        self, log: PreparedLog, users: DataFrame | None = None, summarise: bool = True
    ):
        self.log = log
        self.users = users
        self.summarise = summarise

    def baseline(self) -> DataFrame:
        """Recommend all-time best-sellers that each user has never bought, without the year or outlier filter."""
        users = (
            self._everything.select("user_id").distinct()
            if self.users is None
            else self.users
        )
        history = self._of_users(self._everything)
        return best_seller_lists(
            users.withColumn("segment", lit(BASELINE)), history, self._unfiltered_pools
        )

    def by_segment(self) -> DataFrame:
        """Recommend the filtered log's best-sellers using each segment's pool mix, excluding recent purchases."""
        users = self.log.segments(
            self.users, self._recent if self.summarise else None
        ).select("user_id", "segment")
        return best_seller_lists(users, self._history, self._core_pools)

    def hybrid(self, model: FactorModel) -> DataFrame:
        """Prepend model recommendations to the segment lists; see :func:`blend_recommendations`."""
        model = model._replace(users=self._of_users(model.users))
        return blend_recommendations(
            self.by_segment(), self._history, model, self.log.rules.model_slots
        )

    def every_strategy(self, model: FactorModel) -> DataFrame:
        """Return all three lists for each user as (user_id, strategy, products) rows."""
        blended = self.hybrid(model)
        return _union_strategy_lists(self.baseline(), blended)

    def for_strangers(self) -> DataFrame:
        """Return the :meth:`every_strategy` lists for cold-start users absent from the log, with a null ``user_id``."""

        def build_cold_start_lists(
            strategies: list[str], segment: str, pools: Pools
        ) -> DataFrame:
            rows = [(None, strategy, segment) for strategy in strategies]
            placeholder_user = create_summary_df(
                self.log.spark, rows, "user_id bigint, strategy string, segment string"
            )
            return best_seller_lists(
                placeholder_user, self.log.purchases.limit(0), pools
            ).drop("segment")

        baseline = build_cold_start_lists([BASELINE], BASELINE, self._unfiltered_pools)
        return union_all(
            [
                baseline,
                build_cold_start_lists(
                    [BY_SEGMENT, HYBRID], NEW_USER, self._core_pools
                ),
            ]
        )

    @locked_cached_property
    def _unfiltered_pools(self) -> Pools:
        return self._pools_of(self._everything)

    @locked_cached_property
    def _core_pools(self) -> Pools:
        return self._pools_of(self.log.without_outliers(self._recent))

    @property
    def _everything(self) -> DataFrame:
        """All purchases with per-pool counts. Reuses any pair summary; the baseline alone does not justify one."""
        return (
            self.log.pairs
            if self.log.has_pairs
            else self.log.purchases.withColumns(pool_flags(self.log.as_of))
        )

    @property
    def _recent(self) -> DataFrame:
        """Recent purchases with per-pool counts."""
        return (
            get_purchase_history(self.log.pairs)
            if self.summarise
            else self.log.recent.withColumns(pool_flags(self.log.as_of))
        )

    @property
    def _history(self) -> DataFrame:
        return self._of_users(self._recent)

    def _pools_of(self, pairs: DataFrame) -> Pools:
        return find_pools(
            pairs.groupBy("product_id").agg(*pool_totals()), self.log.rules.pool_size
        )

    def _of_users(self, df: DataFrame) -> DataFrame:
        return df if self.users is None else prefilter(df, self.users, "user_id")


def build_requested_lists(
    log: PreparedLog, requests: DataFrame, model: FactorModel
) -> DataFrame:
    """Return (user_id, strategy, products) for at least the distinct (user_id, strategy) rows in ``requests``.

    Model scoring and baseline lists are each limited to the users who requested the corresponding strategy.
    """

    def get_requesting_users(*strategies: str) -> DataFrame:
        return requests.filter(col("strategy").isin(*strategies)).select("user_id")

    model = model._replace(
        users=model.users.join(get_requesting_users(HYBRID), "user_id", "left_semi")
    )
    blended = RecommendationListBuilder(
        log, get_requesting_users(BY_SEGMENT, HYBRID).distinct()
    ).hybrid(model)
    return _union_strategy_lists(
        RecommendationListBuilder(log, get_requesting_users(BASELINE)).baseline(),
        blended,
    )


def _union_strategy_lists(baseline: DataFrame, blended: DataFrame) -> DataFrame:
    """Union the lists into (user_id, strategy, products). ``blended`` supplies both the hybrid and segment lists."""
    products_by_strategy = create_map(
        lit(BY_SEGMENT), "best_sellers", lit(HYBRID), "products"
    )
    return union_all(
        [
            baseline.select("user_id", lit(BASELINE).alias("strategy"), "products"),
            blended.select(
                "user_id", explode(products_by_strategy).alias("strategy", "products")
            ),
        ]
    )


def diff_slots(old_slots: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return (user_id, slot, change, old_product_id, new_product_id) for each inserted or updated slot.

    Two empty slots compare equal. The lists are joined before being exploded, keeping their existing partitioning.
    """
    existing = old_slots.select(
        "user_id",
        col("slot").alias("old_slot"),
        col("product_id").alias("old_product_id"),
    )
    is_new = col("old_slot").isNull()
    slot_numbers = when(is_new, sequence(lit(1), lit(LIST_LENGTH))).otherwise(
        array("old_slot")
    )
    joined = (
        new_lists.join(existing, "user_id", "left")
        .withColumn("slot", explode(slot_numbers))
        .withColumn("new_product_id", get("products", col("slot") - 1))
    )
    changed = joined.filter(
        is_new | ~col("old_product_id").eqNullSafe(col("new_product_id"))
    )
    change_type = when(is_new, "inserted").otherwise("updated")
    return changed.select(
        "user_id",
        "slot",
        change_type.alias("change"),
        "old_product_id",
        "new_product_id",
    )
