"""Date-based train/test split of a prepared log for offline evaluation of recommendation strategies."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from shelfrank.concurrency import locked_cached_property
from shelfrank.functions.times import between_days
from shelfrank.operators.activity import get_latest_time, with_activity
from shelfrank.operators.best_sellers import (
    Pools,
    best_seller_lists,
    find_pools,
    pool_counts,
    pool_totals,
)
from shelfrank.operators.counts import count_by
from shelfrank.operators.factorization import (
    FactorModel,
    TrainingSet,
    to_implicit_ratings,
)
from shelfrank.operators.joins import build_key_filter, skew_aware_join, prefilter
from shelfrank.operators.pairs import get_purchase_history, explode_purchases
from shelfrank.operators.preparation import PreparedLog, get_distinct_purchase_pairs
from shelfrank.operators.strategies import blend_recommendations
from shelfrank.scratch import materialize
from shelfrank.settings import BASELINE, NEW_USER, OUTLIER, Rules, Split


class GroundTruth(NamedTuple):
    """The evaluation cohort, (user_id, is_outlier), and its actual (user_id, product_id) test purchases.

    Purchases are stored as pairs rather than one array per user, so a heavy buyer's products are spread across tasks.
    """

    cohort: DataFrame
    actual: DataFrame


class BlendBasis(NamedTuple):
    """Model-independent inputs for blending: a cohort's best-seller lists and a key filter on its users."""

    lists: DataFrame
    of_cohort: Callable[[DataFrame], DataFrame]


class Holdout:
    """Train/test split of the recent purchases. Outliers are detected on the full log, before splitting."""

    def __init__(self, log: PreparedLog, split: Split):
        self.log = log
        self.split = split
        self.in_train = between_days(split.train_start, split.train_end)
        self.in_test = between_days(split.test_start, split.test_end)

    @classmethod
    def for_each(cls, log: PreparedLog, splits: Sequence[Split]) -> list["Holdout"]:
        """Create one holdout per split, sharing a single pair summary if all have the same training period."""
        holdouts = [cls(log, split) for split in splits]
        if len({(split.train_start, split.train_end) for split in splits}) != 1:
            return holdouts
        in_train = holdouts[0].in_train
        test_filters = {f"n_test_{i}": h.in_test for i, h in enumerate(holdouts)}
        test_counts = [
            count_if(in_test).alias(name) for name, in_test in test_filters.items()
        ]
        purchases = log.recent.filter(reduce(or_, test_filters.values(), in_train))
        pairs = log.summarise(
            purchases, [*pool_counts(log.as_of, only=in_train), *test_counts], in_train
        )
        for holdout, name in zip(holdouts, test_filters):
            split_pairs = pairs.withColumnRenamed(name, "n_test").drop(*test_filters)
            holdout.pairs = split_pairs.filter("epoch_s IS NOT NULL OR n_test > 0")
        return holdouts

    def under(self, rules: Rules) -> "Holdout":
        """Return the same split with different rules, reusing the summaries that the change does not affect."""
        holdout = Holdout(self.log.under(rules), self.split)
        current_rules = self.log.rules
        if (rules.only_last_year, rules.as_of) == (
            current_rules.only_last_year,
            current_rules.as_of,
        ):
            holdout.pairs, holdout._history = self.pairs, self._history
        if (rules.filters, rules.as_of) == (current_rules.filters, current_rules.as_of):
            holdout._products, holdout._train_latest = (
                self._products,
                self._train_latest,
            )
        return holdout

    def for_returning_users(self) -> "Holdout":
        """Return a copy with only the returning users' history, materialized for jobs that build many lists."""
        holdout = Holdout(self.log, self.split)
        user_ids = materialize(self.returning_users().select("user_id"))
        history = self._history.select("user_id", "product_id", "epoch_s")
        holdout.pairs, holdout._history = self.pairs, materialize(
            skew_aware_join(history, user_ids, "user_id", "left_semi")
        )
        return holdout

    @property
    def name(self) -> str:
        """The name for stored artifacts, derived from the split and the filters."""
        return self.log.rules.tag(self.split.name)

    @property
    def identity(self) -> dict:
        """The cache key that must match for an artifact stored from this holdout to be reused."""
        return {
            "data": self.log.fingerprint,
            "filters": self.log.rules.filters,
            "split": asdict(self.split),
        }

    @property
    def train(self) -> DataFrame:
        """Recent purchases in the training period, including those of outliers."""
        return self.log.recent.filter(self.in_train)

    @property
    def test(self) -> DataFrame:
        """Recent purchases in the test period, including those of outliers."""
        return self.log.recent.filter(self.in_test)

    @locked_cached_property
    def pairs(self) -> DataFrame:
        """The pair summary of both sets: training purchases as history, counted by pool period, plus ``n_test``."""
        counts = [
            *pool_counts(self.log.as_of, only=self.in_train),
            count_if(self.in_test).alias("n_test"),
        ]
        return self.log.summarise(
            self.log.recent.filter(self.in_train | self.in_test), counts, self.in_train
        )

    @locked_cached_property
    def _history(self) -> DataFrame:
        return get_purchase_history(self.pairs)

    def history(self, cohort: DataFrame) -> DataFrame:
        """Return the cohort's distinct training purchases, including outliers'. Other users' rows may remain."""
        return prefilter(self._history, cohort, "user_id")

    @locked_cached_property
    def core_train(self) -> DataFrame:
        """Training purchases excluding outliers, used to build pools and fit models."""
        return self.log.without_outliers(self.train)

    @locked_cached_property
    def core_test(self) -> DataFrame:
        """Test purchases excluding outliers, used to evaluate model predictions."""
        return self.log.without_outliers(self.test)

    @locked_cached_property
    def training_set(self) -> TrainingSet:
        """The core training purchases as implicit ratings."""
        return TrainingSet(
            to_implicit_ratings(
                explode_purchases(self.log.without_outliers(self.pairs), "A")
            )
        )

    @locked_cached_property
    def _products(self) -> DataFrame:
        """One row per core product, used to derive the pools, cold-start products and latest training timestamp."""
        summary = (
            self.log.without_outliers(self.pairs)
            .groupBy("product_id")
            .agg(
                *pool_totals(),
                F.max("epoch_s").alias("last_train_s"),
                F.sum("n_test").alias("n_test"),
            )
        )
        return materialize(summary)

    @locked_cached_property
    def pools(self) -> Pools:
        """Best-seller pools of ``core_train``. The rules set the periods, so any starting after training is empty."""
        return find_pools(self._products, self.log.rules.pool_size)

    @locked_cached_property
    def _train_latest(self) -> int:
        return get_latest_time(self._products, "last_train_s")

    def test_pairs(self) -> DataFrame:
        """Return (user_id, product_id, n_purchases) for each distinct pair in ``core_test``."""
        return count_by(self.core_test, "user_id", "product_id")

    def returning_users(self) -> DataFrame:
        """Return (user_id, n_train, n_test) for users with purchases in both the training and test sets."""
        totals = [F.sum("A").alias("n_train"), F.sum("n_test").alias("n_test")]
        return (
            self.pairs.groupBy("user_id")
            .agg(*totals)
            .filter("n_train > 0 AND n_test > 0")
        )

    def cohort(self) -> DataFrame:
        """Build the evaluation cohort: returning users with an ``is_outlier`` flag."""
        return self.log.flag_outliers(self.returning_users()).select(
            "user_id", "is_outlier", "n_train", "n_test"
        )

    def cold_products(self) -> DataFrame:
        """Return (product_id, n_test) for unpredictable cold-start products: in ``core_test``, not ``core_train``."""
        return self._products.filter(col("last_train_s").isNull()).select(
            "product_id", "n_test"
        )

    def actual_pairs(self, cohort: DataFrame) -> DataFrame:
        """Return the cohort's distinct test pairs, excluding cold-start products but keeping repeat purchases."""
        cohort_pairs = skew_aware_join(
            self.pairs.filter("n_test > 0"),
            cohort.select("user_id"),
            "user_id",
            "left_semi",
        )
        return get_distinct_purchase_pairs(
            skew_aware_join(
                cohort_pairs,
                self.cold_products().select("product_id"),
                "product_id",
                "left_anti",
            )
        )

    def segments(
        self,
        cohort: DataFrame,
        outliers_as: str = OUTLIER,
        history: DataFrame | None = None,
    ) -> DataFrame:
        """Return (user_id, segment) by activity at the end of ``core_train``, reusing ``history`` if provided."""
        history = self.history(cohort) if history is None else history
        labelled = with_activity(cohort, history, self._train_latest, self.log.rules)
        segment = when(col("is_outlier"), outliers_as).otherwise(col("segment"))
        return labelled.select("user_id", segment.alias("segment"))

    def best_seller_lists(
        self, cohort: DataFrame, strategy: str, allow_bought: bool = False
    ) -> DataFrame:
        """Build the cohort's recommendation lists for a strategy without a model, using only ``core_train``.

        Outliers are excluded from ``core_train``, so by default they are treated as new users with no history.
        """
        outliers_as_new = self.log.rules.outliers_as_new
        if strategy == BASELINE:
            users = cohort.select("user_id", lit(BASELINE).alias("segment"))
        else:
            users = self.segments(
                cohort, outliers_as=NEW_USER if outliers_as_new else OUTLIER
            )
        history = (
            self.log.without_outliers(self.history(cohort))
            if outliers_as_new
            else self.history(cohort)
        )
        return best_seller_lists(
            users, history.limit(0) if allow_bought else history, self.pools
        )

    def blend_basis(self, cohort: DataFrame) -> BlendBasis:
        """Build the model-independent inputs to :meth:`blended_lists`."""
        cohort_filter = build_key_filter(cohort, "user_id")
        history = cohort_filter(self._history)
        return BlendBasis(
            best_seller_lists(
                self.segments(cohort, history=history), history, self.pools
            ),
            cohort_filter,
        )

    def blended_lists(
        self, cohort: DataFrame, model: FactorModel, basis: BlendBasis | None = None
    ) -> DataFrame:
        """Build the cohort's blended lists. As in serving, outliers keep their own slot pattern and history.

        Most users never return, so their vectors and purchases are filtered out before any shuffle. A job that
        blends several models can compute :meth:`blend_basis` once and pass it to each call.
        """
        lists, cohort_filter = basis or self.blend_basis(cohort)
        model = model._replace(users=cohort_filter(model.users))
        return blend_recommendations(
            lists, cohort_filter(self._history), model, self.log.rules.model_slots
        )
