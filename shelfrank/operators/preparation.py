"""Purchase log preparation: filter by recency, detect outlier users and select the core data used for training."""

import warnings
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from operator import call

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, lit, sort_array, when

from shelfrank.concurrency import map_concurrently, locked_cached_property
from shelfrank.functions.times import between_days, epoch_to_date, months_before
from shelfrank.operators.activity import get_latest_time, with_activity
from shelfrank.operators.best_sellers import pool_counts
from shelfrank.operators.counts import Spread, count_histogram
from shelfrank.operators.joins import skew_aware_join, prefilter
from shelfrank.operators.pairs import summarise_pairs
from shelfrank.operators.profiling import content_digest
from shelfrank.operators.ranking import with_global_row_number
from shelfrank.scratch import materialize
from shelfrank.settings import CLOSED_LOG, NEW_USER, OUTLIER, Rules

CORE, EXPIRED = "core", "expired"


def product_dictionary(purchases: DataFrame) -> DataFrame:
    """Return (product_id, item), assigning consecutive 1-based indices in code point order of the ids."""
    return with_global_row_number(
        purchases.select("product_id").distinct(), ["product_id"], "item"
    )


def get_distinct_purchase_pairs(purchases: DataFrame) -> DataFrame:
    """Return the distinct (user_id, product_id) pairs."""
    return purchases.select("user_id", "product_id").distinct()


def collect_products_by_user(pairs: DataFrame, name: str) -> DataFrame:
    """Collect distinct pairs into one sorted product array per user. Intended for output; jobs compute on the pairs."""
    return pairs.groupBy("user_id").agg(
        sort_array(collect_list("product_id")).alias(name)
    )


class PreparedLog:
    """Views of a purchase log under a set of :class:`~shelfrank.settings.Rules`.

    *Recent* purchases fall in the log's trailing year. *Outliers* are users with unusually many of them, and the
    *core* is all other users' recent purchases. *Dormant* users have purchases, but no recent ones.

    Purchase-level views are filters on the source scan. Multi-step jobs use the materialized ``users`` and ``pairs``
    summaries instead, and so scan the log three times in total. Everything is computed lazily on first access.
    """

    def __init__(self, purchases: DataFrame, rules: Rules = Rules()):
        self.spark = purchases.sparkSession
        self.purchases = purchases
        self.rules = rules

    def under(self, rules: Rules) -> "PreparedLog":
        """Return the same log with different rules, reusing the cached results that the change does not affect."""
        log = PreparedLog(self.purchases, rules)
        log.latest, log.fingerprint = self.latest, self.fingerprint
        if rules.only_last_year == self.rules.only_last_year:
            log.users = self.users
        if rules.filters == self.rules.filters:
            log.threshold, log.outliers = self.threshold, self.outliers
        return log

    def before_each(self, days: Sequence[date]) -> list["PreparedLog"]:
        """Return a snapshot of the log as of the start of each day, with best-seller periods ending on that day.

        The per-user summaries of all snapshots are computed in a single shuffle.
        """
        filters = [between_days(None, day) for day in days]
        logs = [
            PreparedLog(self.purchases.filter(cond), replace(self.rules, as_of=day))
            for cond, day in zip(filters, days)
        ]
        times = [when(cond, col("epoch_s")) for cond in filters]
        for log, latest in zip(logs, self.purchases.agg(*map(F.max, times)).first()):
            log.latest = latest or 0
        summaries = (
            self.purchases.filter(between_days(None, max(days)))
            .groupBy("user_id")
            .agg(
                *(
                    count_if(filters[i] & log.is_recent).alias(f"n_recent_{i}")
                    for i, log in enumerate(logs)
                ),
                *(F.max(time).alias(f"last_s_{i}") for i, time in enumerate(times)),
            )
        )
        summaries = materialize(summaries)
        for i, log in enumerate(logs):
            log.users = summaries.selectExpr(
                "user_id", f"n_recent_{i} AS n_recent", f"last_s_{i} AS last_s"
            ).dropna()
        return logs

    @locked_cached_property
    def _overview(self) -> Row:
        digest = content_digest(self.purchases.columns)
        return self.purchases.agg(
            F.max("epoch_s").alias("latest"), digest.alias("fingerprint")
        ).first()

    @locked_cached_property
    def latest(self) -> int:
        """The timestamp of the latest purchase, in epoch seconds."""
        return self._overview.latest or 0

    @property
    def as_of(self) -> date:
        """The reference date for the best-seller lookback periods."""
        last_day = epoch_to_date(self.latest)
        if self.rules.as_of == CLOSED_LOG.as_of and last_day > CLOSED_LOG.as_of:
            warnings.warn(
                f"pools count back from {CLOSED_LOG.as_of} but the log ends on {last_day}; pass other rules"
            )
        return self.rules.as_of or last_day

    @locked_cached_property
    def fingerprint(self) -> str:
        """A content hash of the purchases, which prevents reusing artifacts built from different data."""
        return self._overview.fingerprint

    @property
    def is_recent(self) -> Column:
        """Whether a purchase is recent."""
        return (
            col("epoch_s") >= months_before(self.latest, 12)
            if self.rules.only_last_year
            else lit(True)
        )

    @property
    def recent(self) -> DataFrame:
        """Recent purchases, including those of outliers."""
        return self.purchases.filter(self.is_recent)

    @locked_cached_property
    def users(self) -> DataFrame:
        """One row per user: (user_id, n_recent, last_s)."""
        agg_exprs = [
            count_if(self.is_recent).alias("n_recent"),
            F.max("epoch_s").alias("last_s"),
        ]
        return materialize(self.purchases.groupBy("user_id").agg(*agg_exprs))

    @locked_cached_property
    def pairs(self) -> DataFrame:
        """The pair summary of all purchases, counted by pool period, with recent purchases as history."""
        return self.summarise(self.purchases, pool_counts(self.as_of), self.is_recent)

    @property
    def has_pairs(self) -> bool:
        """Whether ``pairs`` has already been computed."""
        return "pairs" in vars(self)

    def summarise(
        self, purchases: DataFrame, counts: Sequence[Column], is_history: Column
    ) -> DataFrame:
        """Build a pair summary of the given purchases, computing the outliers concurrently since callers need both."""
        jobs = [
            lambda: summarise_pairs(purchases, counts, is_history),
            lambda: self.outliers,
        ]
        return map_concurrently(self.spark, call, jobs)[0]

    @property
    def dormant_users(self) -> DataFrame:
        """(user_id, last_s) for users with no recent purchases."""
        return self.users.filter(col("n_recent") == 0).drop("n_recent")

    @locked_cached_property
    def threshold(self) -> float | None:
        """The recent purchase count above which a user is an outlier, or ``None`` if no threshold applies."""
        if not self.rules.remove_outliers:
            return None
        counts = self.users.filter(col("n_recent") > 0).select(
            col("n_recent").alias("n_purchases")
        )
        spread = Spread.of(count_histogram(counts))
        width = self.rules.quartile_width
        return (
            spread.sigma_threshold(self.rules.sigma)
            if width is None
            else spread.quartile_threshold(width)
        )

    @property
    def _is_heavy(self) -> Column:
        return (
            lit(False)
            if self.threshold is None
            else col("n_recent") > int(self.threshold)
        )

    @locked_cached_property
    def outliers(self) -> DataFrame:
        """(user_id, n_recent) for outliers. Materialized so that joins are planned with its actual, small size."""
        return materialize(
            self.users.filter(self._is_heavy).drop("last_s").hint("rebalance")
        )

    @property
    def _user_counts(self) -> DataFrame:
        return self.users.select("user_id", col("n_recent").alias("count"))

    def flag_outliers(self, df: DataFrame) -> DataFrame:
        """Add an ``is_outlier`` column to any DataFrame with a ``user_id``."""
        flags = self.outliers.select("user_id", lit(True).alias("is_outlier"))
        joined = skew_aware_join(df, flags, "user_id", "left", self._user_counts)
        return joined.withColumn("is_outlier", col("is_outlier").isNotNull())

    def without_outliers(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``user_id`` belongs to an outlier."""
        if self.threshold is None:
            return df
        return skew_aware_join(
            df,
            self.outliers.select("user_id"),
            "user_id",
            "left_anti",
            self._user_counts,
        )

    @locked_cached_property
    def core(self) -> DataFrame:
        """Recent purchases, excluding those of outliers."""
        return self.without_outliers(self.recent)

    def with_status(self) -> DataFrame:
        """Return all purchases with a ``status`` column: core, outlier or expired."""
        status = (
            when(~self.is_recent, EXPIRED)
            .when(col("is_outlier"), OUTLIER)
            .otherwise(CORE)
        )
        return (
            self.flag_outliers(self.purchases)
            .withColumn("status", status)
            .drop("is_outlier")
        )

    @locked_cached_property
    def _core_latest(self) -> int:
        return get_latest_time(
            self.users.filter((col("n_recent") > 0) & ~self._is_heavy), "last_s"
        )

    def segments(
        self, users: DataFrame | None = None, recent: DataFrame | None = None
    ) -> DataFrame:
        """Return (user_id, segment, n_recent) for all users, or for the given distinct ``users``, even unknown ones.

        Pass precomputed distinct recent purchases as ``recent`` to avoid rescanning the log.
        """
        summary = self.users
        recent = self.recent.distinct() if recent is None else recent
        if users is not None:
            summary = users.join(
                prefilter(summary, users, "user_id"), "user_id", "left"
            ).fillna(0, ["n_recent"])
            recent = prefilter(recent, users, "user_id")
        segment = (
            when(self._is_heavy, OUTLIER)
            .when(col("n_recent") == 0, NEW_USER)
            .otherwise(col("segment"))
        )
        labelled = with_activity(summary, recent, self._core_latest, self.rules)
        return labelled.select("user_id", segment.alias("segment"), "n_recent")
