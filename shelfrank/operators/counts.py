"""Purchase counts per id and exact statistics of their distribution.

Statistics are computed from a histogram of the counts. N purchases yield fewer than sqrt(2 N) distinct counts, so
exact quartiles require neither a global sort nor collecting a value for every id in a single task.
"""

from collections.abc import Mapping
from math import sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    percentile,
    struct,
    try_divide,
    when,
)

from shelfrank.functions.aggregates import sum_or_zero
from shelfrank.operators.ranking import best_seller_order, top_k


def count_by(purchases: DataFrame, *keys: Column | str) -> DataFrame:
    """Group purchases by ``keys`` and count them as ``n_purchases``."""
    return purchases.groupBy(*keys).agg(F.count("*").alias("n_purchases"))


def roll_up(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``n_purchases`` by coarser grouping keys."""
    return counts.groupBy(*keys).agg(F.sum("n_purchases").alias("n_purchases"))


def count_histogram(counts: DataFrame) -> DataFrame:
    """Return (n_purchases, n_ids) with the number of ids for each purchase count."""
    return counts.groupBy("n_purchases").agg(F.count("*").alias("n_ids"))


def _power_sum(power: int) -> Column:
    return expr(f"sum(cast(n_ids AS decimal(38, 0)){' * n_purchases' * power})")


def _quantile(probability: float) -> Column:
    return percentile("n_purchases", probability, col("n_ids"))


class Spread(NamedTuple):
    """Exact power sums and quartiles of purchase counts, used to derive heavy-buyer thresholds.

    Integer sums are independent of summation order, so a user exactly at a threshold is classified
    deterministically.
    """

    n_ids: int
    sum: int
    sum_of_squares: int
    q25: float | None
    q75: float | None

    @classmethod
    def of(cls, histogram: DataFrame) -> "Spread":
        """Compute the statistics from the output of :func:`count_histogram`."""
        *sums, q25, q75 = histogram.agg(
            *map(_power_sum, range(3)), _quantile(0.25), _quantile(0.75)
        ).first()
        return cls(*(int(value or 0) for value in sums), q25, q75)

    def sigma_threshold(self, sigma: float) -> float | None:
        """Return the mean plus ``sigma`` population standard deviations."""
        if not self.n_ids:
            return None
        return (
            self.sum + sigma * sqrt(self.n_ids * self.sum_of_squares - self.sum**2)
        ) / self.n_ids

    def quartile_threshold(self, iqr_multiplier: float) -> float | None:
        """Return the upper quartile plus ``iqr_multiplier`` times the interquartile range."""
        return self.q75 + iqr_multiplier * (self.q75 - self.q25) if self.n_ids else None


def describe_counts(histogram: DataFrame) -> DataFrame:
    """Summarise the counts in one row: number of ids, mean, sample standard deviation, min, quartiles and max."""
    n_ids, count_sum, sum_of_squares = map(_power_sum, range(3))
    variance = try_divide(
        (n_ids * sum_of_squares - count_sum * count_sum).cast("double"),
        n_ids * (n_ids - 1),
    )
    return histogram.agg(
        sum_or_zero("n_ids").alias("n_ids"),
        (count_sum.cast("double") / n_ids).alias("mean_n"),
        F.sqrt(variance).alias("std_n"),
        F.min("n_purchases").alias("min_n"),
        *(_quantile(percent / 100).alias(f"q{percent}") for percent in (25, 50, 75)),
        F.max("n_purchases").alias("max_n"),
    )


def compute_threshold_effects(
    histogram: DataFrame, thresholds: Mapping[str, float | None]
) -> DataFrame:
    """Return one row per rule with the number of users strictly above its threshold and their total purchases."""
    count = col("n_purchases")
    n_ids = col("n_ids")

    def build_rule_stats(rule: str, threshold: Column) -> Column:
        n_outliers = sum_or_zero(when(count > threshold, n_ids))
        return struct(
            lit(rule).alias("rule"),
            sum_or_zero(n_ids).alias("n_users"),
            threshold.alias("threshold"),
            n_outliers.alias("n_outliers"),
            (100.0 * n_outliers / F.sum(n_ids)).alias("pct_outliers"),
            sum_or_zero(when(count > threshold, count * n_ids)).alias("n_rows_removed"),
        )

    rule_stats = [
        build_rule_stats(rule, lit(threshold).cast("double"))
        for rule, threshold in thresholds.items()
    ]
    return histogram.agg(array(*rule_stats).alias("effects")).select(inline("effects"))


def summarise_top_ids(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` values of ``key`` by purchases, as strings, with counts of distinct and omitted values."""
    # Referencing n_purchases keeps this plan identical to the ranking's up to the shuffle, so Spark reuses the exchange.
    n_distinct = (
        counts.agg(count_if(col("n_purchases") > 0)).scalar().alias("n_distinct")
    )
    top_ids = top_k(counts, k, best_seller_order(key), "place")
    summary = top_ids.select(
        "place", col(key).cast("string").alias("id"), "n_purchases", n_distinct
    )
    return summary.withColumn("n_others", greatest(col("n_distinct") - k, lit(0)))
