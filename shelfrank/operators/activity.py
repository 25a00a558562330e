"""Purchase recency and frequency metrics. Input purchases are (epoch_s, user_id, product_id) rows with no nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from shelfrank.functions.aggregates import sum_or_zero
from shelfrank.functions.times import epoch_to_date, start_of_day_epoch, months_before
from shelfrank.operators.joins import skew_aware_join
from shelfrank.operators.ranking import top_k
from shelfrank.settings import ACTIVE, ACTIVE_WINDOW_MONTHS, INACTIVE, Rules


def get_latest_time(df: DataFrame, epoch_col: str = "epoch_s") -> int:
    """Return the maximum of ``epoch_col``, used to anchor lookback windows, or 0 for empty input."""
    return df.agg(F.max(epoch_col)).first()[0] or 0


def in_active_period(
    as_of: int, epoch_col: str = "epoch_s", months: int = ACTIVE_WINDOW_MONTHS
) -> Column:
    """Check whether ``epoch_col`` is strictly later than ``as_of`` minus ``months`` calendar months."""
    return col(epoch_col) > months_before(as_of, months)


def find_active_users(
    purchases: DataFrame, as_of: int, rules: Rules = Rules()
) -> DataFrame:
    """Return (user_id, n_pairs) for users with enough distinct (time, product) pairs in the active period."""
    return _filter_frequent_buyers(purchases.distinct(), as_of, rules)


def _filter_frequent_buyers(
    distinct_purchases: DataFrame, as_of: int, rules: Rules
) -> DataFrame:
    recent_purchases = distinct_purchases.filter(
        in_active_period(as_of, months=rules.active_months)
    )
    purchase_counts = recent_purchases.groupBy("user_id").agg(
        count("*").alias("n_pairs")
    )
    return purchase_counts.filter(col("n_pairs") >= rules.active_purchases)


def _activity_label() -> Column:
    return when(col("n_pairs").isNotNull(), ACTIVE).otherwise(INACTIVE)


def with_activity(
    users: DataFrame, distinct_purchases: DataFrame, as_of: int, rules: Rules = Rules()
) -> DataFrame:
    """Add ``segment`` (active or inactive) to a DataFrame with one row per user."""
    joined = users.join(
        _filter_frequent_buyers(distinct_purchases, as_of, rules), "user_id", "left"
    )
    return joined.withColumn("segment", _activity_label()).drop("n_pairs")


def purchases_with_activity(purchases: DataFrame, as_of: int) -> DataFrame:
    """Add the buyer's ``segment`` (active or inactive) to every purchase."""
    joined = skew_aware_join(
        purchases, find_active_users(purchases, as_of), "user_id", "left"
    )
    return joined.withColumn("segment", _activity_label()).drop("n_pairs")


def _year_start(as_of: int) -> int:
    return start_of_day_epoch(epoch_to_date(as_of).replace(month=1, day=1))


def recency_bucket(epoch_col: str, as_of: int) -> Column:
    """Bucket a timestamp by recency: 0 for the calendar month of ``as_of``, 1 for earlier that year, otherwise 2."""
    month_start = start_of_day_epoch(epoch_to_date(as_of).replace(day=1))
    return (
        when(col(epoch_col) >= month_start, 0)
        .when(col(epoch_col) >= _year_start(as_of), 1)
        .otherwise(2)
    )


def summarise_users(purchases: DataFrame, as_of: int) -> DataFrame:
    """Return n_purchases, n_final_year (purchases in the calendar year of ``as_of``), recency and segment per user."""
    users = purchases.groupBy("user_id").agg(
        count("*").alias("n_purchases"),
        count_if(col("epoch_s") >= _year_start(as_of)).alias("n_final_year"),
        F.max("epoch_s").alias("last_s"),
    )
    users = users.withColumn("recency", recency_bucket("last_s", as_of)).drop("last_s")
    return with_activity(users, purchases.distinct(), as_of)


def count_by_recency(user_summary: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`summarise_users` to (recency, n_users)."""
    return user_summary.groupBy("recency").agg(count("*").alias("n_users"))


def compare_segments(user_summary: DataFrame) -> DataFrame:
    """Count users and final-calendar-year purchases per segment, always returning two rows: active and inactive."""

    def aggregate_segment(segment: str) -> Column:
        in_segment = col("segment") == segment
        return struct(
            lit(segment).alias("segment"),
            count_if(in_segment).alias("n_users"),
            sum_or_zero(when(in_segment, col("n_final_year"))).alias("n_purchases"),
        )

    return user_summary.agg(
        array(aggregate_segment(ACTIVE), aggregate_segment(INACTIVE)).alias("rows")
    ).select(inline("rows"))


def purchase_sort_key() -> Column:
    """Return a struct that orders purchases by time, then by product id."""
    return struct("epoch_s", "product_id")


def get_last_purchase_per_user(purchases: DataFrame) -> DataFrame:
    """Return (user_id, n_purchases, last), where ``last`` is the user's maximum :func:`purchase_sort_key`."""
    return purchases.groupBy("user_id").agg(
        count("*").alias("n_purchases"), F.max(purchase_sort_key()).alias("last")
    )


def get_latest_purchases(purchases: DataFrame, n: int) -> DataFrame:
    """Return each user's ``n`` latest distinct purchases, with a 1-based rank in ``place``."""
    distinct_purchases = purchases.select("user_id", "epoch_s", "product_id").distinct()
    return top_k(
        distinct_purchases,
        n,
        [desc("epoch_s"), desc("product_id")],
        "place",
        per=["user_id"],
    )


def drop_last_purchase(purchases: DataFrame) -> DataFrame:
    """Drop each user's last purchase, including its exact duplicates."""
    # Most users have only one purchase; filtering them out keeps the right side of the join small.
    repeat_buyers = (
        get_last_purchase_per_user(purchases)
        .filter(col("n_purchases") > 1)
        .drop("n_purchases")
    )
    return (
        skew_aware_join(purchases, repeat_buyers, "user_id")
        .filter(purchase_sort_key() != col("last"))
        .drop("last")
    )


def filter_to_recent_buyers(purchases: DataFrame, as_of: int) -> DataFrame:
    """Return the full purchase history of users with a purchase in the active period."""
    recent_buyers = (
        purchases.filter(in_active_period(as_of)).select("user_id").distinct()
    )
    return skew_aware_join(purchases, recent_buyers, "user_id", "left_semi")


def compute_repurchase_rates(purchases: DataFrame) -> DataFrame:
    """Compute each product's buyer count, repeat buyer count (2+ distinct purchase times) and repurchase rate."""
    buyers = purchases.groupBy("product_id", "user_id").agg(
        (F.min("epoch_s") < F.max("epoch_s")).alias("came_back")
    )
    return buyers.groupBy("product_id").agg(
        count("*").alias("n_buyers"),
        count_if("came_back").alias("n_repeat_buyers"),
        (count_if("came_back") / count("*")).alias("repurchase_rate"),
    )
