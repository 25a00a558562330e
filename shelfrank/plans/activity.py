"""User activity reports and extracts over the full log, without the year or outlier filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions.times import utc_time
from shelfrank.operators import activity
from shelfrank.operators.activity import get_latest_time
from shelfrank.settings import ACTIVE_MIN_PURCHASES
from shelfrank.sources.inputs import read_purchases


def last_purchase_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last purchase, labelled 0 in the log's final month, 1 earlier in its final year, else 2."""
    purchases = read_purchases(spark, data_dir)
    last_purchases = activity.get_last_purchase_per_user(purchases).select(
        "user_id", "last.*"
    )
    recency = activity.recency_bucket("epoch_s", get_latest_time(purchases))
    return last_purchases.select(
        "user_id", utc_time().alias("ts"), "product_id", recency.alias("recency")
    )


def users_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users whose last purchase was in the final month (0), earlier in the final year (1), or before (2)."""
    purchases = read_purchases(spark, data_dir)
    return activity.count_by_recency(
        activity.summarise_users(purchases, get_latest_time(purchases))
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with at least three distinct purchases in the last three months."""
    purchases = read_purchases(spark, data_dir)
    return activity.find_active_users(purchases, get_latest_time(purchases))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and inactive users, and each segment's purchases in the final calendar year."""
    purchases = read_purchases(spark, data_dir)
    return activity.compare_segments(
        activity.summarise_users(purchases, get_latest_time(purchases))
    )


def split_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every purchase with its buyer's segment, active or inactive."""
    purchases = read_purchases(spark, data_dir)
    labelled = activity.purchases_with_activity(purchases, get_latest_time(purchases))
    return labelled.select("segment", utc_time().alias("ts"), "user_id", "product_id")


def recent_buyer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of users with a purchase in the last three months."""
    purchases = read_purchases(spark, data_dir)
    history = activity.filter_to_recent_buyers(purchases, get_latest_time(purchases))
    return history.select(utc_time().alias("ts"), "user_id", "product_id")


def drop_latest_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log without each user's last purchase, for leave-one-out evaluation."""
    earlier_purchases = activity.drop_last_purchase(read_purchases(spark, data_dir))
    return earlier_purchases.select(utc_time().alias("ts"), "user_id", "product_id")


def third_latest_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's third-latest distinct purchase. The user stays active until three months after it."""
    latest_purchases = activity.get_latest_purchases(
        read_purchases(spark, data_dir), ACTIVE_MIN_PURCHASES
    )
    return latest_purchases.filter(col("place") == ACTIVE_MIN_PURCHASES).select(
        "user_id", utc_time().alias("ts"), "product_id"
    )


def repurchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's share of repeat buyers, to identify products that may be worth recommending again."""
    return activity.compute_repurchase_rates(read_purchases(spark, data_dir))
