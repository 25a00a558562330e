"""Jobs that derive recommendation inputs from the raw log: product codes, user segments, histories and pools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from shelfrank.functions.times import utc_time
from shelfrank.operators.activity import get_latest_time
from shelfrank.operators.best_sellers import count_product_sales, rank_pools
from shelfrank.operators.counts import (
    Spread,
    count_by,
    count_histogram,
    compute_threshold_effects,
)
from shelfrank.operators.joins import skew_aware_join
from shelfrank.operators.preparation import (
    PreparedLog,
    get_distinct_purchase_pairs,
    product_dictionary,
    collect_products_by_user,
)
from shelfrank.scratch import materialize
from shelfrank.settings import CLOSED_LOG, Rules
from shelfrank.sources.inputs import read_purchases
from shelfrank.sources.tables import Workspace


def open_log(spark: SparkSession, data_dir: str, rules: Rules = Rules()) -> PreparedLog:
    """Load the purchases in ``data_dir`` as a ``PreparedLog``."""
    return PreparedLog(read_purchases(spark, data_dir), rules)


def encode_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dictionary that maps product IDs to dense integer codes starting at 1."""
    dictionary = product_dictionary(read_purchases(spark, data_dir))
    return Workspace(spark, output_dir).table("product_dictionary").replace(dictionary)


def prepare_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = Rules(),
) -> DataFrame:
    """Write every purchase with its timestamp, product code, rating and status (core, outlier or expired).

    The table is partitioned by status, so each status can be read separately. The product dictionary and the outlier
    and dormant user IDs are written alongside it. Either filter can be disabled through ``rules``.
    """
    workspace = Workspace(spark, output_dir)
    log = open_log(spark, data_dir, rules)
    # A single pass provides the dictionary, the hot join keys and the latest timestamp in the log.
    product_stats = log.purchases.groupBy("product_id").agg(
        count("*").alias("count"), F.max("epoch_s").alias("epoch_s")
    )
    product_stats = materialize(product_stats)
    log.latest = get_latest_time(product_stats)
    dictionary = workspace.table("product_dictionary").replace(
        product_dictionary(product_stats)
    )
    workspace.table("outlier_users").replace(log.outliers.select("user_id"))
    workspace.table("dormant_users").replace(log.dormant_users.select("user_id"))
    encoded = skew_aware_join(
        log.with_status(), dictionary, "product_id", counts=product_stats
    )
    prepared = encoded.select(
        utc_time().alias("ts"),
        "user_id",
        "product_id",
        "item",
        lit(1).alias("rating"),
        "status",
    )
    return workspace.table("prepared_purchases", partition_by=["status"]).replace(
        prepared
    )


def classify_users(
    spark: SparkSession, data_dir: str, *, rules: Rules = Rules()
) -> DataFrame:
    """Return each user's segment (outlier, new_user, active or inactive) and recent purchase count."""
    return open_log(spark, data_dir, rules).segments()


def outlier_users(
    spark: SparkSession, data_dir: str, *, rules: Rules = Rules()
) -> DataFrame:
    """Return the outliers (heavy buyers) excluded from training, with the threshold they exceed."""
    log = open_log(spark, data_dir, rules)
    threshold = lit(log.threshold).cast("double")
    return log.outliers.select(
        "user_id", col("n_recent").alias("n_purchases"), threshold.alias("threshold")
    )


def dormant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with no purchases in the trailing year, with their last purchase timestamp."""
    return open_log(spark, data_dir).dormant_users.select(
        "user_id", utc_time("last_s").alias("last_ts")
    )


def user_history(
    spark: SparkSession, data_dir: str, *, rules: Rules = Rules()
) -> DataFrame:
    """Return the distinct products each user bought recently, which are excluded from their recommendations."""
    histories = collect_products_by_user(
        get_distinct_purchase_pairs(open_log(spark, data_dir, rules).recent), "products"
    )
    return histories.withColumn("n_products", size("products").cast("bigint"))


def best_seller_pools(
    spark: SparkSession, data_dir: str, *, rules: Rules = CLOSED_LOG
) -> DataFrame:
    """Rank the best-sellers in the core purchases: overall (A), last three months (Q) and last week (W)."""
    log = open_log(spark, data_dir, rules)
    return rank_pools(count_product_sales(log.core, log.as_of), rules.pool_size)


def outlier_rule_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    sigmas: Sequence[float] = (2, 3, 5, 7),
    quartile_width: float = 5,
) -> DataFrame:
    """Count the users and recent purchases that each candidate outlier rule would remove."""
    histogram = materialize(
        count_histogram(count_by(open_log(spark, data_dir).recent, "user_id"))
    )
    spread = Spread.of(histogram)
    thresholds = {f"sigma_{sigma:g}": spread.sigma_threshold(sigma) for sigma in sigmas}
    thresholds["quartile"] = spread.quartile_threshold(quartile_width)
    return compute_threshold_effects(histogram, thresholds).drop("n_users")
