"""Exploratory analysis of the unfiltered purchase log: individual reports and a job that writes them all."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, lit, month, weekday, year

from shelfrank.concurrency import map_concurrently
from shelfrank.functions.products import family_prefix, family_suffix
from shelfrank.functions.times import utc_date, utc_hour, utc_time
from shelfrank.operators.activity import (
    compare_segments,
    count_by_recency,
    summarise_users,
)
from shelfrank.operators.best_sellers import (
    PERIOD_NAMES,
    count_product_sales,
    rank_pools,
)
from shelfrank.operators.counts import (
    Spread,
    count_by,
    count_histogram,
    describe_counts,
    summarise_top_ids,
    roll_up,
    compute_threshold_effects,
)
from shelfrank.operators.joins import union_all, union_labelled
from shelfrank.operators.profiling import describe_times, profile_columns
from shelfrank.operators.ranking import top_k
from shelfrank.plans.preparation import open_log
from shelfrank.scratch import materialize
from shelfrank.settings import CLOSED_LOG, Rules
from shelfrank.sources.inputs import PURCHASE_COLUMNS, read_purchases, read_raw_log
from shelfrank.sources.tables import Workspace

ENTITY_KEYS = {"user": "user_id", "product": "product_id"}
# Maximum purchase count included in each histogram.
HISTOGRAM_LIMITS = {"user": 10, "product": 20}
TOP_N_ENTITIES = 10
TOP_N_SELLERS = 5

DataFramesByEntity = Mapping[str, DataFrame]


def count_purchases_by_entity(purchases: DataFrame) -> DataFramesByEntity:
    """Count purchases per user and per product."""
    return {entity: count_by(purchases, key) for entity, key in ENTITY_KEYS.items()}


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and distinct values for each column of the raw log, including incomplete rows."""
    return profile_columns(read_raw_log(spark, data_dir))


def preview_purchases(
    spark: SparkSession, data_dir: str, *, n_rows: int = 2
) -> DataFrame:
    """Return the earliest ``n_rows`` purchases."""
    first_purchases = top_k(
        read_purchases(spark, data_dir), n_rows, PURCHASE_COLUMNS, "row_no"
    )
    return first_purchases.select(
        "row_no", "epoch_s", utc_time().alias("ts"), "user_id", "product_id"
    )


def purchases_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per user."""
    return count_by(read_purchases(spark, data_dir), "user_id")


def purchases_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per product."""
    return count_by(read_purchases(spark, data_dir), "product_id")


def describe_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of purchases per user and per product."""
    return _compute_count_statistics(
        count_purchases_by_entity(read_purchases(spark, data_dir))
    )


def outlier_share(
    spark: SparkSession, data_dir: str, *, rules: Rules = Rules()
) -> DataFrame:
    """Compute the purchase-count outlier threshold on the unfiltered log and the percentage of users above it."""
    return _compute_outlier_share(purchases_per_user(spark, data_dir), rules.sigma)


def purchase_count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user and product histograms over the low purchase counts, which cover most users and products."""
    return union_labelled(
        "entity",
        _build_low_count_histograms(
            count_purchases_by_entity(read_purchases(spark, data_dir))
        ),
    )


def top_users_and_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users and top ten products by purchase count, with counts of the remaining ids."""
    return _get_top_ids(count_purchases_by_entity(read_purchases(spark, data_dir)))


def top_sellers_by_period(
    spark: SparkSession, data_dir: str, *, rules: Rules = CLOSED_LOG
) -> DataFrame:
    """Return the five best-sellers for each period: all time, the last three months and the last week."""
    log = open_log(spark, data_dir, rules)
    return _get_top_sellers(count_product_sales(log.purchases, log.as_of))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the prefix and suffix of each product id as features for content-based recommendations."""
    products = read_purchases(spark, data_dir).select("product_id").distinct()
    return products.withColumns({"prefix": family_prefix(), "suffix": family_suffix()})


def top_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product id prefixes and suffixes by purchase count, with counts of the remaining ones."""
    return _get_top_families(purchases_per_product(spark, data_dir))


def describe_purchase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise purchase timestamps: count, distinct count, mode, min and max."""
    return describe_times(count_by(read_purchases(spark, data_dir), "epoch_s"))


def purchases_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per calendar month."""
    day = utc_date()
    return count_by(
        read_purchases(spark, data_dir),
        year(day).alias("year"),
        month(day).alias("month"),
    )


def purchases_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per day of the week, from Monday (0) to Sunday (6)."""
    return count_by(
        read_purchases(spark, data_dir), weekday(utc_date()).alias("weekday")
    )


def purchases_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per hour of the day."""
    return count_by(read_purchases(spark, data_dir), utc_hour().alias("hour"))


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = CLOSED_LOG,
) -> DataFrame:
    """Write each report to a table, overwriting the previous run, and return the (section, label, n) chart data.

    All reports are derived from three aggregates of the log: per user, per product and per second.
    """
    log = open_log(spark, data_dir, rules)
    reports = _build_reports(log.purchases, log.latest, log.as_of, rules.sigma)
    workspace = Workspace(spark, output_dir)
    map_concurrently(
        spark, lambda name: workspace.table(name).replace(reports[name]), reports
    )
    return workspace.table("figures").read()


def _build_reports(
    purchases: DataFrame, latest: int, as_of: date, sigma: float
) -> dict[str, DataFrame]:
    summaries = [
        summarise_users(purchases, latest),
        count_product_sales(purchases, as_of),
        count_by(purchases, "epoch_s"),
    ]
    user_summary, sales, timestamp_counts = map_concurrently(
        purchases.sparkSession, materialize, summaries
    )
    counts = {
        "user": user_summary,
        "product": sales.withColumnRenamed("A", "n_purchases"),
    }
    return {
        "figures": _build_chart_data(counts, timestamp_counts),
        "count_statistics": _compute_count_statistics(counts),
        "time_statistics": describe_times(timestamp_counts),
        "outlier_share": _compute_outlier_share(user_summary, sigma),
        "top_users_and_products": _get_top_ids(counts),
        "top_product_families": _get_top_families(counts["product"]),
        "top_sellers_by_period": _get_top_sellers(sales),
    }


def _build_chart_data(
    counts: DataFramesByEntity, timestamp_counts: DataFrame
) -> DataFrame:
    def compute_total(label: str, df: DataFrame, agg_expr: Column) -> DataFrame:
        return df.agg(lit(label).alias("label"), agg_expr.alias("n"))

    segments = compare_segments(counts["user"])
    totals = [
        compute_total("purchases", counts["product"], F.sum("n_purchases")),
        compute_total("users", counts["user"], count("*")),
        compute_total("products", counts["product"], count("*")),
    ]
    sections = {
        "total": union_all(totals),
        "month": roll_up(
            roll_up(timestamp_counts, utc_date().alias("day")),
            date_format("day", "yyyy-MM"),
        ),
        "weekday": roll_up(timestamp_counts, weekday(utc_date())),
        "hour": roll_up(timestamp_counts, utc_hour()),
        **{
            f"{entity}_histogram": histogram
            for entity, histogram in _build_low_count_histograms(counts).items()
        },
        "recency": count_by_recency(counts["user"]),
        "activity_users": segments.select("segment", "n_users"),
        "activity_purchases": segments.select("segment", "n_purchases"),
    }
    label_col = col("label").cast("string")
    chart_data = {
        name: df.toDF("label", "n").withColumn("label", label_col)
        for name, df in sections.items()
    }
    return union_labelled("section", chart_data).filter(col("n") > 0)


def _compute_count_statistics(counts: DataFramesByEntity) -> DataFrame:
    return union_labelled(
        "entity",
        {entity: describe_counts(count_histogram(df)) for entity, df in counts.items()},
    )


def _build_low_count_histograms(counts: DataFramesByEntity) -> DataFramesByEntity:
    return {
        entity: count_histogram(counts[entity].filter(col("n_purchases") <= limit))
        for entity, limit in HISTOGRAM_LIMITS.items()
    }


def _compute_outlier_share(user_counts: DataFrame, sigma: float) -> DataFrame:
    histogram = materialize(count_histogram(user_counts))
    outlier_stats = compute_threshold_effects(
        histogram, {"sigma": Spread.of(histogram).sigma_threshold(sigma)}
    )
    return outlier_stats.select("n_users", "threshold", "n_outliers", "pct_outliers")


def _get_top_ids(counts: DataFramesByEntity) -> DataFrame:
    top_ids = {
        entity: summarise_top_ids(counts[entity], key, TOP_N_ENTITIES)
        for entity, key in ENTITY_KEYS.items()
    }
    return union_labelled("entity", top_ids)


def _get_top_families(product_counts: DataFrame) -> DataFrame:
    top_families = {
        feature: summarise_top_ids(
            roll_up(product_counts, family_col.alias("family")),
            "family",
            TOP_N_ENTITIES,
        )
        for feature, family_col in {
            "prefix": family_prefix(),
            "suffix": family_suffix(),
        }.items()
    }
    return union_labelled("feature", top_families).withColumnRenamed("id", "family")


def _get_top_sellers(sales: DataFrame) -> DataFrame:
    ranked = rank_pools(sales, TOP_N_SELLERS).replace(PERIOD_NAMES, subset="pool")
    return ranked.withColumnsRenamed({"pool": "period", "pool_rank": "place"})
