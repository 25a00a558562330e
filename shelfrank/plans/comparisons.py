"""Strategy comparisons by segment, by slot, by month, and with repurchases allowed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, try_divide, when

from shelfrank.concurrency import map_concurrently
from shelfrank.functions.times import add_months, between_days
from shelfrank.operators.joins import skew_aware_join
from shelfrank.operators.metrics import with_average_precision, precision_summary
from shelfrank.operators.preparation import PreparedLog, get_distinct_purchase_pairs
from shelfrank.operators.strategies import (
    RecommendationListBuilder,
    explode_slots_with_source,
)
from shelfrank.plans.evaluation import (
    NO_TRAINING_STRATEGIES,
    build_lists_by_strategy,
    create_evaluator,
)
from shelfrank.scratch import materialize, create_summary_df
from shelfrank.settings import BASELINE, BY_SEGMENT, Rules
from shelfrank.sources.inputs import read_purchases
from shelfrank.sources.models import read_saved_model


def compare_strategies_by_segment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each strategy's MAP per user segment and overall, with its lift over the same segment's baseline."""
    evaluator = create_evaluator(spark, data_dir, output_dir)
    cohort = evaluator.truth.cohort
    lists = build_lists_by_strategy(evaluator, data_dir, cohort, NO_TRAINING_STRATEGIES)
    scored = evaluator.precision(lists, "model_name").join(
        evaluator.holdout.segments(cohort), "user_id"
    )
    scored = scored.withColumn("segment", explode(array("segment", lit("all"))))
    summary = scored.groupBy("model_name", "segment").agg(*precision_summary())
    baseline_map = F.max(when(col("model_name") == BASELINE, col("cohort_map")))
    return summary.withColumn(
        "lift",
        try_divide("cohort_map", baseline_map.over(Window.partitionBy("segment"))),
    )


def hit_rates_by_slot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hit rates for the saved model's blended lists, by slot and source (model or pool).

    Use this to check whether the slots are in the right order and each pool is worth including.
    """
    evaluator = create_evaluator(spark, data_dir, output_dir)
    lists = evaluator.holdout.blended_lists(
        evaluator.truth.cohort, read_saved_model(spark, data_dir)
    )
    actual = evaluator.truth.actual.withColumn("is_hit", lit(True))
    slots = explode_slots_with_source(lists).join(
        actual, ["user_id", "product_id"], "left"
    )
    return slots.groupBy("slot", "source").agg(
        count("product_id").alias("n_shown"),
        count("is_hit").alias("n_hits"),
        try_divide(count("is_hit"), count("product_id")).alias("hit_rate"),
    )


def evaluate_with_repurchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the best-seller strategies with and without recommending previously purchased products."""
    evaluator = create_evaluator(spark, data_dir, output_dir)
    holdout = evaluator.holdout
    ground_truth = evaluator.truth
    repurchases = materialize(
        skew_aware_join(
            ground_truth.actual,
            get_distinct_purchase_pairs(holdout.train),
            ["user_id", "product_id"],
            "left_semi",
        )
    )

    def evaluate_variant(variant: tuple[str, bool]) -> tuple:
        lists = materialize(
            holdout.best_seller_lists(ground_truth.cohort, *variant).select(
                "user_id", "products"
            )
        )
        overall_metrics = (
            with_average_precision(lists, ground_truth.actual)
            .agg(*precision_summary())
            .first()
        )
        repurchase_metrics = (
            with_average_precision(lists, repurchases).agg(*precision_summary()).first()
        )
        return (
            *variant,
            overall_metrics.n_users,
            overall_metrics.n_hits,
            repurchase_metrics.n_hits,
            overall_metrics.cohort_map,
        )

    variants = [
        (strategy, allow_repurchases)
        for strategy in (BASELINE, BY_SEGMENT)
        for allow_repurchases in (False, True)
    ]
    return create_summary_df(
        spark,
        map_concurrently(spark, evaluate_variant, variants),
        "model_name string, allow_bought boolean, n_users bigint, n_hits bigint, n_rebought_hits bigint, "
        "cohort_map double",
    )


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2014, 1, 1),
    n_months: int = 6,
    rules: Rules = Rules(),
) -> DataFrame:
    """Backtest both best-seller strategies month by month, building lists only from data before each month."""
    purchases = read_purchases(spark, data_dir)

    def evaluate_month(train_log: PreparedLog) -> list[tuple]:
        month = train_log.as_of
        actual = materialize(
            get_distinct_purchase_pairs(
                purchases.filter(between_days(month, add_months(month, 1)))
            )
        )
        buyers = actual.select("user_id").distinct()
        returning_users = materialize(
            train_log.users.select("user_id").join(buyers, "user_id", "left_semi")
        )
        builder = RecommendationListBuilder(train_log, returning_users, summarise=False)
        rows = []
        for strategy, lists in (
            (BASELINE, builder.baseline()),
            (BY_SEGMENT, builder.by_segment()),
        ):
            summary = (
                with_average_precision(lists.select("user_id", "products"), actual)
                .agg(*precision_summary())
                .first()
            )
            rows.append((month, strategy, summary.n_users, summary.cohort_map))
        return rows

    train_logs = PreparedLog(purchases, rules).before_each(
        [add_months(first_month, offset) for offset in range(n_months)]
    )
    rows = [
        row
        for month_rows in map_concurrently(spark, evaluate_month, train_logs)
        for row in month_rows
    ]
    return create_summary_df(
        spark,
        rows,
        "month_start date, model_name string, n_users bigint, cohort_map double",
    )
