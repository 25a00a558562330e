"""Offline evaluation of recommendation strategies against purchases in the test period."""

from collections.abc import Sequence
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from shelfrank.concurrency import map_concurrently
from shelfrank.functions.aggregates import stable_mean
from shelfrank.functions.arrays import product_array
from shelfrank.operators.joins import union_labelled
from shelfrank.operators.metrics import precision_summary
from shelfrank.operators.sampling import draw_without_replacement
from shelfrank.plans.evaluator import MAP, METRICS, Evaluator, EvaluationResult
from shelfrank.plans.holdout import draw_evaluation_sample, load_holdout
from shelfrank.scratch import materialize, create_summary_df
from shelfrank.settings import (
    BASELINE,
    BY_SEGMENT,
    CLOSED_LOG,
    HYBRID,
    LIST_LENGTH,
    MAIN_SPLIT,
    SAMPLE_SIZE,
    SAVED_MODEL,
    SEED,
    SHORT_SPLIT,
    SPLITS,
    STRATEGIES,
    AlsParams,
    Rules,
    Split,
    validate_choice,
)
from shelfrank.sources.models import read_saved_model
from shelfrank.sources.tables import Workspace

NO_TRAINING_STRATEGIES = (BASELINE, BY_SEGMENT, SAVED_MODEL)


def create_evaluator(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    split: Split = MAIN_SPLIT,
    rules: Rules = CLOSED_LOG,
) -> Evaluator:
    """Create an evaluator for ``data_dir`` that stores its ground truth, models and results in ``output_dir``."""
    return Evaluator(
        load_holdout(spark, data_dir, split, rules), Workspace(spark, output_dir)
    )


def evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strategies: Sequence[str] = (HYBRID,),
    split: Split | str = MAIN_SPLIT,
    metrics: Sequence[str] = (MAP,),
    params: AlsParams = AlsParams(),
    rules: Rules = Rules(),
) -> DataFrame:
    """Evaluate strategies on a holdout, append to the results table, and return one row per strategy.

    Args:
        strategies: Any of ``baseline``, ``only_custom_BS``, ``hybrid`` and ``saved_model``.
        split: ``eval``, ``shorteval`` or a custom ``Split``.
        metrics: ``map``, ``rmse`` or both. Strategies without a model always report MAP and never RMSE.
    """
    if isinstance(split, str):
        validate_choice("split", split, list(SPLITS))
        split = SPLITS[split]
    for strategy in strategies:
        validate_choice("strategy", strategy, STRATEGIES)
    for metric in metrics:
        validate_choice("metric", metric, METRICS)
    evaluator = create_evaluator(spark, data_dir, output_dir, split, rules)

    def evaluate_strategy(strategy: str) -> EvaluationResult:
        if strategy == HYBRID:
            return evaluator.score_trained(params, metrics)
        if strategy == SAVED_MODEL:
            return evaluator.score_model(
                SAVED_MODEL, read_saved_model(spark, data_dir), metrics
            )
        return evaluator.score_best_sellers(strategy)

    return _scores_to_df(
        spark, map_concurrently(spark, evaluate_strategy, dict.fromkeys(strategies))
    )


def evaluate_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the all-time best-seller baseline on the main holdout."""
    return evaluate(
        spark, data_dir, output_dir, strategies=[BASELINE], rules=CLOSED_LOG
    ).drop("rmse")


def evaluate_by_segment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the segment-based best-seller strategy on the main holdout."""
    return evaluate(
        spark, data_dir, output_dir, strategies=[BY_SEGMENT], rules=CLOSED_LOG
    ).drop("rmse")


def evaluate_short_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a quick evaluation of the strategies that need no training, using only the final calendar year."""
    scores = evaluate(
        spark,
        data_dir,
        output_dir,
        strategies=NO_TRAINING_STRATEGIES,
        split=SHORT_SPLIT,
        rules=CLOSED_LOG,
    )
    return scores.drop("rmse")


def evaluate_with_fresh_pools(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the strategies that need no training, with best-seller pools computed as of the split date.

    By default the lookback windows are anchored to the end of the log, which leaves the one-week pool empty in every
    evaluation. This job uses the pools that would have been available on the split date.
    """
    rules = Rules(as_of=MAIN_SPLIT.train_end)
    return evaluate(
        spark, data_dir, output_dir, strategies=NO_TRAINING_STRATEGIES, rules=rules
    ).drop("rmse")


def evaluate_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved model's blended lists and count the returning users who get a model recommendation."""
    result = create_evaluator(spark, data_dir, output_dir).score_model(
        SAVED_MODEL, read_saved_model(spark, data_dir)
    )
    result_df = _scores_to_df(spark, [result]).withColumn(
        "n_modelled", lit(result.n_modelled).cast("bigint")
    )
    return result_df.select(
        "model_name", "n_users", "n_modelled", "cohort_map", "n_dormant", "map_at_5"
    )


def evaluate_hybrid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: Split = MAIN_SPLIT,
    include_rmse: bool = False,
    params: AlsParams = AlsParams(),
    rules: Rules = CLOSED_LOG,
) -> DataFrame:
    """Fit on the training set, record the hybrid score, and return each returning user's recommendations and AP."""
    evaluator = create_evaluator(spark, data_dir, output_dir, split, rules)
    recs = evaluator.score_trained(params, METRICS if include_rmse else [MAP]).lists
    return recs.join(evaluator.precision(recs), "user_id").select(
        "user_id", "segment", "products", "ap"
    )


def static_baseline_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the MAP of recommending the same five best-sellers to every user, regardless of purchase history."""
    evaluator = create_evaluator(spark, data_dir, output_dir)
    products = product_array(evaluator.holdout.pools["A"][:LIST_LENGTH]).alias(
        "products"
    )
    summary = evaluator.precision(
        evaluator.truth.cohort.select("user_id", products)
    ).agg(*precision_summary())
    return summary.select(products, "n_users", "cohort_map")


def build_lists_by_strategy(
    evaluator: Evaluator,
    data_dir: str,
    users: DataFrame,
    strategies: Sequence[str],
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Return one (model_name, user_id, products) row per strategy for each of the given cohort users."""

    def build_lists(strategy: str) -> DataFrame:
        validate_choice("strategy", strategy, STRATEGIES)
        if strategy in (BASELINE, BY_SEGMENT):
            return evaluator.holdout.best_seller_lists(users, strategy)
        model = (
            evaluator.train(params).model
            if strategy == HYBRID
            else read_saved_model(users.sparkSession, data_dir)
        )
        return evaluator.holdout.blended_lists(users, model)

    return union_labelled(
        "model_name",
        {name: build_lists(name).select("user_id", "products") for name in strategies},
    )


def evaluate_on_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strategies: Sequence[str] = NO_TRAINING_STRATEGIES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    split: Split = MAIN_SPLIT,
    params: AlsParams = AlsParams(),
    rules: Rules = CLOSED_LOG,
) -> DataFrame:
    """Evaluate strategies on a sample of returning and dormant users, building lists only for sampled users.

    Every draw counts towards ``map_at_5``; dormant users have no test purchases and score 0. Results are recorded.
    """
    start_time = monotonic()
    evaluator = create_evaluator(spark, data_dir, output_dir, split, rules)
    cohort = evaluator.truth.cohort
    sample = materialize(
        draw_evaluation_sample(cohort, evaluator.holdout.log, sample_size, seed)
    )
    sampled_cohort = materialize(cohort.join(sample, "user_id", "left_semi"))
    recs = build_lists_by_strategy(
        evaluator, data_dir, sampled_cohort, strategies, params
    )
    n_dormant = sample.filter(col("kind") == "dormant").count()
    summary_rows = (
        evaluator.precision(recs, "model_name")
        .groupBy("model_name")
        .agg(*precision_summary())
        .collect()
    )
    results = [
        EvaluationResult(row.model_name, None, row.n_users, row.cohort_map, n_dormant)
        for row in summary_rows
    ]
    for result in results:
        evaluator.record(
            result._replace(model_name=f"{result.model_name}_sample{sample_size}"),
            start_time,
        )
    return _scores_to_df(spark, results).drop("rmse")


def sampled_map_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_samples: int = 20,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Measure the relative deviation of each sample's MAP from the full-cohort MAP for the segment-based strategy."""
    evaluator = create_evaluator(spark, data_dir, output_dir)
    recs = evaluator.holdout.best_seller_lists(evaluator.truth.cohort, BY_SEGMENT)
    user_scores = materialize(evaluator.precision(recs).select("user_id", "ap"))
    cohort_map = lit(user_scores.agg(stable_mean("ap")).first()[0]).cast("double")
    samples = draw_without_replacement(user_scores, sample_size, seed, n_samples)
    return samples.groupBy("sample_no").agg(
        count("*").alias("n_users"),
        cohort_map.alias("cohort_map"),
        stable_mean("ap").alias("sample_map"),
        try_divide(F.abs(stable_mean("ap") - cohort_map), cohort_map).alias(
            "deviation"
        ),
    )


def _scores_to_df(spark: SparkSession, scores: Sequence[EvaluationResult]) -> DataFrame:
    return create_summary_df(
        spark,
        [
            (s.model_name, s.n_users, s.cohort_map, s.n_dormant, s.map_at_5, s.rmse)
            for s in scores
        ],
        "model_name string, n_users bigint, cohort_map double, n_dormant bigint, map_at_5 double, rmse double",
    )
