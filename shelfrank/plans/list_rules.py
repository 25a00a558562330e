"""Jobs that tune recommendation list rules: model slots, segment definitions and list length. No model is trained."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.concurrency import map_concurrently
from shelfrank.operators.best_sellers import get_unpurchased_pool_products
from shelfrank.operators.holdout import Holdout
from shelfrank.operators.joins import union_labelled
from shelfrank.operators.metrics import find_hits, compute_metrics_at_k
from shelfrank.operators.scoring import with_top_products
from shelfrank.operators.strategies import prepend_recommendations
from shelfrank.plans.evaluation import create_evaluator
from shelfrank.plans.evaluator import SCORE_TOLERANCE, Evaluator, EvaluationResult
from shelfrank.plans.preparation import open_log
from shelfrank.scratch import materialize, create_summary_df
from shelfrank.settings import (
    ACTIVE,
    BY_SEGMENT,
    CLOSED_LOG,
    LIST_LENGTH,
    MAIN_SPLIT,
    SAVED_MODEL,
    Rules,
    Split,
)
from shelfrank.sources.models import read_saved_model
from shelfrank.sources.tables import Workspace

# Named outlier (heavy buyer) definitions, given as overrides of Rules fields.
OUTLIER_RULES = {
    "sigma_7": {"sigma": 7, "quartile_width": None},
    "quartile": {"quartile_width": 5},
}


def tune_model_slots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    slot_counts: Sequence[int] = range(LIST_LENGTH + 1),
    split: Split = MAIN_SPLIT,
    rules: Rules = CLOSED_LOG,
) -> DataFrame:
    """Evaluate the blended lists for each number of saved-model slots and flag the best; ties go to the fewest slots.

    The top-k search runs once, for the largest slot count; smaller counts use a prefix of that result.
    """
    start_time = monotonic()
    slot_counts = sorted(set(slot_counts))
    evaluator = create_evaluator(
        spark, data_dir, output_dir, split, replace(rules, model_slots=slot_counts[-1])
    )
    lists = materialize(
        evaluator.holdout.blended_lists(
            evaluator.truth.cohort, read_saved_model(spark, data_dir)
        )
    )

    def evaluate_slot_count(n_slots: int) -> EvaluationResult:
        score = evaluator.score_lists(
            f"{SAVED_MODEL}_slots{n_slots}", prepend_recommendations(lists, n_slots)
        )
        return evaluator.record(score, start_time)

    scores = dict(
        zip(slot_counts, map_concurrently(spark, evaluate_slot_count, slot_counts))
    )
    best_map = max(score.cohort_map or 0 for score in scores.values())
    best_n_slots = min(
        n
        for n, score in scores.items()
        if (score.cohort_map or 0) >= best_map - SCORE_TOLERANCE
    )
    return create_summary_df(
        spark,
        [
            (
                n,
                s.n_users,
                s.n_modelled,
                s.n_hits,
                s.cohort_map,
                s.n_dormant,
                s.map_at_5,
                n == best_n_slots,
            )
            for n, s in scores.items()
        ],
        "n_model_slots int, n_users bigint, n_modelled bigint, n_hits bigint, cohort_map double, n_dormant bigint, "
        "map_at_5 double, is_best boolean",
    )


def compare_segment_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    outlier_rules: Mapping[str, Mapping] = OUTLIER_RULES,
    min_pairs: Sequence[int] = (2, 3),
    n_months: Sequence[int] = (1, 3),
    outliers_as_new: Sequence[bool] = (True, False),
    split: Split = MAIN_SPLIT,
    rules: Rules = Rules(),
) -> DataFrame:
    """Evaluate the segment-based lists for every combination of outlier and active-user definitions.

    Pool windows end at the split date so that the one-week pool, which distinguishes active users, is not empty. Each
    outlier rule has its own ground truth and pools; the pair summary and cohort history are shared across rules.
    """
    base_rules = replace(rules, as_of=split.train_end)
    workspace = Workspace(spark, output_dir)
    log = open_log(spark, data_dir, base_rules)
    holdout = Holdout(log, split).for_returning_users()
    evaluators = {
        name: Evaluator(holdout.under(replace(base_rules, **fields)), workspace)
        for name, fields in outlier_rules.items()
    }

    def evaluate_params(params: tuple[str, int, int, bool]) -> tuple:
        start_time, (rule, n_purchases, months, as_new) = monotonic(), params
        shared_holdout = evaluators[rule].holdout
        trial_rules = replace(
            shared_holdout.log.rules,
            active_purchases=n_purchases,
            active_months=months,
            outliers_as_new=as_new,
        )
        evaluator = Evaluator(shared_holdout.under(trial_rules), workspace)
        evaluator.truth = evaluators[rule].truth
        lists = materialize(
            evaluator.holdout.best_seller_lists(evaluator.truth.cohort, BY_SEGMENT)
        )
        score = evaluator.record(evaluator.score_lists(BY_SEGMENT, lists), start_time)
        n_active = lists.filter(col("segment") == ACTIVE).count()
        return (
            *params,
            shared_holdout.log.outliers.count(),
            score.n_users,
            n_active,
            score.cohort_map,
            score.map_at_5,
        )

    return create_summary_df(
        spark,
        map_concurrently(
            spark,
            evaluate_params,
            product(evaluators, min_pairs, n_months, outliers_as_new),
        ),
        "outlier_rule string, min_pairs int, n_months int, outliers_as_new boolean, n_outliers bigint, "
        "n_users bigint, n_active bigint, cohort_map double, map_at_5 double",
    )


def ranking_quality_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lengths: Sequence[int] = (1, 5, 10, 25, 100),
    pool_size: int = 100,
    split: Split = MAIN_SPLIT,
    rules: Rules = Rules(),
) -> DataFrame:
    """Compute precision, recall and MAP at each list length for the best-seller and model-only rankings."""
    evaluator = create_evaluator(
        spark, data_dir, output_dir, split, replace(rules, pool_size=pool_size)
    )
    (cohort, actual), model, lengths = (
        evaluator.truth,
        read_saved_model(spark, data_dir),
        sorted(set(lengths)),
    )
    users = cohort.select("user_id")
    history = evaluator.holdout.history(cohort)
    top_products = with_top_products(
        users.join(model.users, "user_id", "left"), model.products, lengths[-1], history
    )
    rankings = {
        "best_sellers": get_unpurchased_pool_products(
            users, history, evaluator.holdout.pools["A"]
        ),
        "model_only": top_products.select(
            "user_id", col("picks.product_id").alias("products")
        ),
    }
    hits = find_hits(union_labelled("model_name", rankings), actual, lengths[-1])
    grid = create_summary_df(
        spark, product(rankings, lengths), "model_name string, k int"
    )
    curves = grid.join(
        compute_metrics_at_k(hits, "model_name", lengths), grid.columns, "left"
    )
    return curves.fillna(0, ["n_users", "n_hits"])
