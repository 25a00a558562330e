"""Time-based holdout jobs: train/test splits, the evaluation cohort and the ground truth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from shelfrank.functions.arrays import coalesce_to_empty_array
from shelfrank.functions.times import utc_time
from shelfrank.operators.holdout import Holdout
from shelfrank.operators.joins import union_labelled
from shelfrank.operators.preparation import PreparedLog, collect_products_by_user
from shelfrank.operators.sampling import draw_with_replacement, draw_without_replacement
from shelfrank.plans.preparation import open_log
from shelfrank.scratch import materialize
from shelfrank.settings import MAIN_SPLIT, SAMPLE_SIZE, SEED, SHORT_SPLIT, Rules, Split
from shelfrank.sources.results import load_or_build_ground_truth
from shelfrank.sources.tables import Workspace


def load_holdout(
    spark: SparkSession,
    data_dir: str,
    split: Split = MAIN_SPLIT,
    rules: Rules = Rules(),
) -> Holdout:
    """Load and prepare the purchases in ``data_dir`` and split them into training and test sets."""
    return Holdout(open_log(spark, data_dir, rules), split)


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    *,
    splits: Sequence[Split] = (MAIN_SPLIT, SHORT_SPLIT),
    rules: Rules = Rules(),
) -> DataFrame:
    """Return each recent purchase once per split and side (train or test) it belongs to, using a single scan."""
    log = open_log(spark, data_dir, rules)
    memberships = [
        struct(
            lit(holdout.split.name).alias("split_name"),
            lit(side).alias("side"),
            predicate.alias("belongs"),
        )
        for holdout in (Holdout(log, split) for split in splits)
        for side, predicate in (("train", holdout.in_train), ("test", holdout.in_test))
    ]
    exploded = (
        log.flag_outliers(log.recent)
        .withColumn("ts", utc_time())
        .select("*", inline(array(memberships)))
    )
    return exploded.filter("belongs").select(
        "split_name", "side", "ts", "user_id", "product_id", "is_outlier"
    )


def evaluation_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    split: Split = MAIN_SPLIT,
    rules: Rules = Rules(),
) -> DataFrame:
    """Return the users eligible for evaluation: those with purchases in both the training and test sets."""
    return load_holdout(spark, data_dir, split, rules).cohort()


def cold_products(
    spark: SparkSession,
    data_dir: str,
    *,
    split: Split = MAIN_SPLIT,
    rules: Rules = Rules(),
) -> DataFrame:
    """Return cold-start products, which appear only in the test set and cannot be predicted by a trained model."""
    return load_holdout(spark, data_dir, split, rules).cold_products()


def build_ground_truth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: Split = MAIN_SPLIT,
    rules: Rules = Rules(),
) -> DataFrame:
    """Load, or build and store, each returning user's test products, excluding cold-start ones (possibly empty)."""
    truth = load_or_build_ground_truth(
        Workspace(spark, output_dir), load_holdout(spark, data_dir, split, rules)
    )
    actual_by_user = truth.cohort.join(
        collect_products_by_user(truth.actual, "actual"), "user_id", "left"
    )
    return actual_by_user.select(
        "user_id", coalesce_to_empty_array("actual").alias("actual")
    )


def draw_evaluation_sample(
    cohort: DataFrame, log: PreparedLog, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` cohort users without replacement and a proportional number of dormant users with replacement.

    Returns one (kind, draw_no, user_id) row per draw.
    """
    n_dormant = size * log.rules.dormant_percent // 100
    samples = {
        "cohort": draw_without_replacement(cohort.select("user_id"), size, seed),
        "dormant": draw_with_replacement(
            log.dormant_users.select("user_id"), n_dormant, seed
        ),
    }
    return union_labelled(
        "kind",
        {kind: sample.select("draw_no", "user_id") for kind, sample in samples.items()},
    )


def sample_evaluation_users(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    split: Split = MAIN_SPLIT,
    rules: Rules = Rules(),
) -> DataFrame:
    """Draw a reproducible sample of returning and dormant users for evaluation."""
    holdout = load_holdout(spark, data_dir, split, rules)
    return draw_evaluation_sample(
        materialize(holdout.returning_users()), holdout.log, sample_size, seed
    )
