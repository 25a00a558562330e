"""Jobs that evaluate the saved model's predictions and external systems' ranked lists against later purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfrank.functions.aggregates import stable_mean
from shelfrank.functions.times import between_days
from shelfrank.functions.vectors import clip
from shelfrank.operators.metrics import with_average_precision, compute_prediction_error
from shelfrank.operators.preparation import get_distinct_purchase_pairs
from shelfrank.plans.holdout import load_holdout
from shelfrank.settings import MAIN_SPLIT
from shelfrank.sources.inputs import read_input, read_purchases
from shelfrank.sources.models import read_saved_model


def score_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and clipped predictions for every test-period user-product pair the saved model can score."""
    predictions = read_saved_model(spark, data_dir).predict(
        load_holdout(spark, data_dir).test_pairs()
    )
    return predictions.withColumn("clipped", clip("prediction"))


def clipped_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's clipped RMSE on the test purchases, with counts of scored and dropped pairs."""
    test_pairs = load_holdout(spark, data_dir).test_pairs()
    return compute_prediction_error(
        read_saved_model(spark, data_dir).predict(test_pairs, keep_unknown=True)
    )


def average_precision_per_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average precision of each external ranked list against the user's subsequent purchases."""
    return _score_ranked_lists(spark, data_dir).select(
        "list_id", "n_actual", "n_hits", "ap"
    )


def map_by_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean average precision of each external ranker."""
    by_ranker = _score_ranked_lists(spark, data_dir).groupBy("ranker")
    return by_ranker.agg(
        count("*").alias("n_lists"), stable_mean("ap").alias("map_at_5")
    )


def _score_ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the lists against all purchases, unfiltered, since the main split date, when the lists were generated."""
    actual = get_distinct_purchase_pairs(
        read_purchases(spark, data_dir).filter(
            between_days(MAIN_SPLIT.test_start, None)
        )
    )
    return with_average_precision(
        read_input(spark, data_dir, "ranked_lists"), actual, many_per_user=True
    )
