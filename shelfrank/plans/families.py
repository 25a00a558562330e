"""Product family recommendations and affinities. No model is required."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.families import (
    build_family_pools,
    recommend_from_favourite_family,
    compute_buyer_overlap,
    recommend_from_unexplored_families,
)
from shelfrank.plans.preparation import open_log
from shelfrank.settings import LIST_LENGTH, Rules
from shelfrank.sources.inputs import read_purchases


def family_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer overlap per family pair. Lift above 1 means more overlap than expected under independence."""
    return compute_buyer_overlap(read_purchases(spark, data_dir))


def recommend_within_family(
    spark: SparkSession, data_dir: str, *, rules: Rules = Rules()
) -> DataFrame:
    """Recommend best-sellers from each recent buyer's most-purchased family, excluding their recent purchases."""
    log = open_log(spark, data_dir, rules)
    return recommend_from_favourite_family(
        log.recent, build_family_pools(log.core, rules.pool_size), LIST_LENGTH
    )


def recommend_across_families(
    spark: SparkSession, data_dir: str, *, rules: Rules = Rules()
) -> DataFrame:
    """Recommend novel products: the top seller in each of five families the user has not bought from recently."""
    log = open_log(spark, data_dir, rules)
    return recommend_from_unexplored_families(
        log.users.select("user_id"),
        log.recent,
        build_family_pools(log.core, 1),
        LIST_LENGTH,
    )
