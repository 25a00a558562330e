"""Headerless ``user,item,rating`` CSV files for exporting training and test data to other tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.operators.joins import skew_aware_join
from shelfrank.scratch import write_parquet

RATINGS_SCHEMA = "user_id bigint, item bigint, rating float"
DICTIONARY_SCHEMA = "product_id string, item bigint"
DICTIONARY_DIR = "product_dictionary"


def write_ratings(
    ratings_dir: str, datasets: Mapping[str, DataFrame], dictionary_df: DataFrame
) -> None:
    """Write the product dictionary and one subdirectory per dataset, with a ``user,item,1`` line per purchase.

    The dictionary is stored as Parquet to preserve ids that contain commas, quotes or padding.
    """
    dictionary_df = write_parquet(dictionary_df, f"{ratings_dir}/{DICTIONARY_DIR}")
    for dataset_name, purchases_df in datasets.items():
        skew_aware_join(purchases_df, dictionary_df, "product_id").select(
            "user_id", "item", lit(1)
        ).write.csv(f"{ratings_dir}/{dataset_name}")


def read_ratings(spark: SparkSession, ratings_dir: str, dataset_name: str) -> DataFrame:
    """Read one dataset from :func:`write_ratings` as (user_id, item, rating, product_id). Fails on malformed lines."""
    ratings_df = spark.read.csv(
        f"{ratings_dir}/{dataset_name}", RATINGS_SCHEMA, mode="FAILFAST"
    )
    dictionary_df = spark.read.schema(DICTIONARY_SCHEMA).parquet(
        f"{ratings_dir}/{DICTIONARY_DIR}"
    )
    return skew_aware_join(ratings_df, dictionary_df, "item").select(
        *ratings_df.columns, "product_id"
    )
