"""Input table readers. Each table is a Parquet file or directory named ``<table>.parquet`` in one data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfrank.functions.times import epoch_seconds
from shelfrank.sources import files
from shelfrank.sources.lines import (
    PURCHASE_LINE,
    filter_accepted,
    parse_lines_strict,
    read_lines,
)
from shelfrank.sources.tables import Workspace

SCHEMAS = {
    "purchases": "epoch_s bigint, user_id bigint, product_id string",
    "purchase_lines": "line_id bigint, file_name string, line_text string",
    "purchase_feed": "feed_id bigint, sent_at timestamp_ntz, epoch_s bigint, user_id bigint, product_id string",
    "rating_lines": "line_id bigint, file_name string, line_text string",
    "rec_requests": "request_id bigint, requested_at timestamp_ntz, user_id bigint, strategy string",
    "ranked_lists": "list_id bigint, ranker string, user_id bigint, products array<string>",
    "saved_user_factors": "user_id bigint, features array<float>",
    "saved_product_factors": "product_id string, features array<float>",
}
PURCHASE_COLUMNS = ("epoch_s", "user_id", "product_id")
INGESTED_LOG = "ingested_purchases"
MERGED_LOG = "merged_purchases"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the scan."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    return df.filter(is_complete(df.columns))


def read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncleaned purchase log from the first available source in the data directory.

    Sources are tried in order: ``purchases.parquet``, the merged feed table, the ingested table and ``purchases.csv``.
    A malformed line in the CSV fails the job.
    """
    if files.exists(spark, f"{data_dir}/purchases.parquet"):
        return read_input(spark, data_dir, "purchases")
    for table in map(Workspace(spark, data_dir).table, (MERGED_LOG, INGESTED_LOG)):
        if table.exists():
            return (
                filter_accepted(table.read())
                .withColumn("epoch_s", epoch_seconds("ts"))
                .select(*PURCHASE_COLUMNS)
            )
    if files.exists(spark, f"{data_dir}/purchases.csv"):
        return parse_lines_strict(
            read_lines(spark, f"{data_dir}/purchases.csv"), PURCHASE_LINE
        )
    raise FileNotFoundError(
        f"{data_dir} holds no purchases.parquet, {MERGED_LOG}, {INGESTED_LOG} or purchases.csv"
    )


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read purchases as (epoch_s, user_id, product_id), dropping rows with nulls and keeping duplicates."""
    return drop_incomplete_rows(read_raw_log(spark, data_dir))


def deduplicate_feed(feed_df: DataFrame) -> DataFrame:
    """Drop incomplete rows from a batch or streaming feed and deduplicate redeliveries by ``feed_id``."""
    return drop_incomplete_rows(feed_df).dropDuplicates(["feed_id"])
