"""Text file ingestion and export jobs: purchase logs from the outlets, and ratings for other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfrank.functions.times import utc_time
from shelfrank.operators.holdout import Holdout
from shelfrank.operators.joins import union_labelled
from shelfrank.operators.preparation import product_dictionary
from shelfrank.plans.preparation import open_log
from shelfrank.settings import MAIN_SPLIT, Rules, Split
from shelfrank.sources.inputs import INGESTED_LOG, read_input
from shelfrank.sources.lines import (
    PURCHASE_LINE,
    RATING_LINE,
    filter_accepted,
    is_valid_line,
    list_files,
    parse_lines,
    read_lines,
    validate_lines,
)
from shelfrank.sources.ratings import read_ratings, write_ratings
from shelfrank.sources.tables import Workspace


def validate_purchase_lines(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming log lines into typed purchases. Invalid lines keep their text and rejection reason."""
    return (
        validate_lines(lines, PURCHASE_LINE)
        .withColumn("ts", utc_time())
        .drop("epoch_s")
    )


def ingest_log_files(
    spark: SparkSession, log_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new ``seconds;user;product`` files into the typed purchase table and return all accepted rows.

    Invalid lines are quarantined with their file name and rejection reason, in the same pass and commit. The commit
    also records its source files, which are never read again: reruns are idempotent, and files must not change after
    delivery. ``output_dir`` can then be used as the ``data_dir`` of other jobs.
    """
    table = Workspace(spark, output_dir).table(INGESTED_LOG, partition_by=["outcome"])
    new_files = sorted(list_files(spark, log_dir) - table.sources())
    if new_files or not table.exists():
        table.append(
            validate_purchase_lines(read_lines(spark, log_dir, only=new_files)),
            sources=new_files,
        )
    return filter_accepted(table.read()).select("ts", "user_id", "product_id")


def audit_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per file and validation verdict, with the first line ID of each group as an example."""
    grouped = parse_lines(
        read_input(spark, data_dir, "purchase_lines"), PURCHASE_LINE
    ).groupBy("file_name", "verdict")
    return grouped.agg(
        count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def read_ratings_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load external ``user,item,rating`` lines into a typed table, quarantine invalid ones, and return all lines."""
    table = Workspace(spark, output_dir).table("ratings", partition_by=["outcome"])
    ratings = table.replace(
        validate_lines(read_input(spark, data_dir, "rating_lines"), RATING_LINE)
    )
    return ratings.select(
        "line_id",
        "file_name",
        is_valid_line().alias("is_good"),
        "user_id",
        "item",
        "rating",
    )


def export_ratings_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: Split = MAIN_SPLIT,
    rules: Rules = Rules(),
) -> DataFrame:
    """Export the core purchases as train and test ratings files, then read them back and return the decoded rows.

    A completed export for the same split, filters and data is reused.
    """
    holdout = Holdout(open_log(spark, data_dir, rules), split)

    def write_export(target_dir: str) -> None:
        datasets = {"train": holdout.core_train, "test": holdout.core_test}
        write_ratings(target_dir, datasets, product_dictionary(holdout.log.purchases))

    exports = Workspace(spark, output_dir).folder(f"ratings_files/{holdout.name}")
    export_dir, _ = exports.reuse_or_write(holdout.identity, write_export)
    return union_labelled(
        "side",
        {side: read_ratings(spark, export_dir, side) for side in ("train", "test")},
    )
