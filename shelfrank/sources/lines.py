"""Parsers for the two text formats: purchase logs (``seconds;user;product``) and ratings (``user,item,rating``).

Lines are split manually because neither format supports quoting, trimming or headers, and because malformed lines
must be retained with an error code rather than dropped or converted to nulls.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    left,
    length,
    raise_error,
    size,
    split,
    when,
)

GOOD = "good"
# Values of the ``outcome`` partition column, which separates valid and invalid rows in a single write.
ACCEPTED, QUARANTINED = "accepted", "quarantined"


class Field(NamedTuple):
    """A field definition: column name, data type, validation regex and the error code for a mismatch."""

    name: str
    data_type: str
    pattern: str
    complaint: str


class LineFormat(NamedTuple):
    """The separator and ordered fields of a delimited line."""

    separator: str
    fields: tuple[Field, ...]


PURCHASE_LINE = LineFormat(
    ";",
    (
        Field("epoch_s", "bigint", "[0-9]{1,10}", "bad_time"),
        Field("user_id", "bigint", "-?[0-9]{1,18}", "bad_user"),
        Field("product_id", "string", "[^;]+", "no_product"),
    ),
)
RATING_LINE = LineFormat(
    ",",
    (
        Field("user_id", "bigint", "-?[0-9]{1,18}", "bad_user"),
        Field("item", "bigint", "-?[0-9]{1,18}", "bad_item"),
        Field("rating", "float", r"[0-9]{1,9}(\.[0-9]+)?", "bad_rating"),
    ),
)


def list_files(spark: SparkSession, path: str) -> set[str]:
    """Return the full paths of all non-empty files at or under ``path``."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return {
        file_path for (file_path,) in files_df.select("_metadata.file_path").collect()
    }


def read_lines(
    spark: SparkSession, path: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read a file or directory as (file_name, line_text), optionally filtered to ``only`` paths from :func:`list_files`."""
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    if only is not None:
        lines_df = lines_df.filter(col("_metadata.file_path").isin(list(only)))
    return lines_df.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("line_text")
    )


def parse_lines(lines_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse ``line_text`` into a validation status (``verdict``) and typed columns, which are null for invalid lines."""
    separator, fields = line_format
    raw_text = col("line_text")
    text = col("_text")
    tokens = col("_texts")
    # Fast path: nearly all lines are valid and need only one regex match. The rest are checked field by field.
    status = when(
        text.rlike(rf"\A{separator.join(field.pattern for field in fields)}\z"), GOOD
    )
    status = status.when(text == "", "blank").when(
        size(tokens) != len(fields), "field_count"
    )
    parsed_columns = {}
    for index, field in enumerate(fields):
        status = status.when(
            ~get(tokens, index).rlike(rf"\A{field.pattern}\z"), field.complaint
        )
        parsed_columns[field.name] = when(
            is_valid_line(), get(tokens, index).try_cast(field.data_type)
        )
    return (
        lines_df.withColumn(
            "_text",
            when(
                raw_text.endswith("\r"), left(raw_text, length(raw_text) - 1)
            ).otherwise(raw_text),
        )
        .withColumn("_texts", split(text, separator))
        .withColumn("verdict", status)
        .withColumns(parsed_columns)
        .drop("_text", "_texts")
    )


def parse_lines_strict(lines_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return only the typed columns, failing the job on the first malformed line instead of quarantining it."""
    error_message = format_string(
        "unreadable line (%s): '%s'; ingest the file to set it aside",
        "verdict",
        "line_text",
    )
    names = [field.name for field in line_format.fields]
    columns = (
        when(is_valid_line(), col(name))
        .otherwise(raise_error(error_message))
        .alias(name)
        for name in names
    )
    return parse_lines(lines_df, line_format).select(*columns)


def validate_lines(lines_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse lines for storage, adding ``outcome`` and retaining the raw text only for quarantined lines."""
    return parse_lines(lines_df, line_format).withColumns(
        {
            "line_text": when(~is_valid_line(), col("line_text")),
            "outcome": classify_outcome(is_valid_line()),
        }
    )


def is_valid_line() -> Column:
    """Return a predicate that matches successfully parsed lines."""
    return col("verdict") == GOOD


def classify_outcome(is_valid: Column) -> Column:
    """Return the ``outcome`` partition value: accepted for valid rows, otherwise quarantined."""
    return when(is_valid, ACCEPTED).otherwise(QUARANTINED)


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the accepted rows of a validated table. Partition pruning skips the quarantine files."""
    return validated_df.filter(col("outcome") == ACCEPTED).drop("outcome")


def filter_quarantined(validated_df: DataFrame) -> DataFrame:
    """Return the quarantined rows of a validated table."""
    return validated_df.filter(col("outcome") == QUARANTINED).drop("outcome")
