"""Aggregate expressions that handle edge cases for reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def stable_mean(column: str) -> Column:
    """Average scores as decimals, so the result is independent of summation order and equal scores tie exactly."""
    return avg(col(column).cast("decimal(24, 16)")).cast("double")
