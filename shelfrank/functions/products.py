"""Features extracted from product ids. The stem of an id like ``FQK3640SFP-DPQ`` is the part before the first dash."""

from pyspark.sql import Column
from pyspark.sql.functions import left, lit, right, substring_index


def family_prefix(product_id: Column | str = "product_id") -> Column:
    """Return the first two characters of the stem, which identify the product family."""
    return left(substring_index(product_id, "-", 1), lit(2))


def family_suffix(product_id: Column | str = "product_id") -> Column:
    """Return the last four characters of the stem, which identify the product series."""
    return right(substring_index(product_id, "-", 1), lit(4))
