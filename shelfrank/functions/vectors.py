"""Double-precision vector operations on the ``features`` arrays of a factor model."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, greatest, least, lit, sqrt, zip_with


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two equal-length arrays."""
    terms = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of an array."""
    return sqrt(dot(vector, vector))


def clip(score: Column | str) -> Column:
    """Clip a score to the preference range [0, 1]. The score must not be null."""
    return least(greatest(score, lit(0.0)), lit(1.0))
