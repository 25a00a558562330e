"""A single ALS half-step: fit one side of a factor model while holding the other side's vectors fixed.

MLlib's ALS always initializes randomly and processes all ratings of an id in one task. This step covers the cases it
cannot handle: folding new users into a stored model, warm-starting from one, and ids with too many ratings for a task.

An id's vector x solves (G + sum c y y' + reg n I) x = sum t y. G is the Gram matrix of all fixed vectors; the sums run
over the fixed vectors y paired with the id, with confidence c = alpha * rating and target t = 1 + c for its n ratings.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfrank.functions.kernels import build_normal_equations, solve_equations
from shelfrank.operators.joins import skew_aware_join
from shelfrank.scratch import materialize
from shelfrank.settings import AlsParams

# An id with more ratings than this is split into parts of about this size, whose partial sums are merged afterwards.
RATINGS_PER_PART = 4096
OTHER_SIDE = {"user_id": "product_id", "product_id": "user_id"}


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the rank x rank Gram matrix (sum of outer products) of the ``features`` vectors by tree aggregation."""
    # MLlib fails on an empty matrix, so add a zero vector, which does not change the sum.
    zero = vectors.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0.0), rank).alias("features")
    )
    rows = (
        vectors.select("features")
        .unionByName(zero)
        .select(array_to_vector(col("features")).alias("vector"))
    )
    return (
        RowMatrix(MLUtils.convertVectorColumnsFromML(rows), numCols=rank)
        .computeGramianMatrix()
        .toArray()
    )


class SideSolver:
    """Fits the factor vectors of one side, ``user_id`` or ``product_id``, from (user_id, product_id, rating) rows.

    Ratings are aggregated per pair and split into parts once, then reused across calls to :meth:`solve`.
    """

    def __init__(
        self,
        ratings: DataFrame,
        side: str,
        params: AlsParams,
        part_size: int = RATINGS_PER_PART,
    ):
        self.side = side
        self.partner = OTHER_SIDE[side]
        self.params = params
        pairs = ratings.groupBy(side, self.partner).agg(
            (F.sum("rating") * float(params.alpha)).alias("confidence"),
            count_if(col("rating") > 0).alias("n_ratings"),
        )
        part_counts = ratings.groupBy(side).agg(
            ceil(count("*") / part_size).alias("n_parts")
        )
        split_ids = materialize(part_counts.filter(col("n_parts") > 1))
        self.has_split_ids = not split_ids.isEmpty()
        # The part is null for an id that is not split.
        part = pmod(xxhash64(self.partner), col("n_parts"))
        self.pairs = materialize(
            skew_aware_join(pairs, split_ids, side, "left")
            .withColumn("part", part)
            .drop("n_parts")
        )

    def solve(self, fixed_factors: DataFrame) -> DataFrame:
        """Materialize double-precision (side, n_ratings, features) for each id paired with one in ``fixed_factors``."""
        gram = gram_matrix(fixed_factors, self.params.rank)

        @arrow_udf("array<double>")
        def sum_and_solve(terms: pa.Array, penalty: pa.Array) -> pa.Array:
            return solve_equations(build_normal_equations(terms), penalty, gram)

        @arrow_udf("array<double>")
        def solve(equations: pa.Array, penalty: pa.Array) -> pa.Array:
            return solve_equations(equations, penalty, gram)

        is_unsplit = col("part").isNull()
        penalty = greatest("n_ratings", lit(1)) * float(self.params.reg)
        # Unsplit ids are solved directly. Parts of split ids get a null penalty, so the UDF returns their partial sums.
        reduced = self._gather_terms(fixed_factors).withColumn(
            "features", sum_and_solve("terms", when(is_unsplit, penalty))
        )
        reduced = materialize(reduced.drop("terms"))
        if not self.has_split_ids:
            return reduced.drop("part")

        equations = vector_to_array(
            Summarizer.sum(array_to_vector(col("features")))
        ).alias("features")
        merged = (
            reduced.filter(~is_unsplit)
            .groupBy(self.side)
            .agg(F.sum("n_ratings").alias("n_ratings"), equations)
        )
        split_factors = materialize(
            merged.withColumn("features", solve("features", penalty))
        )
        return reduced.filter(is_unsplit).drop("part").unionByName(split_factors)

    def _gather_terms(self, fixed_factors: DataFrame) -> DataFrame:
        """Collect the paired fixed vectors and their weights into one list per id and part."""
        joined = skew_aware_join(
            self.pairs, fixed_factors.select(self.partner, "features"), self.partner
        )
        term = struct(
            "confidence",
            (col("confidence") + col("n_ratings")).alias("target"),
            "features",
        )
        # Repartition first, since map-side aggregation does not reduce the shuffle size for collect_list.
        grouped = joined.repartition(self.side, "part").groupBy(self.side, "part")
        return grouped.agg(
            F.sum("n_ratings").alias("n_ratings"), collect_list(term).alias("terms")
        )
