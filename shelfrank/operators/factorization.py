"""Implicit-feedback matrix factorisation: training, extending and applying a factor model."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from shelfrank.concurrency import map_concurrently, locked_cached_property
from shelfrank.functions.aggregates import sum_or_zero
from shelfrank.functions.vectors import dot
from shelfrank.operators.alternation import BlockTrainer
from shelfrank.operators.joins import (
    join_hot_keys,
    join_cold_keys,
    fits_broadcast,
    skew_aware_join,
)
from shelfrank.operators.least_squares import SideSolver, gram_matrix
from shelfrank.operators.profiling import fingerprint
from shelfrank.operators.ranking import with_global_row_number
from shelfrank.scratch import materialize
from shelfrank.settings import BLOCKED, SPLIT, AlsParams

SIDES = ("user_id", "product_id")
# MLlib indexes ids with 32 bits and reserves one for the block. The blocked trainer encodes products the same way.
MLLIB_MAX_IDS = 2**30


class FactorModel(NamedTuple):
    """User and product factor vectors. A (user, product) pair is scored by their dot product.

    ``users`` is (user_id, features) and ``products`` is (product_id, features). Unless the trainer is ``split``, both
    DataFrames of a fitted model also include the integer ``code`` used in training, so they serve as id mappings.
    """

    users: DataFrame
    products: DataFrame

    def with_vectors(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``user_features`` and ``product_features`` to (user_id, product_id) rows."""
        users = self.users.select("user_id", col("features").alias("user_features"))
        products = self.products.select(
            "product_id", col("features").alias("product_features")
        )
        if fits_broadcast(products):
            return skew_aware_join(
                skew_aware_join(pairs, users, "user_id", how),
                products,
                "product_id",
                how,
            )
        # With this join order, only the vectors of infrequent products (cold keys) are shuffled with the pairs.
        cold_joined, hot_products = join_cold_keys(
            pairs, products.withColumn("_is_known", lit(True)), "product_id"
        )
        joined = join_hot_keys(
            skew_aware_join(cold_joined, users, "user_id", how),
            hot_products,
            "product_id",
        )
        return (joined.filter("_is_known") if how == "inner" else joined).drop(
            "_is_known"
        )

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add each pair's score as ``prediction``.

        Pairs with an unknown user or product are dropped, or get a null prediction if ``keep_unknown`` is set.
        """
        joined = self.with_vectors(pairs, "left" if keep_unknown else "inner")
        return joined.select(
            *pairs.columns, dot("user_features", "product_features").alias("prediction")
        )


def to_implicit_ratings(purchases: DataFrame) -> DataFrame:
    """Convert each purchase to a (user_id, product_id, rating) row with a rating of 1, without deduplicating."""
    return purchases.select(
        "user_id", "product_id", lit(1.0).cast("float").alias("rating")
    )


def infer_rank(vectors: DataFrame, default: int) -> int:
    """Return the length of the ``features`` arrays, or ``default`` if ``vectors`` is empty."""
    first_row = vectors.select(size("features")).first()
    return first_row[0] if first_row else default


class TrainingSet:
    """Training rows of (user_id, product_id, rating). Ids of any type are encoded once and reused across models."""

    def __init__(self, ratings: DataFrame):
        self.spark = ratings.sparkSession
        self.ratings = ratings.select(*SIDES, "rating")

    @locked_cached_property
    def fingerprint(self) -> str:
        """Fingerprint of the ratings, ensuring that a stored model is reused only for identical data."""
        return fingerprint(self.ratings)

    @locked_cached_property
    def _dictionaries(self) -> list[DataFrame]:
        """The (id, code) mappings for users and products."""
        return map_concurrently(
            self.spark,
            lambda key: with_global_row_number(
                self.ratings.select(key).distinct(), [key], "code"
            ),
            SIDES,
        )

    @locked_cached_property
    def _coded(self) -> DataFrame:
        users, products = self._dictionaries
        _validate_mllib_id_limit(users, products)
        encoded = skew_aware_join(
            self.ratings, products.withColumnRenamed("code", "item"), "product_id"
        )
        encoded = skew_aware_join(
            encoded.drop("product_id"),
            users.withColumnRenamed("code", "user"),
            "user_id",
        )
        return materialize(
            encoded.select(col("user").cast("int"), col("item").cast("int"), "rating")
        )

    @locked_cached_property
    def blocks(self) -> BlockTrainer:
        """The blocked trainer, with ratings partitioned into blocks by user."""
        ratings = self.ratings.dropna(subset=SIDES)
        products = with_global_row_number(
            ratings.groupBy("product_id").count(), ["product_id"], "code"
        )
        _validate_mllib_id_limit(products)
        return BlockTrainer(ratings, products)

    def fit_each(
        self, params: AlsParams, iterations: Sequence[int]
    ) -> list[FactorModel]:
        """Return the :meth:`fit` result for each iteration count. The blocked trainer produces them all in one run."""
        if params.trainer != BLOCKED:
            return map_concurrently(
                self.spark,
                lambda n_iter: self.fit(replace(params, iterations=n_iter)),
                iterations,
            )
        if any(n_iter < 1 for n_iter in iterations):
            raise ValueError("at least one iteration is needed to fit the products")
        return (
            [FactorModel(*factors) for factors in self.blocks.fit(params, iterations)]
            if iterations
            else []
        )

    def fit(self, params: AlsParams) -> FactorModel:
        """Train by alternating least squares. The model depends only on the ratings and on ``params``."""
        if params.trainer == BLOCKED:
            return self.fit_each(params, [params.iterations])[0]
        if params.trainer == SPLIT:
            return continue_training(
                self._seeded_products(params), self.ratings, params
            )
        if self._coded.isEmpty():
            empty_features = array().cast("array<float>")
            return FactorModel(
                *(
                    id_map.withColumn("features", empty_features)
                    for id_map in self._dictionaries
                )
            )

        als_model = ALS(
            implicitPrefs=True,
            rank=params.rank,
            maxIter=params.iterations,
            regParam=params.reg,
            alpha=params.alpha,
            seed=params.seed,
            numUserBlocks=params.blocks,
            numItemBlocks=params.blocks,
        ).fit(self._coded)

        def decode_ids(factors: DataFrame, id_map: DataFrame) -> DataFrame:
            return id_map.join(factors.withColumnRenamed("id", "code"), "code").select(
                *id_map.columns, "features"
            )

        return FactorModel(
            *map(
                decode_ids,
                (als_model.userFactors, als_model.itemFactors),
                self._dictionaries,
            )
        )

    def _seeded_products(self, params: AlsParams) -> DataFrame:
        """Initialise a vector of approximately unit norm for each product by hashing the seed and product id."""
        positions = sequence(lit(1), lit(params.rank))
        scale = 2.0**63 * (params.rank / 3) ** 0.5
        features = transform(
            positions, lambda i: xxhash64(lit(params.seed), "product_id", i) / scale
        )
        return (
            self.ratings.select("product_id")
            .distinct()
            .withColumn("features", features)
        )


def _validate_mllib_id_limit(*id_maps: DataFrame) -> None:
    if max(id_map.count() for id_map in id_maps) > MLLIB_MAX_IDS:
        raise ValueError(
            f"this trainer cannot address over {MLLIB_MAX_IDS} ids; use the trainer {SPLIT!r}"
        )


def fold_in(model: FactorModel, ratings: DataFrame, params: AlsParams) -> DataFrame:
    """Compute (user_id, n_ratings, features) for users not in the model from their ratings of known products."""
    new_user_ratings = skew_aware_join(
        ratings, model.users.select("user_id"), "user_id", "left_anti"
    )
    params = replace(params, rank=infer_rank(model.products, params.rank))
    return SideSolver(new_user_ratings, "user_id", params).solve(model.products)


def continue_training(
    initial_products: DataFrame, ratings: DataFrame, params: AlsParams
) -> FactorModel:
    """Warm-start training from the given product vectors, solving for users and then products in each iteration.

    Only ids with ratings are included. Products missing from ``initial_products`` are initialised to zero vectors.
    """
    if params.iterations < 1:
        raise ValueError("at least one iteration is needed to fit the users")
    params = replace(params, rank=infer_rank(initial_products, params.rank))
    if params.trainer != SPLIT:
        return FactorModel(
            *(
                df.drop("code")
                for df in TrainingSet(ratings).blocks.resume(initial_products, params)
            )
        )
    user_solver, product_solver = map_concurrently(
        ratings.sparkSession, lambda key: SideSolver(ratings, key, params), SIDES
    )
    rated_products = (
        product_solver.pairs.select("product_id")
        .distinct()
        .join(initial_products, "product_id", "left")
    )
    features = coalesce(
        col("features").cast("array<double>"), array_repeat(lit(0.0), params.rank)
    )
    products = materialize(
        rated_products.select("product_id", features.alias("features"))
    )
    for _ in range(params.iterations):
        users = user_solver.solve(products)
        products = product_solver.solve(users)
    return FactorModel(users.drop("n_ratings"), products.drop("n_ratings"))


def concatenate_models(models: Sequence[FactorModel]) -> FactorModel:
    """Concatenate factor vectors into one model that sums the input scores, keeping only ids common to all models."""

    def concat_features(factor_dfs: list[DataFrame], key: str) -> DataFrame:
        cols = [f"features_{i}" for i in range(len(factor_dfs))]
        aliased = [
            df.select(key, col("features").alias(col_name))
            for df, col_name in zip(factor_dfs, cols)
        ]
        return reduce(lambda left, right: left.join(right, key), aliased).select(
            key, concat(*cols).alias("features")
        )

    return FactorModel(
        concat_features([model.users for model in models], "user_id"),
        concat_features([model.products for model in models], "product_id"),
    )


def compute_training_loss(
    model: FactorModel, pair_counts: DataFrame, params: AlsParams
) -> tuple[int, float]:
    """Return the total purchase count and the training loss for (user_id, product_id, n_purchases) rows.

    The loss includes the squared score of every user-product pair. That sum equals the inner product of the user and
    product Gram matrices, so only observed pairs need to be scored.
    """
    all_pairs_loss = float(
        (
            gram_matrix(model.users, params.rank)
            * gram_matrix(model.products, params.rank)
        ).sum()
    )
    terms = model.with_vectors(pair_counts).select(
        "n_purchases",
        dot("user_features", "product_features").alias("score"),
        (
            dot("user_features", "user_features")
            + dot("product_features", "product_features")
        ).alias("lengths"),
    )
    score = col("score")
    purchase_loss = (
        (1 + params.alpha) * (1 - score) ** 2 - score**2 + params.reg * col("lengths")
    )
    n_purchases, observed_loss = terms.agg(
        sum_or_zero("n_purchases"), sum_or_zero(col("n_purchases") * purchase_loss)
    ).first()
    return n_purchases, all_pairs_loss + observed_loss
