"""Alternating least squares (ALS) that avoids shuffling user factors on every iteration.

Users far outnumber products, and most users have only one or two ratings. Ratings are therefore partitioned by user
into blocks once, and user factors are computed locally on demand. Each iteration shuffles only product data: every
block sends partial sums for the products' normal equations and receives the updated product factors.

Partial sums are not cost-effective for rarely purchased products. Their buyers are instead co-located in the block that
owns the product, and user factors are shuffled only for buyers who also bought an even rarer product.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, pmod, when, xxhash64

from shelfrank.functions.aggregates import sum_or_zero
from shelfrank.functions.kernels import to_lists, to_matrix
from shelfrank.functions.rating_blocks import RatingBlock, pack_ratings
from shelfrank.operators.joins import join_hot_keys, join_cold_keys
from shelfrank.settings import AlsParams

# Default block count, adjusted when the number of ratings per block would fall outside these bounds.
USUAL_BLOCKS = 8
MIN_BLOCK_RATINGS = 100_000
MAX_BLOCK_RATINGS = 3_000_000
# A product is rare if it averages at most this many ratings per block.
RARE_RATINGS_PER_BLOCK = 16
# Number of iterations between checkpoints, and between cleanups of shuffle files that are no longer needed.
CHECKPOINT_INTERVAL, RELEASE_INTERVAL = 10, 2
VECTORS_PER_BATCH = 10_000

# Message types a block can receive. Every message is (block, (kind, sender, payload)).
RATINGS, START, REQUEST, REPORT, REPLY = range(5)


class BlockTrainer:
    """Trains ALS models on (user_id, product_id, rating) rows that are partitioned once and reused across models.

    ``products`` holds (product_id, code, count) for all rated products, with 32-bit codes. A model is returned as two
    DataFrames: (user_id, code, features) and (product_id, code, features).
    """

    def __init__(self, ratings: DataFrame, products: DataFrame):
        self.spark = ratings.sparkSession
        self.products = products.select("product_id", "code")
        self.user_type = ratings.schema["user_id"].dataType.simpleString()
        n_ratings = products.agg(sum_or_zero("count")).first()[0]
        target_blocks = min(USUAL_BLOCKS, n_ratings // MIN_BLOCK_RATINGS)
        self.n_blocks = max(1, target_blocks, ceil(n_ratings / MAX_BLOCK_RATINGS))
        self.rare = RARE_RATINGS_PER_BLOCK * self.n_blocks

        def pack(table: pa.Table) -> tuple:
            return pack_ratings(
                table["user_id"].combine_chunks(),
                table["code"].to_numpy(),
                table["rating"].to_numpy(),
            )

        self.blocks = self._packed(
            self._with_blocks(ratings, products), RATINGS, pack
        ).persist(StorageLevel.DISK_ONLY)

    def fit(
        self, params: AlsParams, iterations: Collection[int]
    ) -> list[tuple[DataFrame, DataFrame]]:
        """Train from seeded user factors, solving products then users, and return one model per iteration count."""
        replies = self._iterate(None, params, iterations)
        return [
            self._model(replies[iteration], replies[iteration], params, "float")
            for iteration in iterations
        ]

    def resume(
        self, initial_factors: DataFrame, params: AlsParams
    ) -> tuple[DataFrame, DataFrame]:
        """Warm-start a double-precision model from product factors (zeros if missing), solving users then products."""
        n_blocks = self.n_blocks
        rank = params.rank
        max_iter = params.iterations

        def pack(table: pa.Table) -> tuple:
            return table["code"].to_numpy(), to_matrix(
                table["features"].combine_chunks()
            )

        def build_requests(block: RatingBlock, _: dict) -> Iterator[tuple]:
            return (
                (owner, block.codes[block.codes % n_blocks == owner])
                for owner in range(n_blocks)
            )

        def build_replies(block: RatingBlock, inbox: dict) -> Iterator[tuple]:
            codes = np.unique(np.concatenate(list(inbox[REQUEST].values())))
            vectors = np.zeros((len(codes), rank))
            for initial_codes, initial_vectors in inbox[START].values():
                vectors[np.searchsorted(codes, initial_codes)] = initial_vectors
            return block.replies(codes, vectors, inbox[REQUEST])

        encoded = self.products.join(
            initial_factors.select("product_id", "features").dropna(), "product_id"
        )
        start_rdd = self._packed(
            encoded.select((col("code") % n_blocks).alias("block"), "code", "features"),
            START,
            pack,
        )
        initial_replies = self._exchange(
            REPLY,
            build_replies,
            params,
            start_rdd,
            self._exchange(REQUEST, build_requests, params),
        )
        replies = self._iterate(initial_replies, params, [max_iter - 1, max_iter])
        return self._model(replies[max_iter - 1], replies[max_iter], params, "double")

    def _with_blocks(self, ratings: DataFrame, products: DataFrame) -> DataFrame:
        """Return (block, user_id, code, rating), co-locating each user with their rarest product if it is rare."""
        rarity = (
            when(col("count") <= self.rare, col("count")).cast("int").alias("rarity")
        )
        codes = products.select("product_id", col("code").cast("int"), rarity)
        encoded = join_hot_keys(
            *join_cold_keys(ratings, codes, "product_id", products), "product_id"
        )
        # Composite key that sorts by rarity, then by code, while preserving code % n_blocks.
        sort_key = col("rarity").cast("bigint") * 2**31 * self.n_blocks + col("code")
        partition_key = coalesce(
            F.min(sort_key).over(Window.partitionBy("user_id")), xxhash64("user_id")
        )
        block = pmod(partition_key, self.n_blocks).alias("block")
        return encoded.select(block, "user_id", "code", col("rating").cast("float"))

    def _iterate(
        self, replies: RDD | None, params: AlsParams, iterations: Collection[int]
    ) -> dict[int, RDD]:
        """Run ALS and return the product factor messages for each requested iteration count."""
        seed, max_iter = params.seed, max(iterations)

        def build_reports(block: RatingBlock, inbox: dict) -> Iterator[tuple]:
            return block.reports(
                block.solve_users(inbox[REPLY])
                if inbox[REPLY]
                else block.seeded_users(seed)
            )

        def build_replies(block: RatingBlock, inbox: dict) -> Iterator[tuple]:
            rated_codes = {
                sender: np.union1d(summed_codes, rare_codes)
                for sender, (_, summed_codes, _, rare_codes, *_) in inbox[
                    REPORT
                ].items()
            }
            return block.replies(
                *block.solve_products(
                    inbox[REPORT], block.kept_terms(inbox[REPLY], seed)
                ),
                rated_codes,
            )

        replies_by_iteration = {0: replies}
        for iteration in range(1, max_iter + 1):
            reports = self._exchange(REPORT, build_reports, params, replies)
            replies = self._exchange(REPLY, build_replies, params, replies, reports)
            if iteration in iterations:
                replies_by_iteration[iteration] = replies
            if (
                is_checkpoint := iteration in iterations
                or iteration % CHECKPOINT_INTERVAL == 0
            ):
                replies.checkpoint()
            if is_checkpoint or iteration % RELEASE_INTERVAL == 0:
                # Reading one partition runs the shuffle map stage for every block. Earlier shuffles are then needed
                # only after executor loss, in which case Spark recomputes them from the last checkpoint.
                self.spark.sparkContext.runJob(
                    replies, lambda records: [sum(1 for _ in records)], [0]
                )
                reports.cleanShuffleDependencies()
        return replies_by_iteration

    def _model(
        self, user_replies: RDD, product_replies: RDD, params: AlsParams, dtype: str
    ) -> tuple[DataFrame, DataFrame]:
        def solve_user_factors(
            block: RatingBlock, inbox: dict
        ) -> tuple[dict, np.ndarray]:
            codes = np.arange(len(block.user_ids)) * block.n_blocks + block.number + 1
            return {"user_id": block.user_ids, "code": codes}, block.solve_users(
                inbox[REPLY]
            )

        def get_product_factors(
            block: RatingBlock, inbox: dict
        ) -> tuple[dict, np.ndarray]:
            _, codes, vectors = inbox[REPLY][block.number]
            return {"code": codes.astype(np.int64)}, vectors

        factor_schema = f"code bigint, features array<{dtype}>"
        decoded = self.products.join(
            self._frame(get_product_factors, params, product_replies, factor_schema),
            "code",
        )
        return (
            self._frame(
                solve_user_factors,
                params,
                user_replies,
                f"user_id {self.user_type}, {factor_schema}",
            ),
            decoded.select("product_id", "code", "features"),
        )

    def _packed(
        self, df: DataFrame, kind: int, pack: Callable[[pa.Table], tuple]
    ) -> RDD:
        """Pack the rows of each ``block`` into a single message in that block's partition."""

        def serialize(group: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "record": [
                        pickle.dumps(
                            (group["block"][0].as_py(), (kind, 0, pack(group)))
                        )
                    ]
                }
            )

        records = df.groupBy("block").applyInArrow(serialize, "record binary")
        return records.rdd.map(lambda row: pickle.loads(row.record)).partitionBy(
            self.n_blocks
        )

    def _in_blocks(
        self, func: Callable, params: AlsParams, *message_rdds: RDD | None
    ) -> RDD:
        """Flat-map ``func`` over each block and its incoming messages, which are keyed by kind, then by sender."""
        block_args = (
            self.n_blocks,
            self.rare,
            params.rank,
            float(params.alpha),
            float(params.reg),
        )

        def process_partition(records: Iterator[tuple]) -> Iterator:
            inboxes = defaultdict(lambda: defaultdict(dict))
            for block_id, (kind, sender, payload) in sorted(
                records, key=lambda record: record[1][:2]
            ):
                inboxes[block_id][kind][sender] = payload
            for block_id, inbox in inboxes.items():
                empty_ratings = (
                    pa.array([], pa.int64()),
                    np.empty(0, np.int32),
                    np.empty(0),
                )
                yield from func(
                    RatingBlock(
                        block_id,
                        inbox[RATINGS].get(0) or pack_ratings(*empty_ratings),
                        *block_args,
                    ),
                    inbox,
                )

        # The RDDs are co-partitioned, so their union preserves the partitioner and the ratings are not shuffled.
        combined = self.blocks
        for rdd in message_rdds:
            combined = combined if rdd is None else combined.union(rdd)
        return combined.partitionBy(self.n_blocks).mapPartitions(process_partition)

    def _exchange(
        self, kind: int, func: Callable, params: AlsParams, *message_rdds: RDD | None
    ) -> RDD:
        """Run ``func`` on each block and shuffle the (receiver, payload) pairs it yields to the receiving blocks."""

        def build_messages(block: RatingBlock, inbox: dict) -> Iterator[tuple]:
            return (
                (receiver, (kind, block.number, payload))
                for receiver, payload in func(block, inbox)
            )

        return self._in_blocks(build_messages, params, *message_rdds).partitionBy(
            self.n_blocks
        )

    def _frame(
        self, func: Callable, params: AlsParams, replies: RDD, schema: str
    ) -> DataFrame:
        """Build a DataFrame, via Arrow batches, from the key columns and vectors ``func`` returns for each block."""

        def serialize(block: RatingBlock, inbox: dict) -> Iterator[tuple]:
            keys, vectors = func(block, inbox)
            for start in range(0, len(vectors), VECTORS_PER_BATCH):
                indices = np.arange(start, min(start + VECTORS_PER_BATCH, len(vectors)))
                features = to_lists(
                    vectors[indices].ravel(), np.full(len(indices), block.rank)
                )
                batch = pa.record_batch(
                    {name: key.take(indices) for name, key in keys.items()}
                    | {"features": features}
                )
                yield (pickle.dumps(batch),)

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pickle.loads(record.as_py())
                for batch in batches
                for record in batch["record"]
            )

        records = self.spark.createDataFrame(
            self._in_blocks(serialize, params, replies), "record binary"
        )
        return records.mapInArrow(deserialize, schema)
