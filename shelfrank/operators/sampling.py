"""Exact-size uniform user sampling. Results depend only on the seed and user ids, not on row order."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, sequence, xxhash64

from shelfrank.operators.ranking import with_global_row_number, top_k
from shelfrank.scratch import create_summary_df


def draw_without_replacement(
    users: DataFrame, size: int, seed: int, n_samples: int = 1
) -> DataFrame:
    """Draw independent samples of ``size`` rows (all rows if fewer), with 1-based ``sample_no`` and ``draw_no``.

    Each sample holds the users with the smallest seeded hashes. Only hashes below a threshold are ranked. It keeps
    ``2 * size + 200`` rows on average, so the probability of keeping too few is below 1e-40.
    """
    fraction = (2 * size + 200) / max(users.count(), 1)
    replicated = users.withColumn(
        "sample_no", explode(sequence(lit(1), lit(n_samples)))
    )
    hashed = replicated.withColumn(
        "ticket", xxhash64(lit(seed), "sample_no", "user_id")
    )
    candidates = hashed.filter(col("ticket") / 2.0**64 + 0.5 <= fraction)
    return top_k(
        candidates, size, ["ticket", "user_id"], "draw_no", per=["sample_no"]
    ).drop("ticket")


def draw_with_replacement(users: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows with replacement, with a 1-based ``draw_no``. Empty input yields no rows."""
    numbered = with_global_row_number(users, ["user_id"], "position")
    n_users, rng = numbered.count(), Random(seed)
    positions = [rng.randint(1, n_users) for _ in range(size)] if n_users else []
    draws = create_summary_df(
        users.sparkSession, enumerate(positions, 1), "draw_no int, position bigint"
    )
    return numbered.join(broadcast(draws), "position").drop("position")
