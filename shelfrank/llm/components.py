"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shelfrank.operators.joins import skew_aware_join
from shelfrank.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the smallest node in its connected component.

    ``edges`` has columns ``node`` and ``parent``, with ``parent < node``; duplicates are allowed. The edge count never
    grows, and the number of iterations is logarithmic in the component size. Adjacency lists are never collected:
    minima are computed by aggregation, and joins are salted for high-degree nodes. Every step is materialised to the
    shared scratch directory.
    """
    edges = materialize(edges)
    while True:
        # Large-star: reattach each node to its parent's minimum parent.
        min_parents = _find_min_parents(edges)
        grandparents = min_parents.select(
            col("node").alias("parent"), col("least").alias("grandparent")
        )
        large_star = materialize(skew_aware_join(edges, grandparents, "parent", "left"))
        if (
            min_parents.filter("has_others").isEmpty()
            and large_star.filter("grandparent IS NOT NULL").isEmpty()
        ):
            return min_parents.select("node", col("least").alias("root"))
        large_star = large_star.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )

        # Small-star: keep each node's minimum parent and attach its other parents to that minimum.
        min_parents = _find_min_parents(large_star)
        other_parents = skew_aware_join(
            large_star, min_parents.filter("has_others"), "node"
        ).filter("parent != least")
        reparented = other_parents.select(
            col("parent").alias("node"), "least"
        ).distinct()
        edges = materialize(
            reparented.union(min_parents.select("node", "least")).withColumnRenamed(
                "least", "parent"
            )
        )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    min_id = F.min("parent")
    return materialize(
        edges.groupBy("node").agg(
            min_id.alias("least"), (F.max("parent") > min_id).alias("has_others")
        )
    )
