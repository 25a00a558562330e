"""Near-duplicate detection with SimHash (Charikar, 2002).

Each text is read once and hashed to a 64-bit fingerprint. The similarity search runs on distinct fingerprints only, so
any number of exact duplicates collapses to a single graph node.
"""

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelfrank.llm.components import find_component_roots
from shelfrank.llm.hamming_links import find_spanning_edges
from shelfrank.llm.pigeonhole import BITS, choose_partitions, unpack_bits
from shelfrank.llm.rows import PAYLOAD_COLUMN, pack_payload, unpack_payload
from shelfrank.llm.texts import map_texts, iter_text_chunks, utf8
from shelfrank.operators.joins import skew_aware_join
from shelfrank.operators.ranking import top_k
from shelfrank.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Matches the seed of Spark's xxhash64 so that shingle hashes can be reproduced in SQL.
HASH_SEED = 42


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit fingerprint, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` words is treated as one shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint(data: bytes) -> int:
        bit_counts, n_shingles, words = np.zeros(BITS, np.int64), 0, []
        for chunk in iter_text_chunks(data):
            words += chunk.lower().split()
            shingles = map(
                b" ".join, zip(*(words[start:] for start in range(shingle_words)))
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
            )
            bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.int32)
            n_shingles += len(hashes)
            words = words[len(hashes) :]
        if words and not n_shingles:
            bit_counts = unpack_bits(
                np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)
            )[0]
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
            "little",
            signed=True,
        )

    return map_texts(fingerprint, utf8(text), "long")


def with_components(df: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component``, the minimum ``fingerprint`` reachable via edges of Hamming distance <= ``max_distance``.

    The input is scanned more than once, so it should be materialized.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    fingerprints = materialize(df.select("fingerprint").distinct())
    edges = find_spanning_edges(
        fingerprints, choose_partitions(fingerprints, max_distance), max_distance
    )
    joined = skew_aware_join(
        pack_payload(df, node=col("fingerprint")),
        find_component_roots(edges),
        "node",
        "left",
    )
    return unpack_payload(
        joined.withColumn("component", coalesce("root", "node")), "component"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, where ``component_id`` is the component's minimum doc_id.

    Matches are transitive. Texts are never truncated; null and empty texts have fingerprint 0 and are matched normally.
    Duplicate rows and ids are preserved. A null doc_id stays null, and ``component_id`` is null only if every doc_id in
    the component is null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    members = materialize(with_components(fingerprints, max_distance))
    groups = members.groupBy("component").agg(
        F.min("doc_id").alias("least_id"), count("*").alias("size")
    )
    labeled = skew_aware_join(
        members,
        materialize(groups.filter("size > 1").drop("size")),
        "component",
        "left",
    )
    return labeled.select(
        "doc_id", "fingerprint", coalesce("least_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`near_duplicate_groups` group, preserving all columns.

    The row with the smallest doc_id is kept, nulls last. Ties are broken by a content hash, so the result does not
    depend on row order. Texts are shuffled once. Empty input returns an empty DataFrame.
    """
    row_key = struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    fingerprints = docs.select(
        row_key.alias("identity"), simhash("text", shingle_words).alias("fingerprint")
    )
    members = with_components(materialize(fingerprints), max_distance)
    survivor_keys = materialize(
        members.groupBy("component")
        .agg(F.min("identity").alias("identity"))
        .select("identity")
    )

    # Duplicate rows are dropped within each input partition before the shuffle, which the join then reuses.
    # This requires the join key to already match the materialized key's type, where every field is nullable.
    packed = pack_payload(
        docs, identity=row_key.cast(survivor_keys.schema["identity"].dataType)
    )
    tiebreaker = xxhash64(to_json(col(PAYLOAD_COLUMN).dropFields("text")))
    deduplicated = top_k(packed, 1, [tiebreaker], "place", per=["identity"])
    return unpack_payload(deduplicated.join(survivor_keys, "identity", "left_semi"))
