"""Corpus jobs with their production parameters. Each reads a full table from a data directory and returns a manifest.

Manifests store digests instead of the texts, spans or token ids the operators return, so runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from shelfrank.llm import impact_search
from shelfrank.llm.language_id import train_language_model, with_languages
from shelfrank.llm.mixing import assign_cyclic_weights, mix_sources
from shelfrank.llm.packing import pack_documents
from shelfrank.llm.secret_scan import BASE_RULES, with_secret_spans
from shelfrank.llm.sharding import assign_shards, build_uniform_tree, with_slots
from shelfrank.llm.simhash import near_duplicate_groups
from shelfrank.llm.texts import utf8, word_count
from shelfrank.llm.token_counts import with_token_counts
from shelfrank.llm.tokenizing import tokenizer_path
from shelfrank.scratch import materialize

N_SHARDS = 16
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
QUERY_EVERY, N_NEIGHBOURS = 100, 10
SOURCE_WEIGHTS = (5, 2, 1)
N_FOLDS, HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``conversations`` or ``embeddings`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def to_hex64(value: Column) -> Column:
    """Format a 64-bit integer as an unsigned, 16-digit lowercase hex string."""
    return lpad(lower(F.hex(value)), 16, "0")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, byte size including a newline, and ``grown_shard`` after adding one shard.

    Sixteen shards fill two regions, so the added shard starts a third region and rows move only to that shard.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8()).cast("long") + 1).alias("size"),
        crc32(utf8()).alias("text_crc32"),
    )
    scaled_out = assign_shards(
        docs, build_uniform_tree(N_SHARDS + 1)
    ).withColumnRenamed("shard", "grown_shard")
    sharded = with_slots(
        assign_shards(scaled_out, build_uniform_tree(N_SHARDS))
    ).withColumn("law", lit("key"))
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "region",
        "rack",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of the base-kind spans, and the full span list."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return with_secret_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex64(col("fingerprint")))


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return build_packed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents and return each piece with its token ids and a checksum for data loaders to verify."""
    pieces = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product, excluding self-matches, for each id that is a multiple of 100."""
    vectors = impact_search.quantize(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return impact_search.search(
        impact_search.build_index(vectors), queries, N_NEIGHBOURS
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 1,024-token context window."""
    docs = read_table(spark, data_dir, "documents")
    return with_token_counts(
        docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        length(utf8()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def mix_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix (``taken``).

    Source weights cycle through 5, 2 and 1, and the total budget is 150% of the corpus word count.
    """
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mixed = mix_sources(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), size=col("size")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language. A quarter are ``held_out`` from training to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return with_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )
