"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized as Parquet in the shared directory, so losing an
executor recomputes at most part of one stage. All stages except the last preserve their input columns. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shelfrank.llm.jobs import SOURCE_WEIGHTS, build_packed_pieces, read_table
from shelfrank.llm.language_id import drop_rejected, train_language_model
from shelfrank.llm.mixing import assign_cyclic_weights, expand_copies, mix_sources
from shelfrank.llm.rows import pack_payload, unpack_payload
from shelfrank.llm.secret_scan import redacted
from shelfrank.llm.simhash import drop_near_duplicates
from shelfrank.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot classify confidently.

    Texts that are null or contain no letters are dropped. Unlabelled documents are classified like any other, but if
    no document has a label, all are dropped.
    """
    return drop_rejected(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for the affected rows. Other rows are unchanged."""
    redacted_text = redacted("text")
    n_chars = when(redacted_text != col("text"), length(redacted_text)).otherwise(
        col("n_chars")
    )
    return docs.withColumns({"text": redacted_text, "n_chars": n_chars})


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document at most twice. Copies keep their doc_id.

    A null source is treated as a separate source, and a text without words is emitted once.
    """
    packed_df = pack_payload(
        docs, doc_id=col("doc_id"), source=col("source"), text=col("text")
    )
    return unpack_payload(
        expand_copies(
            mix_sources(packed_df, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed piece, with its token ids. Every copy is packed; null text yields only the EOS id."""
    return build_packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
