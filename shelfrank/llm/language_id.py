"""Language identification: train on a bounded sample, then score each full document without a shuffle."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    substr,
)

from shelfrank.llm.language_model import LanguageModel, TrainingConfig
from shelfrank.llm.rows import pack_payload, unpack_payload, hash_uniform
from shelfrank.llm.texts import to_valid_utf8, map_texts
from shelfrank.operators.joins import skew_aware_join
from shelfrank.scratch import materialize

PREDICTION_TYPE = "struct<lang_pred: string, score: double, rejected: boolean>"


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    No other column is read, and the model does not depend on row order. At most ``max_examples`` excerpts of
    ``excerpt_chars`` characters are collected to the driver, regardless of table size. Duplicate texts count once. If
    there are no valid rows, the model has no languages.
    """
    examples = defaultdict(list)
    for language, excerpt in sample_excerpts(docs, config).collect():
        examples[language].append(excerpt)
    return LanguageModel(examples, config)


def sample_excerpts(docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample distinct (lang, excerpt) rows, roughly balanced across languages. Rare languages are kept in full."""
    labelled = docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    labelled = labelled.select(
        "lang", "text", hash_uniform(lit(config.seed), col("text")).alias("draw")
    )
    n_texts = greatest(approx_count_distinct("draw"), lit(1)).alias("n_texts")
    lang_stats = materialize(
        labelled.groupBy("lang").agg(n_texts, F.min("draw").alias("first_draw"))
    )

    # Approximate rank of the text within its language, ordered by draw. Each language's first text has rank 0.
    rank = (col("draw") - col("first_draw")) * col("n_texts")
    sampled = skew_aware_join(labelled, lang_stats, "lang").filter(
        rank * lang_stats.count() < config.max_examples
    )
    max_offset = greatest(length("text") - config.excerpt_chars, lit(0))
    start = (hash_uniform(col("draw")) * (max_offset + 1)).cast("int") + 1
    excerpt = substr(to_valid_utf8(), start, lit(config.excerpt_chars))
    excerpts = sampled.select(
        rank.alias("place"), "lang", excerpt.alias("excerpt")
    ).distinct()
    return excerpts.orderBy(*excerpts.columns).limit(config.max_examples).drop("place")


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, and a ``rejected`` flag for low-confidence predictions.

    Predictions depend only on the full ``text``, so identical texts and duplicate rows get the same result. Ties are
    broken alphabetically. Texts that are null or have no letters are labelled ``und`` with score 0 and rejected, as is
    every text if the model has no languages. Existing columns with an output column's name are overwritten and all
    others are preserved. Empty input produces empty output.
    """
    predictions = pack_payload(
        docs, prediction=map_texts(model.predict, to_valid_utf8(), PREDICTION_TYPE)
    )
    return unpack_payload(
        predictions.select("*", "prediction.*"), "lang_pred", "score", "rejected"
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that :func:`with_languages` would reject, leaving the rest unchanged."""
    return docs.filter(
        ~map_texts(model.predict, to_valid_utf8(), PREDICTION_TYPE)["rejected"]
    )
