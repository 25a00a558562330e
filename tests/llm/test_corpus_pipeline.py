from collections import Counter

import pytest

import corpus_pipeline
from shelfrank.scratch import materialize
from tests.llm import corpora

CLEAN_DOCS = [
    (100 + i, corpora.generate_text(i, 300, lang), lang, f"s{i % 4}")
    for i, lang in enumerate([*corpora.SYLLABLES] * 20)
]
DUPLICATE_DOCS = [
    (200, *CLEAN_DOCS[0][1:]),
    (201, CLEAN_DOCS[3][1].upper() + " an", "xa", "s0"),
]
# The credential is fake.
DOC_WITH_SECRET = (
    300,
    f"{corpora.generate_text(77, 100)} password: made-up-value {corpora.generate_text(78, 100)}",
    "xa",
    "s0",
)


@pytest.fixture(scope="module")
def kept(spark):
    """Return the output rows of each pipeline stage, keyed by stage name."""
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(
            spark,
            [
                *CLEAN_DOCS,
                *DUPLICATE_DOCS,
                DOC_WITH_SECRET,
                *corpora.make_edge_case_rows(),
            ],
        )
    )
    input_columns, rows_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert name == "packing" or docs_df.columns == input_columns
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def count_doc_ids(rows):
    return Counter(row.doc_id for row in rows)


def test_language_id_drops_unidentified_texts_and_keeps_clean_docs(kept):
    assert {row[0] for row in CLEAN_DOCS} <= set(count_doc_ids(kept["language_id"]))
    assert all(any(map(str.isalpha, row.text)) for row in kept["language_id"])


def test_dedup_removes_only_exact_and_near_duplicates(kept):
    assert count_doc_ids(kept["language_id"]) - count_doc_ids(
        kept["simhash_near_dedup"]
    ) == {200: 1, 201: 1, 21: 1}


def test_secret_scan_modifies_only_the_doc_with_a_secret(kept):
    assert len(kept["secret_scan"]) == len(kept["simhash_near_dedup"])
    (redacted_row,) = set(kept["secret_scan"]) - set(kept["simhash_near_dedup"])
    assert redacted_row.text == DOC_WITH_SECRET[1].replace(
        "made-up-value", "[REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)


def test_source_mixing_emits_at_most_two_unchanged_copies_per_row(kept):
    copy_counts = Counter(kept["source_mixing"])
    assert (
        set(copy_counts) <= set(kept["secret_scan"]) and max(copy_counts.values()) == 2
    )
    corpora.assert_preserves_conflicting_columns(copy_counts)


def test_packing_preserves_all_tokens_of_every_copy(kept):
    first_pieces = [piece for piece in kept["packing"] if piece.start == 0]
    assert count_doc_ids(first_pieces) == count_doc_ids(kept["source_mixing"])
    assert sum(piece.length for piece in kept["packing"]) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark):
    docs_df = corpora.create_documents_df(spark, corpora.make_edge_case_rows())
    assert (
        corpus_pipeline.hide_secrets(spark, docs_df, "").collect() == docs_df.collect()
    )
    assert (None,) * 5 in corpus_pipeline.mix_to_weights(spark, docs_df, "").collect()


def test_pipeline_handles_empty_input(spark, tmp_path):
    corpora.create_documents_df(spark, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
