from collections import Counter
from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from shelfrank.llm.jobs import language_report
from shelfrank.llm.language_id import (
    drop_rejected,
    sample_excerpts,
    train_language_model,
    with_languages,
)
from shelfrank.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    find_rejection_threshold,
)
from tests.helpers import collect_sorted_rows
from tests.llm import corpora

FAST_TRAINING = TrainingConfig(steps_per_language=1000, bucket_bits=15)


@pytest.fixture(scope="module")
def model():
    return LanguageModel(
        {
            lang: [corpora.generate_text(seed, 80, lang) for seed in range(50)]
            for lang in corpora.SYLLABLES
        },
        FAST_TRAINING,
    )


def test_predicts_language_of_held_out_documents(spark, medium_shop):
    languages = {
        doc["doc_id"]: doc["lang"]
        for doc in corpora.read_sample_rows(medium_shop, "documents")
    }
    rows = language_report(spark, medium_shop).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: crc32(str(doc_id).encode()) % 4 == 2 for doc_id in languages
    }
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )
    assert mean(row.rejected for row in rows) < 0.01 and all(
        0 <= row.score <= 1 for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    languages = {
        doc_id: "xb" if crc32(str(doc_id).encode()) % 4 == 2 else "xa"
        for doc_id in range(40)
    }
    rows = [
        (doc_id, corpora.generate_text(doc_id, 30, lang), lang, "web")
        for doc_id, lang in languages.items()
    ]
    corpora.create_documents_df(spark, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row.lang_pred for row in language_report(spark, str(tmp_path)).collect()
    } == {"xa"}


def test_scores_are_calibrated_and_rejection_improves_accuracy(model):
    snippets = [
        (lang, corpora.generate_text(1000 + i, 1, lang))
        for lang in corpora.SYLLABLES
        for i in range(700)
    ]
    predictions = [(label, *model.predict(snippet)) for label, snippet in snippets]
    accuracy = mean(label == predicted for label, predicted, _, _ in predictions)
    assert mean(score for _, _, score, _ in predictions) == pytest.approx(
        accuracy, abs=0.02
    )
    assert (
        mean(
            label == predicted
            for label, predicted, _, rejected in predictions
            if not rejected
        )
        > accuracy
    )


def test_rejects_text_in_unseen_script(model):
    language, _, rejected = model.predict(
        "съешь же ещё этих мягких французских булок да выпей чаю"
    )
    assert language in corpora.SYLLABLES and rejected


def test_rejection_threshold_is_lowest_score_within_target_error_rate():
    scores = np.linspace(1, 0.01, 100)
    is_wrong = np.arange(100) >= 90
    assert find_rejection_threshold(scores, is_wrong, 0.025) == scores[91]
    assert find_rejection_threshold(scores, is_wrong, 0.1) == 0


def test_prediction_uses_full_text(model):
    assert (
        model.predict(
            f"{corpora.generate_text(1, 15_000, 'xa')} {corpora.generate_text(2, 60_000, 'xb')}"
        )[0]
        == "xb"
    )


def test_assigns_language_only_to_edge_case_rows_with_letters(spark, model):
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, corpora.make_edge_case_rows())
    )
    rows = with_languages(docs_df, model).collect()
    assert len(rows) == len(corpora.make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in corpora.SYLLABLES
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    corpora.assert_preserves_conflicting_columns(rows)
    assert [row.text for row in drop_rejected(docs_df, model).collect()] == [
        row.text for row in rows if not row.rejected
    ]


def test_sample_is_bounded_keeps_rare_languages_and_ignores_row_order(
    spark, no_broadcast
):
    rows = [
        (doc_id, corpora.generate_text(doc_id, 100), "xa", "web")
        for doc_id in range(400)
    ] + [(0, "the same", "xb", "web")] * 400
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(
            spark, rows + corpora.make_edge_case_rows() + [(1, "oi", "xc", "")]
        )
    )
    config = TrainingConfig(max_examples=30, excerpt_chars=50)
    sample = collect_sorted_rows(sample_excerpts(docs_df, config))
    assert sample == collect_sorted_rows(
        sample_excerpts(docs_df.repartition(5), config)
    )
    assert len(sample) <= 30 and max(len(excerpt) for _, excerpt in sample) == 50
    counts = Counter(language for language, _ in sample)
    assert counts["xa"] >= 4 and (counts["xb"], counts["xc"]) == (2, 1)


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = train_language_model(corpora.create_documents_df(spark, []))
    assert model.predict("some words") == ("und", 0, True)
    assert with_languages(corpora.create_documents_df(spark, []), model).isEmpty()
