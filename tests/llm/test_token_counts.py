import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfrank.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_report
from shelfrank.llm.token_counts import (
    TokenCounter,
    find_single_token_entries,
    with_token_counts,
)
from shelfrank.llm.tokenizing import BoundedCache, load_tokenizer, tokenizer_path
from tests.helpers import collect_sorted_rows
from tests.llm import corpora

TOKENIZER_PATH = tokenizer_path(COUNTING_TOKENIZER)
TOKENIZER = load_tokenizer(TOKENIZER_PATH)
COUNTER = TokenCounter(TOKENIZER)
FRAGMENTS = [
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "the",
    "É",
    "ж",
    "1",
    ".",
    "́",
    "<|endoftext|>",
    "<|",
]


def reference_token_count(text):
    return len(TOKENIZER.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join)
)
def test_counts_match_reference_tokenizer(text):
    assert COUNTER.count(text) == reference_token_count(text)


def test_unreachable_vocabulary_entry_is_not_a_single_token():
    # "abc" is in the vocabulary, but "bc" is merged first and there is no merge rule for ("a", "bc").
    vocabulary = {
        entry: token_id
        for token_id, entry in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert find_single_token_entries(tokenizer) == set(vocabulary) - {"abc"}
    assert TokenCounter(tokenizer).count("abc") == 2


def test_skips_bpe_merges_for_single_token_entries(monkeypatch):
    counter, merge_calls = TokenCounter(TOKENIZER), []
    monkeypatch.setattr(
        counter, "merged_length", lambda pre_token: merge_calls.append(pre_token) or 3
    )
    assert counter.count("The cat, 12 zqxjk.") == 8
    assert merge_calls == ["Ġzqxjk"]


def test_bounded_cache_respects_capacity_and_retains_preloaded_entries():
    cache = BoundedCache(len, known={"known": -1}, capacity=3)
    assert [cache["x" * n] for n in range(100)] == list(range(100))
    assert len(cache) <= 4 and cache["known"] == -1


def test_token_report_matches_reference_tokenizer(spark, medium_shop):
    docs = corpora.read_sample_rows(medium_shop, "documents")
    counts = sorted(
        (doc["doc_id"], len(doc["text"].encode()), reference_token_count(doc["text"]))
        for doc in docs
    )
    assert collect_sorted_rows(token_report(spark, medium_shop)) == [
        (*row, row[2] > 1024) for row in counts
    ]


def test_counts_edge_case_rows_without_truncation(spark):
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, corpora.make_edge_case_rows())
    )
    rows = with_token_counts(docs_df, TOKENIZER_PATH).collect()
    assert [row.n_tokens for row in rows] == [
        reference_token_count(row[1]) for row in corpora.make_edge_case_rows()
    ]
    corpora.assert_preserves_conflicting_columns(rows)
    assert with_token_counts(
        corpora.create_documents_df(spark, []), TOKENIZER_PATH
    ).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert with_token_counts(docs_df, TOKENIZER_PATH).select("n_tokens").first()[
        0
    ] == reference_token_count("a�b")


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level BPE"):
        TokenCounter(load_tokenizer(tokenizer_path(PACKING_TOKENIZER)))
