from collections import Counter, defaultdict
from itertools import accumulate, combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER, packing_manifest
from shelfrank.llm.packing import assemble_sequences, pack_documents
from shelfrank.llm.packing_patterns import (
    PieceInventory,
    choose_patterns,
    fitted_patterns,
    non_negative_least_squares,
)
from shelfrank.llm.texts import iter_byte_slices
from shelfrank.llm.tokenizing import (
    WORDS_PER_CALL,
    Encoder,
    RecentWordCache,
    ids_to_bytes,
    load_tokenizer,
    tokenizer_path,
)
from tests.llm import corpora

TOKENIZER_PATH = tokenizer_path(PACKING_TOKENIZER)
TOKENIZER = load_tokenizer(TOKENIZER_PATH)
ENCODER = Encoder(TOKENIZER)


def reference_token_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def group_and_assert_contiguous(pieces, key_col, position_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[position_col] for piece in group] == list(
            accumulate((piece.length for piece in group[:-1]), initial=0)
        )
    return groups


def compute_padding_ratio(pieces, window):
    sequences = group_and_assert_contiguous(pieces, "sequence_id", "offset")
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(0 < piece.length <= window - piece.offset for piece in pieces)
    return 1 - sum(piece.length for piece in pieces) / (window * len(sequences))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aZÉßÿ×.,!?'s1 \ń\xa0") | st.characters(codec="utf-8")
        ),
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert ENCODER.is_word_wise
    assert list(ENCODER.encode(pa.array(texts, pa.string()))) == [
        ids_to_bytes(reference_token_ids(text)) for text in texts
    ]


def test_encoding_many_distinct_words_with_punctuation_matches_reference_tokenizer():
    suffixes = ["", "$$$", "'", "'s", "_", "<|", "<|endoftext|>", ".\u0301", "1"]
    words = corpora.generate_text(7, 20_000, "xb").title().split()
    text = " ".join(word + suffixes[i % len(suffixes)] for i, word in enumerate(words))
    assert len(set(words)) > 2 * WORDS_PER_CALL
    assert list(ENCODER.encode(pa.array([text]))) == [
        ids_to_bytes(reference_token_ids(text))
    ]


def test_word_cache_reuses_recent_entries_and_evicts_oldest():
    cache_misses = []

    def to_uppercase(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()], pa.binary())

    cache = RecentWordCache(to_uppercase, n_bytes=6)
    for words in ("ab", "cba", "", "d", "bc", "a"):
        assert (
            b"".join(cache(pa.array(list(words), pa.string())).to_pylist())
            == words.upper().encode()
        )
    assert cache_misses == list("abcda")


def test_end_token_id_over_16_bits_is_not_truncated(spark):
    pieces_df = pack_documents(
        corpora.create_documents_df(spark, [(1, "one two three")]),
        TOKENIZER_PATH,
        70_000,
        window=3,
    )
    ids = b"".join(piece.ids for piece in pieces_df.orderBy("start").collect())
    assert ids == ids_to_bytes([*reference_token_ids("one two three"), 70_000])


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer = load_tokenizer(tokenizer_path(COUNTING_TOKENIZER))
    assert list(Encoder(tokenizer).encode(pa.array(["a  B\n"]))) == [
        ids_to_bytes(tokenizer.encode("a  B\n").ids)
    ]


def test_byte_slices_preserve_all_texts_in_order():
    texts = ["", "abc", "x" * 50, "", "de", "f" * 9]
    slices = [batch.to_pylist() for batch in iter_byte_slices(pa.array(texts), 10)]
    assert len(slices) == 3 and sum(slices, []) == texts


@pytest.mark.parametrize("seed", range(5))
def test_nnls_residual_matches_brute_force_minimum(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((4, 7))
    target = rng.normal(1, size=4)
    submatrices = [
        matrix[:, support]
        for size in range(1, 5)
        for support in combinations(range(7), size)
    ]
    fits = [(columns, np.linalg.lstsq(columns, target)[0]) for columns in submatrices]
    min_residual = min(
        np.linalg.norm(columns @ fit - target)
        for columns, fit in fits
        if (fit >= 0).all()
    )
    solution = non_negative_least_squares(matrix, target)
    assert (solution >= 0).all() and np.linalg.norm(
        matrix @ solution - target
    ) == pytest.approx(min_residual, abs=1e-6)


def test_fitted_patterns_find_perfect_packing_missed_by_longest_first():
    # Longest-first packing would pair the 40-token pieces, leaving 20% padding in those windows.
    patterns = list(fitted_patterns(PieceInventory({40: 10**9, 30: 2 * 10**9}), 100))
    assert patterns == [({40: 1, 30: 2}, 10**9)]


@settings(max_examples=100, deadline=None)
@given(st.data(), st.sampled_from([1, 7, 300, 1001]))
def test_patterns_fit_window_and_cover_histogram_exactly(data, window):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**10), max_size=60)
    )
    packed_counts = Counter()
    for pattern in choose_patterns(histogram, window):
        assert pattern.tokens <= window and pattern.repeats > 0
        packed_counts.update(
            {length: n * pattern.repeats for length, n in pattern.pieces.items()}
        )
    assert packed_counts == histogram


def test_manifest_packs_every_token_once_with_low_padding(spark, medium_shop):
    pieces = packing_manifest(spark, medium_shop).collect()
    pieces_by_doc = group_and_assert_contiguous(pieces, "doc_id", "start")
    for doc in corpora.read_sample_rows(medium_shop, "documents"):
        ids, doc_pieces = [*reference_token_ids(doc["text"]), 2], pieces_by_doc.pop(
            doc["doc_id"]
        )
        assert (
            sum(piece.length for piece in doc_pieces)
            == doc_pieces[0].doc_tokens
            == len(ids)
        )
        assert all(
            piece.ids_crc32 == crc32(ids_to_bytes(ids[piece.start :][: piece.length]))
            for piece in doc_pieces
        )
    assert not pieces_by_doc
    assert compute_padding_ratio(pieces, 4096) < 0.01


def test_edge_case_rows_round_trip_through_pieces_and_sequences(spark, no_broadcast):
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, corpora.make_edge_case_rows())
    )
    pieces_df = pack_documents(docs_df, TOKENIZER_PATH, end_id=9, window=300)
    pieces = pieces_df.collect()
    piece_groups = group_and_assert_contiguous(pieces, "doc_row", "start").values()
    reassembled_docs = Counter(
        (group[0].doc_id, b"".join(piece.ids for piece in group))
        for group in piece_groups
    )
    assert reassembled_docs == Counter(
        (row[0], ids_to_bytes([*reference_token_ids(row[1]), 9]))
        for row in corpora.make_edge_case_rows()
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, pad_id=7, window=300).collect()
    }
    for sequence_id, sequence_pieces in group_and_assert_contiguous(
        pieces, "sequence_id", "offset"
    ).items():
        assert (
            sequences[sequence_id].ids
            == b"".join(
                [*(piece.ids for piece in sequence_pieces), ids_to_bytes([7] * 300)]
            )[:1200]
        )
        assert sequences[sequence_id].lengths == [
            piece.length for piece in sequence_pieces
        ]


def test_docs_just_over_half_a_window_are_split_only_to_meet_max_padding(spark):
    docs_df = corpora.create_documents_df(
        spark, [(doc_id, "a " * 50) for doc_id in range(200)]
    )
    assert (
        compute_padding_ratio(
            pack_documents(docs_df, TOKENIZER_PATH, 2, window=100).collect(), 100
        )
        == 0
    )
    assert compute_padding_ratio(
        pack_documents(docs_df, TOKENIZER_PATH, 2, window=100, max_padding=1).collect(),
        100,
    ) == pytest.approx(0.49)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        corpora.create_documents_df(spark, []), TOKENIZER_PATH, 2
    ).isEmpty()
