"""Shared utilities for token counting and encoding: tokenizer loading, byte symbols and bounded word caches."""

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from shelfrank.llm.texts import iter_byte_slices

# ASCII and Latin-1 letters, which all Unicode versions and regex engines classify identically.
LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# Byte-level vocabularies map printable bytes to their Latin-1 characters and the rest to U+0100 onwards.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = "".join(
    chr(0x100 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

# Config of tokenizers that lowercase text, drop whitespace, and independently encode each run of letters, single digit
# and run of punctuation.
WORD_WISE_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
WORD_END = "</w>"
CONTROL_STRING = re.compile(r"<\|\w+\|>")
PLAIN_WORD = f"^[{LATIN_LETTERS}]+[[:punct:]]*$"
WORDS_PER_CALL = 1000

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
# Limits cached words and results to about 100 MB per task.
MAX_CACHE_ENTRIES = 600_000
# Longer keys rarely repeat and would exceed that memory budget.
MAX_CACHE_KEY_LENGTH = 64
# Holds about a million words with their token ids.
RECENT_WORD_CACHE_BYTES = 32 << 20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. The file only needs to exist on the driver."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def to_byte_symbols(text: str) -> str:
    """Convert text to the symbols used by byte-level vocabularies."""
    return text.encode().decode("latin-1").translate(BYTE_SYMBOLS)


def ids_to_bytes(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return pack(f"<{len(ids)}I", *ids)


class BoundedCache(dict):
    """Memoizes ``compute`` for short strings, resetting to the preloaded ``known`` entries when full."""

    def __init__(
        self,
        compute: Callable,
        known: dict | None = None,
        capacity: int = MAX_CACHE_ENTRIES,
    ):
        super().__init__(known or {})
        self.compute, self.known, self.max_entries = (
            compute,
            known or {},
            len(self) + capacity,
        )

    def __missing__(self, key: str):
        result = self.compute(key)
        if len(self) >= self.max_entries:
            self.clear()
            self.update(self.known)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


class RecentWordCache:
    """Arrow-backed LRU cache of the binary result of ``compute`` for each word, limited to ``n_bytes``."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        n_bytes: int = RECENT_WORD_CACHE_BYTES,
    ):
        self.compute, self.n_bytes = compute, n_bytes
        self.known = pa.record_batch(
            {"word": pa.array([], pa.string()), "result": pa.array([], pa.binary())}
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the results for an array of distinct words, computing only the cache misses."""
        indices = pc.index_in(self.known["word"], words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        results = pa.concat_arrays(
            [
                self.known["result"].filter(indices.is_valid()),
                self.compute(words.take(misses)),
            ]
        )
        results = results.take(np.argsort(np.append(hits, misses)))

        latest_entries = pa.record_batch(
            [words.cast(pa.string()), results], schema=self.known.schema
        )
        entries = pa.concat_batches(
            [latest_entries, self.known.filter(indices.is_null())]
        )
        cumulative_bytes = np.cumsum(
            sum(pc.binary_length(column).to_numpy() for column in entries.columns)
        )
        self.known = entries.slice(
            0, np.searchsorted(cumulative_bytes, self.n_bytes, "right")
        )
        return results


class Encoder:
    """Encodes texts as little-endian uint32 token ids, without adding special tokens.

    If the tokenizer config makes a word's ids independent of its context, results are cached per word and only cache
    misses are encoded.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.is_word_wise = _is_word_wise(json.loads(tokenizer.to_str()))
        self.memo, self.recent = BoundedCache(self._encode_directly), RecentWordCache(
            self._encode_letters
        )
        if self.is_word_wise:
            vocab = tokenizer.get_vocab()
            suffix = tokenizer.model.end_of_word_suffix
            self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self.ends_word[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the serialized token ids of each full text. The array must not contain nulls."""
        if not self.is_word_wise:
            yield from (self._encode_directly(text.as_py()) for text in texts)
            return
        for batch in iter_byte_slices(texts):
            words = pc.ascii_split_whitespace(batch)
            ids = pa.ListArray.from_arrays(
                words.offsets, _map_distinct(self._encode_words, words.values)
            )
            yield from pc.binary_join(ids, b"").to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, splitting plain words into letters and trailing punctuation to improve the cache hit rate."""
        is_plain = pc.match_substring_regex(words, PLAIN_WORD)
        letters = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), None
        )
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, LATIN_LETTERS), words)
        letter_ids = _map_distinct(self.recent, letters).fill_null(b"")
        return pc.binary_join_element_wise(
            letter_ids, _map_distinct(self._recall, remainders), b""
        )

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        """Encode lowercase words in batches, then split the ids back into words at the end-of-word tokens."""
        batches = (
            words.slice(start, WORDS_PER_CALL).to_pylist()
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        encoded = (
            self._merges_only.encode_batch_fast([to_byte_symbols(" ".join(batch))])[
                0
            ].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        offsets = (
            np.append(0, np.flatnonzero(self.ends_word[ids]) + 1).astype(np.int32)
            * ID_BYTES
        )
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )

    @cached_property
    def _merges_only(self) -> Tokenizer:
        """A BPE-only tokenizer for words that are already normalized and converted to byte symbols."""
        bpe_tokenizer = Tokenizer(self.tokenizer.model)
        bpe_tokenizer.pre_tokenizer = CharDelimiterSplit(to_byte_symbols(" "))
        return bpe_tokenizer

    def _recall(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self.memo.__getitem__, words.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )

    def _encode_directly(self, text: str) -> bytes:
        return ids_to_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)


def _is_word_wise(config: dict) -> bool:
    """Check whether the tokenizer encodes each word independently and marks its last token as end-of-word."""
    suffix = config["model"].get("end_of_word_suffix")
    return (
        all(config[step] == expected for step, expected in WORD_WISE_SETTINGS.items())
        and all(
            CONTROL_STRING.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        and suffix == WORD_END
        and all(symbol + suffix in config["model"]["vocab"] for symbol in BYTE_SYMBOLS)
    )


def _map_distinct(func: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    """Apply an element-wise function, evaluating it only once per distinct value."""
    encoded = values.dictionary_encode()
    return func(encoded.dictionary).take(encoded.indices)
