"""Exact byte-level BPE token counting with a fast path for single-token vocabulary entries.

A vocabulary entry does not always encode to one token, because the merge order may split it differently. Each entry is
therefore encoded once up front to find those that do. A pre-token that matches such an entry counts as one token, and
BPE merges run only on the rest. No shuffle is required.
"""

import json
import re

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfrank.llm.texts import to_valid_utf8, map_texts, iter_text_chunks
from shelfrank.llm.tokenizing import (
    BYTE_SYMBOLS,
    LATIN_LETTERS,
    BoundedCache,
    to_byte_symbols,
    load_tokenizer,
)

# Unicode whitespace. Python's \s also matches the four information separators, so they are excluded.
SPACE = r"[^\S\x1c-\x1f]"
NON_SPACE = r"[\S\x1c-\x1f]"
# A run of Latin letters is exactly one pre-token, provided no non-ASCII character follows it.
PLAIN_PRE_TOKEN = re.compile(rf" ?[{LATIN_LETTERS}]++(?![^\x00-\x7f])")
# Anything else is matched up to the next whitespace, which is always a pre-token boundary. The tokenizer splits it
# further, so counts do not depend on Python and the tokenizer using the same Unicode version.
SEGMENT = re.compile(rf"{PLAIN_PRE_TOKEN.pattern}|{SPACE}*+{NON_SPACE}+|{SPACE}+")
MATCHES_NOTHING = "(?!)"


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` under a byte-level BPE tokenizer, without adding special tokens.

    A special token within a text counts as one, matching the tokenizer. Null and empty texts count as 0, long texts are
    never truncated, and duplicate rows are counted separately. An existing ``n_tokens`` column is overwritten and other
    columns pass through. Empty input returns an empty DataFrame.
    """
    counter = TokenCounter(load_tokenizer(tokenizer_path))
    return docs.withColumn(
        "n_tokens", map_texts(counter.count, to_valid_utf8(), "long")
    )


def find_single_token_entries(tokenizer: Tokenizer) -> set[str]:
    """Return the vocabulary entries that encode to a single token in isolation."""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    return {entry for entry in vocab if len(tokenizer.model.tokenize(entry)) == 1}


class TokenCounter:
    """Counts byte-level BPE tokens, one text at a time."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                "only byte-level BPE without normaliser, prefix space or dropout can be counted this way"
            )
        self.tokenizer = tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special_strings = re.compile(
            "|".join(map(re.escape, special_tokens)) or MATCHES_NOTHING
        )
        self.whole = find_single_token_entries(tokenizer)
        # Preload single-token plain words keyed by raw text, so lookups skip the conversion to byte symbols.
        self.counts = BoundedCache(
            self._count_segment,
            known=dict.fromkeys(_extract_plain_words(self.whole), 1),
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in the full text."""
        parts = self.special_strings.split(text)
        segment_batches = (
            SEGMENT.findall(chunk) for part in parts for chunk in iter_text_chunks(part)
        )
        return (
            len(parts)
            - 1
            + sum(
                sum(map(self.counts.__getitem__, segments))
                for segments in segment_batches
            )
        )

    def merged_length(self, pre_token: str) -> int:
        """Return the token count after applying BPE merges to a pre-token given in byte symbols."""
        return len(self.tokenizer.model.tokenize(pre_token))

    def _count_segment(self, segment: str) -> int:
        if PLAIN_PRE_TOKEN.fullmatch(segment):
            return self.merged_length(to_byte_symbols(segment))
        pre_tokens = self.tokenizer.pre_tokenizer.pre_tokenize_str(segment)
        return sum(
            1 if pre_token in self.whole else self.merged_length(pre_token)
            for pre_token, _ in pre_tokens
        )


def _extract_plain_words(entries: set[str]) -> list[str]:
    """Decode vocabulary entries and return those that match ``PLAIN_PRE_TOKEN``."""
    byte_decoder = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
    texts = (
        entry.translate(byte_decoder)
        .encode("latin-1", "replace")
        .decode(errors="replace")
        for entry in entries
    )
    return [
        text
        for text in texts
        if PLAIN_PRE_TOKEN.fullmatch(text) and to_byte_symbols(text) in entries
    ]


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["model"]["type"] == "BPE"
        and not config["model"]["dropout"]
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
