"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regex runs only at its keyword hits, anchored at
the start of the keyword. Each match is then validated against its embedded checksum if the format has one, or against
a minimum length otherwise. No shuffle is required.
"""

import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from shelfrank.llm.checksums import (
    has_base58_checksum,
    has_bech32_checksum,
    has_crc32_suffix,
)
from shelfrank.llm.texts import to_valid_utf8, map_texts

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, secret_start: int>>"
PLACEHOLDER = "[REDACTED]"

# Normalise the automaton's input by lowercasing letters and mapping every hex digit to 0. This lets the same pass find
# hex strings, which have no keyword of their own. The regexes still run on the original text.
CHAR_FOLD_TABLE = bytes.maketrans(
    string.hexdigits.encode(), b"0" * len(string.hexdigits)
).lower()


class Rule(NamedTuple):
    """A detection rule for one kind of secret.

    Attributes:
        kind: Label for the spans this rule matches.
        keywords: Case-insensitive ASCII prefixes, one of which starts every match. No keyword may contain another.
        pattern: A regex that ends with its first capture group, which holds the secret.
        min_length: Minimum secret length. Shorter secrets are discarded.
        checksum: Optional checksum validator. Secrets that fail it are discarded.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None

    def accepts(self, secret: str) -> bool:
        """Return whether a candidate secret passes the length and checksum checks that filter out false positives."""
        return len(secret) >= self.min_length and (
            self.checksum is None or self.checksum(secret)
        )


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    Rule("access", ("AKIA",), r"(AKIA[A-Z0-9]+)", min_length=16),
    Rule("hex", ("0" * 32,), r"([0-9a-f]+)", min_length=32),
)
# GitHub and npm tokens, age identities, and BIP 32 extended private keys.
CHECKSUM_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"(gh[pousr]_[A-Za-z0-9]{36})",
        checksum=has_crc32_suffix,
    ),
    Rule("npm", ("npm_",), r"(npm_[A-Za-z0-9]{36})", checksum=has_crc32_suffix),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"(AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58})",
        checksum=has_bech32_checksum,
    ),
    Rule(
        "xprv",
        ("xprv",),
        r"(xprv[1-9A-HJ-NP-Za-km-z]{107})",
        checksum=has_base58_checksum,
    ),
)
RULES = BASE_RULES + CHECKSUM_RULES


def with_secret_spans(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets``: a (kind, start, end) span for each match in ``text``, using end-exclusive code point offsets.

    The secret value begins at ``secret_start``, which for an assignment is after the name. Matches of the same kind are
    leftmost and non-overlapping, but different kinds may overlap. Spans are sorted by start, then by rule.

    Null and empty texts have no spans, long texts are scanned in full, and duplicate rows are each scanned. Other
    columns pass through, except that an existing ``secrets`` column is replaced. Empty input returns an empty result.
    """
    return docs.withColumn(
        "secrets", map_texts(SecretScanner(rules).spans, to_valid_utf8(), SPANS_TYPE)
    )


def redacted(text: Column | str = "text", rules: Sequence[Rule] = RULES) -> Column:
    """Replace each secret, or group of overlapping secrets, with ``[REDACTED]``. Clean texts and nulls are unchanged."""
    return coalesce(
        map_texts(SecretScanner(rules).redacted, to_valid_utf8(text), "string"), text
    )


class SecretScanner:
    """Scans one text at a time using the rules' keyword automaton and compiled regexes."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        if not rules:
            raise ValueError("give at least one rule")
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.automaton = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in set(map(_fold_characters, rule.keywords)):
                self.automaton.add_word(
                    keyword,
                    [*self.automaton.get(keyword, []), (rule_index, len(keyword))],
                )
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int, int]]:
        """Return (kind, start, end, secret_start) for each validated match."""
        matches = []
        last_match_end = [0] * len(self.rules)
        for end_index, hits in self.automaton.iter(_fold_characters(text)):
            for rule_index, keyword_length in hits:
                start = end_index + 1 - keyword_length
                if start >= last_match_end[rule_index] and (
                    match := self.patterns[rule_index].match(text, start)
                ):
                    last_match_end[rule_index] = match.end()
                    if self.rules[rule_index].accepts(match[1]):
                        matches.append((start, rule_index, match.end(), match.start(1)))
        return [
            (self.rules[rule_index].kind, start, *rest)
            for start, rule_index, *rest in sorted(matches)
        ]

    def redacted(self, text: str) -> str | None:
        """Return the redacted text, or ``None`` if it has no secrets, to avoid serialising clean text back to the JVM."""
        clean_segments, redacted_end = [], 0
        for start, end in sorted(
            (secret_start, end) for _, _, end, secret_start in self.spans(text)
        ):
            if start >= redacted_end:
                clean_segments.append(text[redacted_end:start])
            redacted_end = max(redacted_end, end)
        return (
            PLACEHOLDER.join([*clean_segments, text[redacted_end:]])
            if clean_segments
            else None
        )


def _fold_characters(text: str) -> str:
    """Normalise text for the automaton, keeping one character per code point to preserve offsets."""
    return text.encode("ascii", "replace").translate(CHAR_FOLD_TABLE).decode("ascii")
