"""Tests for secret scanning. All credentials are fake and grant no access."""

import re
from hashlib import sha256
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import checksums
from shelfrank.llm.jobs import secret_report
from shelfrank.llm.secret_scan import Rule, SecretScanner, redacted, with_secret_spans
from tests.llm import corpora

SCANNER = SecretScanner()
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "PassWord",
    "passwd",
    "secre",
    "token",
    "API_KEY",
    "apikey",
    "ſecret",
    "toKen",
    "=",
    ":",
    " ",
    "'",
    '"',
]
FRAGMENTS += [
    "AKIA",
    "akia",
    "QRSTUVWX",
    "0123456789abcdef",
    "ABCDEF",
    "abcd",
    "é",
    "😀",
    "\n",
    "p4ssword",
]


def brute_force_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = [
        (match.start(), rule_index, kind, match.end(), match.start(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, *rest) for start, _, kind, *rest in sorted(matches)]


def encode_base_n(number, alphabet, length):
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(length))
    )


def make_crc_token(prefix):
    body = "MadeUpForThisTestOnly".ljust(30, "x")
    return prefix + body + encode_base_n(crc32(body.encode()), checksums.BASE62, 6)


def make_extended_key():
    payload = bytes.fromhex("0488ade4") + bytes(9) + b"made up".ljust(65, b".")
    return encode_base_n(
        int.from_bytes(payload + sha256(sha256(payload).digest()).digest()[:4]),
        checksums.BASE58,
        111,
    )


def make_age_identity():
    prefix = b"age-secret-key-"
    data = [3] * 52
    remainder = 1
    for value in (
        [code >> 5 for code in prefix]
        + [0]
        + [code & 31 for code in prefix]
        + data
        + [0] * 6
    ):
        high_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit in range(5):
            remainder ^= checksums.BECH32_GENERATOR[bit] * (high_bits >> bit & 1)
    return f"{prefix.decode()}1{checksums.BECH32[3] * 52}{encode_base_n(remainder ^ 1, checksums.BECH32, 6)}".upper()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_prefiltered_scan_matches_brute_force(text):
    assert SCANNER.spans(text) == brute_force_spans(text)


def test_spans_use_code_point_offsets_and_can_overlap_across_kinds():
    assert SCANNER.spans("😀 token='" + "ab" * 16) == [
        ("assign", 2, 41, 9),
        ("hex", 9, 41, 9),
    ]


def test_spans_with_same_start_follow_rule_order():
    rules = [Rule("long", ("key_",), "(key_1)"), Rule("short", ("key",), "(key)")]
    assert SecretScanner(rules).spans("key_1") == [
        ("long", 0, 5, 0),
        ("short", 0, 3, 0),
    ]


def test_match_below_min_length_still_consumes_nested_keyword():
    assert SCANNER.spans("token=secret: abcdefghij") == []


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", make_crc_token("ghp_")),
        ("npm", make_crc_token("npm_")),
        ("xprv", make_extended_key()),
        ("age", make_age_identity()),
    ],
    ids=["github", "npm", "xprv", "age"],
)
def test_detects_credential_only_with_valid_checksum(kind, secret):
    assert SCANNER.spans(f"see {secret}.") == [(kind, 4, 4 + len(secret), 4)]
    assert SCANNER.spans(f"see {secret[:20]}Z{secret[21:]}.") == []


def test_bech32_checksum_matches_spec_test_vectors():
    assert checksums.has_bech32_checksum("A12UEL5L")
    assert checksums.has_bech32_checksum(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert not checksums.has_bech32_checksum("A1G7SGD8")


def test_secret_report_matches_brute_force(spark, medium_shop):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in corpora.read_sample_rows(medium_shop, "documents")
    }
    rows = secret_report(spark, medium_shop).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = brute_force_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in spans
        )
        kinds = [span[0] for span in spans]
        assert (row.base_sha256, row.spans) == (
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(kinds.count, ("assign", "access", "hex"))
        )


def test_scans_full_text_of_edge_case_rows(spark):
    input_rows = [
        *corpora.make_edge_case_rows(),
        (30, corpora.generate_text(1, 40_000) + " passwd=made-up-value"),
    ]
    rows = with_secret_spans(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, input_rows))
    ).collect()
    assert [list(map(tuple, row.secrets)) for row in rows] == [
        brute_force_spans(row[1]) for row in input_rows
    ]
    assert rows[-1].secrets
    corpora.assert_preserves_conflicting_columns(rows)
    assert with_secret_spans(corpora.create_documents_df(spark, [])).isEmpty()


def test_redacts_overlapping_secrets_and_preserves_other_text(spark):
    texts = [
        None,
        "",
        "clean é",
        f"{'0f' * 16} a token = \"{'ab' * 20}.x\" b AKIA{'Q' * 16}",
    ]
    rows = (
        corpora.create_documents_df(spark, enumerate(texts))
        .select(redacted())
        .collect()
    )
    assert [row[0] for row in rows] == [
        *texts[:3],
        '[REDACTED] a token = "[REDACTED]" b [REDACTED]',
    ]
