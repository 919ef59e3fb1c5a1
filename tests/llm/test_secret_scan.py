"""Tests for secret detection: plaintext against a reference scan, encoded against known spans."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import decoding
from plumbline.llm.reports import document_secrets
from plumbline.llm.secret_scan import RULES, find_secrets, redact_secrets, scan_text
from tests.support import assert_rows_equal, query

# All credentials in this file are fake test values.
SECRET = "password=Hunter2Hunter2"
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


def in_base64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


ENCODERS = {
    ("url",): lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    ("unicode",): lambda text: "".join(
        f"\\u{ord(character):04x}" for character in text
    ),
    ("base64",): in_base64,
    ("base64", "gzip"): lambda text: in_base64(
        gzip.compress(f"{text} {' ' * 99}".encode())
    ),
    ("base64", "bzip2"): lambda text: in_base64(bz2.compress(text.encode())),
    ("base64", "xz"): lambda text: in_base64(
        lzma.compress(f"{text} {' ' * 999}".encode())
    ),
    ("url", "zlib"): lambda text: quote(
        zlib.compress(f"{text} {' ' * 99}".encode()), safe=""
    ),
}


def scan(text, budget=1 << 20):
    return scan_text(text, RULES, budget)


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_rule = [
        [
            m
            for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 6
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    ]
    spans = sorted(
        (m.start(), rule_idx, m.end())
        for rule_idx, matches in enumerate(matches_by_rule)
        for m in matches
    )
    return [
        (["assign", "access", "hex"][rule_idx], start, end)
        for start, rule_idx, end in spans
    ]


@given(
    st.lists(st.sampled_from(["ToKeN", "apikey", ": ", "abc123" * 2, "AKIA", *"='é0"]))
)
def test_plaintext_secrets_match_reference_scan(parts):
    text = "".join(parts)
    assert [finding[:3] for finding in scan(text) if not finding[3]] == reference_spans(
        text
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=3))
def test_secret_in_nested_encodings_maps_to_source_span(encoding_chain):
    encoded = SECRET
    for encodings in reversed(encoding_chain):
        encoded = ENCODERS[encodings](encoded)
    findings = [
        finding for finding in scan(f"😀 see {encoded} now") if finding[0] == "assign"
    ]
    assert findings and all(
        6 <= start < end <= 6 + len(encoded) for _, start, end, _ in findings
    )
    assert max(end - start for _, start, end, _ in findings) >= 0.9 * len(encoded)


@pytest.mark.parametrize("encodings", ENCODERS)
def test_reports_encoding_layers(encodings):
    encoded = ENCODERS[encodings](ACCESS_KEY)
    assert scan(encoded) == [("access", 0, len(encoded), list(encodings))]


@pytest.mark.parametrize(
    "hidden",
    [
        "token%3Dabc%44ef",
        "to\u200bken=abcdef",
        "ｔｏｋｅｎ＝abcdef",
        "token&#61;&quot;abcdef",
        'token\\": \\"abcdef',
    ],
)
def test_partially_escaped_secrets_have_exact_spans(hidden):
    assert [finding[:3] for finding in scan(f"a%20b\n50%25 {hidden} c")] == [
        ("assign", 12, 12 + len(hidden))
    ]


def test_span_in_line_wrapped_base64_covers_only_the_secret():
    text = base64.encodebytes(
        f"{'x ' * 24}{ACCESS_KEY} and so on, and on".encode()
    ).decode()
    assert scan(text) == [("access", 64, 92, ["base64"])]


def test_detects_base64_with_path_prefix_or_utf16_payload():
    assert scan(f"/data/{in_base64(SECRET)}")[0][:2] == ("assign", 6)
    assert scan(in_base64(SECRET.encode("utf-16-le")))[0][3] == ["base64", "unicode"]


def test_reports_each_occurrence_of_repeated_encoded_secret():
    assert [
        start for _, start, _, _ in scan(f"{in_base64(SECRET)} {in_base64(SECRET)}")
    ] == [0, 33]


def test_self_referential_layer_is_decoded_once(monkeypatch):
    def yield_identical_child(layer, budget):
        yield decoding.Layer(layer.text, "gzip", lambda *_: (0, len(layer.text)), layer)

    monkeypatch.setattr(decoding, "_children", yield_identical_child)
    assert [layer.opened for layer in decoding.decode_layers("loop", 1000)] == [
        True,
        True,
    ]


def test_reports_decompression_bomb_that_exceeds_budget():
    bomb = in_base64(bz2.compress(b" " * 5_000_000 + SECRET.encode()))
    assert scan(bomb) == [("unopened", 0, len(bomb), ["base64", "bzip2"])]
    assert scan(bomb, budget=6_000_000)[0][0] == "assign"


def test_batch_prefilter_accepts_all_encodings(table):
    texts = [encode(SECRET) for encode in ENCODERS.values()] + [
        "ｔｏｋｅｎ＝abcdef",
        "tok\u00aden=abcdef",
    ]
    rows = find_secrets(table("text string", *zip(texts))).collect()
    assert all(
        row.secrets and list(map(tuple, row.secrets)) == scan(row.text) for row in rows
    )


def test_handles_edge_case_rows(odd_docs):
    docs_df = odd_docs(SECRET)
    expected = [(1, 0), (2, 0), (None, 1), (3, 1), (3, 1), (3, 0), (4, 1)]
    assert_rows_equal(
        find_secrets(docs_df).selectExpr("doc_id", "size(secrets)"), expected
    )
    assert find_secrets(docs_df.limit(0)).isEmpty()


def test_redaction_merges_overlapping_spans_and_preserves_other_text(table):
    texts = [f"a token={'0f' * 16} b {in_base64(ACCESS_KEY)} c", "clean", "", None]
    redacted_df = redact_secrets(table("text string", *zip(texts)))
    assert_rows_equal(redacted_df, zip(["a [REDACTED] b [REDACTED] c", *texts[1:]]))


def test_report_matches_reference_scan_on_sample(spark, sample):
    expected = []
    for doc_id, text in query("SELECT doc_id, text FROM documents", sample):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{rule}:{start}:{end}" for rule, start, end in spans
        )
        counts = [
            sum(span[0] == rule for span in spans)
            for rule in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(document_secrets(spark, sample), expected)
