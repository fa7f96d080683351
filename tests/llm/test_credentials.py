"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq

from orderlens.llm import queries
from orderlens.llm.credentials import find_secrets, redact_secrets
from tests.llm.corpora import corpus, make_document_table, make_edge_case_documents
from tests.support import assert_same_rows, collect_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "Made/Up+" + "aB3z" * 8
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
SECRET_ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": (re.compile(SECRET_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]+)"), 24),
}


def get_expected_report(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, min_length)) in enumerate(BASE_RULES.items())
        for match in pattern.finditer(text or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in BASE_RULES)
    return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(3)
    parts = [
        "Token",
        "API_key",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "\n\n",
        "😀",
        "AKIA",
        "user=bob",
    ]
    parts += [
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:19],
        FAKE_HEX_TOKEN[:23],
        FAKE_HEX_TOKEN[:12],
        "abcde",
        "passwd=",
        "token=token = ",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=25))) for n in range(300)
    ] + make_edge_case_documents()
    pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
    result = queries.secret_scan(spark, str(tmp_path)).drop("spans")
    assert_same_rows(
        collect_rows(result), [get_expected_report(*row[:2]) for row in rows]
    )


def test_scan_reports_assignment_span_starting_at_keyword(spark, tmp_path):
    rows = [(0, f'😀 my_Token = "{FAKE_HEX_TOKEN}"'), (1, "user=bob password=fake")]
    pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
    result = queries.secret_scan(spark, str(tmp_path)).select(
        "doc_id", "n_assign", "spans"
    )
    expected = [(0, 1, "assign:5:46,hex:14:46"), (1, 0, "identifier:5:8,secret:18:22")]
    assert_same_rows(collect_rows(result), expected)


def test_low_confidence_matches_require_nearby_complementary_match(spark):
    login_spans = [("identifier", "bob"), ("secret", "fake")]
    cases = {
        "user = bob": [],
        "pwd = fake, pin = 1234": [],
        "user=bob host=db.example.com": [],
        FAKE_SECRET_KEY: [],
        "user=bob bypass=fake": [],
        "😀 user=bob\npwd=fake": login_spans,
        "user=bob password=fake": login_spans,
        "user=bob\n \npwd=fake": [],
        "[one]\nuser=bob\n[two]\npwd=fake": [],
        "user=bob" + " " * 196 + "pwd=fake": login_spans,
        "user=bob" + " " * 197 + "pwd=fake": [],
        f"key_id={FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("secret", FAKE_SECRET_KEY),
        ],
        "db://bob:fake@db.example.com:5432/shop": [
            *login_spans,
            ("endpoint", "db.example.com:5432"),
        ],
        f"https://example.com/ token={FAKE_HEX_TOKEN}": [
            ("endpoint", "example.com"),
            ("assign", FAKE_HEX_TOKEN),
            ("hex", FAKE_HEX_TOKEN),
        ],
        "user=bob pwd=fake " * 3000: login_spans * 3000,
    }
    for row in find_secrets(corpus(spark, [(1, text) for text in cases])).collect():
        matches = [(kind, row.text[start:end]) for kind, start, end in row.spans]
        assert matches == cases[row.text], row.text[:300]


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [f'😀 token = "{FAKE_HEX_TOKEN}", user=bob.', "clean", None]
    redacted = redact_secrets(corpus(spark, enumerate(texts)), mask="*").select(
        "doc_id", "text"
    )
    assert_same_rows(
        collect_rows(redacted), [(0, '😀 token = "*", user=*'), (1, "clean"), (2, None)]
    )


def test_redacts_url_credentials_of_any_length(spark):
    # These usernames and tokens are fake.
    logins = [
        ("deploy", "MadeUpXy" * 25),
        ("robot" * 20, "fake"),
        ("deploy", "MadeUp" * 50_000),
    ]
    texts = [f"https://{user}:{token}@example.com/" for user, token in logins]
    incomplete_url = "://" + "x:" * 100_000
    redacted = redact_secrets(
        corpus(spark, enumerate([*texts, incomplete_url])), mask="*"
    )
    *masked, unmasked = (row.text for row in redacted.orderBy("doc_id").collect())
    assert masked.count("https://*:*@*/") == len(logins) and unmasked == incomplete_url
