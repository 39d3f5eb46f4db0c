"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from playtally.llm import queries
from playtally.llm.secrets import scan_secrets
from tests.llm.corpus import make_documents_df

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0" * 3
FAKE_SECRET_KEY = "madeUp0Secret/" * 3
CASES = {
    f"checksum {FAKE_SECRET_KEY}": [],
    f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": ["access", "random"],
    f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET_KEY}": ["access", "random"],
    f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET_KEY}": ["access"],
    f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET_KEY}": ["access"],
    "user=ann\n[other]\npwd=madeup1": [],
    "user=ann host=db.example.com https://example.com": [],
    "user=ann\npwd=madeup1\nhost=db.example.com": ["account", "passphrase", "host"],
    "postgres://ann:madeup@db.example.com/x": ["url", "url_password"],
    "https://example.com token=madeup1": ["url", "assign"],
    "token=short ſecret=madeup1": [],
    "é " * 300_000 + "Password: 'madeup1'": ["assign"],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def findings(spark):
    return dict(scan_secrets(make_documents_df(spark, enumerate(CASES))).collect())


def test_weak_matches_require_nearby_partner_in_same_scope(findings):
    assert [
        [finding.kind for finding in findings[doc_id]] for doc_id in range(len(CASES))
    ] == list(CASES.values())


def test_findings_include_partner_offsets(findings):
    assert [
        (finding.start, finding.end, finding.partners) for finding in findings[1]
    ] == [(0, 25, [26]), (26, 68, [0])]


def test_rows_with_null_or_duplicate_ids_are_scanned_independently(spark):
    rows = scan_secrets(
        make_documents_df(
            spark,
            [
                (None, FAKE_ACCESS_KEY),
                (None, FAKE_SECRET_KEY),
                (1, FAKE_ACCESS_KEY),
                (1, FAKE_ACCESS_KEY),
            ],
        )
    ).collect()
    assert sorted((row.doc_id or 0, len(row.findings)) for row in rows) == [
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 1),
    ]
    assert scan_secrets(make_documents_df(spark, [])).collect() == []


def strong_spans(text: str) -> list[str]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_strong_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "passwd",
        "=",
        " : ",
        '"',
        "AKIA",
        "MADEUP99",
        "0123456789ab",
        "x",
        " ",
        "🎮",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = (
        queries.scan_document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    for row, spans in zip(rows, map(strong_spans, texts), strict=True):
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
    assert all(sum(row[column] for row in rows) > 20 for column in (1, 2, 3))
