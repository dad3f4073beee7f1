"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from halfstar.llm import queries
from halfstar.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.comparison import assert_same_rows
from tests.llm.helpers import make_documents_df, in_order

ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef" * 2


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'é😀 Token = "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        (f"{ACCESS} {ACCESS[:-1]} {HEX[:23]}", [("access", ACCESS)]),
        ("API_KEY':'abcdef password=abcde", [("assign", "abcdef")]),
        ('a = "made-up-1"\nb = a\ndbPassword = b', [("literal", "made-up-1")]),
        ('x = "not this"\nx = "but this"\npwd = x', [("literal", "but this")]),
        ('pwd = x\nx = "too late"', []),
        ('h = "ab1"; pwd = h + "cd2"', [("literal", "ab1"), ("literal", "cd2")]),
        ('pwd = "ab1"\npwd += "cd2"', [("literal", "ab1"), ("literal", "cd2")]),
        ('V=m4de!up\nexport DB_PASSPHRASE="${V}"', [("literal", "m4de!up")]),
        ("$k = 'made up'; $cfg['private_key'] => $k", [("literal", "made up")]),
        ('signing_key: str = "ma\\"de up"', [("literal", 'ma\\"de up')]),
        (
            '{"clientCredential": "made up", "user": "nobody at all"}',
            [("literal", "made up")],
        ),
        ("<db><Password>made up!</Password></db>", [("literal", "made up!")]),
        ('dsn := "host=h;pwd=m4de-up;user=someone"', [("literal", "m4de-up")]),
        (
            'password_file = "/etc/made/up"; tokenizer = "byte-level"; pwd = "changeme"',
            [],
        ),
        ("pwd = getpass(); db_pwd = settings.value; if pwd == 'made up'", []),
        ("The passphrase: something nobody knows.", []),
    ],
)
def test_finds_secrets_in_source_code_and_config(text, expected):
    assert [(f.kind, text[f.start : f.end]) for f in find_secrets(text)] == expected


def test_long_assignment_chains_and_unclosed_quotes_take_linear_time():
    assignment_chain = 'a = "made-up-1"\n' + "a = a + a\n" * 20_000 + "pwd = a\n"
    text = assignment_chain + "k=" * 50_000 + ' q="' + "w" * 200_000
    assert [(f.start, f.name) for f in find_secrets(text)] == [(5, "pwd")]


def test_scans_and_redacts_edge_case_rows(spark):
    padding = "wörd " * 200_000
    rows = [
        (None, None),
        (1, ""),
        (2, f"token={HEX}!"),
        (2, f"token={HEX}!"),
        (3, padding + ACCESS),
    ]
    docs_df = make_documents_df(spark, rows, "secrets")
    findings = [
        [(s["kind"], s["start"]) for s in r["secrets"]]
        for r in in_order(scan_secrets(docs_df))
    ]
    overlapping = [("assign", 6), ("hex", 6), ("literal", 6)]
    assert findings == [[], [], overlapping, overlapping, [("access", len(padding))]]
    redacted = [row["text"] for row in in_order(redact_secrets(docs_df, "#"))]
    assert redacted == [None, "", "token=#", "token=#", padding + "#"]
    assert in_order(scan_secrets(redact_secrets(make_documents_df(spark, [])))) == []


def test_report_matches_reference_regexes(spark, sample_dir):
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = {"assign": (assignment_pattern, 2, 6), "access": ("AKIA[A-Z0-9]+", 0, 20)}
    rules["hex"] = "[0-9a-f]+", 0, 24
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        spans = [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(rules.items())
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(span for *_, span in sorted(spans))
        counts = [
            sum(span_rank == rank for _, span_rank, _ in spans) for rank in range(3)
        ]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert_same_rows(queries.secret_findings(spark, sample_dir).drop("spans"), expected)


def test_report_assignment_span_starts_at_variable_name(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, f'é😀 Token = "{HEX}"'), (2, None)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, n, 0, n, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, n, spans in [(1, 1, "assign:3:44,hex:12:44"), (2, 0, "")]
    ]
    assert_same_rows(queries.secret_findings(spark, str(tmp_path)), expected)
