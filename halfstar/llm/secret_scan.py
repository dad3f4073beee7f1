"""Detect and redact credentials using token patterns and assignments to sensitive names."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.assignments import Literal, parse_assignments
from halfstar.llm.frames import per_text_udf, unicode_text

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")
MIN_LENGTH = 6

_ASSIGN_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_TOKEN_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# Confidence that an identifier holds a credential, keyed by a word or adjacent word pair in it.
SENSITIVE_WORDS = {
    **dict.fromkeys(["password", "passwd", "passphrase", "secret", "credential"], 1.0),
    **dict.fromkeys(
        ["apikey", "accesskey", "privatekey", "signingkey", "encryptionkey"], 1.0
    ),
    **dict.fromkeys(["credentials", "token", "bearer", "authorization", "pwd"], 0.8),
    **dict.fromkeys(["auth", "pass"], 0.6),
}
# Identifiers with these suffixes hold metadata about a credential, not the credential itself.
DESCRIPTIVE_SUFFIXES = frozenset(
    "count dir field file header id label len length limit method mode name path policy prompt "
    "size ttl type uri url user".split()
)
_NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(.)\1*+|<.*>|\[.*\]|\{\{.*\}\}|(change_?me|example|placeholder|redacted|your[_ -]).*",
    re.IGNORECASE,
)
_CHAR_CLASS_PATTERNS = [
    re.compile(pattern) for pattern in ("[0-9]", "[a-z][A-Z]", r"[^\w\s.,'-].")
]


class Finding(NamedTuple):
    """A detected secret: its code point span, the name it is assigned to, and a 0-1 confidence.

    `lead` is the length in code points of the matched prefix, such as `password="`.
    """

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0
    lead: int = 0


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a `secrets` column with all findings in `text`, sorted by start and then `KINDS` order.

    - `assign`: the value in `password=...` or similar, at least `MIN_LENGTH` characters long.
    - `access`: an access key ID of 20 or more characters.
    - `hex`: 24 or more lowercase hexadecimal digits.
    - `literal`: any other constant assigned to a sensitive name, directly or through variables,
      concatenation or interpolation, with a score of at least `min_score`.

    Findings of different kinds may overlap. Null or empty text has no findings. Rows are scanned
    independently without a shuffle. Duplicate rows are preserved, and empty input gives empty output.
    """
    fields = (
        "kind: string, start: int, end: int, name: string, score: double, lead: int"
    )
    scan_udf = per_text_udf(
        lambda text: find_secrets(text, min_score), f"array<struct<{fields}>>"
    )
    return docs.withColumn("secrets", scan_udf(unicode_text()))


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Replace each `scan_secrets` finding with `mask`, using one mask for overlapping findings.

    All rows are preserved. Text without findings is unchanged, and null text stays null.
    """
    redact_udf = per_text_udf(
        lambda text: _mask_findings(text, find_secrets(text, min_score), mask), "string"
    )
    return docs.withColumn("text", F.coalesce(redact_udf(unicode_text()), "text"))


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return the secrets detected in a single text."""
    assign_matches = (
        match for match in _ASSIGN_PATTERN.finditer(text) if len(match[2]) >= MIN_LENGTH
    )
    findings = [
        Finding("assign", *match.span(2), match[1], lead=match.start(2) - match.start())
        for match in assign_matches
    ]
    for kind, pattern in _TOKEN_PATTERNS.items():
        findings += [Finding(kind, *match.span()) for match in pattern.finditer(text)]
    seen_spans = {(finding.start, finding.end) for finding in findings}
    findings += [
        finding
        for finding in _find_sensitive_literals(text)
        if finding.score >= min_score and (finding.start, finding.end) not in seen_spans
    ]
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _find_sensitive_literals(text: str) -> Iterator[Finding]:
    """Yield a finding for each literal that flows into a sensitive name.

    A forward pass propagates value lengths through the assignments. A backward pass then
    propagates name sensitivity to the literals.
    """
    assignments = parse_assignments(text)
    lengths, targets = [], []
    for assignment in assignments:
        literal_length = sum(
            literal.end - literal.start for literal in assignment.literals
        )
        lengths.append(
            min(
                MIN_LENGTH, literal_length + sum(lengths[i] for i in assignment.sources)
            )
        )
        weight = (
            _score_name_sensitivity(assignment.name)
            if lengths[-1] >= MIN_LENGTH
            else 0.0
        )
        targets.append((weight, assignment.name))
    for assignment in reversed(assignments):
        weight, name = targets.pop()
        if weight:
            for source in assignment.sources:
                targets[source] = max(targets[source], (weight, name))
            for literal in assignment.literals:
                score = weight * _score_literal(text, literal)
                yield Finding("literal", literal.start, literal.end, name, score)


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_SUFFIXES:
        return 0.0
    bigrams = map(str.__add__, words, words[1:])
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in (*words, *bigrams))


def _score_literal(text: str, literal: Literal) -> float:
    """Score how likely a literal is to be a credential.

    Quotes and mixed character classes raise the score. A plain unquoted word is probably prose.
    """
    value = text[literal.start : literal.end]
    if _PLACEHOLDER.fullmatch(value):
        return 0.0
    n_char_classes = sum(
        bool(pattern.search(value)) for pattern in _CHAR_CLASS_PATTERNS
    )
    return min(1.0, (0.7 if literal.quoted else 0.4) + 0.25 * n_char_classes)


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str | None:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], mask]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]]) if findings else None
