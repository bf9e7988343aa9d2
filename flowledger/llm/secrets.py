"""Detect credentials in text using regex patterns and literals assigned to sensitive names."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowledger.llm.arrays import to_python_strings
from flowledger.llm.assignments import AssignedValue, parse_assignments
from flowledger.llm.frames import select_document_columns
from flowledger.llm.tasks import Columns, map_chunks

# Kinds detected by regex alone, each with its pattern and the minimum length of the last group (or the full match).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}
LITERAL_KIND = "literal"
SECRET_KINDS = (*SECRET_PATTERNS, LITERAL_KIND)

# How strongly a word in an identifier, or a compound ending in "key", indicates that the identifier holds a secret.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        ["password", "passwd", "passphrase", "pwd", "secret", "apikey", "privatekey"],
        1.0,
    ),
    **dict.fromkeys(
        [
            "token",
            "credential",
            "credentials",
            "accesskey",
            "signingkey",
            "encryptionkey",
        ],
        0.9,
    ),
    **dict.fromkeys(
        [
            "pass",
            "auth",
            "authorization",
            "bearer",
            "masterkey",
            "licensekey",
            "sessionkey",
        ],
        0.7,
    ),
}
# Identifiers ending in one of these words hold metadata about a secret rather than the secret itself.
METADATA_WORDS = frozenset(
    "count dir enabled endpoint env expiry field file format header hint id label length limit method mode name "
    "path pattern policy prefix prompt size ttl type uri url".split()
)
MIN_LITERAL_LENGTH = 6

_IDENTIFIER_WORD_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_DUMMY_VALUE_RE = re.compile(
    r"(?ai)(?:bearer|basic|change_?me|example|password|redacted|undefined|your[_ -].*|<.*>|\{\{.*\}\}|(.)\1*"
    r"|(?:os|process|self|this|config|settings|env)\.[\w.]+)?"
)
# Matches every text that could produce a finding, and runs in linear time over a whole batch.
_PREFILTER_PATTERN = (
    rf"(?i:{'|'.join(SENSITIVE_WORDS)}|key)|://[^\s/]*@|AKIA|[0-9a-f]{{24}}"
)

FINDINGS_TYPE = "array<struct<kind string, start bigint, end bigint, value_start bigint, name string, score double>>"


class Finding(NamedTuple):
    """A detected secret. Offsets are in code points and `end` is exclusive. The value spans `value_start` to `end`."""

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None
    score: float


def find_secrets(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Return `doc_id` and `findings` for each row, with findings sorted by start offset, then in `SECRET_KINDS` order.

    Findings from `SECRET_PATTERNS` are full matches, leftmost and non-overlapping within a kind, and score 1. A
    `literal` finding is a value assigned to a sensitive name, either directly or through constants, concatenation or
    a template. Its score is the name's sensitivity times the value's credential likelihood, and it is reported if
    the score is at least `least_score`.

    Null and empty texts have no findings. Texts are never truncated, and each character is scanned once per
    enclosing string. Rows are scanned independently, without a shuffle. Null and duplicate IDs are passed through,
    and empty input produces empty output. Only `doc_id` and `text` are read.
    """
    schema = f"doc_id bigint, findings {FINDINGS_TYPE}"
    return map_chunks(
        select_document_columns(documents),
        "text",
        partial(_scan_chunk, least_score),
        schema,
        size=2**23,
    )


def _scan_chunk(least_score: float, piece: pa.RecordBatch) -> Columns:
    is_candidate = pc.match_substring_regex(
        piece["text"].cast(pa.large_binary()), _PREFILTER_PATTERN
    ).fill_null(False)
    rows = np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False))
    findings = [[]] * len(piece)
    for row, text in zip(rows, to_python_strings(piece["text"].take(rows))):
        findings[row] = scan_text(text, least_score)
    return piece["doc_id"], findings


def scan_text(text: str, least_score: float = 0.5) -> list[Finding]:
    findings = [*_scan_patterns(text), *_scan_literals(text, least_score)]
    return sorted(
        findings,
        key=lambda finding: (
            finding.start,
            SECRET_KINDS.index(finding.kind),
            finding.end,
        ),
    )


def _scan_patterns(text: str) -> Iterator[Finding]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                name = match[1] if pattern.groups else None
                yield Finding(
                    kind, *match.span(), match.start(pattern.groups), name, 1.0
                )


def _scan_literals(text: str, least_score: float) -> Iterator[Finding]:
    """Report each literal once, under the highest-scoring name it is assigned to, directly or indirectly."""
    scored = (
        (
            score_name_sensitivity(name) * _score_credential_likelihood(value),
            name,
            value,
        )
        for name, value in parse_assignments(text)
    )
    visited: set[AssignedValue] = set()
    for score, name, value in sorted(
        (row for row in scored if row[0] >= least_score), key=lambda row: -row[0]
    ):
        stack = [value]
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += node.sources
                secret_spans = (
                    span
                    for span in node.spans
                    if not _DUMMY_VALUE_RE.fullmatch(text[slice(*span)].strip())
                )
                yield from (
                    Finding(LITERAL_KIND, start, end, start, name, round(score, 3))
                    for start, end in secret_spans
                )


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely an identifier such as `dbPassword` or `AWS_ACCESS_KEY` is to hold a secret."""
    words = [word.lower() for word in _IDENTIFIER_WORD_RE.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    key_compounds = (
        word + next_word for word, next_word in pairwise(words) if next_word == "key"
    )
    exact_scores = (SENSITIVE_WORDS.get(word, 0.0) for word in (*words, *key_compounds))
    suffix_scores = (
        weight
        for word, weight in SENSITIVE_WORDS.items()
        if len(word) > 4 and words[-1].endswith(word)
    )
    return max(*exact_scores, *suffix_scores, 0.0)


def _score_credential_likelihood(value: AssignedValue) -> float:
    """Score from 0 to 1 how much a value looks like a credential. An unquoted word, as in prose, scores below 0.5."""
    if value.length < MIN_LITERAL_LENGTH or len(value.characters) < 3:
        return 0.0
    char_class_checks = (
        str.islower,
        str.isupper,
        str.isdigit,
        lambda char: not char.isalnum() and char not in " ._-",
    )
    num_char_classes = sum(
        any(map(check, value.characters)) for check in char_class_checks
    )
    has_digit = any(map(str.isdigit, value.characters))
    return min(
        0.1 * num_char_classes
        + 0.5 * value.quoted
        + 0.4 * has_digit
        + 0.2 * (value.length >= 16),
        1.0,
    )
