"""Tests for secret detection. All credentials in this file are fake."""

import hashlib
import json
import re
import time

import pytest

from flowledger.llm import queries
from flowledger.llm.secrets import find_secrets, scan_text
from tests.comparing import assert_same_rows
from tests.llm.corpora import TEXT_SCHEMA, read_sample_rows, with_clashing_columns

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def reference_scan(text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (
        sum(pattern_index == kind for _, pattern_index, _ in spans) for kind in range(3)
    )
    return (
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def find_literal_secrets(text):
    return [
        (finding.name, text[finding.start : finding.end])
        for finding in scan_text(text)
        if finding.kind == "literal"
    ]


def test_secret_spans_query_matches_reference_scan(
    spark, frame, medium_tables, tmp_path
):
    edge_cases = [
        None,
        "",
        "😀é TOKEN' : 'abcdef",
        "token=abcde",
        "toKen=abcdef ſecret=abcdef",
        "secret=token=a",
    ]
    edge_cases += [
        "AKIA" + "A" * 15,
        "xAKIA" + "7" * 16,
        "f" * 23,
        "apikey=" + "0a" * 12 + "G" + "b" * 24,
    ]
    edge_cases += ["filler " * 300_000 + "passwd:a.b-c_d"]
    rows = list(
        enumerate(
            edge_cases
            + [row["text"] for row in read_sample_rows(medium_tables, "documents")]
        )
    )
    frame(rows, TEXT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.secret_spans(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:5] for row in actual],
        [(doc_id, *reference_scan(text)) for doc_id, text in rows],
    )
    assert (
        next(row.spans for row in actual if row.doc_id == 9)
        == "assign:0:56,hex:7:31,literal:7:56,hex:32:56"
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ('dbPassword = "pa$$ w0rd!"', [("dbPassword", "pa$$ w0rd!")]),
        ('{"client_secret":\n  "made-up"}', [("client_secret", "made-up")]),
        ("db:\n  user: someone1\n  pwd: n0tReal#7\n", [("pwd", "n0tReal#7")]),
        ('signing_key: str = b"n0t-real"', [("signing_key", "n0t-real")]),
        ("apiKey := `n0t-real`", [("apiKey", "n0t-real")]),
        ("$c['auth'] => 'n0t-real-42';", [("auth", "n0t-real-42")]),
        ("<passphrase>n0t-real</passphrase>", [("passphrase", "n0t-real")]),
        (
            "ENV PGPASSWORD n0t-real\nRUN it --api-key f4ke-key",
            [("PGPASSWORD", "n0t-real"), ("api-key", "f4ke-key")],
        ),
        ('secret = os.getenv("NAME", "n0t-real")', [("secret", "n0t-real")]),
        ('dsn = "Server=db;Pwd=n0tReal1;Port=1"', [("Pwd", "n0tReal1")]),
        ('a = "n0t-real"\nb = a\nconfig.token = b', [("config.token", "n0t-real")]),
        (
            'head = "n0t"\npassword = head + "real"',
            [("password", "n0t"), ("password", "real")],
        ),
        ('X=n0tReal1\nexport AUTH_TOKEN="Bearer ${X}"', [("AUTH_TOKEN", "n0tReal1")]),
        (
            'x = "older-one"\nx = "newer-one"\npassword = f"{x}"\nx = "too-late"',
            [("password", "newer-one")],
        ),
        ('x = "n0t-real"\nauth = x\npassword = x', [("password", "n0t-real")]),
    ],
)
def test_detects_literals_propagated_to_sensitive_names(text, expected):
    assert find_literal_secrets(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "It's no secret: nobody's listening.",
        'password_file = "/run/keys/db1"',
        'tokenizer = "byte-pair-50"\nauthor = "Someone 2"\ncompass = "north-1"',
        'password = "changeme"\ntoken = "<yours-1>"\nsecret = "xxxxxxxx"',
        'password = "${FROM_ELSEWHERE1}"\ntoken = read_token2()\nsecret = os.environ["NAME1"]',
        'if password == "n0t-real": pass',
        'x = "n0t-real"\nx = load()\npassword = x',
    ],
)
def test_ignores_benign_assignments(text):
    assert find_literal_secrets(text) == []


def test_scans_adversarial_input_in_linear_time():
    assignment_chain = 'v0 = "n0t-real"\n' + "".join(
        f"v{i + 1} = v{i} + v{i}\n" for i in range(20_000)
    )
    start_time = time.process_time()
    assert find_literal_secrets(assignment_chain + "token = v20000") == [
        ("token", "n0t-real")
    ]
    for fragment in (
        "a",
        "a=",
        'a="',
        "a=`",
        'a="""x',
        " ",
        "<a>",
        "a:b ",
        '"a" ',
        "{a",
        "a='b' + ",
    ):
        scan_text("token = " + fragment * 30_000)
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize("quote", "\"'")
@pytest.mark.parametrize("closed", [False, True])
def test_scans_escaped_quotes_in_linear_time(quote, closed):
    def measure_scan_time(repeats: int) -> float:
        start_time = time.process_time()
        scan_text("token " + f"a=\\{quote}b\\{quote} " * repeats + quote * closed)
        return time.process_time() - start_time

    assert measure_scan_time(125_000) < 8 * measure_scan_time(31_250) + 1


def test_handles_long_names_and_deeply_nested_strings():
    name = "x" * 200 + "_pwd"
    nested_json = json.dumps({name: "n0t-real"})
    for _ in range(6):
        assert find_literal_secrets(nested_json) == [(name, "n0t-real")]
        nested_json = json.dumps({"file": nested_json})
    nested_yaml = "a: |\n b: |\n  c: |\n   d = `e = \"f = 'pwd=n0tReal1'\"`"
    assert find_literal_secrets(nested_yaml) == [("pwd", "n0tReal1")]


def test_handles_nulls_duplicates_and_empty_input(frame):
    rows = [
        (None, "pwd = 'n0t-real'"),
        (1, None),
        (2, "Pwd = 'n0t-real'"),
        (2, "Pwd = 'n0t-real'"),
    ]
    actual_df = find_secrets(
        with_clashing_columns(frame(rows, TEXT_SCHEMA))
    ).selectExpr("doc_id", "size(findings)")
    assert_same_rows(actual_df, [(None, 1), (1, 0), (2, 1), (2, 1)])
    assert find_secrets(frame([], TEXT_SCHEMA)).count() == 0
