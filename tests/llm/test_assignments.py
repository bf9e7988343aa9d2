"""All credentials here are made up for the tests."""

import time

import pytest

from flowledger.llm.secrets import LITERAL_KIND, find_secrets, scan_text

ASSIGNMENT_CASES = {
    "define('DB_PASSWORD', 'k9!walrus');": ["k9!walrus"],
    'props.setProperty("db.password", "k9!walrus");': ["k9!walrus"],
    'rows = spark.read.option("password", "k9!walrus").option("user", "ledger7").load()': [
        "k9!walrus"
    ],
    'String held = "k9!walrus"; pool = builder.withSecretKey(held).build();': [
        "k9!walrus"
    ],
    'client.set_credentials(user="ledger7", pwd="k9!walrus")': ["k9!walrus"],
    "env:\n  - name: DB_PASSWORD\n    value: k9!walrus\n  - name: DB_HOST\n    value: host-12345": [
        "k9!walrus"
    ],
    '[{"name": "API_TOKEN", "value": "k9!walrus"}]': ["k9!walrus"],
    '<add key="Smtp:Password" value="k9!walrus" />': ["k9!walrus"],
    "<name>store.secret.key</name>\n<value>k9!walrus</value>": ["k9!walrus"],
    'SIGNING_KEY = (\n    "k9!walrus"\n    "m4!puffin"\n)\n"not part of it"': [
        "k9!walrus",
        "m4!puffin",
    ],
    "private_key: |\n  k9!walrus\n  m4!puffin\nhost: host-12345": [
        "k9!walrus\n  m4!puffin"
    ],
    'app.ini: |\n  link = "Server=db;Pwd=k9!walrus;"\n': ["k9!walrus"],
    "Connect to postgres://ledger:k9!walrus@db.invalid:5432/books first.": [
        "k9!walrus"
    ],
    'held = "k9!walrus"\nurl = f"redis://:{held}@db.invalid"': ["k9!walrus"],
    "postgres://user:password@db.invalid or amqp://user:${FROM_OUTSIDE}@db.invalid": [],
    "https://db.invalid:8080/write-to/me12345@db.invalid and ssh://ledger@db.invalid": [],
    'void setPassword(String given) { form.setPasswordHint("six or more signs"); }': [],
    "- name: DB_PASSWORD\n  valueFrom:\n    secretKeyRef: {}": [],
}


@pytest.mark.parametrize(("text", "secrets"), ASSIGNMENT_CASES.items())
def test_detects_secrets_in_calls_config_entries_blocks_and_urls(text, secrets):
    assert [
        text[finding.start : finding.end]
        for finding in scan_text(text)
        if finding.kind == LITERAL_KIND
    ] == secrets


def test_batch_prefilter_has_no_false_negatives(frame):
    texts = list(ASSIGNMENT_CASES)
    scanned_rows = (
        find_secrets(frame(enumerate(texts), "doc_id bigint, text string"))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.findings)) for row in scanned_rows] == list(
        map(scan_text, texts)
    )


@pytest.mark.parametrize(
    "unit", ["a=", " a: |\n", "name: a ", "://a:", "setA(", 'a=("b" ', "set( ", "a=b("]
)
def test_scans_repeated_incomplete_assignments_in_linear_time(unit):
    start_time = time.process_time()
    assert scan_text(unit * 50_000 + "(") == []
    assert time.process_time() - start_time < 10
