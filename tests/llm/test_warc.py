"""All pages here, and the damage done to their archives, are made up for the tests."""

import base64
import gzip
import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from flowledger.errors import UsageError
from flowledger.llm import queries, warc, warc_salvage
from flowledger.llm.warc_salvage import Gap, Record, scan
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text, read_sample_rows, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
PAYLOADS = [generate_text(150, seed).encode() for seed in range(8)]
UNCOMPRESSED_RECORDS = [
    warc.build_page_record(page_id, None, payload, None, "2025-01-01T00:00:00Z")
    for page_id, payload in enumerate(PAYLOADS)
]
RECORDS_BY_COMPRESSION = {
    "plain": UNCOMPRESSED_RECORDS,
    "gzip": [gzip.compress(record, mtime=0) for record in UNCOMPRESSED_RECORDS],
    "stored": [gzip.compress(record, 0, mtime=0) for record in UNCOMPRESSED_RECORDS],
}


def expected_pages(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    max_id_by_payload = {payload: page_id for page_id, payload in sorted(payloads)}
    for page_id, payload in payloads:
        type_and_ref = (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def read(content):
    entries = list(scan(pa.BufferReader(content)))
    end_offset = 0
    for entry in entries:
        assert entry.offset <= end_offset, "every byte is accounted for"
        end_offset = max(end_offset, entry.offset + entry.length)
    assert end_offset == len(content)
    return [entry.payload for entry in entries if isinstance(entry, Record)], [
        e for e in entries if isinstance(e, Gap)
    ]


def test_sample_pages_round_trip(spark, medium_tables):
    pages = [
        (page["page_id"], page["html"])
        for page in read_sample_rows(medium_tables, "pages")
    ]
    assert_same_rows(
        queries.archive_round_trip(spark, medium_tables), expected_pages(pages)
    )


def test_edge_case_pages_round_trip(spark, frame, tmp_path, either_size):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nWARC-Type: x", "é字"),
        (-4, "http://é/ b", "é字"),
    ]
    rows += [
        (5, "u", UNCOMPRESSED_RECORDS[0].decode()),
        (6, "u", "\r\n\r\n\x00" * 600_000),
    ]
    rows += [(7, "u", "x"), (7, "u", "x"), (8, "u", "é字")]
    archive_dir = str(tmp_path / "odd name %41")
    warc.write_archives(
        with_clashing_columns(frame([*rows, (None, "u", "x")], PAGE_SCHEMA)),
        archive_dir,
    )
    result_df = warc.extract_archived_pages(warc.read_archives(spark, archive_dir))
    assert_same_rows(
        result_df, expected_pages((page_id, html) for page_id, _, html in rows)
    )
    with pytest.raises(UsageError):
        warc.write_archives(frame(rows, PAGE_SCHEMA), archive_dir)


def test_empty_table_round_trips(spark, frame, tmp_path):
    assert warc.write_archives(frame([], PAGE_SCHEMA), str(tmp_path)).count() == 0
    assert (
        warc.extract_archived_pages(warc.read_archives(spark, str(tmp_path))).count()
        == 0
    )


@pytest.mark.parametrize("streamed", [True, False])
def test_salvage_reports_gaps_and_recovers_valid_records(
    spark, tmp_path, monkeypatch, streamed
):
    monkeypatch.setattr(warc, "STREAMED_SCHEMES", ("file",) * streamed)
    members = RECORDS_BY_COMPRESSION["gzip"]
    (tmp_path / "a.warc.gz").write_bytes(members[0] + members[1][:100] + members[2])
    (tmp_path / "b.warc").write_bytes(
        b"junk" + UNCOMPRESSED_RECORDS[3] + UNCOMPRESSED_RECORDS[4][:-9]
    )
    (tmp_path / "c.warc").touch()
    records_df, gaps_df = warc.salvage_archives(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert sorted(row.payload for row in records_df.collect()) == sorted(
        PAYLOADS[index] for index in (0, 2, 3)
    )
    expected = [
        (len(members[0]), 100),
        (0, 4),
        (4 + len(UNCOMPRESSED_RECORDS[3]), len(UNCOMPRESSED_RECORDS[4]) - 9),
    ]
    assert_same_rows(gaps_df.select("offset", "length"), expected)


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (UNCOMPRESSED_RECORDS[1].replace(PAYLOADS[1][:9], b"?" * 9), "bad_digest"),
        (UNCOMPRESSED_RECORDS[1].replace(PAYLOADS[1][:40], b""), "bad_length"),
        (
            UNCOMPRESSED_RECORDS[1].replace(
                b"Content-Length: ", b"Content-Length: 99999", 1
            ),
            "truncated",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(
                b"Content-Length: ", b"Content-Length: -", 1
            ),
            "bad_length",
        ),
        (UNCOMPRESSED_RECORDS[1].replace(b"WARC-Type:", b"WARC-Type"), "bad_header"),
        (UNCOMPRESSED_RECORDS[1][:60], "bad_header"),
        (UNCOMPRESSED_RECORDS[1][1:], "no_version_line"),
        (b"\x1f\x8b\x08\xff" * 50, "bad_gzip_member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_spans_exactly_the_corrupt_bytes(damaged, reason):
    payloads, gaps = read(
        UNCOMPRESSED_RECORDS[0]
        + damaged
        + UNCOMPRESSED_RECORDS[2]
        + RECORDS_BY_COMPRESSION["gzip"][3]
    )
    assert payloads == [PAYLOADS[0], *PAYLOADS[2:4]] and gaps == [
        Gap(len(UNCOMPRESSED_RECORDS[0]), len(damaged), reason)
    ]


@pytest.mark.parametrize("layout", RECORDS_BY_COMPRESSION)
def test_random_corruption_loses_only_affected_records(layout, monkeypatch):
    monkeypatch.setattr(warc_salvage, "READ_BYTES", 97)
    rng = random.Random(layout)
    for _ in range(150):
        records, corrupt_indices = list(RECORDS_BY_COMPRESSION[layout]), rng.sample(
            range(8), 3
        )
        for index in corrupt_indices:
            offset = rng.randrange(len(records[index]))
            deleted_bytes = rng.choice([0, 1, 30, 9999])
            noise = rng.randbytes(rng.choice([0, 1, 30]))
            records[index] = (
                records[index][:offset]
                + noise
                + records[index][offset + deleted_bytes :]
            )
        payloads, _ = read(b"".join(records))
        assert payloads == [
            payload
            for index, payload in enumerate(PAYLOADS)
            if index not in corrupt_indices or payload in payloads
        ]


def test_single_member_gzip_file_is_streamed_and_salvaged(monkeypatch):
    monkeypatch.setattr(warc_salvage, "KEPT_MEMBER_BYTES", 100)
    compressed = gzip.compress(b"".join(UNCOMPRESSED_RECORDS))
    assert read(compressed) == (PAYLOADS, [])
    assert read(compressed[:-100]) == (
        PAYLOADS[:-1],
        [Gap(0, len(compressed) - 100, "truncated")],
    )


def test_bad_content_length_within_file_size_keeps_memory_bounded():
    large_record = warc.build_page_record(
        9, None, b"x" * 600_000, None, "2025-01-01T00:00:00Z"
    )
    corrupt_record = re.sub(
        rb"Content-Length: \d+",
        b"Content-Length: 30000000",
        UNCOMPRESSED_RECORDS[0],
        count=1,
    )
    file = pa.BufferReader(corrupt_record + large_record * 60)
    tracemalloc.start()
    try:
        actual = [
            entry if isinstance(entry, Gap) else len(entry.payload)
            for entry in scan(file)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == [Gap(0, len(corrupt_record), "bad_length"), *[600_000] * 60]
    assert peak_bytes < 10 * len(large_record)
