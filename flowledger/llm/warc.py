"""Write web archives (WARC 1.1) with deduplicated payloads, and read them with corruption recovery."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2, unhex

from flowledger.llm.frames import with_group_aggregates, checkpoint_scope
from flowledger.llm.task_files import (
    create_file_atomically,
    create_output_dir,
    open_file,
)
from flowledger.llm.tasks import CHUNK_ROWS, CHUNK_SIZE, Columns, map_partitions, pieces
from flowledger.llm.warc_salvage import BLANK_LINE, Gap, Record, scan
from flowledger.operators.joins import footprint, lookup
from flowledger.sources.scratch import compute_metrics, spool

PAGE_ID_FIELD = "X-Page-Id"
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Tasks stream files with these URI schemes directly. For other schemes, Spark loads the whole file.
STREAMED_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs", "abfs", "abfss")

ENTRY_SCHEMA = (
    "file string, offset bigint, length bigint, gap_reason string, record_type string, record_id string, "
    "target_uri string, refers_to_id string, payload_bytes bigint, payload_digest string, "
    "fields map<string, string>, payload binary"
)


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def write_archives(
    pages: DataFrame,
    path: str,
    date: datetime | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Write pages (page_id, url, html) to a new directory and return each `file` with its `records` and `bytes`.

    Each task writes one file, with one gzip member per record. Pages are deduplicated by html: the page with the
    highest id is stored as a response, and the others as revisits of it. Only digests are shuffled to find
    duplicates; the pages themselves are shuffled only if there are too many revisits to broadcast.

    Null html is written as an empty payload. A page without a URL gets a URN, and characters not allowed in a
    header are percent-encoded. Rows with a null id are dropped, and duplicate rows are all written. Empty input
    produces no files. Other columns are ignored.
    """
    output_dir = create_output_dir(pages.sparkSession, path)
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads_df = pages.filter("page_id is not null").selectExpr(
        "bigint(page_id) as page_id",
        "string(url) as url",
        "binary(coalesce(string(html), '')) as payload",
    )
    payloads_df = payloads_df.withColumn("digest", unhex(sha2("payload", 256)))
    with checkpoint_scope(pages.sparkSession) as checkpoint:
        digests_df = checkpoint(payloads_df.select("page_id", "digest"))
        originals_df = with_group_aggregates(
            digests_df, ["digest"], "page_id", original=(F.max, col("page_id"))
        )
        revisits_df = checkpoint(originals_df.filter("original != page_id").distinct())
        joined_df = lookup(
            payloads_df,
            revisits_df,
            ["page_id", "digest"],
            compute_metrics(revisits_df, size=footprint("digest"))["size"],
        )
        write_partition = partial(
            _write_warc_partition, output_dir, timestamp, compression_level
        )
        return spool(
            map_partitions(
                joined_df.drop("digest"),
                write_partition,
                "file string, records bigint, bytes bigint",
            )
        )


def _write_warc_partition(
    folder: str, stamp: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pages = (page for chunk in pieces(batches, "payload") for page in chunk.to_pylist())
    if first_page := next(pages, None):
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        record_count = 0
        bytes_written = 0
        with create_file_atomically(folder, file_name) as file:
            for page in chain([first_page], pages):
                bytes_written += file.write(
                    gzip.compress(
                        build_page_record(stamp=stamp, **page), level, mtime=0
                    )
                )
                record_count += 1
        yield [file_name], [record_count], [bytes_written]


def build_page_record(
    page_id: int, url: str | None, payload: bytes, original: int | None, stamp: str
) -> bytes:
    """Serialize a page as an uncompressed WARC record: a response, or a revisit of page `original` if set."""
    digest = sha1_base32(payload)

    def make_record_id(target_page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{target_page_id}:{digest}').urn}>"

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None:
        block, fields = block + payload, {"WARC-Type": "response"}
    else:
        fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original),
        }
    fields |= {
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": stamp,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe=string.punctuation),
        PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def read_archives(
    spark: SparkSession, path: str, pattern: str = "*.warc*", payloads: bool = True
) -> DataFrame:
    """Read the files under `path` into `ENTRY_SCHEMA`, with one row per valid record or gap (corrupt byte range).

    Files may be uncompressed, gzipped per record or gzipped as a whole. A gap has its `file`, `offset`, `length`
    and the `gap_reason` of the first failed check; reading resumes after it. `payload_bytes` and `payload_digest`
    (base32 SHA-1) are computed from the bytes read. With `payloads=False`, `payload` is null. An empty file or
    directory produces no rows.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(path)
    )
    first_file = files_df.select("path").first()
    is_streamable = (
        first_file is None or first_file.path.partition(":")[0] in STREAMED_SCHEMES
    )
    files_df = files_df.selectExpr(
        "path", "binary(null) as content" if is_streamable else "content"
    )
    return map_partitions(
        files_df, partial(_read_warc_partition, payloads), ENTRY_SCHEMA
    )


def _read_warc_partition(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            uri = quote(path, safe="/:@")
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else open_file(uri)
            ) as file:
                for entry in scan(file):
                    rows.append(
                        (
                            path,
                            entry.offset,
                            entry.length,
                            *_get_entry_fields(entry, payloads),
                        )
                    )
                    buffered_bytes += len(rows[-1][-1] or b"")
                    if len(rows) >= CHUNK_ROWS or buffered_bytes >= CHUNK_SIZE:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _get_entry_fields(entry: Record | Gap, payloads: bool) -> tuple:
    if isinstance(entry, Gap):
        return entry.reason, *[None] * 8
    header_values = map(
        entry.fields.get,
        ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to"),
    )
    payload = entry.payload
    return (
        None,
        *header_values,
        len(payload),
        sha1_base32(payload),
        list(entry.fields.items()),
        payload if payloads else None,
    )


def salvage_archives(
    spark: SparkSession, path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Load archives into the new Parquet table `output` in a single pass, and return its records and gaps."""
    entries_df = read_archives(spark, path).selectExpr(
        "*", "if(gap_reason is null, 'record', 'gap') as entry"
    )
    entries_df.write.partitionBy("entry").parquet(output)
    output_df = spark.read.schema(entries_df.schema).parquet(output)
    gaps_df = output_df.filter("entry = 'gap'").select(
        "file", "offset", "length", "gap_reason"
    )
    return output_df.filter("entry = 'record'").drop("entry", "gap_reason"), gaps_df


def extract_archived_pages(entries: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` for each page record.

    A revisit takes its size and digest from the referenced response, and `refers_to` is that response's page id.
    All three are null if the response is missing.
    """
    records_df = spool(
        entries.filter("record_type in ('response', 'revisit')").selectExpr(
            f"try_cast(fields['{PAGE_ID_FIELD.lower()}'] as bigint) as page_id",
            "record_type",
            "record_id",
            "coalesce(refers_to_id, record_id) as response_id",
            "payload_bytes",
            "payload_digest",
        )
    )
    response_col = expr(
        "if(record_type = 'response', struct(page_id, payload_bytes, payload_digest), null)"
    )
    return with_group_aggregates(
        records_df, ["response_id"], "record_id", response=(F.max, response_col)
    ).selectExpr(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        "if(record_type = 'revisit', response.page_id, null) as refers_to",
    )
