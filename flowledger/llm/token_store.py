"""On-disk token id storage: a single stream sorted by ascending `doc_id`, split into shards of `pfor` blocks.

A store is a directory of shard files plus the Parquet table `manifest`, which is written last and records each
shard's start offset in the stream. Shards are little-endian, with this layout:

    data blocks
    block index: the start byte offset of each block, then the end offset of the last block, as int64
    document index: each document's id and its end token offset within the shard, as int64
    footer: the block count and document count as int64, then the 8 bytes of `MAGIC`
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from flowledger.errors import ContractError, UsageError
from flowledger.llm.arrays import (
    to_binary_array,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from flowledger.llm.frames import (
    select_document_columns,
    get_shuffle_partitions,
    checkpoint_scope,
)
from flowledger.llm.pfor import BLOCK_SIZE, pack_blocks, unpack_blocks
from flowledger.llm.task_files import (
    create_file_atomically,
    create_output_dir,
    open_file,
    to_absolute_uri,
)
from flowledger.llm.tasks import Columns, map_partitions, pieces
from flowledger.llm.tokenizing import TextEncoder, read_tokenizer
from flowledger.operators.ranking import with_running_total

MAGIC = b"PFORIDS1"
FOOTER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])
BIT_WIDTH_PERCENTILE = 90
TOKENS_PER_BATCH = 2**18
SHARD_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint, bytes bigint"

TokenIdsFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def write_texts(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int | None = None,
    percentile: float = BIT_WIDTH_PERCENTILE,
) -> DataFrame:
    """Tokenize documents into a new store, appending `end_id` (if set) to each one, and return the manifest.

    Texts are sorted with a single range shuffle, and each task encodes and packs its partition as a stream. Null
    text is treated as empty, and texts are never truncated. Rows with a null id are dropped; rows with duplicate
    ids are all stored, ordered by content. Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    encoder = spark.sparkContext.broadcast(
        TextEncoder(read_tokenizer(spark, tokenizer_path))
    )
    content_df = select_document_columns(documents).withColumnRenamed("text", "content")
    return _write_store(
        content_df, path, lambda texts: encoder.value.encode(texts), end_id, percentile
    )


def write_token_ids(
    encoded_df: DataFrame,
    path: str,
    end_id: int | None = None,
    percentile: float = BIT_WIDTH_PERCENTILE,
) -> DataFrame:
    """Write (doc_id, token_ids) rows like `write_texts`. A token id that is null or outside uint32 fails the job."""
    content_df = encoded_df.selectExpr(
        "bigint(doc_id) as doc_id", "token_ids as content"
    )
    return _write_store(content_df, path, _checked_ids, end_id, percentile)


def _checked_ids(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = flatten_lists(lists)
    if not ((ids >= 0) & (ids < 2**32)).all():
        raise ContractError("token ids must be unsigned 32-bit integers")
    return ids.astype(np.uint32), offsets


def _write_store(
    rows: DataFrame,
    path: str,
    to_ids: TokenIdsFn,
    end_id: int | None,
    percentile: float,
) -> DataFrame:
    if not 0 < percentile <= 100:
        raise UsageError("the percentile lies above 0 and up to 100")
    spark = rows.sparkSession
    write_partition = partial(
        _write_shard, create_output_dir(spark, path), to_ids, end_id, percentile
    )
    partitioned_df = rows.filter("doc_id is not null").repartitionByRange(
        get_shuffle_partitions(rows), "doc_id"
    )
    with checkpoint_scope(spark) as checkpoint:
        shards_df = checkpoint(
            map_partitions(
                partitioned_df.sortWithinPartitions("doc_id", "content"),
                write_partition,
                SHARD_SCHEMA,
            )
        )
        cumulative_df = with_running_total(
            shards_df, [], ["first_doc_id"], "tokens", "reached"
        )
        cumulative_df.selectExpr(
            "* except (reached)", "reached - tokens as start"
        ).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def _write_shard(
    folder: str,
    to_ids: TokenIdsFn,
    end_id: int | None,
    percentile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    chunks = pieces(batches, "content", size=2**22)
    if (first_chunk := next(chunks, None)) is None:
        return
    file_name = f"shard-{TaskContext.get().partitionId():06d}.pfor"
    with create_file_atomically(folder, file_name) as file:
        writer = ShardWriter(file, percentile)
        for chunk in chain([first_chunk], chunks):
            ids, offsets = to_ids(chunk["content"])
            if end_id is not None:
                ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                    len(offsets)
                )
            writer.add(chunk["doc_id"].to_numpy(), ids, offsets)
        shard_stats = writer.finish()
    yield [[value] for value in (file_name, *shard_stats)]


class ShardWriter:
    """Writes blocks as they fill up, buffering only the indexes and less than one block of token ids."""

    def __init__(self, file: pa.NativeFile, percentile: float):
        self._file, self._percentile = file, percentile
        self._waiting = np.empty(0, np.uint32)
        self._tokens = 0
        self._block_sizes = [np.empty(0, np.int64)]
        self._documents = []

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._documents.append(np.column_stack([doc_ids, self._tokens + offsets[1:]]))
        self._tokens += len(ids)
        ids = np.concatenate([self._waiting, ids])
        aligned_length = len(ids) - len(ids) % BLOCK_SIZE
        self._write_blocks(ids[:aligned_length])
        self._waiting = ids[aligned_length:].copy()

    def _write_blocks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), TOKENS_PER_BATCH):
            data, sizes = pack_blocks(
                ids[start : start + TOKENS_PER_BATCH], self._percentile
            )
            self._file.write(data)
            self._block_sizes.append(sizes)

    def finish(self) -> tuple[int, ...]:
        """Finalize the shard and return its first and last `doc_id` and its document, token and byte counts."""
        self._write_blocks(self._waiting)
        block_index = lengths_to_offsets(np.concatenate(self._block_sizes))
        doc_index = np.concatenate(self._documents)
        footer = np.array((len(block_index) - 1, len(doc_index), MAGIC), FOOTER_DTYPE)
        trailer = b"".join(
            section.tobytes()
            for section in (block_index.astype("<i8"), doc_index.astype("<i8"), footer)
        )
        self._file.write(trailer)
        return (
            doc_index[0, 0],
            doc_index[-1, 0],
            len(doc_index),
            self._tokens,
            block_index[-1] + len(trailer),
        )


class ShardReader:
    """Provides a shard's `doc_ids`, their token `offsets`, and random access to its tokens."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - FOOTER_DTYPE.itemsize
        if (
            footer_offset < 0
            or (footer := self._read(FOOTER_DTYPE, footer_offset, 1)[0])["magic"]
            != MAGIC
        ):
            raise ContractError("a token shard is cut off, or is not a token shard")
        doc_index_offset = footer_offset - 16 * footer["documents"]
        self._blocks_at = doc_index_offset - 8 * (footer["blocks"] + 1)
        self.doc_ids, end_offsets = (
            self._read("<i8", doc_index_offset, 2 * footer["documents"])
            .reshape(-1, 2)
            .T
        )
        self.offsets = np.append(0, end_offsets)

    def _read(self, dtype, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(int(count) * np.dtype(dtype).itemsize, int(offset)),
            dtype,
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the shard's tokens in the range [start, end), reading only the blocks that contain them."""
        if start >= end:
            return np.empty(0, np.uint32)
        first_block = start // BLOCK_SIZE
        bounds = self._read(
            "<i8",
            self._blocks_at + 8 * first_block,
            -(-end // BLOCK_SIZE) - first_block + 1,
        )
        ids = unpack_blocks(
            self._read(np.uint8, bounds[0], bounds[-1] - bounds[0]),
            bounds[:-1] - bounds[0],
        )
        return ids[start - first_block * BLOCK_SIZE : end - first_block * BLOCK_SIZE]


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: one row per shard, with its `start` offset in the full token stream."""
    return spark.read.schema(f"{SHARD_SCHEMA}, start bigint").parquet(
        f"{path}/manifest"
    )


def read_documents(
    spark: SparkSession,
    path: str,
    first_id: int = -(2**63),
    last_id: int = 2**63 - 1,
    packed: bool = False,
) -> DataFrame:
    """Read `doc_id`, stream offset `start` and `token_ids` for documents from `first_id` to `last_id`, inclusive.

    If `packed` is true, `token_ids` is a single binary value of little-endian uint32. Shards and blocks outside
    the range are not read.
    """
    manifest_df = read_manifest(spark, path)
    shards_df = manifest_df.filter(
        (manifest_df.last_doc_id >= first_id) & (manifest_df.first_doc_id <= last_id)
    )
    shards_df = shards_df.select("file", "start").repartition(
        get_shuffle_partitions(shards_df)
    )
    schema = f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<bigint>'}"
    return map_partitions(
        shards_df,
        partial(_read_shards, to_absolute_uri(spark, path), first_id, last_id, packed),
        schema,
    )


def _read_shards(
    folder: str,
    first_id: int,
    last_id: int,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder}/{entry['file']}") as file:
            reader = ShardReader(file)
            doc_indices = np.flatnonzero(
                (reader.doc_ids >= first_id) & (reader.doc_ids <= last_id)
            )
            for batch_indices in np.split(
                doc_indices,
                np.flatnonzero(
                    run_start_mask(reader.offsets[doc_indices] // TOKENS_PER_BATCH)
                ),
            )[1:]:
                offsets = reader.offsets[batch_indices[0] : batch_indices[-1] + 2]
                ids, local_offsets = (
                    reader.tokens(offsets[0], offsets[-1]),
                    offsets - offsets[0],
                )
                tokens = (
                    to_binary_array(ids.astype("<u4"), local_offsets)
                    if packed
                    else to_list_array(ids.astype(np.int64), local_offsets)
                )
                yield reader.doc_ids[batch_indices], entry["start"] + offsets[
                    :-1
                ], tokens
