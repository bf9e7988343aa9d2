"""Pack tokenized documents into training sequences using hierarchical residual best-fit bin packing.

A document is split only if it is longer than a sequence (Ding et al., 2024). Each task packs its own partition, one
bounded window at a time. Bins that reach the target fill ratio are finalized there, so their tokens are never
shuffled. Underfull bins go through a tree merge: each level hash-partitions them into groups of bounded size, packs
them as items using best-fit, and passes on only those that are still underfull. Every level is materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from flowledger.errors import UsageError
from flowledger.llm import bpe
from flowledger.llm.arrays import lengths_to_offsets
from flowledger.llm.best_fit import (
    BYTES_PER_TOKEN,
    Bin,
    DocumentChunk,
    best_fit_decreasing,
    split_document,
    merge_underfull_bins,
)
from flowledger.llm.frames import select_document_columns
from flowledger.llm.tasks import Columns, map_groups, map_partitions, pieces
from flowledger.operators.joins import union_by_name
from flowledger.sources.scratch import spool_with_metrics

SEQUENCE_LENGTH = 2048
# Approximate token limit and maximum document count for the window a task packs at once.
WINDOW_TOKENS = 2**22
WINDOW_DOCUMENTS = 2**17
TARGET_FILL_RATIO = 0.995
# Stop merging early when a level reduces the number of underfull bins by less than this fraction.
MIN_MERGE_PROGRESS = 0.1

_BIN_SCHEMA = (
    "n_tokens bigint, token_ids binary,"
    " pieces array<struct<doc_id bigint, piece int, start bigint, length bigint, offset bigint>>"
)

# A reader converts a partition into bounded batches of (document ids, flattened token ids, per-document offsets).
_TokenBatches = Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]
_TokenReader = Callable[[Iterator[pa.RecordBatch]], _TokenBatches]


def pack_sequences(
    encoded: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int | None = None,
    target_fill_ratio: float = TARGET_FILL_RATIO,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """Pack rows of (doc_id, token_ids) into sequences of up to `capacity` tokens, appending `end_id` to each row if set.

    Returns one row per sequence, with `sequence_id`, `n_tokens`, `token_ids` (unpadded little-endian uint32) and its
    document chunks in order as `pieces`. Each chunk has a `doc_id`, its index (`piece`) and `start` within that
    document, its `length`, and its `offset` in the sequence. A document longer than `capacity` is split into
    full-length chunks, except for the first.

    A bin is finalized once it reaches `target_fill_ratio`. The remaining bins are finalized at the root of the merge
    tree, or earlier if merging stops making progress. Every token appears in exactly one sequence. Repartition input
    that is sorted by length first; otherwise short documents are packed together instead of filling gaps.

    Null `token_ids` are treated as empty, and null elements are skipped. A document with no tokens produces no chunk.
    Rows with a null or duplicate `doc_id` are packed normally, and chunks of equal length are packed in input order.
    Empty input produces no sequences. Other columns are ignored.
    """
    documents = encoded.selectExpr("bigint(doc_id) as doc_id", "token_ids")
    read = partial(_read_token_batches, max(window_tokens // 4, capacity))
    return _pack_documents(
        documents, read, capacity, end_id, target_fill_ratio, window_tokens
    )


def pack_texts(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int | None = None,
    target_fill_ratio: float = TARGET_FILL_RATIO,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """Tokenize rows of (doc_id, text) with byte-level BPE and pack them as in `pack_sequences`.

    Null text is treated as empty. The same worker tokenizes and packs, which halves the workers needed per task and
    avoids passing unpacked token ids through Spark.
    """
    read = partial(
        _encode_text_batches,
        bpe.broadcast_vocabulary(documents.sparkSession, tokenizer_file),
    )
    return _pack_documents(
        select_document_columns(documents),
        read,
        capacity,
        end_id,
        target_fill_ratio,
        window_tokens,
    )


def _pack_documents(
    documents: DataFrame,
    read: _TokenReader,
    capacity: int,
    end_id: int | None,
    target_fill_ratio: float,
    window_tokens: int,
) -> DataFrame:
    if capacity < 1 or not 0 < target_fill_ratio <= 1:
        raise UsageError(
            "a sequence holds at least one token, and is nearly full at a share of it up to 1"
        )
    fill_threshold = math.ceil(target_fill_ratio * capacity)
    window_tokens = max(window_tokens, 4 * capacity)
    bins = map_partitions(
        documents,
        partial(_pack_partition, read, capacity, end_id, window_tokens),
        _BIN_SCHEMA,
    )
    finalized_dfs = []
    next_id = 0
    num_groups = math.inf
    previous_underfull = math.inf
    while True:
        level_df, metrics = spool_with_metrics(
            bins.select(
                (monotonically_increasing_id() + next_id).alias("sequence_id"), "*"
            ),
            last_id="max(sequence_id)",
            underfull=f"count_if(n_tokens < {fill_threshold})",
            tokens=f"sum(if(n_tokens < {fill_threshold}, n_tokens, 0))",
            pieces=f"sum(if(n_tokens < {fill_threshold}, size(pieces), 0))",
        )
        if (
            num_groups == 1
            or not 1
            < metrics["underfull"]
            <= (1 - MIN_MERGE_PROGRESS) * previous_underfull
        ):
            return union_by_name([*finalized_dfs, level_df])
        finalized_dfs.append(level_df.filter(f"n_tokens >= {fill_threshold}"))
        next_id = metrics["last_id"] + 1
        previous_underfull = metrics["underfull"]
        num_groups = math.ceil(
            max(metrics["tokens"] / window_tokens, metrics["pieces"] / WINDOW_DOCUMENTS)
        )
        group_id = pmod(xxhash64("sequence_id"), lit(num_groups)).cast("int")
        underfull_df = (
            level_df.filter(f"n_tokens < {fill_threshold}")
            .withColumn("group", group_id)
            .repartitionById(num_groups, "group")
        )
        bins = map_groups(
            underfull_df,
            ["group"],
            partial(_merge_bin_group, capacity, fill_threshold),
            _BIN_SCHEMA,
        )


def explode_sequence_chunks(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, with its `sequence_id` and its slice of `token_ids`."""
    chunk_token_ids = f"substring(token_ids, {BYTES_PER_TOKEN} * p.offset + 1, {BYTES_PER_TOKEN} * p.length) as token_ids"
    chunk_struct = f"struct(p.doc_id, p.piece, p.start, p.length, sequence_id, p.offset, {chunk_token_ids})"
    return sequences.selectExpr(f"inline(transform(pieces, p -> {chunk_struct}))")


def _pack_partition(
    read: _TokenReader,
    capacity: int,
    end_id: int | None,
    window_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    window: list[Bin] = []
    buffered_tokens = 0
    for doc_ids, tokens, offsets in read(batches):
        for doc_id, token_bytes in zip(
            doc_ids.to_pylist(), _documents(tokens, offsets, end_id)
        ):
            window += map(Bin.of, split_document(doc_id, token_bytes, capacity))
            buffered_tokens += len(token_bytes) // BYTES_PER_TOKEN
        if buffered_tokens >= window_tokens or len(window) >= WINDOW_DOCUMENTS:
            yield _bins_to_columns(best_fit_decreasing(window, capacity))
            window, buffered_tokens = [], 0
    yield _bins_to_columns(best_fit_decreasing(window, capacity))


def _read_token_batches(
    run_tokens: int, batches: Iterator[pa.RecordBatch]
) -> _TokenBatches:
    for batch in pieces(batches, "token_ids", size=run_tokens):
        token_lists = batch["token_ids"]
        values = token_lists.flatten()
        offsets = lengths_to_offsets(
            token_lists.value_lengths().fill_null(0).to_numpy()
        )
        if values.null_count:
            values, offsets = (
                values.drop_null(),
                lengths_to_offsets(values.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        yield batch["doc_id"], values.to_numpy(), offsets


def _encode_text_batches(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> _TokenBatches:
    for batch in pieces(batches, "text", size=bpe.CHUNK_SIZE):
        yield batch["doc_id"], *bpe.encode_texts(vocabulary.value, batch["text"])


def _documents(
    tokens: np.ndarray, offsets: np.ndarray, end_id: int | None
) -> Iterator[memoryview]:
    """Yield each document's token ids as little-endian uint32 bytes, followed by `end_id` if set."""
    token_ids = tokens.astype("<u4")
    if end_id is not None:
        token_ids, offsets = np.insert(
            token_ids, offsets[1:], end_id
        ), offsets + np.arange(len(offsets))
    token_bytes = memoryview(token_ids.view(np.uint8))
    return (
        token_bytes[start:end]
        for start, end in pairwise((offsets * BYTES_PER_TOKEN).tolist())
    )


def _merge_bin_group(capacity: int, enough: int, group: pa.Table) -> Columns:
    def deserialize_bin(row: dict) -> Bin:
        token_bytes = memoryview(row["token_ids"])
        chunks = []
        for doc_id, chunk_index, start, length, offset in map(
            dict.values, row["pieces"]
        ):
            chunk_bytes = token_bytes[
                offset * BYTES_PER_TOKEN : (offset + length) * BYTES_PER_TOKEN
            ]
            chunks.append(
                DocumentChunk(doc_id, chunk_index, start, length, chunk_bytes)
            )
        return Bin(row["n_tokens"], chunks)

    return _bins_to_columns(
        merge_underfull_bins(
            list(map(deserialize_bin, group.sort_by("sequence_id").to_pylist())),
            capacity,
            enough,
        )
    )


def _bins_to_columns(bins: list[Bin]) -> Columns:
    def build_chunk_metadata(packed_bin: Bin) -> list[tuple]:
        offsets = accumulate((chunk.length for chunk in packed_bin.pieces), initial=0)
        return [
            (*chunk[:-1], offset) for chunk, offset in zip(packed_bin.pieces, offsets)
        ]

    token_bytes = [
        b"".join(chunk.ids for chunk in packed_bin.pieces) for packed_bin in bins
    ]
    return (
        [packed_bin.filled for packed_bin in bins],
        token_bytes,
        list(map(build_chunk_metadata, bins)),
    )
