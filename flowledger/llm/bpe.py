"""Byte-level BPE encoding and decoding of documents, using the streaming encoder and decoder in `bpe_stream`.

Results match the `tokenizers` library without added special tokens, truncation or padding: special token text
is encoded to its id and restored on decoding. Null text and null id arrays are treated as empty. Text of any
length is processed in fixed-size windows. Rows are processed independently, without a shuffle, so null or
duplicate document ids are passed through, and empty input gives empty output. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from flowledger.llm.arrays import (
    to_binary_array,
    flatten_lists,
    to_list_array,
    to_python_strings,
)
from flowledger.llm.bpe_stream import (
    END_OF_TEXT_ID,
    END_OF_TEXT,
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
)
from flowledger.llm.frames import select_document_columns
from flowledger.llm.tasks import Columns, map_chunks
from flowledger.llm.tokenizing import read_tokenizer

WINDOW_SIZE = 2**21
# Rows are batched into chunks of roughly this size, so that most chunks fit in one window.
CHUNK_SIZE = WINDOW_SIZE * 15 // 16
# SQL expressions that summarise a `round_trip` output row.
DIGEST_EXPRS = (
    "octet_length(packed_ids) div 4 as n_tokens",
    "sha2(packed_ids, 256) as ids_sha256",
    "sha2(decoded, 256) as decoded_sha256",
)


def encode_documents(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each document, returning `doc_id` and `token_ids`."""

    def encode(vocabulary: Vocabulary, texts: pa.Array) -> Columns:
        return [to_list_array(*encode_texts(vocabulary, texts))]

    return _map_with_vocabulary(
        select_document_columns(documents_df),
        "text",
        tokenizer_file,
        encode,
        "token_ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `text`. Null or unknown token ids are skipped."""

    def decode(vocabulary: Vocabulary, ids: pa.Array) -> Columns:
        return [_decode_ids(vocabulary, *flatten_lists(ids))]

    df = encoded_df.selectExpr(
        "bigint(doc_id) as doc_id", "cast(token_ids as array<bigint>) as token_ids"
    )
    return _map_with_vocabulary(df, "token_ids", tokenizer_file, decode, "text string")


def round_trip(
    documents_df: DataFrame, tokenizer_file: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `packed_ids` (little-endian uint32) and the `decoded` text.

    Columns listed in `carried` are passed through unchanged.
    """

    def encode_and_decode(vocabulary: Vocabulary, texts: pa.Array) -> Columns:
        ids, offsets = encode_texts(vocabulary, texts)
        return to_binary_array(ids.astype("<u4"), offsets), _decode_ids(
            vocabulary, ids, offsets
        )

    df = select_document_columns(documents_df, carried)
    return _map_with_vocabulary(
        df,
        "text",
        tokenizer_file,
        encode_and_decode,
        "packed_ids binary, decoded string",
    )


def broadcast_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Load and broadcast a tokenizer file's `Vocabulary`, for tasks that call `encode_texts` directly."""
    return spark.sparkContext.broadcast(
        Vocabulary(read_tokenizer(spark, tokenizer_file))
    )


def _map_with_vocabulary(
    df: DataFrame,
    input_column: str,
    tokenizer_file: str,
    func: Callable[[Vocabulary, pa.Array], Columns],
    schema: str,
) -> DataFrame:
    vocabulary_broadcast = broadcast_vocabulary(df.sparkSession, tokenizer_file)

    def transform_batch(batch: pa.RecordBatch) -> Columns:
        return *batch.drop_columns([input_column]).columns, *func(
            vocabulary_broadcast.value, batch[input_column]
        )

    return map_chunks(
        df,
        input_column,
        transform_batch,
        f"{df.drop(input_column).schema.toDDL()}, {schema}",
        size=CHUNK_SIZE,
    )


def encode_texts(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts as a single stream, returning the flattened token ids and per-text offsets."""
    encoder = StreamEncoder(vocabulary)
    stream = END_OF_TEXT.join([*to_python_strings(texts), ""])
    ids = np.concatenate(
        [
            encoder.feed(stream[start : start + WINDOW_SIZE])
            for start in range(0, len(stream), WINDOW_SIZE)
        ]
    )
    end_positions = np.flatnonzero(ids == END_OF_TEXT_ID)
    return np.delete(ids, end_positions), np.append(
        0, end_positions - np.arange(len(end_positions))
    )


def _decode_ids(
    vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray
) -> list[str]:
    decoder = StreamDecoder(vocabulary)
    return [
        "".join(
            decoder.feed(
                ids[pos : min(pos + WINDOW_SIZE, end)], pos + WINDOW_SIZE >= end
            )
            for pos in range(start, end, WINDOW_SIZE)
        )
        for start, end in pairwise(offsets.tolist())
    ]
