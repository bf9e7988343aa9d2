import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from flowledger.errors import ContractError
from flowledger.llm import pfor, queries, token_store
from flowledger.llm.arrays import flatten_lists, lengths_to_offsets
from flowledger.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

TOKEN_IDS_SCHEMA = "doc_id bigint, token_ids array<bigint>"
EDGE_CASE_FRAGMENTS = [
    *"~' \n\t\x0b\x1c\x85\xa0 sΣİé1字😀́!.,",
    " ~ ",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
text_strategy = st.none() | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(
    scope="module", params=[queries.WORD_TOKENIZER_FILE, queries.BYTE_TOKENIZER_FILE]
)
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def expected_token_stream(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    start = 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, start, ids
        start += len(ids)


@settings(max_examples=300, deadline=None, database=None)
@given(batch=st.lists(text_strategy, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(encoders, batch):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(batch, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
def test_pfor_round_trips_all_bit_widths(percentile):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [
            rng.integers(0, 2**width, 700) + (2**32 - 2**width) // 3
            for width in range(33)
        ]
    )
    values[rng.integers(0, len(values), 60)] = 2**32 - 1
    data, sizes = pfor.pack_blocks(values, percentile)
    assert (
        pfor.unpack_blocks(data, lengths_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_pfor_patches_outlier_without_increasing_bit_width():
    values = np.array([1000, 1001, 1002, 1003] * 64)
    values[5] = 1001 + (0x0201 << 2)
    data, _ = pfor.pack_blocks(values, 90)
    assert data.tobytes() == struct.pack("<IBBB", 1000, 2, 1, 2) + bytes(
        [0b11100100] * 64
    ) + bytes([5, 0x01, 0x02])


def test_sample_corpus_round_trip_matches_reference_tokenizer(spark, medium_tables):
    stream = expected_token_stream(
        (row["doc_id"], row["text"])
        for row in read_sample_rows(medium_tables, "documents")
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in stream
    ]
    assert_same_rows(queries.token_store_round_trip(spark, medium_tables), expected)


def test_handles_edge_case_rows_and_range_reads(spark, frame, tmp_path):
    rows = [
        (9, None),
        (-5, ""),
        (7, "b"),
        (7, "a"),
        (7, "a"),
        (2**62, "Été <|endoftext|>"),
        (8, generate_text(150_000, 1)),
    ]
    documents = with_clashing_columns(frame([*rows, (None, "lost")], TEXT_SCHEMA))
    token_store.write_texts(
        documents,
        str(tmp_path),
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        end_id=1,
    )
    expected = list(expected_token_stream(rows))
    assert_same_rows(token_store.read_documents(spark, str(tmp_path)), expected)
    assert_same_rows(
        token_store.read_documents(spark, str(tmp_path), 9, 10), expected[5:6]
    )


def test_handles_empty_input(spark, frame, tmp_path):
    assert (
        token_store.write_token_ids(frame([], TOKEN_IDS_SCHEMA), str(tmp_path)).count()
        == 0
    )
    assert token_store.read_documents(spark, str(tmp_path)).count() == 0


def test_task_retry_is_idempotent_and_truncated_shard_is_rejected(
    spark, frame, tmp_path, monkeypatch
):
    def fail_on_first_attempt(token_lists):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")
        return flatten_lists(token_lists)

    monkeypatch.setattr(token_store, "_checked_ids", fail_on_first_attempt)
    rows = [(doc_id, list(range(doc_id % 3 * 200))) for doc_id in range(30)]
    token_store.write_token_ids(frame(rows, TOKEN_IDS_SCHEMA), str(tmp_path))
    assert_same_rows(
        token_store.read_documents(spark, str(tmp_path)).drop("start"), rows
    )
    shard_bytes = next(tmp_path.glob("shard-*")).read_bytes()
    with pytest.raises(ContractError):
        token_store.ShardReader(pa.BufferReader(shard_bytes[:-1]))
