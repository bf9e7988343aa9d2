import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from flowledger.errors import UsageError
from flowledger.llm import queries
from flowledger.llm.best_fit import (
    Bin,
    DocumentChunk,
    best_fit_decreasing,
    merge_underfull_bins,
)
from flowledger.llm.packing import pack_sequences, pack_texts, explode_sequence_chunks
from flowledger.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"


def token_ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_pieces(doc_id, ids, capacity):
    ends = list(range(len(ids), 0, -capacity))[::-1]
    for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, chunk_index, start, end - start, token_ids_to_bytes(
            ids[start:end]
        )


def reference_best_fit(lengths, capacity) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return bin_loads


def validate_and_count_sequences(rows, capacity) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def make_bin(*lengths: int) -> Bin:
    return Bin(
        sum(lengths),
        [DocumentChunk(0, 0, 0, length, memoryview(b"")) for length in lengths],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_best_fit_decreasing_matches_reference(lengths):
    assert sorted(
        packed_bin.filled
        for packed_bin in best_fit_decreasing(map(make_bin, lengths), 50)
    ) == sorted(reference_best_fit(lengths, 50))


def test_underfull_bins_are_merged_intact_or_repacked():
    assert [
        len(packed_bin.pieces)
        for packed_bin in merge_underfull_bins(
            [make_bin(3, 3), make_bin(2, 2), make_bin(5)], 10, 10
        )
    ] == [4, 1]
    assert [
        packed_bin.filled
        for packed_bin in merge_underfull_bins(
            [make_bin(6), make_bin(6), make_bin(4, 4)], 10, 10
        )
    ] == [10, 10]


def test_packed_chunks_query_preserves_tokens_and_is_near_optimal(spark, medium_tables):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE))
    expected = [
        (*chunk[:-1], zlib.crc32(chunk[-1]))
        for row in read_sample_rows(medium_tables, "documents")
        for ids in [tokenizer.encode(row["text"] or "", add_special_tokens=False).ids]
        for chunk in expected_pieces(row["doc_id"], [*ids, 0], 2048)
    ]
    rows = queries.packed_chunks(spark, medium_tables).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert validate_and_count_sequences(rows, 2048) <= math.ceil(
        1.005 * sum(row.length for row in rows) / 2048
    )


def pack_in_eight_ranges(frame, lengths) -> tuple[int, list[int]]:
    """Pack eight partitions and return the sequence count and chunk lengths. Assert that no token is lost or duplicated."""
    rows = [
        (doc_id, list(range(doc_id, doc_id + length)))
        for doc_id, length in enumerate(lengths)
    ]
    encoded_df = frame(rows, ENCODED_SCHEMA).repartitionById(
        8, expr(f"int(doc_id * 8 div {len(rows)})")
    )
    actual = explode_sequence_chunks(
        pack_sequences(encoded_df, capacity=100, window_tokens=8000)
    ).collect()
    expected = [chunk for row in rows for chunk in expected_pieces(*row, 100)]
    assert Counter((*row[:4], bytes(row.token_ids)) for row in actual) == Counter(
        expected
    )
    return validate_and_count_sequences(actual, 100), [chunk[3] for chunk in expected]


@pytest.mark.parametrize(
    "lengths", [random.Random(1).choices(range(1, 250), k=1500), [60] * 500]
)
def test_windowed_packing_is_close_to_global_best_fit(frame, lengths):
    num_sequences, chunk_lengths = pack_in_eight_ranges(frame, lengths)
    assert num_sequences <= 1.02 * len(reference_best_fit(chunk_lengths, 100))


def test_tree_merge_combines_underfull_bins_across_partitions(frame):
    num_sequences, _ = pack_in_eight_ranges(frame, [60] * 400 + [40] * 400)
    assert num_sequences == 400


@pytest.mark.parametrize("end", [[], [0]])
def test_pack_sequences_handles_edge_case_rows(frame, end):
    rows = [
        (1, None),
        (2, []),
        (3, [7, None, 8]),
        (None, [5]),
        *[(4, [9] * 4)] * 2,
        (5, list(range(50_003))),
    ]
    encoded_df = with_clashing_columns(
        frame(rows, "doc_id bigint, ids array<int>")
    ).drop("token_ids")
    sequences = pack_sequences(
        encoded_df.withColumnRenamed("ids", "token_ids").repartition(5), 4, *end
    )
    actual = explode_sequence_chunks(sequences).collect()
    cleaned_rows = [
        (doc_id, [token for token in ids or () if token is not None] + end)
        for doc_id, ids in rows
    ]
    expected = [chunk for row in cleaned_rows for chunk in expected_pieces(*row, 4)]
    assert Counter((*row[:4], bytes(row.token_ids)) for row in actual) == Counter(
        expected
    )
    assert (
        validate_and_count_sequences(actual, 4)
        == sequences.filter("octet_length(token_ids) = 4 * n_tokens").count()
    )


def test_pack_texts_tokenizes_and_packs_edge_case_rows(frame):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    rows = [
        (1, None),
        (2, ""),
        (None, "naïve 字 <|endoftext|>"),
        *[(4, "said twice")] * 2,
        (5, generate_text(30_000, 1)),
    ]
    actual = explode_sequence_chunks(
        pack_texts(with_clashing_columns(frame(rows, TEXT_SCHEMA)), path, 64, end_id=0)
    ).collect()
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = [
        chunk
        for row, encoding in zip(rows, encodings)
        for chunk in expected_pieces(row[0], [*encoding.ids, 0], 64)
    ]
    assert Counter((*row[:4], bytes(row.token_ids)) for row in actual) == Counter(
        expected
    )
    assert (
        validate_and_count_sequences(actual, 64)
        <= math.ceil(sum(row.length for row in actual) / 64) + 1
    )


def test_handles_empty_input_and_rejects_invalid_capacity(frame):
    assert pack_texts(
        frame([], TEXT_SCHEMA),
        resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE),
        end_id=0,
    ).isEmpty()
    assert pack_sequences(frame([], ENCODED_SCHEMA), end_id=0).isEmpty()
    with pytest.raises(UsageError):
        pack_sequences(frame([], ENCODED_SCHEMA), capacity=0)
