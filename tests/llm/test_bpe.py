import hashlib
import random
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowledger.errors import UsageError
from flowledger.llm import bpe, queries
from flowledger.llm.bpe_merges import MergeRules, compute_lookahead_bytes
from flowledger.llm.bpe_stream import (
    END_OF_TEXT_ID,
    END_OF_TEXT,
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
)
from flowledger.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"'' \n\t\xa0\x1c\x85 sltrevdm1²é字😀́!?<|>",
    "  ",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
    "<|endof",
]
text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(Path(path).read_text(encoding="utf-8"))


def test_sample_corpus_matches_reference_tokenizer(spark, medium_tables, library):
    expected = []
    for row in read_sample_rows(medium_tables, "documents"):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, medium_tables), expected)


@settings(max_examples=400, deadline=None, database=None)
@given(
    first=text_strategy, second=text_strategy, chunk=st.sampled_from([1, 2, 3, 7, 1000])
)
def test_encoding_is_independent_of_chunk_boundaries(
    library, vocabulary, first, second, chunk
):
    encoder = StreamEncoder(vocabulary)
    stream = first + END_OF_TEXT + second + END_OF_TEXT
    token_ids = np.concatenate(
        [
            encoder.feed(stream[start : start + chunk])
            for start in range(0, len(stream), chunk)
        ]
    )
    assert token_ids.tolist() == [
        *library.encode(first).ids,
        END_OF_TEXT_ID,
        *library.encode(second).ids,
        END_OF_TEXT_ID,
    ]


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoinshr", "=-", "0123456789", "字的了", " ", "\n "]
)
def test_encodes_very_long_word_in_constant_memory(library, vocabulary, alphabet):
    encoder = StreamEncoder(vocabulary)
    word = "".join(random.Random(1).choices(alphabet, k=12_000))
    token_ids = []
    for start in range(0, len(word), 700):
        token_ids += encoder.feed(word[start : start + 700]).tolist()
        assert encoder.held <= vocabulary.merges.span + 20 < 1000
    assert token_ids + encoder.feed(END_OF_TEXT).tolist() == [
        *library.encode(word).ids,
        END_OF_TEXT_ID,
    ]


def test_lookahead_accounts_for_chained_merge_rules():
    right_to_left_rules = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert (
        compute_lookahead_bytes(right_to_left_rules) == 4
        and compute_lookahead_bytes(right_to_left_rules[::-1]) == 1
    )


@pytest.mark.parametrize("seed", range(25))
def test_input_beyond_lookahead_does_not_change_earlier_tokens(seed):
    rng = random.Random(seed)
    token_bytes = [b"a", b"b", b"c"]
    rules = []
    while len(rules) < 4:
        left, right = rng.choices([0, 1, 2, *range(len(token_bytes))], k=2)
        if token_bytes[left] + token_bytes[right] not in token_bytes:
            rules.append((left, right, len(token_bytes)))
            token_bytes.append(token_bytes[left] + token_bytes[right])
    merges = MergeRules(rules, token_bytes)
    words = np.array(list(product(range(3), repeat=9)), np.int32)

    def get_stable_tokens(length, limit):
        tokens, _ = merges.merge_words(
            words[:, :length].ravel(), np.arange(len(words) + 1) * length
        )
        end_offsets = np.cumsum(np.array([len(token) for token in token_bytes])[tokens])
        return tokens[(end_offsets - 1) % length < limit].tolist()

    for prefix_length in range(merges.lookahead + 1, 9):
        assert get_stable_tokens(
            prefix_length, prefix_length - merges.lookahead
        ) == get_stable_tokens(9, prefix_length - merges.lookahead)


@settings(max_examples=300, deadline=None, database=None)
@given(ids=st.lists(st.integers(90, 256) | st.integers(0, 50_300), max_size=20))
def test_incremental_decoding_matches_reference_tokenizer(library, vocabulary, ids):
    decoder, decoded = StreamDecoder(vocabulary), ""
    for token_id in ids:
        decoded += decoder.feed(np.array([token_id]))
        assert len(decoder.pending) <= 3
    assert decoded + decoder.feed(np.array([]), final=True) == library.decode(
        ids, skip_special_tokens=False
    )


def test_round_trips_edge_case_rows(frame, path):
    rows = [
        (1, None),
        (2, ""),
        (None, "a<|endoftext|> b"),
        (3, "字😀\x00"),
        (3, "字😀\x00"),
        (4, generate_text(500_000, 1)),
    ]
    encoded_df = bpe.encode_documents(
        with_clashing_columns(frame(rows, TEXT_SCHEMA)), path
    )
    assert_same_rows(
        bpe.decode_documents(encoded_df, path),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    invalid_ids_df = frame(
        [(1, None), (2, [64, None, -1, 2**40, 65])],
        "doc_id bigint, token_ids array<bigint>",
    )
    assert_same_rows(bpe.decode_documents(invalid_ids_df, path), [(1, ""), (2, "ab")])
    assert bpe.round_trip(frame([], TEXT_SCHEMA), path).count() == 0


def test_rejects_unsupported_tokenizers(frame):
    with pytest.raises(UsageError):
        bpe.encode_documents(
            frame([], TEXT_SCHEMA), resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
        )
    with pytest.raises(UsageError):
        MergeRules([(1, 0, 2), (0, 0, 1)], [b"a", b"aa", b"aaa"])
