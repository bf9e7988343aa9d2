import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowledger.errors import UsageError
from flowledger.llm import queries
from flowledger.llm.frames import filter_kept_documents
from flowledger.llm.hashed_ngrams import NgramHasher, WordBuffer, crc32_of_spans
from flowledger.llm.quickselect import select_kth_key
from flowledger.llm.resampling import fit_importance_model, resample
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_resample(
    rows, target_texts, ngram_lengths=(1,), num_buckets=10_000, percent=10, min_words=20
):
    def tokenize(text):
        return re.findall(
            "[0-9a-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )

    def extract_features(text):
        words = tokenize(text)
        ngrams = (
            " ".join(words[i : i + length])
            for length in ngram_lengths
            for i in range(len(words) - length + 1)
        )
        return [zlib.crc32(ngram.encode()) % num_buckets for ngram in ngrams]

    def compute_log_ratio(bucket):
        ratio = (
            (target_counts[bucket] + 1)
            * (corpus_total + num_buckets)
            / ((corpus_counts[bucket] + 1) * (target_total + num_buckets))
        )
        return math.floor(1000 * math.log(ratio))

    corpus_counts = Counter(
        bucket for _, text in rows for bucket in extract_features(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in extract_features(text)
    )
    corpus_total = corpus_counts.total()
    target_total = target_counts.total()
    result = []
    candidates = []
    for doc_id, text in rows:
        features = extract_features(text)
        weight = (
            sum(map(compute_log_ratio, features)) // len(features) if features else 0
        )
        id_hash = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        result.append(
            [
                doc_id,
                len(features),
                weight,
                None if doc_id is None else weight + gumbel_noise,
                None,
            ]
        )
        if doc_id is not None and len(tokenize(text)) >= min_words:
            candidates.append(result[-1])
    for rank, row in enumerate(
        sorted(candidates, key=lambda row: (-row[3], row[0]))[
            : percent * len(candidates) // 100
        ],
        1,
    ):
        row[4] = rank
    return result


def test_span_checksums_match_zlib():
    data = np.random.default_rng(0).integers(0, 256, 400, np.uint8)
    starts = np.arange(200)[::-1]
    ends = starts + np.random.default_rng(1).permutation(200)
    assert crc32_of_spans(data, starts, ends).tolist() == [
        zlib.crc32(data[start:end]) for start, end in zip(starts, ends)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text("/09:@AZ[`az{\x7f\x80É😀 \x00", max_size=60), max_size=5
    ),
    st.integers(1, 4),
)
def test_batched_ngram_hashes_match_per_text_reference(texts, length):
    [(buckets, offsets)] = NgramHasher(length, length, 9973).buckets_of(
        WordBuffer.of(pa.array(texts, pa.string()))
    )
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        words = re.findall(
            "[0-9a-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        ngrams = (
            " ".join(words[i : i + length]) for i in range(len(words) - length + 1)
        )
        assert buckets[start:end].tolist() == [
            zlib.crc32(ngram.encode()) % 9973 for ngram in ngrams
        ]


def test_importance_sample_query_matches_brute_force(spark, medium_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(medium_tables, "documents")
    ]
    target_texts = [row["text"] for row in read_sample_rows(medium_tables, "benchmark")]
    assert_same_rows(
        queries.importance_sample(spark, medium_tables),
        brute_force_resample(rows, target_texts),
    )


@pytest.mark.parametrize("lengths", [(1,), (2, 3)])
def test_resample_matches_brute_force_on_edge_case_rows(frame, lengths):
    texts = [
        None,
        "",
        "?! _",
        "One",
        "ÉCOLE École 😀x İ a_b A-B\x00c",
        generate_text(200_000, 1),
        *map(generate_text, [30] * 9, range(9)),
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(30, 2)),
        *[(-77, generate_text(25, 3))] * 12,
    ]
    target_texts = [None, "", generate_text(500, 4, "an er th")]
    documents = with_clashing_columns(frame(rows, TEXT_SCHEMA)).repartition(3)
    model = fit_importance_model(
        documents,
        frame(zip(target_texts), "text string"),
        NgramHasher(lengths[0], lengths[-1], 97),
    )
    for percent in (50, 100):
        resampled_df = resample(model.weigh(documents), percent, least_words=2)
        assert_same_rows(
            resampled_df.select(*RESULT_COLUMNS),
            brute_force_resample(rows, target_texts, lengths, 97, percent, 2),
        )


def test_resample_favors_target_distribution(frame):
    rows = [
        (
            doc_id,
            generate_text(60, doc_id, "ka zu mi" if doc_id % 5 == 0 else "an er th"),
        )
        for doc_id in range(500)
    ]
    documents = frame(rows, TEXT_SCHEMA)
    model = fit_importance_model(
        documents, frame([(0, generate_text(20_000, 0, "ka zu mi"))], TEXT_SCHEMA)
    )
    selected_ids = [
        row.doc_id
        for row in filter_kept_documents(
            documents, resample(model.weigh(documents))
        ).collect()
    ]
    assert (
        len(selected_ids) == 50
        and sum(doc_id % 5 == 0 for doc_id in selected_ids) >= 45
    )


def test_handles_empty_input_or_sample_and_rejects_invalid_percent(frame):
    empty_df = frame([], TEXT_SCHEMA)
    single_row_df = frame([(1, generate_text(30, 1))], TEXT_SCHEMA)
    assert resample(
        fit_importance_model(empty_df, single_row_df).weigh(empty_df)
    ).isEmpty()
    resampled_df = resample(
        fit_importance_model(single_row_df, empty_df).weigh(single_row_df)
    )
    assert_same_rows(
        resampled_df.select(*RESULT_COLUMNS),
        brute_force_resample([(1, generate_text(30, 1))], []),
    )
    with pytest.raises(UsageError):
        resample(single_row_df, percent=101)


@pytest.mark.parametrize(("pivots", "places"), [(1, [700]), (63, [1, 1500, 3000])])
def test_quickselect_matches_sort_with_duplicate_keys(frame, pivots, places):
    rng = random.Random(5)
    keys = [(0, 0)] * 1000 + [
        (rng.randint(-9, 9), rng.randint(-(2**63), 2**63 - 1)) for _ in range(2000)
    ]
    df = frame(keys, "major bigint, minor bigint").repartition(4)
    assert [select_kth_key(df, df.columns, rank, pivots) for rank in places] == [
        sorted(keys)[rank - 1] for rank in places
    ]


def test_quickselect_rejects_out_of_range_rank(spark):
    for rank in (0, 6):
        with pytest.raises(UsageError):
            select_kth_key(spark.range(5), ["id"], rank)
