import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowledger.errors import UsageError
from flowledger.llm import queries
from flowledger.llm.mixing import (
    assign_frame_slots,
    build_mixing_schedule,
    apply_mixing_schedule,
    compute_temperature_weights,
)
from flowledger.llm.pfair import PfairScheduler
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_sample_rows, with_clashing_columns

SOURCE_SCHEMA = "doc_id bigint, source string"


def make_corpus(**sizes):
    return list(enumerate(Counter(sizes).elements()))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_pfair_lag_stays_below_one_block(weights):
    block_counts = [0] * len(weights)
    for slot, (source, block) in enumerate(
        PfairScheduler(weights).turns(range(sum(weights))), 1
    ):
        assert block == block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(count * sum(weights) - weight * slot) < sum(weights)
            for count, weight in zip(block_counts, weights)
        )
    assert block_counts == weights


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from([1, 2, 3, 7, 40, 61, 10**12]), min_size=1, max_size=9),
    st.integers(1, 50),
)
def test_concatenated_ranges_match_serial_schedule(weights, step):
    scheduler = PfairScheduler(weights)
    ahead = set()
    combined = []
    for slots in (range(start, start + step) for start in range(0, 300, step)):
        combined += scheduler.turns(slots, ahead)
        ahead = scheduler.ahead_after(slots, ahead, scheduler.spare_slots(slots))
    assert combined == list(scheduler.turns(range(len(combined))))


def test_small_source_lag_is_bounded_with_large_weights(spark):
    sizes = [101, 9_999_899]
    scheduler = PfairScheduler([size * 1000 for size in sizes])
    small_source_rows = (
        assign_frame_slots(spark, scheduler, [math.ceil(size / 8) for size in sizes])
        .filter("number = 0 and turn < 13")
        .collect()
    )
    assert len(small_source_rows) == 13
    assert all(
        abs(row.turn + offset - (row.frame_slot + offset) * 101 / 10**7) < 1
        for row in small_source_rows
        for offset in (0, 1)
    )


def test_source_schedule_query_matches_serial_reference(spark, medium_tables):
    sizes = Counter(
        row["source"] for row in read_sample_rows(medium_tables, "documents")
    )
    scale = sizes.total() / sum(size**0.5 for size in sizes.values())
    quotas = {
        name: min(math.ceil(scale * sizes[name] ** 0.5), sizes[name])
        for name in sorted(sizes)
    }
    total = sum(quotas.values())
    block_counts = Counter()
    expected = set()
    for slot in range(total):
        released = [
            name
            for name in quotas
            if block_counts[name] * total // quotas[name] <= slot
        ]
        next_source = min(
            released,
            key=lambda name: -(-(block_counts[name] + 1) * total // quotas[name]),
        )
        if 8 * block_counts[next_source] < quotas[next_source]:
            expected.add((slot, next_source, quotas[next_source] / total))
        block_counts[next_source] += 1
    actual_df = (
        queries.source_schedule(spark, medium_tables)
        .filter("selected")
        .select("slot", "source", "target_share")
    )
    assert_same_rows(actual_df.distinct(), expected)


def test_mixing_schedule_matches_serial_reference(frame, either_size):
    weights = {"books": 3, "code": 2, "web": 6}
    documents = frame(make_corpus(web=1000, books=130, code=400), SOURCE_SCHEMA)
    block_counts, expected = Counter(), []
    while block_counts["books"] <= 33:
        released = [
            name
            for name, weight in weights.items()
            if block_counts[name] * 11 // weight <= len(expected)
        ]
        expected.append(
            min(
                released,
                key=lambda name: -(-(block_counts[name] + 1) * 11 // weights[name]),
            )
        )
        block_counts[expected[-1]] += 1

    rows = build_mixing_schedule(documents, weights, block_documents=4).collect()
    assert len(rows) == len({row.position for row in rows}) == 1530
    assert all(
        row.release <= row.slot < row.deadline
        and row.target_share == weights[row.source] / 11
        for row in rows
    )
    assert sorted({(row.slot, row.source) for row in rows if row.selected}) == list(
        enumerate(expected[:-1])
    )
    assert sum(row.selected for row in rows if row.source == "books") == 130
    assert_same_rows(
        build_mixing_schedule(documents.repartition(5), weights, block_documents=4),
        rows,
    )


def test_temperature_weights_downsample_only_large_source(frame):
    documents = frame(make_corpus(hot=3600, a=400, b=400), SOURCE_SCHEMA)
    weights = compute_temperature_weights(documents)
    assert_same_rows(weights, [("hot", 2640, 2640), ("a", 400, 400), ("b", 400, 400)])
    selected_counts = Counter(
        row.source
        for row in build_mixing_schedule(documents, weights)
        .filter("selected")
        .collect()
    )
    assert (
        selected_counts["a"] == selected_counts["b"] == 400
        and 2640 <= selected_counts["hot"] <= 2640 + 8 * 7
    )


def test_tiny_sources_are_fully_selected(spark):
    source_expr = "case when id < 2 then 'tiny' when id < 19 then null when id < 5000 then 'small' else 'hot' end"
    documents = spark.range(300_000).selectExpr(
        "id as doc_id", f"{source_expr} as source"
    )
    schedule = build_mixing_schedule(documents, compute_temperature_weights(documents))
    hot_share = 295_000**0.5 / sum(size**0.5 for size in (2, 17, 4981, 295_000))
    counts_df = (
        schedule.filter("selected and release <= slot and slot < deadline")
        .groupBy("source")
        .count()
    )
    assert_same_rows(
        counts_df,
        [
            ("tiny", 2),
            (None, 17),
            ("small", 4981),
            ("hot", 8 * math.ceil(300_000 * hot_share / 8)),
        ],
    )


def test_multiple_slot_ranges_preserve_source_counts(frame, monkeypatch, either_size):
    monkeypatch.setattr("flowledger.llm.mixing.LEAST_RANGE_SLOTS", 1000)
    sizes = {"hot": 9000, "a": 701, "b": 199, "c": 99, "d": 1}
    documents = frame(make_corpus(**sizes), SOURCE_SCHEMA)
    rows = (
        build_mixing_schedule(documents, compute_temperature_weights(documents))
        .filter("selected")
        .collect()
    )
    hot_share = 9000**0.5 / sum(size**0.5 for size in sizes.values())
    assert Counter(row.source for row in rows) == sizes | {
        "hot": 8 * math.ceil(10_000 * hot_share / 8)
    }
    assert len({row.position for row in rows}) == len(rows)


def test_handles_nulls_duplicates_and_unweighted_sources(frame):
    rows = [
        (1, None),
        (2, None),
        (3, "a"),
        (3, "a"),
        (4, "a"),
        (5, "unweighted"),
        (6, "zero"),
        (None, "a"),
    ]
    documents = with_clashing_columns(frame(rows, SOURCE_SCHEMA))
    schedule = build_mixing_schedule(
        documents, {None: 1, "a": 1, "zero": 0, "absent": 5}, block_documents=1
    )
    assert_same_rows(
        schedule.select("source", "slot", "selected"),
        [
            *[("a", 0, True), (None, 1, True), ("a", 2, True), (None, 3, True)],
            *[("unweighted", None, False), ("zero", None, False)],
        ],
    )
    mixed_df = apply_mixing_schedule(documents.distinct(), schedule)
    assert mixed_df.columns == documents.columns and [
        row.source for row in mixed_df.collect()
    ] == ["a", None, "a", None]


def test_handles_empty_input_and_rejects_invalid_weights(frame):
    empty_df = frame([], SOURCE_SCHEMA)
    assert (
        build_mixing_schedule(empty_df, compute_temperature_weights(empty_df)).count()
        == 0
    )
    with pytest.raises(UsageError):
        build_mixing_schedule(empty_df, {"a": 0.5})
