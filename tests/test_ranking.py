import random
import statistics

import pytest
from pyspark.sql.functions import desc

from flowledger.operators.ranking import (
    compute_exact_medians,
    with_row_number,
    top_n_per_group,
)
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def many_ranges(configured):
    """Disable AQE partition coalescing, which would merge small tables into a single range partition."""
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def scores():
    rng = random.Random(11)
    groups = ["hot"] * 6 + ["a", "b", "z", "é", None]
    return [
        (rng.choice(groups), row_id, rng.choice([0, 0, 0, 1, 2, -5]))
        for row_id in range(600)
    ]


def add_expected_ranks(rows: list[tuple]) -> list[tuple]:
    return [
        (*row, rank)
        for rank, row in enumerate(sorted(rows, key=lambda row: (-row[2], row[1])), 1)
    ]


def test_row_numbers_are_global_across_range_partitions(frame, scores):
    ranked_df = with_row_number(
        frame(scores, "team string, id int, score int"),
        [],
        [desc("score"), "id"],
        "place",
    )
    assert_same_rows(ranked_df, add_expected_ranks(scores))


@pytest.mark.parametrize("limit", [3, 1001, None])
def test_skewed_group_is_ranked_across_range_partitions(frame, scores, limit):
    teams = [
        [row for row in scores if row[0] == team] for team in {row[0] for row in scores}
    ]
    expected = [row for team in teams for row in add_expected_ranks(team)[:limit]]
    scores_df = frame(scores, "team string, id int, score int")
    assert_same_rows(
        top_n_per_group(scores_df, ["team"], [desc("score"), "id"], limit, "place"),
        expected,
    )


def test_row_number_handles_empty_input(frame):
    assert with_row_number(frame([], "id int"), [], ["id"], "place").collect() == []


def test_medians_are_exact(frame):
    rng = random.Random(5)
    groups = {
        "large even": [rng.lognormvariate(0, 3) for _ in range(30_000)],
        "large odd": [rng.uniform(-1, 1) for _ in range(9_001)],
        "tied": [500.0] * 700 + [float(i) for i in range(1000)],
        "two camps": [1.0] * 2000 + [3.0] * 2000,
        "with nulls": [None, 4.0, None, -2.0],
        "only nulls": [None],
        **{
            f"of {size}": [rng.random() for _ in range(size)]
            for size in (1, 2, 3, 4, 499, 500, 1000, 1002)
        },
    }
    expected = []
    for name, values in groups.items():
        non_null = [value for value in values if value is not None]
        median = statistics.median(non_null) if non_null else None
        expected.append((name, len(non_null), max(non_null, default=None), median))
    values_df = frame(
        [(name, value) for name, values in groups.items() for value in values],
        "name string, value double",
    )
    actual_df = compute_exact_medians(
        values_df.repartition(7), ["name"], "value"
    ).select("name", "value_count", "maximum", "median")
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
