import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from flowledger.operators import keys
from flowledger.operators.keys import latest_per_key, split_by_key_validity
from tests.comparing import assert_same_rows

SCHEMA = "id string, a string, b string, amount double"


def generate_random_rows() -> list[tuple]:
    rng = random.Random(3)
    string_values = [None, "", "x"]
    rows = [
        (
            f"k{rng.randrange(150)}",
            rng.choice(string_values),
            rng.choice(string_values),
            1.0,
        )
        for _ in range(200)
    ]
    hot_key_duplicates = [("hot", "x", None, 5.0)] * 100
    hot_key_conflicts = [("clash", None, None, float(i % 40)) for i in range(100)]
    return [
        *rows,
        *rows[:20],
        *hot_key_duplicates,
        *hot_key_conflicts,
        ("", None, None, None),
        *[(None, "x", "x", 1.0)] * 2,
    ]


CASES = {
    "random": generate_random_rows(),
    "one null key": [(None, "x", "x", 1.0), ("k", "x", "x", 1.0)],
    "values that swap columns": [("k", "x", None, 1.0), ("k", None, "x", 1.0)],
    "empty": [],
}


def assert_split_matches_reference(frame, rows: list[tuple]) -> None:
    row_counts = Counter(rows)
    versions_per_key = Counter(row[0] for row in row_counts)
    rows_per_key = Counter(row[0] for row in rows)
    valid_rows = {
        row
        for row in row_counts
        if row[0] is not None and versions_per_key[row[0]] == 1
    }
    duplicate_keys = [
        (key, count, versions_per_key[key])
        for key, count in rows_per_key.items()
        if count > 1
    ]

    df = frame(rows, SCHEMA).repartition(3)
    columns = [*df.columns, "copies"]
    split = split_by_key_validity(df, ["id"])
    assert_same_rows(
        split.sound.select(columns), [(*row, row_counts[row]) for row in valid_rows]
    )
    assert_same_rows(
        split.unsound.select(columns),
        [(*row, row_counts[row]) for row in row_counts.keys() - valid_rows],
    )
    assert_same_rows(
        split.copied.select(columns),
        [(*row, count) for row, count in row_counts.items() if count > 1],
    )
    assert_same_rows(split.repeated, duplicate_keys)
    assert split.surplus_copies == len(rows) - len(row_counts)


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_split_by_key_validity_matches_reference(frame, either_size, rows):
    assert_split_matches_reference(frame, rows)


def test_hot_key_rows_are_never_shuffled_to_one_partition(frame, monkeypatch):
    grouped_keys = set()
    original_count_together = keys._count_together

    def count_together_spy(rows, key_columns):
        grouped_keys.update(row.id for row in rows.collect())
        return original_count_together(rows, key_columns)

    monkeypatch.setattr(keys, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(keys, "_count_together", count_together_spy)
    null_key_rows = [(None, None, None, float(i % 7)) for i in range(60)]
    assert_split_matches_reference(frame, [*generate_random_rows(), *null_key_rows])
    assert grouped_keys and not grouped_keys & {"hot", "clash", None}


def test_hash_collisions_do_not_merge_distinct_keys(frame, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: original_hash(*columns) % 5)
    assert_split_matches_reference(frame, generate_random_rows())


def test_zero_and_negative_zero_are_treated_as_duplicates(frame):
    df = frame([("k", None, None, 0.0), ("k", None, None, -0.0)], SCHEMA)
    assert split_by_key_validity(df, ["id"]).sound.count() == 1


def test_latest_per_key_keeps_entire_row_including_nulls(frame):
    versions = [("k", 1, 9, "old"), ("k", 2, 1, "newer"), ("k", 2, 2, None)]
    df = frame(versions, "id string, doc int, place int, a string")
    assert_same_rows(latest_per_key(df, ["id"], ["doc", "place"]), [("k", 2, 2, None)])
