import random

import pytest

from flowledger.operators import rates
from flowledger.operators.asof import AsOfIndex
from flowledger.operators.rates import RateLookup
from flowledger.reports import rate_series
from tests.comparing import assert_same_rows
from tests.drops import make_rate_document

DAY_MS = 86_400_000


@pytest.fixture
def exports(frame):
    return lambda *texts: frame(enumerate(texts, 1), "doc_id bigint, doc_text string")


@pytest.fixture
def match(frame, either_size):
    """Return a function that maps each (currency, instant) pair to its (rate id, rate) or quarantine reason."""

    def look_up_rates(documents_df, facts):
        lookup = RateLookup.load(
            rates.filter_valid_points(rates.parse_exported_points(documents_df)),
            rates.get_declared_coverage(documents_df),
        )
        rows = lookup.match(
            frame(facts, "currency string, fx_instant_ms bigint"), "currency"
        ).collect()
        assert len(rows) == len(facts)
        assert all(
            (row.fx_rate is None) != (row.fx_quarantine_reason is None) for row in rows
        )
        return {
            row[:2]: row.fx_quarantine_reason or (row.fx_rate_id, row.fx_rate)
            for row in rows
        }

    return look_up_rates


def test_interval_boundaries_and_quarantine_reason_precedence(exports, match):
    series = {
        "EUR": [[3, 400, 1000, "3"], [1, 0, 200, "1"], [2, 200, 300, "2"]],
        "GBP": [[9, 0, 1000, "9"]],
        "CHF": [[4, 500, 500, "4"]],
        "NOK": [[5, 0, 1000, "n/a"]],
    }
    expected = {
        ("EUR", 100): (1, 1.0),
        ("EUR", 199): (1, 1.0),
        ("EUR", 200): (2, 2.0),
        ("EUR", 300): "fx_no_rate_point",
        ("EUR", 899): (3, 3.0),
        ("EUR", 99): "fx_out_of_coverage",
        ("EUR", 900): "fx_out_of_coverage",
        ("EUR", None): "fx_missing_instant",
        ("GBP", 500): (None, 1.0),
        ("GBP", -5): (None, 1.0),
        ("GBP", None): "fx_missing_instant",
        ("CHF", 500): "fx_no_rate_point",
        ("NOK", 500): "fx_unknown_currency",
        ("XYZ", 5): "fx_unknown_currency",
        ("eur", 150): "fx_unknown_currency",
        ("", 150): "fx_unknown_currency",
        (None, None): "fx_missing_currency",
    }
    assert (
        match(exports(make_rate_document(series, coverage=(100, 900))), list(expected))
        == expected
    )


def test_lookup_considers_only_the_latest_starting_point(exports, match):
    first_doc = make_rate_document(
        {
            "EUR": [
                [1, 0, 2**63 - 1, "1"],
                [2, DAY_MS, 2 * DAY_MS, "2"],
                [3, DAY_MS, 3 * DAY_MS, "3"],
            ]
        }
    )
    second_doc = make_rate_document(
        {"EUR": [[4, DAY_MS, DAY_MS + 10, "4"]], "USD": [[5, -(2**62), 2**63 - 1, "5"]]}
    )
    expected = {
        ("EUR", DAY_MS - 1): (1, 1.0),
        ("EUR", DAY_MS): (4, 4.0),
        ("EUR", DAY_MS + 10): "fx_no_rate_point",
        ("EUR", 50 * DAY_MS): "fx_no_rate_point",
        ("USD", -DAY_MS): (5, 5.0),
        ("USD", 2**62): (5, 5.0),
    }
    assert match(exports(first_doc, second_doc), list(expected)) == expected


def test_only_base_currency_is_priced_without_rates(exports, match):
    assert match(exports(), [("GBP", 1), ("EUR", 1)]) == {
        ("GBP", 1): (None, 1.0),
        ("EUR", 1): "fx_unknown_currency",
    }


def generate_random_series(rng: random.Random) -> dict:
    def make_point(rate_id: int) -> list:
        start = rng.randrange(0, 200) * DAY_MS // 4
        return [
            rate_id,
            start,
            start + rng.choice([-1, 0, 1, 2, 3, 40]) * DAY_MS // 4,
            str(rate_id),
        ]

    return {
        currency: [make_point(rate_id) for rate_id in range(size)]
        for currency, size in (("EUR", 150), ("USD", 12), ("JPY", 1))
    }


def test_lookup_matches_linear_search_on_random_series(exports, match):
    rng = random.Random(7)
    series = generate_random_series(rng)
    facts = {
        (currency, rng.randrange(0, 220) * DAY_MS // 4 - rng.randrange(2))
        for currency in series
        for _ in range(400)
    }

    def linear_search(currency: str, instant: int):
        if not 0 <= instant < 60 * DAY_MS:
            return "fx_out_of_coverage"
        candidates = [
            (start, rate_id, end)
            for rate_id, start, end, _ in series[currency]
            if start <= instant
        ]
        _, rate_id, end = max(candidates, default=(0, 0, instant))
        return (rate_id, float(rate_id)) if instant < end else "fx_no_rate_point"

    actual = match(
        exports(make_rate_document(series, coverage=(0, 60 * DAY_MS))), list(facts)
    )
    assert actual == {fact: linear_search(*fact) for fact in facts}


def test_index_bounds_candidates_per_cell_for_mixed_dense_and_sparse_series(frame):
    dense = [("EUR", minute * 60_000, (minute + 1) * 60_000) for minute in range(3000)]
    sparse = [(f"X{i}", start, 2**62) for i in range(100) for start in (0, DAY_MS)]
    points_df = frame(
        dense + sparse, "currency string, valid_from_ms bigint, valid_till_ms bigint"
    )
    intervals_df = AsOfIndex.index(
        points_df, "currency", values=[], tie_break=[]
    ).intervals
    assert intervals_df.count() <= 2 * len(dense + sparse)
    assert intervals_df.groupBy("_owner", "_cell").count().filter("count > 2").isEmpty()


def test_gaps_and_overlaps_match_sequential_scan(exports):
    series = generate_random_series(random.Random(8))
    expected = []
    for currency, points in series.items():
        sorted_points = sorted(points, key=lambda point: (point[1], point[0]))
        for (rate_id, _, end, _), (next_rate_id, start, _, _) in zip(
            sorted_points, sorted_points[1:]
        ):
            if start != end:
                issue = "gap" if start > end else "overlap"
                expected.append(
                    (
                        currency,
                        1,
                        rate_id + 1,
                        rate_id,
                        next_rate_id,
                        issue,
                        min(start, end),
                        max(start, end),
                    )
                )
    points = rates.filter_valid_points(
        rates.parse_exported_points(exports(make_rate_document(series)))
    )
    assert_same_rows(rate_series.find_gaps_and_overlaps(points), expected)


def test_points_are_parsed_using_document_field_order(exports):
    field_order = ["rateStr", "validTillEpochMs", "validFromEpochMs"]
    points = [
        [' "0.5" ', 20, 10],
        ["junk", 20, 10],
        ["1", None, 10],
        ["1", 20.5, 10],
        None,
        "text",
        ["2", 30, 20],
    ]
    parsed_df = rates.parse_exported_points(
        exports(make_rate_document({"a.b": points}, field_order=field_order))
    )
    assert_same_rows(
        parsed_df.select(
            "currency", "point_no", "rate_id", "valid_from_ms", "rate", "reason"
        ),
        [
            ("a.b", 1, None, 10, 0.5, None),
            ("a.b", 2, None, 10, None, "unreadable_rate"),
            ("a.b", 3, None, 10, 1.0, "missing_bound"),
            ("a.b", 4, None, 10, 1.0, "missing_bound"),
            ("a.b", 5, None, None, None, "missing_bound"),
            ("a.b", 6, None, None, None, "missing_bound"),
            ("a.b", 7, None, 20, 2.0, None),
        ],
    )
