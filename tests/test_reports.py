import bisect
import json
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from flowledger.errors import DataQualityError, UsageError
from flowledger.operators.network import ENDPOINT_EXPRS, Network
from flowledger.plans.drop import SHEETS
from flowledger.queries import network as network_queries
from flowledger.queries import pricing, profiling, sql
from flowledger.reports import audits, columns, drill, rollups, star_map
from flowledger.reports.pricing import QUANTILES, fit_fee_models
from flowledger.settings import Settings
from flowledger.sources.tables import table_path
from tests.comparing import assert_same_rows, run_sql

JULY, AUGUST, SEPTEMBER, OCTOBER = (date(2025, month, 1) for month in (7, 8, 9, 10))
JANUARY = date(2026, 1, 1)


@pytest.fixture(scope="module")
def network(frame):
    """Build a network where G1 has seven companies and a self-loop, and P1 and P2 tie on volume to the penny."""
    flows = [
        ("G1", "C1", "P1", "inflow", JULY, 60.0),
        ("G1", "C1", "P1", "outflow", SEPTEMBER, 40.0),
        ("G1", "C2", "P2", "inflow", JULY, 100.001),
        ("G1", "C3", "G1", "outflow", JULY, 5.0),
        *(("G1", f"C{i}", "P3", "inflow", JANUARY, 1.0) for i in range(4, 8)),
        ("G2", "C8", "G1", "outflow", JULY, 500.0),
    ]
    schema = (
        "focal_group_id string, focal_company_id string, counterpart_id string, direction string, month date,"
        " gbp_volume double"
    )
    edges_df = frame(flows, schema).selectExpr(
        "*",
        *ENDPOINT_EXPRS,
        "focal_company_id || ' Ltd' as focal_company_name",
        "counterpart_id like 'G%' as counterpart_is_group",
        "year(month) as year",
        "1L as txn_count",
        "0.5D as gbp_fee_revenue",
    )
    nodes = [
        ("G1", "First", "circle"),
        ("G2", None, "circle"),
        *((f"P{n}", "", "diamond") for n in (1, 2, 3)),
    ]
    return Network(
        frame(nodes, "node_id string, name string, node_shape string"), edges_df
    )


def kept(graph: star_map.StarMap) -> list[tuple]:
    return sorted(
        (row.counterpart_rank, row.counterpart_id, row.direction)
        for row in graph.arrows.collect()
    )


def test_cap_keeps_both_directions_per_counterpart_and_breaks_ties_by_id(network):
    assert kept(star_map.StarMap.of(network, "G1", cap=1)) == [
        (1, "P1", "inflow"),
        (1, "P1", "outflow"),
    ]
    uncapped = kept(star_map.StarMap.of(network, "G1", cap=None))
    assert [row[:2] for row in uncapped[2:]] == [(2, "P2"), (3, "G1"), (4, "P3")]


def test_counterparts_are_ranked_within_selected_period(network):
    assert kept(star_map.StarMap.of(network, "G1", month="2025-07", cap=1)) == [
        (1, "P2", "inflow")
    ]
    assert kept(star_map.StarMap.of(network, "G1", year=2026)) == [(1, "P3", "inflow")]
    with pytest.raises(ValueError, match="not both"):
        star_map.StarMap.of(network, month="2025-07", year=2025)


def test_group_without_flows_in_period_still_has_a_node(network):
    graph = star_map.StarMap.of(network, "G1", month="2025-10")
    assert_same_rows(graph.elements(), [("G1", "node", "G1", "First", 0.0, 0)])


def test_drill_down_ignores_counterpart_cap(network, tmp_path):
    graph = star_map.StarMap.of(network, "G1", cap=1)
    assert_same_rows(
        graph.elements().filter("element in ('node', 'more')").drop("focal_group_id"),
        [
            ("node", "G1", "First", 100.0, 2),
            ("node", "P1", "P1", 100.0, 2),
            ("more", "G1", "+2 more", 2.0, 2),
        ],
    )
    graph.export(tmp_path)
    with pytest.raises(UsageError, match="already holds nodes, arrows, companies"):
        graph.export(tmp_path)
    files = tmp_path.glob("arrows/*.json")
    exported_arrows = [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(arrow["label"] for arrow in exported_arrows) == [
        "£40 · 1 txns · £0 fee",
        "£60 · 1 txns · £0 fee",
    ]


def test_default_group_selection(network):
    selectors = (
        drill.find_top_group_by_volume,
        drill.find_top_group_by_company_count,
        star_map.find_most_connected_group,
    )
    assert [select_group(network.edges) for select_group in selectors] == [
        "G2",
        "G1",
        "G2",
    ]
    assert [select_group(network.edges.limit(0)) for select_group in selectors] == [
        None
    ] * 3
    assert drill.drill_down_group(
        Network(network.nodes, network.edges.limit(0))
    ).isEmpty()


def test_classifies_new_lapsed_and_returned_relationships(network):
    changes_df = rollups.classify_relationship_changes(
        network.edges, Settings().period
    ).filter("counterpart_id = 'P1'")
    assert_same_rows(
        changes_df.select("month", "status", "gbp_volume", "previous_volume"),
        [
            (JULY, "new", 60.0, 0.0),
            (AUGUST, "lapsed", 0.0, 60.0),
            (SEPTEMBER, "returned", 40.0, 0.0),
            (OCTOBER, "lapsed", 0.0, 40.0),
        ],
    )


def changed(network: Network, column: str, value: str) -> Network:
    corruption_expr = f"if(focal_company_id = 'C8', {value}, {column}) as {column}"
    return Network(
        network.nodes, network.edges.selectExpr(f"* except ({column})", corruption_expr)
    )


CORRUPTIONS = {
    "unique_grain": lambda network: Network(
        network.nodes, network.edges.union(network.edges.limit(1))
    ),
    "one_group_per_company": lambda network: changed(
        network, "focal_company_id", "'C1'"
    ),
    "endpoint_is_node": lambda network: Network(
        network.nodes.filter("node_id != 'P3'"), network.edges
    ),
    "direction_consistent": lambda network: changed(network, "direction", "'inflow'"),
    "year_matches_month": lambda network: changed(network, "year", "null"),
    "group_counterpart_is_circle": lambda network: Network(
        network.nodes.replace("circle", "diamond"), network.edges
    ),
    "drill_lossless": lambda network: changed(network, "focal_company_id", "null"),
    "company_named": lambda network: changed(network, "focal_company_name", "null"),
}


@pytest.mark.parametrize("check", CORRUPTIONS)
def test_each_corruption_fails_its_integrity_check(network, check):
    with pytest.raises(DataQualityError, match=rf"^\d violations of {check}$"):
        audits.check_network_integrity(
            CORRUPTIONS[check](network), Settings(strict=True)
        )


def test_fee_models_exclude_holdout_month_from_training(frame):
    examples = [
        ("line", JULY, 100.0, 3.0),
        ("line", JULY, 300.0, 5.0),
        ("line", OCTOBER, 500.0, 17.0),
    ]
    examples += [
        ("flat", JULY, 0.1, 1.0),
        ("flat", JULY, 0.1, 2.0),
        ("flat", JULY, -5.0, 99.0),
    ]
    examples += [("late", OCTOBER, 1.0, 1.0)]
    rows_with_ids = [(str(row_id), *row) for row_id, row in enumerate(examples)]
    examples_df = frame(
        rows_with_ids, "id string, scheme string, fact_date date, x double, y double"
    )
    transactions_df = examples_df.selectExpr(
        "id as fact_id", "'deposit' as stream", "scheme", "fact_date", "x as gbp_amount"
    )
    fees_df = examples_df.selectExpr(
        "id as link_id", "'Deposit' as fee_type", "y as gbp_amount"
    )
    assert_same_rows(
        fit_fee_models(transactions_df, fees_df, test_from=OCTOBER).drop("stream"),
        [("line", 2, 1, 2.0, 0.01, 10.0, 13.0), ("flat", 2, 0, 1.5, 0.0, None, None)],
    )


def test_column_profile_handles_empty_tables_and_edge_case_values(frame):
    edge_case_rows = [
        ("", 0.0, None),
        ("x" * 80, -0.0, None),
        (None, None, None),
        ("", 0.0, None),
    ]
    tables = {
        "odd": frame(edge_case_rows, "a string, b double, c string"),
        "empty": frame([], "a string"),
    }
    assert_same_rows(
        columns.profile_columns(tables).drop("data_type"),
        [
            ("odd", "a", 4, 3, 25.0, 2, ", " + "x" * 68 + "…"),
            ("odd", "b", 4, 3, 25.0, 1, "0.0"),
            ("odd", "c", 4, 0, 100.0, 0, ""),
            ("empty", "a", 0, 0, 0.0, 0, ""),
        ],
    )
    assert_same_rows(
        columns.profile_columns_approx(tables),
        [
            ("odd", "a", 4, 3, 2),
            ("odd", "b", 4, 3, 1),
            ("odd", "c", 4, 0, 0),
            ("empty", "a", 0, 0, 0),
        ],
    )


def test_source_table_profiles_match_reference_counts(spark, medium_tables):
    exact = {
        row[:2]: row for row in profiling.column_profile(spark, medium_tables).collect()
    }
    approx = {
        row[:2]: row
        for row in profiling.column_profile_approx(spark, medium_tables).collect()
    }
    source_values = {
        (table, column): values
        for table in SHEETS
        for column, values in pq.read_table(table_path(medium_tables, table))
        .to_pydict()
        .items()
    }
    assert exact.keys() == approx.keys() == source_values.keys()
    for key, values in source_values.items():
        non_null = [value for value in values if value is not None]
        assert (
            (exact[key].row_count, exact[key].non_null)
            == approx[key][2:4]
            == (len(values), len(non_null))
        )
        assert exact[key].distinct_count == len(set(non_null))
        assert approx[key].approx_distinct == pytest.approx(
            len(set(non_null)), rel=0.03
        )
    assert exact["fees", "fee_date"].data_type == "timestamp"
    assert (
        len(
            set(exact["fees", "fee_id"].sample_values.split(", "))
            & set(source_values["fees", "fee_id"])
        )
        == 3
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, medium_tables):
    amounts = defaultdict(list)
    for fact in run_sql(
        medium_tables, sql.statement("shape_gbp_facts") + " ORDER BY gbp_amount"
    ):
        amounts[fact["stream"], fact["fact_date"].replace(day=1)].append(
            fact["gbp_amount"]
        )
    actual = {
        row[:2]: row
        for row in pricing.gbp_quantiles_approx(spark, medium_tables).collect()
    }
    assert actual.keys() == amounts.keys()
    for key, values in amounts.items():
        assert (actual[key].fact_count, actual[key].max_gbp) == (
            len(values),
            values[-1],
        )
        for column, probability in QUANTILES.items():
            lower_rank = bisect.bisect_left(values, actual[key][column]) / len(values)
            upper_rank = bisect.bisect_right(values, actual[key][column]) / len(values)
            assert (
                lower_rank < upper_rank
                and lower_rank - 0.005 <= probability <= upper_rank + 0.005
            )


def test_approx_distinct_counterparts_are_within_tolerance(spark, medium_tables):
    counterparts = defaultdict(set)
    txn_counts = defaultdict(int)
    for edge in run_sql(medium_tables, sql.statement("curated_edge")):
        for scope in (("group", edge["focal_group_id"]), ("network", "all")):
            for period in (f"{edge['month']:%Y-%m}", str(edge["year"])):
                counterparts[(*scope, period)].add(edge["counterpart_id"])
                txn_counts[(*scope, period)] += edge["txn_count"]
    actual = {
        row[:3]: row
        for row in network_queries.distinct_counterparts_approx(
            spark, medium_tables
        ).collect()
    }
    assert {key: row.txn_count for key, row in actual.items()} == txn_counts
    for key, counterpart_ids in counterparts.items():
        assert actual[key].approx_counterparts == pytest.approx(
            len(counterpart_ids), rel=0.03
        )
