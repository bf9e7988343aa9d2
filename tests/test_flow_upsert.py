"""Tests the shuffle cost of upserting a few deltas into a month partition that already has many flows."""

from flowledger import Warehouse
from flowledger.operators.flows import MEASURES, with_provenance
from flowledger.plans import gold
from flowledger.streaming import upsert
from tests.comparing import assert_same_rows
from tests.watching import count_shuffled_rows


def test_unchanged_flows_are_not_shuffled(spark, frame, tmp_path, monkeypatch):
    def make_flows(rows):
        return frame(
            rows,
            "counterpart_id string, gbp_volume double, txn_count long, gbp_fee_revenue double",
        ).selectExpr(
            "'G1' as focal_group_id",
            "'C1' as focal_company_id",
            "counterpart_id",
            "false as counterpart_is_group",
            "'inflow' as direction",
            "date'2025-07-01' as month",
            *MEASURES,
        )

    monkeypatch.setattr(upsert, "publish_network", lambda *_: None)
    warehouse = Warehouse(spark, tmp_path / "out")
    existing_rows = [(f"P{i}", 10.0, 1, 0.0) for i in range(3000)]
    warehouse.write(
        gold.FLOW_TABLE, with_provenance(make_flows(existing_rows)), gold.BY_MONTH
    )
    delta_df = make_flows(
        [
            ("P0", -10.0, -1, 0.0),
            ("P1", 5.0, 1, 0.0),
            ("P1", 0.0, 0, 0.5),
            ("new", 7.0, 1, 0.0),
        ]
    )
    deltas = [upsert.FlowDeltas(delta_df, ["2025-07-01"], may_end_flows=True)]
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: upsert.update_network(warehouse, deltas), tmp_path / "log"
    )
    expected_df = make_flows(
        [("P1", 15.0, 2, 0.5), ("new", 7.0, 1, 0.0), *existing_rows[2:]]
    )
    columns = [*expected_df.columns, "array_join(source, ',')"]
    assert_same_rows(
        warehouse.read(gold.FLOW_TABLE).selectExpr(*columns),
        with_provenance(expected_df).selectExpr(*columns),
    )
    assert shuffled_row_count < 100
