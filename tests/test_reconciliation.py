"""Tests for the cost of publishing and reconciling a month with many facts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from flowledger import Drop, Warehouse, build_warehouse
from flowledger.plans import gold
from flowledger.plans.publishing import EDGE_LAYOUT
from flowledger.reports import reconciliation
from tests.comparing import assert_same_rows
from tests.drops import DIMENSIONS, fee, transaction, write_source_tables


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    deposits = [transaction(f"T{i}", 2.0) for i in range(1000)]
    deposits += [
        deposits[0],
        transaction("held", None),
        transaction("lost", 8.0, day="2025-07-20", company="C9"),
    ]
    deposits += [
        transaction(f"M{month}", 2.0, day=f"2025-{month:02}-10") for month in (8, 9)
    ]
    fees = [fee(f"F{i}", f"T{i}", 0.5) for i in range(1000)]
    base_dir = tmp_path_factory.mktemp("built")
    warehouse = Warehouse(spark, base_dir / "out")
    build_warehouse(
        Drop(
            spark,
            write_source_tables(
                base_dir / "in", **DIMENSIONS, deposits=deposits, fees=fees
            ),
        ),
        warehouse,
    )
    return warehouse


def test_reconciliation_computes_month_labels_after_aggregation(
    spark, warehouse, monkeypatch
):
    original_month_label = reconciliation.month_label
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda label: call_count.add(1) or label, "string"
    ).asNondeterministic()
    monkeypatch.setattr(
        reconciliation,
        "month_label",
        lambda day: counting_udf(original_month_label(day)),
    )
    expected = [
        ("deposit", "2025-07", 1003, 0, 1, 1, 1001, 1, 1000, 2008.0, 8.0, 2000.0, True),
        ("deposit", "2025-08", 1, 0, 0, 0, 1, 0, 1, 2.0, 0.0, 2.0, True),
        ("deposit", "2025-09", 1, 0, 0, 0, 1, 0, 1, 2.0, 0.0, 2.0, True),
        ("fee", "all", 1000, 0, 0, 0, 1000, 0, None, 500.0, 0.0, 500.0, True),
    ]
    assert_same_rows(reconciliation.reconcile_by_month(warehouse), expected)
    assert 0 < call_count.value < 100


def test_edges_dictionary_encode_group_ids_but_not_counterpart_ids(warehouse):
    snapshot = warehouse.snapshot()
    replicated_df = (
        snapshot.read(gold.EDGE_TABLE)
        .selectExpr("*", "explode(sequence(1, 100)) as copy")
        .drop("copy")
    )
    snapshot.write(gold.EDGE_TABLE, replicated_df, EDGE_LAYOUT)
    file = (
        snapshot.read(gold.EDGE_TABLE)
        .inputFiles()[0]
        .removeprefix("file://")
        .replace("%3D", "=")
    )
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    dictionary_encoded = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert (
        "focal_group_id" in dictionary_encoded
        and not {"counterpart_id", "gbp_volume"} & dictionary_encoded
    )
