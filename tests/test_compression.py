"""Tests for the compression codec of the warehouse's Parquet files."""

import pyarrow.parquet as pq
import pytest

from flowledger import Warehouse


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_codec_defaults_to_zstd_unless_set_in_session(
    spark, configured, tmp_path, chosen, codec
):
    warehouse = Warehouse(spark, tmp_path)
    with configured(chosen):
        warehouse.write("raw.number", spark.range(1000))
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    } == {codec}
    assert warehouse.read("raw.number").distinct().count() == 1000
