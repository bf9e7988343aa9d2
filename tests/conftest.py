import os
from functools import partial

import pytest

from flowledger.session import build_session, override_session_settings
from flowledger.sources.scratch import create_small_dataframe
from flowledger.sources.tables import SCHEMAS, schema_to_ddl


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # The test tables are too small to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def messages(frame):
    """Return a factory that builds a source table DataFrame (the payment feed by default) from dict rows."""

    def build_df(rows: list[dict], table: str = "payment_feed"):
        return frame(
            [[row.get(column) for column in SCHEMAS[table]] for row in rows],
            schema_to_ddl(SCHEMAS[table]),
        )

    return build_df


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager factory that temporarily overrides session settings."""
    return partial(override_session_settings, spark)


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch):
    """Lower the broadcast and skew thresholds to force the large-table code paths."""
    monkeypatch.setattr("flowledger.operators.joins.BROADCAST_BYTE_LIMIT", -1)
    monkeypatch.setattr("flowledger.operators.asof.WHOLE_SERIES_POINT_LIMIT", -1)
    monkeypatch.setattr("flowledger.operators.keys.HOT_KEY_ROWS", 2)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("nothing_fits_a_broadcast")
