import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from flowledger.errors import WriteConflictError, UnpublishedTableError
from flowledger.session import get_checkpoint_dir, run_concurrently
from flowledger.sources.files import HadoopPath
from flowledger.sources.scratch import spool
from flowledger.sources.stored import StorageLayout
from flowledger.sources.warehouse import (
    LAYERS,
    MANIFEST_FILE,
    MANIFEST_LOCK_FILE,
    Warehouse,
)
from tests.comparing import assert_same_rows

SCHEMA = "month string, id int"
BY_MONTH = StorageLayout(["month"])
ROWS = [("07", 1), ("08", 2), ("09", 3)]


@pytest.fixture
def warehouse(spark, frame, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.write("raw.t", frame(ROWS, SCHEMA), BY_MONTH, total="sum(id)") == {
        "rows": 3,
        "total": 6,
    }
    return warehouse


@pytest.fixture
def failing(frame):
    df = frame([("08", 9)], SCHEMA).repartition(2)
    return df.selectExpr("month", "if(id = 9, raise_error('disk full'), id) as id")


def test_create_layers_is_idempotent(warehouse, tmp_path):
    for _ in range(2):
        warehouse.create_layers()
    assert {path.name for path in tmp_path.iterdir()} == {
        *LAYERS,
        MANIFEST_FILE,
        MANIFEST_LOCK_FILE,
    }
    assert warehouse.tables() == ["raw.t"]


def test_write_overwrites_full_table_even_in_dynamic_overwrite_mode(
    warehouse, frame, configured
):
    with configured({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.write("raw.t", frame([], SCHEMA), BY_MONTH)
    assert warehouse.read("raw.t").dtypes == [("month", "string"), ("id", "int")]
    assert warehouse.read("raw.t").isEmpty()


def test_write_overwrites_or_clears_only_specified_partitions(warehouse, frame):
    warehouse.write("raw.t", frame([("08", 20)], SCHEMA), BY_MONTH, ["08", "09", "10"])
    assert_same_rows(warehouse.read("raw.t"), [("07", 1), ("08", 20)])


@pytest.mark.parametrize("slices", [None, ["08"]])
def test_failed_write_preserves_existing_table_and_does_not_publish_new_table(
    warehouse, failing, slices
):
    for table in ("raw.t", "raw.new"):
        with pytest.raises(Exception, match="disk full"):
            warehouse.write(table, failing, BY_MONTH, slices)
    assert_same_rows(warehouse.read("raw.t"), ROWS)
    with pytest.raises(UnpublishedTableError):
        warehouse.read("raw.new")


def test_transaction_reads_own_writes_and_commits_atomically(warehouse, frame):
    snapshot_df = warehouse.read("raw.t")
    with warehouse.transaction() as txn:
        txn.write("raw.t", txn.read("raw.t").filter("id > 1"), BY_MONTH)
        with txn.transaction() as nested_txn:
            nested_txn.write("live.t", nested_txn.read("raw.t", ["09"]))
        with pytest.raises(InterruptedError), txn.transaction() as failed_txn:
            failed_txn.write("live.t", frame([], SCHEMA))
            raise InterruptedError
        assert warehouse.tables() == ["raw.t"] and warehouse.read("raw.t").count() == 3
    assert_same_rows(
        warehouse.read("raw.t").union(warehouse.read("live.t")), [*ROWS[1:], ROWS[2]]
    )
    assert_same_rows(snapshot_df, ROWS)
    assert [directory.rpartition("/")[0] for directory in warehouse.unused()] == [
        "live/t",
        "raw/t",
    ]


def test_transaction_conflicts_only_when_accessed_table_changes(warehouse, frame):
    with warehouse.transaction() as txn:
        txn.append("raw.t", frame([("07", 4)], SCHEMA), BY_MONTH)
        warehouse.write("live.other", frame(ROWS, SCHEMA))
    with pytest.raises(
        WriteConflictError, match="raw.t"
    ), warehouse.transaction() as txn:
        txn.write("live.copy", txn.read("raw.t"))
        warehouse.append("raw.t", frame([("07", 5)], SCHEMA), BY_MONTH)
    assert warehouse.tables() == ["raw.t", "live.other"]
    assert_same_rows(warehouse.read("raw.t", ["07"]), [("07", 1), ("07", 4), ("07", 5)])


@pytest.mark.parametrize(
    "mounted_schemes", [("file",), ()], ids=["mounted", "through hadoop"]
)
@pytest.mark.parametrize("rivals_note", ["theirs", "ours"])
def test_commit_waits_for_lock_and_preserves_concurrent_write(
    spark, monkeypatch, mounted_schemes, rivals_note
):
    monkeypatch.setattr("flowledger.sources.files.MOUNTED_SCHEMES", mounted_schemes)
    warehouse = Warehouse(spark)
    exit_stack = ExitStack()
    txn = exit_stack.enter_context(warehouse.transaction())
    txn.enter({"ours": {"runs": txn.entry("ours").get("runs", 0) + 1}})
    with ThreadPoolExecutor() as pool, HadoopPath(
        spark, f"{warehouse.root}/{MANIFEST_LOCK_FILE}"
    ).locked():
        commit_future = pool.submit(exit_stack.close)
        assert wait([commit_future], timeout=0.5).not_done
        HadoopPath(spark, f"{warehouse.root}/{MANIFEST_FILE}").write_json(
            {rivals_note: {"runs": 7}}
        )
    assert isinstance(commit_future.exception(), WriteConflictError) == (
        rivals_note == "ours"
    )
    assert warehouse.manifest() == {"ours": {"runs": 1}} | {rivals_note: {"runs": 7}}


def test_lock_on_mounted_warehouse_is_released_when_holder_is_killed(warehouse):
    script = "import fcntl, sys; fcntl.flock(held := open(sys.argv[1], 'a'), fcntl.LOCK_EX); print(flush=True); input()"
    command = [sys.executable, "-c", script, f"{warehouse.root}/{MANIFEST_LOCK_FILE}"]
    with ThreadPoolExecutor() as pool, subprocess.Popen(
        command, stdin=subprocess.PIPE, stdout=subprocess.PIPE
    ) as lock_holder:
        lock_holder.stdout.readline()
        assert wait(
            [pool.submit(warehouse.enter, {"ours": {"runs": 1}})], timeout=0.5
        ).not_done
        lock_holder.kill()
    assert warehouse.entry("ours") == {"runs": 1}


def test_stale_lock_fails_writes_with_lock_file_name_but_allows_reads(
    spark, monkeypatch
):
    monkeypatch.setattr("flowledger.sources.files.MOUNTED_SCHEMES", ())
    monkeypatch.setattr("flowledger.sources.files.LOCK_PATIENCE_SECONDS", 0)
    warehouse = Warehouse(spark)
    warehouse.enter({"ours": {"runs": 1}})
    stale_lock = HadoopPath(spark, f"{warehouse.root}/{MANIFEST_LOCK_FILE}")
    stale_lock.write_bytes(b"")
    with pytest.raises(WriteConflictError, match=MANIFEST_LOCK_FILE):
        warehouse.enter({"ours": {"runs": 2}})
    assert stale_lock.exists() and warehouse.entry("ours") == {"runs": 1}


def test_registered_tables_are_queryable_with_sql(spark, warehouse, frame):
    warehouse.write("raw.t", frame(ROWS[:1], SCHEMA), BY_MONTH, ["07"])
    warehouse.write("curated.empty", frame([], SCHEMA), BY_MONTH)
    for _ in range(2):
        assert warehouse.register_tables() == ["raw.t", "curated.empty"]
    assert_same_rows(
        spark.sql(
            "select month, id from raw.t union all select month, id from curated.empty"
        ),
        ROWS,
    )


def test_register_tables_does_not_overwrite_other_warehouse_catalog_entry(spark, frame):
    first, second = Warehouse(spark), Warehouse(spark)
    first.write("core.contested", frame(ROWS, SCHEMA))
    second.write("core.contested", frame([], SCHEMA))
    first.register_tables()
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        second.register_tables()
    assert_same_rows(spark.table("core.contested"), ROWS)


@pytest.mark.parametrize(
    "mounted_schemes", [("file",), ()], ids=["mounted", "through hadoop"]
)
def test_progress_file_recovers_from_interrupted_writes(
    spark, tmp_path, monkeypatch, mounted_schemes
):
    monkeypatch.setattr("flowledger.sources.files.MOUNTED_SCHEMES", mounted_schemes)
    final_path = tmp_path / "new folder" / "progress"
    temp_path = tmp_path / "new folder" / "progress.draft"
    progress_file = HadoopPath(spark, final_path)
    assert progress_file.read_json() is None
    for batch_id in (1, 2):
        progress_file.write_json({"batch": batch_id})

    final_path.rename(temp_path)
    assert progress_file.read_json() == {"batch": 2}

    progress_file.write_json({"batch": 3})
    # Simulate a partially written temp file.
    temp_path.write_text('{"bat')
    assert progress_file.read_json() == {"batch": 3}
    final_path.unlink()
    assert progress_file.read_json() is None


def test_spool_writes_to_shared_checkpoint_dir(spark, frame):
    df = spool(frame(ROWS, SCHEMA))
    assert_same_rows(df, ROWS)
    file_path = Path(df.inputFiles()[0].removeprefix("file:"))
    assert file_path.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_run_concurrently_preserves_result_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: 1, lambda: sc.getLocalProperty("spark.jobGroup.id")
        ) == [1, "nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
