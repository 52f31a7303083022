"""Tests that incremental load cost scales with batch size rather than stored history."""

import os
import uuid
from datetime import datetime

import pytest

from spokehouse.audits.loads import upsert_conflicts
from spokehouse.plans import silver
from spokehouse.plans.incremental import load_increment
from spokehouse.plans.runs import Run
from spokehouse.storage.scratch import Workspace
from spokehouse.storage.warehouse import Warehouse
from tests.comparison import assert_rows_equal
from tests.feeds import make_change, deliver, make_sale
from tests.running import make_warehouse

DAILY_RUNS = [Run(datetime(2025, 1, day, 6)) for day in (1, 2, 3)]

ROW_FACTORIES = {
    silver.SALES: lambda lsn, day, key: make_sale(lsn, day, f"SO{key:07}", 10.0),
    silver.CUSTOMERS: lambda lsn, day, key: make_change(lsn, day, cst_id=str(key)),
}


def measure_row_io(spark, job) -> list[int]:
    """Run a job and return the number of rows read, shuffled and written."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    job()
    sc.setJobGroup("", "")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages early in long sessions. They ran no tasks, so are safe to omit.
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    completed_tasks = sum(
        status_store.job(job_id).numCompletedTasks() for job_id in job_ids
    )
    assert sum(stage.numCompleteTasks() for stage in stages) == completed_tasks
    stage_metrics = [
        (s.inputRecords(), s.shuffleWriteRecords(), s.outputRecords()) for s in stages
    ]
    return list(map(sum, zip(*stage_metrics)))


@pytest.mark.parametrize(
    "model, new_keys",
    [(silver.SALES, 100), (silver.CUSTOMERS, 100), (silver.SALES, 10_000)],
    ids=["sales", "customers", "many sales"],
)
def test_incremental_load_io_does_not_scale_with_history_size(
    spark, tmp_path, like_a_cluster, model, new_keys
):
    def measure_load_io(history_size: int) -> list[int]:
        base_dir = tmp_path / str(history_size)
        make_row = ROW_FACTORIES[model]
        warehouse = make_warehouse(spark, base_dir)
        deliver(
            base_dir,
            model.feed.name,
            [make_row(key, "2025-01-01", key) for key in range(history_size)],
        )
        load_increment(warehouse, str(base_dir), model, DAILY_RUNS[0])

        # Update five keys spread across the history and the 50 most recent, and insert new keys.
        keys = [
            *range(history_size // 10, history_size, history_size // 5),
            *range(history_size - 50, history_size + new_keys),
        ]
        deliver(
            base_dir,
            model.feed.name,
            [make_row(history_size + key, "2025-01-02", key) for key in keys],
        )
        row_io = measure_row_io(
            spark,
            lambda: load_increment(warehouse, str(base_dir), model, DAILY_RUNS[1]),
        )
        commit_metadata = model.table(warehouse).current().notes
        assert (commit_metadata["rows_removed"], commit_metadata["rows_inserted"]) == (
            55,
            55 + new_keys,
        )
        assert (
            commit_metadata["rows_stored"]
            == model.table(warehouse).read().count()
            == history_size + new_keys
        )
        return row_io

    small_table_io = measure_load_io(20_000)
    large_table_io = measure_load_io(200_000)
    assert all(
        0 < scaled < 1.3 * baseline
        for baseline, scaled in zip(small_table_io, large_table_io)
    )
    assert large_table_io[-1] == 55 + new_keys


def test_skips_processed_files_but_loads_late_files_with_old_mtime(warehouse, tmp_path):
    def load_and_get_order_ids(run: Run) -> set[str]:
        load_increment(warehouse, str(tmp_path), silver.SALES, run)
        return {
            row.sales_order_id for row in silver.SALES.table(warehouse).read().collect()
        }

    def overwrite_with_fixed_mtime(content: bytes) -> None:
        processed_file.write_bytes(content)
        os.utime(processed_file, (100, 100))

    processed_file = deliver(
        tmp_path, "sales_info", [make_sale(1, "2025-01-01", "SO1", 1.0)]
    )
    overwrite_with_fixed_mtime(original_bytes := processed_file.read_bytes())
    assert load_and_get_order_ids(DAILY_RUNS[0]) == {"SO1"}
    # Corrupt the processed file so that any attempt to reread it fails.
    overwrite_with_fixed_mtime(bytes(len(original_bytes)))
    deliver(tmp_path, "sales_info", [make_sale(2, "2025-01-02", "SO2", 1.0)])
    assert load_and_get_order_ids(DAILY_RUNS[1]) == {"SO1", "SO2"}

    overwrite_with_fixed_mtime(original_bytes)
    os.utime(
        deliver(tmp_path, "sales_info", [make_sale(3, "2025-01-03", "SO3", 1.0)]),
        (1, 1),
    )
    assert load_and_get_order_ids(DAILY_RUNS[2]) == {"SO1", "SO2", "SO3"}


def test_upsert_conflicts_are_reported_after_old_versions_expire(spark, tmp_path):
    workspace = Workspace(spark, "test")
    warehouse = Warehouse.scratch(spark, workspace.path)
    for run_number, run in enumerate(DAILY_RUNS[:2], start=1):
        deliver(
            tmp_path,
            "sales_info",
            [make_sale(run_number, f"2025-01-0{run_number}", "SO1", 1.0)] * run_number,
        )
        load_increment(warehouse, str(tmp_path), silver.SALES, run)
    table = silver.SALES.table(warehouse)
    table.replace(table.read())
    for path in table.superseded():
        workspace.remove(path)
    conflicts_df = upsert_conflicts(spark, warehouse.root)
    assert_rows_equal(conflicts_df, [("sales_info", DAILY_RUNS[1].time, "SO1", 1, 2)])
