"""Tests that compaction rewrites files without changing their rows."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokehouse.sources.compaction import bronze_compaction, compact
from spokehouse.sources.feeds import SALES_FEED
from spokehouse.storage.files import Folder
from spokehouse.storage.plain_folder import PlainFolder
from spokehouse.storage.scratch import Workspace
from tests.comparison import assert_rows_equal, query_specifications
from tests.feeds import deliver, make_sale
from tests.running import SimulatedCrash, crash, make_crashing_move

TARGET_FILE_BYTES = 20_000


@pytest.mark.parametrize(
    "stop", ["before the record", "between files", "before discarding"]
)
def test_compaction_recovers_from_crash_and_later_runs_are_incremental(
    spark, monkeypatch, stop
):
    workspace = Workspace(spark, "test")
    lake_dir = workspace.path.removeprefix("file:")
    folder = PlainFolder(spark, SALES_FEED.path(lake_dir))
    for day in range(1, 29):
        rows = [
            make_sale(day, f"2025-{month:02}-{day:02}", "SO1", 1.0)
            for month in (1, 2, 2)
        ]
        deliver(lake_dir, SALES_FEED.name, rows)
    original_rows = spark.read.parquet(folder.path).collect()

    crash_points = {"before the record": (".json", 0), "between files": (".parquet", 1)}
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        if stop in crash_points:
            patch.setattr(Folder, "move", make_crashing_move(*crash_points[stop]))
        compact(folder, SALES_FEED, crash, TARGET_FILE_BYTES)
    compact(folder, SALES_FEED, workspace.remove, TARGET_FILE_BYTES)
    assert_rows_equal(spark.read.parquet(folder.path), original_rows)

    def get_file_month(file_name: str) -> int:
        timestamps = pq.read_table(Path(SALES_FEED.path(lake_dir), file_name))[
            "extracted_at"
        ].to_pylist()
        (month,) = {timestamp.month for timestamp in timestamps}
        return month

    file_sizes = folder.files()
    small_files_per_month = Counter(
        get_file_month(name)
        for name, size in file_sizes.items()
        if size < TARGET_FILE_BYTES / 4
    )
    assert max(small_files_per_month.values(), default=0) <= 1
    compact(folder, SALES_FEED, crash, TARGET_FILE_BYTES)
    assert folder.files() == file_sizes

    january_files = {name for name in file_sizes if get_file_month(name) == 1}
    deliver(lake_dir, SALES_FEED.name, [make_sale(99, "2025-02-28", "SO2", 1.0)])
    compact(folder, SALES_FEED, workspace.remove, TARGET_FILE_BYTES)
    assert {
        name for name in folder.files() if get_file_month(name) == 1
    } == january_files
    assert spark.read.parquet(folder.path).count() == len(original_rows) + 1


@pytest.mark.parametrize("feeds", ["odd_dir", "empty_dir"])
def test_bronze_compaction_preserves_all_feed_rows(spark, request, feeds):
    monthly_stats_sql = """
        SELECT table_name, date_trunc('month', extracted_at)::DATE, count(*),
            count(DISTINCT cdc_lsn), max(landed_at), 1
        FROM feed_rows GROUP BY ALL
    """
    feed_dir = request.getfixturevalue(feeds)
    actual_df = bronze_compaction(spark, feed_dir).drop("total_bytes")
    assert_rows_equal(actual_df, query_specifications(feed_dir, monthly_stats_sql))
