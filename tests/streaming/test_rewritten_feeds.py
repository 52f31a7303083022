"""Tests that a stream processes each row exactly once when its feed is compacted between runs."""

from functools import partial

import pytest

from spokehouse.sources.compaction import compact
from spokehouse.sources.feeds import SALES_FEED
from spokehouse.storage.plain_folder import PlainFolder
from spokehouse.storage.scratch import Workspace
from spokehouse.streaming.inbox import RewrittenFeedError
from spokehouse.streaming.landing import land_feed
from spokehouse.streaming.sales import follow_order_lines
from tests.comparison import assert_rows_equal
from tests.feeds import deliver, make_sale
from tests.running import SimulatedCrash, crash, delete_checkpoint_commit


class Lake:
    def __init__(self, spark):
        self.workspace = Workspace(spark, "test")
        self.path = self.workspace.path.removeprefix("file:")
        self.folder = PlainFolder(spark, SALES_FEED.path(self.path))

    def deliver(self, lsn: int, day: str) -> None:
        deliver(self.path, SALES_FEED.name, [make_sale(lsn, day, f"SO{lsn}", 10.0)])

    def compact(self, delete_fn=None) -> None:
        compact(self.folder, SALES_FEED, delete_fn or self.workspace.remove)


def test_compacted_lines_are_not_loaded_twice(spark, warehouse):
    lake = Lake(spark)
    lake.deliver(1, "2025-01-01")
    follow_order_lines(warehouse, lake.path)
    lake.compact()
    lake.deliver(2, "2025-01-02")
    order_lines_df = follow_order_lines(warehouse, lake.path)
    assert_rows_equal(
        order_lines_df.select("sales_order_id", "sales_amount"),
        [("SO1", 10), ("SO2", 10)],
    )


def test_new_rows_are_loaded_exactly_once_after_multiple_compactions(spark, warehouse):
    lake = Lake(spark)
    run_stream = partial(land_feed, warehouse, lake.path, SALES_FEED)
    lake.deliver(1, "2025-01-01")
    lake.compact()
    run_stream()
    for lsn in (2, 3):
        lake.deliver(lsn, f"2025-01-0{lsn}")
        lake.compact()
    run_stream()
    delete_checkpoint_commit(warehouse, 1)
    run_stream()
    lake.deliver(4, "2025-01-04")
    assert_rows_equal(run_stream().select("cdc_lsn"), [(1,), (2,), (3,), (4,)])


def test_stream_fails_when_compaction_makes_progress_ambiguous(spark, warehouse):
    lake = Lake(spark)
    run_stream = partial(land_feed, warehouse, lake.path, SALES_FEED)
    lake.deliver(2, "2025-01-02")
    run_stream()
    lake.deliver(1, "2025-01-01")
    with pytest.raises(SimulatedCrash):
        lake.compact(crash)
    with pytest.raises(RewrittenFeedError, match="cut short"):
        run_stream()
    lake.compact()
    with pytest.raises(RewrittenFeedError, match="catch up before a rewrite"):
        run_stream()
