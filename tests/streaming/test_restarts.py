"""Streams end the same for any order of deliveries, and across stops at the worst moments."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from spokehouse.jobs import STREAMS
from spokehouse.sources.feeds import (
    BATCH_BYTES_SETTING,
    LOCATION_FEED,
    SALES_FEED,
    read_feed,
)
from spokehouse.storage.batches import StreamMismatchError
from spokehouse.storage.table import Table
from spokehouse.streaming.landing import land_feeds
from tests.comparison import assert_rows_equal
from tests.feeds import make_change, deliver, generate_dirty_feeds, make_sale
from tests.running import crash, get_warehouse_path

# Each stream with the specification of the table that it keeps.
SPECIFICATIONS = {
    "distinct_sales": "stream_sales_dedup",
    "customers": "stream_customer_changes",
    "country_history": "stream_country_history",
    "location_matches": "stream_crm_erp_match",
    "order_lines": "stream_sales_upsert",
    "sales_replica": "sales_apply_changes",
    "enriched_orders": "stream_orders_enriched",
    "daily_revenue": "stream_daily_revenue",
    "monthly_revenue": "monthly_revenue_incremental",
    "sales_quality": "stream_quality_windows",
}


def test_a_stop_between_a_summary_and_its_lines_counts_nothing_twice(
    warehouse, tmp_path, monkeypatch
):
    inbox = str(tmp_path / "inbox")
    commit = Table.commit
    deliver(inbox, SALES_FEED.name, [make_sale(1, "2024-01-06", "SO1", 10.0)])
    STREAMS["daily_revenue"](warehouse, inbox)

    def commit_only_the_summary(table: Table, *arguments) -> None:
        (crash if table.path.endswith("_lines") else commit)(table, *arguments)

    deliver(inbox, SALES_FEED.name, [make_sale(2, "2024-01-07", "SO1", 25.0)])
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Table, "commit", commit_only_the_summary)
        STREAMS["daily_revenue"](warehouse, inbox)
    assert_rows_equal(
        STREAMS["daily_revenue"](warehouse, inbox).drop("order_date"), [(1, 1, 25)]
    )


def test_feeds_land_unchanged_independently_and_however_old_a_file_is(
    spark, warehouse, tmp_path
):
    inbox = str(tmp_path / "inbox")
    rows = generate_dirty_feeds()[SALES_FEED.name]
    deliver(inbox, SALES_FEED.name, rows[::2])
    land_feeds(warehouse, inbox)

    written_long_ago = deliver(inbox, SALES_FEED.name, rows[1::2])
    os.utime(written_long_ago, (1, 1))
    deliver(inbox, LOCATION_FEED.name, [make_change(1, "2024-01-01", cid="KD-1")])
    land_feeds(warehouse, inbox)
    for feed in (SALES_FEED, LOCATION_FEED):
        landed = spark.read.parquet(feed.path(warehouse.bronze_dir))
        delivered = read_feed(spark, inbox, feed)
        assert landed.dtypes == delivered.dtypes
        assert_rows_equal(landed, delivered.collect())

    files = set(get_warehouse_path(warehouse).glob("bronze/**/*"))
    land_feeds(warehouse, inbox)
    assert set(get_warehouse_path(warehouse).glob("bronze/**/*")) == files


@pytest.mark.parametrize("stream", ["order_lines", "distinct_sales", "bronze"])
def test_a_stream_on_a_new_checkpoint_is_refused(
    warehouse, tmp_path, monkeypatch, stream
):
    inbox = str(tmp_path / "inbox")
    deliver(inbox, SALES_FEED.name, [make_sale(1, "2024-01-06", "SO1", 10.0)])
    STREAMS[stream](warehouse, inbox)
    deliver(inbox, SALES_FEED.name, [make_sale(2, "2024-01-07", "SO2", 10.0)])
    for module in ("sales", "landing"):
        name = f"spokehouse.streaming.{module}.checkpoint_of"
        monkeypatch.setattr(name, lambda *_: str(tmp_path / "new"))
    with pytest.raises(
        (StreamMismatchError, StreamingQueryException), match="was filled"
    ):
        STREAMS[stream](warehouse, inbox)


def test_a_backlog_is_taken_in_bounded_batches(warehouse, tmp_path, configure):
    configure({BATCH_BYTES_SETTING: 1})
    for lsn in range(2):
        deliver(
            tmp_path / "inbox",
            SALES_FEED.name,
            [make_sale(lsn, "2024-01-06", f"SO{lsn}", 10.0)],
        )
    assert STREAMS["order_lines"](warehouse, str(tmp_path / "inbox")).count() == 2
    assert len(warehouse.table("silver", "streamed_order_lines").versions()) == 2
