"""Tests for registering feeds as external tables and reporting their file metadata."""

from pathlib import Path

import pyarrow.dataset as ds
import pytest

from spokehouse.sources.feeds import FEED_COLUMNS, FEEDS
from spokehouse.sources.registration import bronze_register_tables
from spokehouse.storage.catalog import register_external
from tests.comparison import assert_rows_equal


def read_feed_file_metadata(feed_dir: str) -> list[tuple]:
    metadata = []
    for feed in FEEDS:
        dataset = ds.dataset(feed.path(feed_dir))
        file_sizes = [Path(file).stat().st_size for file in dataset.files]
        stats = dataset.count_rows(), len(file_sizes), sum(file_sizes)
        for position, name in enumerate(dataset.schema.names, start=1):
            data_type = (feed.columns | FEED_COLUMNS)[name].replace(
                "timestamp_ntz", "timestamp"
            )
            metadata.append((feed.name, name, position, data_type, *stats))
    return metadata


def test_reregistering_at_same_or_new_location_reports_metadata_and_preserves_files(
    spark, odd_dir, empty_dir, small_dir
):
    expected = {
        path: read_feed_file_metadata(path) for path in (odd_dir, empty_dir, small_dir)
    }
    for feed_dir in (odd_dir, odd_dir, empty_dir, small_dir):
        assert_rows_equal(bronze_register_tables(spark, feed_dir), expected[feed_dir])
    assert read_feed_file_metadata(odd_dir) == expected[odd_dir]


def test_registration_does_not_replace_managed_table(spark, warehouse, odd_dir):
    table_name = f"{warehouse.schema('bronze')}.precious"
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        register_external(spark, table_name, FEEDS[0].path(odd_dir))
    assert spark.table(table_name).count() == 3
