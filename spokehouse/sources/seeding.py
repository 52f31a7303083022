"""Initial load of the feeds from CSV exports, so a warehouse can be built before any sync runs.

Every record becomes an insert. Exports that match no feed, and directories that already contain
feeds from another source, are rejected before anything is written. To resume an interrupted load,
rerun it with the same timestamp.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from spokehouse.functions.dates import timestamp_literal
from spokehouse.operators.frames import labelled_union
from spokehouse.operators.ordered import add_surrogate_key
from spokehouse.session import parallel_map
from spokehouse.sources.csv_exports import (
    LOADED,
    Exports,
    FileMapError,
    load_declared,
    read_archived_lines,
)
from spokehouse.sources.feeds import FEED_COLUMNS, FEEDS, INSERT, Feed
from spokehouse.storage.plain_folder import PlainFolder
from spokehouse.storage.scratch import new_scratch_dir
from spokehouse.storage.warehouse import Warehouse

FEED_NAMES = [feed.name for feed in FEEDS]

# Starting log sequence number (LSN) for seeded rows, so every real change sorts after them.
FIRST_SEEDED_POSITION = -(2**62)

_MAX_FILES_IN_ERROR = 10


def filter_feed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the exported lines that belong to a known feed."""
    return lines_df.filter(col("table_name").isin(FEED_NAMES))


def seed_feeds(
    warehouse: Warehouse, lines_df: DataFrame, feed_dir: str, time: datetime
) -> DataFrame:
    """Seed the feeds with valid records, and quarantine invalid records in the warehouse.

    Returns the number of records per table and ``load_status``.
    """
    pending = _get_pending_feeds(lines_df, feed_dir, time)
    load_results = parallel_map(
        warehouse.spark, lambda feed: load_declared(warehouse, lines_df, feed), FEEDS
    )
    records_by_feed = dict(zip(FEED_NAMES, load_results))
    is_loaded = col("load_status") == LOADED
    _seed(
        warehouse.spark,
        pending,
        lambda feed: records_by_feed[feed.name].filter(is_loaded),
        time,
    )
    statuses = {name: df.select("load_status") for name, df in records_by_feed.items()}
    status_groups = labelled_union(statuses, "table_name").groupBy(
        "table_name", "load_status"
    )
    return status_groups.agg(count("*").alias("row_count"))


def seed_feeds_leniently(lines_df: DataFrame, feed_dir: str, time: datetime) -> None:
    """Seed every record without extra fields, using null for missing or unparseable values."""
    pending = _get_pending_feeds(lines_df, feed_dir, time)
    _seed(lines_df.sparkSession, pending, Exports(lines_df).as_declared, time)


def _get_pending_feeds(
    lines_df: DataFrame, feed_dir: str, time: datetime
) -> dict[Feed, PlainFolder]:
    unmatched_df = lines_df.filter(
        ~coalesce(col("table_name").isin(FEED_NAMES), lit(False))
    )
    if files := unmatched_df.select("file_name").distinct().take(_MAX_FILES_IN_ERROR):
        raise FileMapError(
            f"no feed takes {', '.join(sorted(name for (name,) in files))}"
        )
    pending = {}
    for feed in FEEDS:
        folder = PlainFolder(lines_df.sparkSession, feed.path(feed_dir))
        if folder.noted("seeded_at") == time.isoformat():
            folder.finish()
        elif folder.exists():
            raise FileExistsError(f"{feed_dir} already holds {feed.name}")
        else:
            pending[feed] = folder
    return pending


def _seed(
    spark: SparkSession,
    folders: dict[Feed, PlainFolder],
    get_records: Callable[[Feed], DataFrame],
    time: datetime,
) -> None:
    def write_feed(feed: Feed) -> None:
        order_by = ["file_name", "line_no"]
        inserts_df = add_surrogate_key(
            get_records(feed), order_by, "cdc_lsn", FIRST_SEEDED_POSITION
        ).withColumns(
            {
                "cdc_op": lit(INSERT),
                "extracted_at": timestamp_literal(time),
                "landed_at": timestamp_literal(time),
            }
        )
        staged = folders[feed].stage(
            inserts_df.select(*feed.columns, *FEED_COLUMNS).write
        )
        folders[feed].commit(staged, {"seeded_at": time.isoformat()})

    parallel_map(spark, write_feed, folders)


def csv_feed_seed(
    spark: SparkSession, directory: str, time: datetime = datetime(2023, 7, 1)
) -> DataFrame:
    """Seed all six feeds from the archived exports, and count loaded and rejected records."""
    lines_df = filter_feed_lines(read_archived_lines(spark, directory))
    return seed_feeds(
        Warehouse.scratch(spark), lines_df, new_scratch_dir(spark, "seeded"), time
    )
