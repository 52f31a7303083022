"""Streams that append to Parquet directories: raw ingestion and CDC deduplication."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spokehouse.operators.frames import labelled_union
from spokehouse.operators.merge import append_new_rows
from spokehouse.session import parallel_map
from spokehouse.sources.feeds import FEEDS, SALES_FEED, Feed, read_feed
from spokehouse.storage.batches import BatchId
from spokehouse.storage.files import Folder
from spokehouse.storage.plain_folder import PlainFolder
from spokehouse.storage.warehouse import Warehouse
from spokehouse.streaming.inbox import stream_unread_rows
from spokehouse.streaming.replay import replay
from spokehouse.streaming.sinks import (
    checkpoint_of,
    drain_foreach_batch,
    drain_to_folder,
)


def land_feed(warehouse: Warehouse, inbox: str, feed: Feed) -> DataFrame:
    """Append a feed's new files unchanged to its bronze directory; return all ingested rows."""
    spark = warehouse.spark
    bronze_dir = warehouse.bronze_dir
    checkpoint = checkpoint_of(warehouse, f"land_{feed.name}")
    drain_to_folder(
        stream_unread_rows(spark, inbox, feed, checkpoint),
        feed.path(bronze_dir),
        checkpoint,
    )
    return read_feed(spark, bronze_dir, feed)


def land_feeds(warehouse: Warehouse, inbox: str) -> None:
    """Ingest the feeds in the inbox in parallel; a missing feed does not block the others."""
    available_feeds = [
        feed for feed in FEEDS if Folder(warehouse.spark, inbox).holds(feed.entry)
    ]
    parallel_map(
        warehouse.spark, lambda feed: land_feed(warehouse, inbox, feed), available_feeds
    )


def deduplicated_table_name(feed: Feed) -> str:
    """Return the name of the bronze table and directory for a feed's deduplicated changes."""
    return f"{feed.name}_distinct"


def land_distinct_changes(
    warehouse: Warehouse, inbox: str, feed: Feed = SALES_FEED
) -> DataFrame:
    """Append a feed's previously unseen changes and return the full deduplicated table.

    A change can be redelivered at any time, so deduplication state can never expire. A state store
    would grow into a second copy of the feed, so batches are checked against the output instead.
    """
    name = deduplicated_table_name(feed)
    folder = PlainFolder(warehouse.spark, f"{warehouse.bronze_dir}/{name}")

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        append_new_rows(folder, batch, "cdc_lsn", batch_id)

    checkpoint = checkpoint_of(warehouse, name)
    raw_df = stream_unread_rows(warehouse.spark, inbox, feed, checkpoint)
    changes_df = raw_df.drop("extracted_at", "landed_at")
    drain_foreach_batch(changes_df, process_batch, checkpoint)
    return warehouse.attach(name, folder.path, changes_df.schema.toDDL())


def bronze_feed_landing(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ingest each feed into bronze independently; count rows by extraction date and operation."""
    warehouse = Warehouse.scratch(spark)

    def ingest_feed(feed: Feed) -> tuple[str, DataFrame]:
        bronze_df = replay(
            spark, feed_dir, [feed], partial(land_feed, warehouse, feed=feed)
        )
        extracted_date = col("extracted_at").cast("date").alias("extracted_date")
        return feed.name, bronze_df.select(extracted_date, "cdc_op", "cdc_lsn")

    return (
        labelled_union(dict(parallel_map(spark, ingest_feed, FEEDS)), "table_name")
        .groupBy("table_name", "extracted_date", "cdc_op")
        .agg(
            count("*").alias("row_count"),
            F.min("cdc_lsn").alias("min_lsn"),
            F.max("cdc_lsn").alias("max_lsn"),
        )
    )


def stream_sales_dedup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Deduplicate the at-least-once sales stream so that each change is stored exactly once."""
    run_stream = partial(land_distinct_changes, Warehouse.scratch(spark))
    return replay(spark, feed_dir, [SALES_FEED], run_stream)
