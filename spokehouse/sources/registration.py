"""Catalog registration of the raw feeds as external tables, without moving their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from spokehouse.functions.measures import total
from spokehouse.operators.frames import labelled_union, literal_rows
from spokehouse.session import parallel_map
from spokehouse.sources.feeds import FEEDS, list_files
from spokehouse.storage.warehouse import BRONZE, Warehouse


def register_feeds(warehouse: Warehouse, feed_dir: str) -> DataFrame:
    """Register all feeds in the bronze schema, and report the tables' columns and statistics."""
    spark = warehouse.spark
    paths = {feed.name: feed.path(feed_dir) for feed in FEEDS}
    feed_dfs = parallel_map(
        spark, lambda name: warehouse.attach(name, paths[name]), paths
    )

    registered_names = [name for name in warehouse.table_names(BRONZE) if name in paths]
    tables = {name: df for name, df in zip(paths, feed_dfs) if name in registered_names}
    columns_df = literal_rows(
        spark,
        [
            (
                name,
                field.name,
                position,
                field.dataType.simpleString().removesuffix("_ntz"),
            )
            for name, df in tables.items()
            for position, field in enumerate(df.schema, start=1)
        ],
        "table_name string, column_name string, column_position int, data_type string",
    )
    row_counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    file_aggs = count("*").alias("file_count"), total("size").alias("total_bytes")
    file_stats = {
        name: list_files(spark, paths[name]).agg(*file_aggs)
        for name in registered_names
    }
    report_df = columns_df.join(labelled_union(row_counts, "table_name"), "table_name")
    return report_df.join(labelled_union(file_stats, "table_name"), "table_name")


def bronze_register_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Register the feeds as external bronze tables, and report columns and row and file stats."""
    return register_feeds(Warehouse.scratch(spark), feed_dir)
