"""Compaction of the small files that syncs write to a bronze folder into large monthly files."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count_distinct,
    lit,
    pmod,
    trunc,
    xxhash64,
)

from spokehouse.functions.dates import month_label
from spokehouse.operators.frames import labelled_union, literal_rows
from spokehouse.plans.runs import split_by_landing_time
from spokehouse.session import parallel_map
from spokehouse.sources.feeds import FEEDS, Feed, get_landing_spans, read_feed
from spokehouse.storage.plain_folder import Discard, PlainFolder
from spokehouse.storage.scratch import Workspace

TARGET_BYTES = 256 * 2**20

_COMPACTED_FILE_PATTERN = re.compile(r"month-(.+?)-part-")


def compact(
    folder: PlainFolder, feed: Feed, discard: Discard, target_bytes: int = TARGET_BYTES
) -> None:
    """Compact a folder by extraction month, leaving at most one small file per month.

    A file is small if it is under a quarter of ``target_bytes``. Only new files and the small files
    of the affected months are rewritten. Replaced files are passed to ``discard``. Small files
    inflate the size estimate, so one pass may produce files that a later pass merges. Call this
    again to resume an interrupted compaction.
    """
    folder.finish(discard)
    while _compact_once(folder, feed, discard, target_bytes):
        pass


def _compact_once(
    folder: PlainFolder, feed: Feed, discard: Discard, target_bytes: int
) -> bool:
    spark, file_sizes = folder.spark, folder.files()

    def read_files(names: list[str]) -> DataFrame:
        paths = (f"{folder.path}/{name}" for name in names)
        return spark.read.schema(feed.schema).parquet(*paths)

    month_by_file = {
        name: match[1]
        for name in file_sizes
        if (match := _COMPACTED_FILE_PATTERN.match(name))
    }
    input_files = [name for name in file_sizes if name not in month_by_file]
    bytes_by_month = (
        _estimate_bytes_by_month(read_files(input_files)) if input_files else Counter()
    )
    small_files = {
        name: month
        for name, month in month_by_file.items()
        if 4 * file_sizes[name] < target_bytes
    }
    fragmented_months = {
        month for month, count in Counter(small_files.values()).items() if count > 1
    }
    for name, month in small_files.items():
        if month in bytes_by_month or month in fragmented_months:
            input_files.append(name)
            bytes_by_month[month] += file_sizes[name]
    if not bytes_by_month:
        return False

    # One entry per month, so this list stays small.
    file_counts = [
        (month, math.ceil(size / target_bytes))
        for month, size in bytes_by_month.items()
    ]
    file_counts_df = broadcast(
        literal_rows(spark, file_counts, "month string, files bigint")
    )
    origin_hash = xxhash64("_metadata.file_name", "_metadata.row_index").alias("origin")
    df = (
        read_files(input_files)
        .select("*", _extraction_month().alias("month"), origin_hash)
        .join(file_counts_df, "month")
    )
    label = concat_ws("-", lit("month"), "month", lit("part"), pmod("origin", "files"))
    labelled_df = df.withColumn("label", label).drop("month", "files", "origin")
    replaced_spans = get_landing_spans(read_files(input_files), input_files)
    folder.commit(
        folder.stage(_build_writer_by_label(labelled_df)),
        replaced=replaced_spans,
        discard=discard,
    )
    return True


def _extraction_month() -> Column:
    return month_label(col("extracted_at"))


def _estimate_bytes_by_month(df: DataFrame) -> Counter[str]:
    """Estimate bytes per month by prorating each file's size by its monthly row counts."""
    file_cols = col("_metadata.file_name").alias("file"), col(
        "_metadata.file_size"
    ).alias("size")
    counts_df = df.groupBy(*file_cols, _extraction_month().alias("month")).count()
    totals_df = counts_df.groupBy("file").agg(F.sum("count").alias("rows"))
    prorated_bytes = F.sum(col("size") * (col("count") / col("rows")))
    return Counter(
        dict(
            counts_df.join(totals_df, "file")
            .groupBy("month")
            .agg(prorated_bytes)
            .collect()
        )
    )


def _build_writer_by_label(df: DataFrame) -> DataFrameWriter:
    return df.repartition("label").write.partitionBy("label")


def land_by_week(folder: PlainFolder, df: DataFrame) -> None:
    """Append rows to the folder, split into files by landing week (Monday to Sunday)."""
    week = concat(
        lit("week-"), trunc(col("landed_at").cast("date"), "week").cast("string")
    )
    weekly_writer = df.withColumn("label", week).write.partitionBy("label")
    # A plain Parquet reader needs at least one file to infer the folder's schema.
    needs_schema_file = not folder.files() and df.isEmpty()
    folder.commit(folder.stage(df.write if needs_schema_file else weekly_writer))


def describe_months(scan_df: DataFrame) -> DataFrame:
    """Return row, change and file statistics per extraction month from a direct file scan."""
    month = trunc(col("extracted_at").cast("date"), "month").alias("extracted_month")
    row_stats_df = scan_df.groupBy(month).agg(
        F.count("*").alias("row_count"),
        count_distinct("cdc_lsn").alias("change_count"),
        F.max("landed_at").alias("last_landed_at"),
    )
    files_df = scan_df.select(
        month, "_metadata.file_name", "_metadata.file_size"
    ).distinct()
    file_aggs = F.count("*").alias("file_count"), F.sum("file_size").alias(
        "total_bytes"
    )
    return row_stats_df.join(
        files_df.groupBy("extracted_month").agg(*file_aggs), "extracted_month"
    )


def bronze_compaction(
    spark: SparkSession,
    feed_dir: str,
    cut: datetime = datetime(2025, 9, 1),
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Land a copy of every feed in weekly files, compacting at ``cut`` and again at the end."""
    workspace = Workspace(spark, "bronze")

    def land_and_compact(feed: Feed) -> tuple[str, DataFrame]:
        folder = PlainFolder(spark, feed.path(workspace.path))
        for batch_df in split_by_landing_time(read_feed(spark, feed_dir, feed), [cut]):
            land_by_week(folder, batch_df)
            compact(folder, feed, workspace.remove, target_bytes)
        for path in folder.leftovers():
            workspace.remove(path)
        return feed.name, describe_months(spark.read.parquet(folder.path))

    return labelled_union(
        dict(parallel_map(spark, land_and_compact, FEEDS)), "table_name"
    )
