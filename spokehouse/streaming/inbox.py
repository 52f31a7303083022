"""Streaming reads of a feed whose files may be rewritten by compaction or erasure between runs.

Spark tracks files by name, so it would treat a rewritten file as new and reprocess all its rows.
Each rewrite records the landing time range of every file it replaces. Combined with the files a
stream has processed, this gives a watermark up to which the rewritten rows have already been read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    replace,
    substring_index,
    url_decode,
)

from spokehouse.operators.frames import literal_array, literal_rows
from spokehouse.sources.feeds import Feed, LandingSpan, landing_time, stream_feed
from spokehouse.storage.files import Folder, Journal
from spokehouse.storage.plain_folder import PlainFolder


class RewrittenFeedError(RuntimeError):
    """Raised when a rewrite leaves a stream unable to tell processed rows from unprocessed ones."""


def stream_unread_rows(
    spark: SparkSession, inbox: str, feed: Feed, checkpoint: str
) -> DataFrame:
    """Stream each row of a feed exactly once, even if the feed's files are rewritten."""
    df = stream_feed(spark, inbox, feed)
    files_by_watermark = defaultdict(list)
    for name, watermark in _get_read_watermarks(
        PlainFolder(spark, feed.path(inbox)), feed, checkpoint
    ).items():
        files_by_watermark[watermark].append(name)
    for watermark, names in files_by_watermark.items():
        is_rewritten = array_contains(
            literal_array(names, "string"), col("_metadata.file_name")
        )
        df = df.filter(~is_rewritten | (landing_time() > watermark))
    return df


def _get_read_watermarks(
    folder: PlainFolder, feed: Feed, checkpoint: str
) -> dict[str, int]:
    """Return, for each rewritten file, the landing time up to which its rows have been processed.

    The result is persisted with the checkpoint, so a retried batch skips the same rows.
    """
    journal = Journal(folder.spark, f"{checkpoint}/_rewrites/{feed.name}")
    state = journal.last()
    offset, watermarks = state.get("changes", 0), state.get("read_until", {})
    commits = folder.changes(after=offset)
    if not commits:
        return watermarks
    if folder.is_being_rewritten():
        raise RewrittenFeedError(
            f"a rewrite of {folder.path} was cut short; run it again first"
        )
    processed_files = _get_processed_files(folder.spark, checkpoint, feed, commits)
    for commit in commits:
        cutoff = _find_read_cutoff(commit["replaced"], processed_files, watermarks)
        watermarks = {
            name: t for name, t in watermarks.items() if name not in commit["replaced"]
        }
        if cutoff is not None:
            watermarks |= dict.fromkeys(commit["added"].values(), cutoff)
    journal.add(
        journal.last_number() + 1,
        {"changes": offset + len(commits), "read_until": watermarks},
    )
    return watermarks


def _find_read_cutoff(
    replaced: Mapping[str, LandingSpan],
    processed_files: set[str],
    watermarks: Mapping[str, int],
) -> int | None:
    """Return the landing time up to which all replaced rows were read, and after which none was."""
    last_read, first_unread = [], []
    for name in filter(replaced.get, replaced):
        start, end = replaced[name]
        watermark = (
            end
            if name in processed_files
            else min(watermarks.get(name, start - 1), end)
        )
        if watermark >= start:
            last_read.append(watermark)
        if watermark < end:
            first_unread.append(max(start, watermark + 1))
    if last_read and first_unread and min(first_unread) <= max(last_read):
        raise RewrittenFeedError(
            "unread files were rewritten with read ones whose rows had landed no earlier; "
            "follow the feed into a new warehouse, and let streams catch up before a rewrite"
        )
    return max(last_read, default=None)


def _get_processed_files(
    spark: SparkSession,
    checkpoint: str,
    feed: Feed,
    commits: Sequence[Mapping[str, Any]],
) -> set[str]:
    """Return the replaced files that appear in the checkpoint's file source log."""
    replaced = [(name,) for commit in commits for name in commit["replaced"]]
    if not replaced or not Folder(spark, f"{checkpoint}/sources").names():
        return set()
    source_log_df = spark.read.schema("path string").json(f"{checkpoint}/sources/*")
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    names_df = source_log_df.select(
        substring_index(path, f"/{feed.entry}/", -1).alias("name")
    )
    processed_df = literal_rows(spark, replaced, "name string").join(
        names_df, "name", "left_semi"
    )
    return {row.name for row in processed_df.collect()}
