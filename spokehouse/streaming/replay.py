"""Replay archived feeds through a streaming job in arrival order.

Used to backfill a streaming table from history before the job is pointed at live files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from spokehouse.plans.runs import filter_landed_between
from spokehouse.sources.feeds import Feed, read_feed
from spokehouse.storage.scratch import new_scratch_dir

DELIVERY_CUTOFFS = (datetime(2025, 1, 1),)


def replay(
    spark: SparkSession,
    feed_dir: str,
    feeds: Sequence[Feed],
    run_stream: Callable[[str], DataFrame],
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Copy all rows unchanged to a new inbox, in batches split by landing time at ``cutoffs``.

    Restarts ``run_stream`` on the inbox after each batch and returns its last result.
    """
    inbox = new_scratch_dir(spark, "inbox")
    for start, end in pairwise([None, *cutoffs, None]):
        for feed in feeds:
            batch_df = filter_landed_between(
                read_feed(spark, feed_dir, feed), start, end
            )
            batch_df.write.mode("append").parquet(feed.path(inbox))
        result_df = run_stream(inbox)
    return result_df
