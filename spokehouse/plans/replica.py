"""A replica of the CRM's sales table, maintained from its CDC inserts, updates and deletes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.latest import latest_per_key
from spokehouse.operators.merge import apply_changes
from spokehouse.plans.runs import RUN_HISTORY, split_by_landing_time
from spokehouse.sources.feeds import (
    DELETE,
    LOG_ORDER,
    SALES_FEED,
    is_operation,
    read_feed,
)
from spokehouse.storage.batches import BatchId
from spokehouse.storage.warehouse import SILVER, Warehouse

LAST_CHANGES = "sales_last_changes"

# The source has no line number, so a line is identified by its order and product.
LINE_KEY = ["sls_ord_num", "sls_prd_key"]

BATCH_CUTOFFS = tuple(run.landed_before for run in RUN_HISTORY if run.landed_before)


def drop_tombstones(latest_changes: DataFrame) -> DataFrame:
    """Drop deletes from the latest changes per key, leaving the rows that exist in the source."""
    return latest_changes.filter(~is_operation(DELETE)).drop("cdc_op", "extracted_at")


def _get_line_changes(sales_feed: DataFrame) -> DataFrame:
    return sales_feed.dropna(subset=LINE_KEY).drop("landed_at")


def get_live_sales(sales_feed: DataFrame) -> DataFrame:
    """Compute the replica's final state from all of the given changes in one step."""
    return drop_tombstones(
        latest_per_key(_get_line_changes(sales_feed), LINE_KEY, LOG_ORDER)
    )


def update_replica(
    warehouse: Warehouse, sales_batch: DataFrame, batch_id: BatchId
) -> None:
    """Merge a batch of the raw feed into the replica, unless it has already been applied."""
    table = warehouse.table(SILVER, LAST_CHANGES)
    apply_changes(table, _get_line_changes(sales_batch), LINE_KEY, LOG_ORDER, batch_id)


def read_replica(warehouse: Warehouse) -> DataFrame:
    """Read the replica's raw order lines as of the last merged batch, excluding deleted ones."""
    return drop_tombstones(warehouse.read(SILVER, LAST_CHANGES))


def sales_apply_changes(
    spark: SparkSession, feed_dir: str, cuts: Sequence[datetime] = BATCH_CUTOFFS
) -> DataFrame:
    """Replicate the source's order lines in batches, handling arbitrarily late changes."""
    warehouse = Warehouse.scratch(spark)
    for batch_id, batch in enumerate(
        split_by_landing_time(read_feed(spark, feed_dir, SALES_FEED), cuts)
    ):
        update_replica(warehouse, batch, batch_id)
    return read_replica(warehouse)
