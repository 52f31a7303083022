"""Tables maintained from the sales stream. Progress is tracked by file, so late rows are kept.

Each ``follow_`` function processes the new files in an inbox and returns the updated table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lit,
    sequence,
)

from spokehouse.operators.merge import merge
from spokehouse.plans import gold, replica, silver
from spokehouse.plans.models import FeedModels, StoredModels
from spokehouse.plans.summaries import DAILY_REVENUE, OrderSummary
from spokehouse.session import parallel_map
from spokehouse.sources.feeds import INSERT, SALES_FEED, is_operation
from spokehouse.storage.batches import BatchId
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import AUDIT, GOLD, SILVER, Warehouse
from spokehouse.streaming.inbox import stream_unread_rows
from spokehouse.streaming.replay import replay
from spokehouse.streaming.sinks import (
    checkpoint_of,
    drain_foreach_batch,
    drain_to_folder,
)

WINDOW_DAYS = 7
ALERT_PERCENT = 1

_CUSTOMER_COLUMNS = ("customer_key", "customer_country")
_PRODUCT_COLUMNS = ("product_key", "product_category_name")


def _consume_sales_stream(
    warehouse: Warehouse,
    inbox: str,
    name: str,
    process_batch: Callable[[DataFrame, BatchId], None],
) -> None:
    checkpoint = checkpoint_of(warehouse, name)
    drain_foreach_batch(
        stream_unread_rows(warehouse.spark, inbox, SALES_FEED, checkpoint),
        process_batch,
        checkpoint,
    )


def follow_order_lines(warehouse: Warehouse, inbox: str) -> DataFrame:
    """Upsert the lines of each order's latest extraction, regardless of file arrival order."""
    name = "streamed_order_lines"
    table = warehouse.table(SILVER, name)

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Clean per batch rather than in the stream, so that key-only scans skip the cleaning.
        lines_df = silver.clean_sales(silver.filter_after_initial_watermark(batch_df))
        merge(table, lines_df, ["sales_order_id"], gold.current_lines, batch_id)

    _consume_sales_stream(warehouse, inbox, name, upsert_batch)
    return table.read()


def follow_replica(warehouse: Warehouse, inbox: str) -> DataFrame:
    """Maintain a raw replica of the source order lines, with deletes applied."""
    process_batch = partial(replica.update_replica, warehouse)
    _consume_sales_stream(warehouse, inbox, replica.LAST_CHANGES, process_batch)
    return replica.read_replica(warehouse)


def follow_summary(
    summary: OrderSummary, warehouse: Warehouse, inbox: str
) -> DataFrame:
    """Maintain a summary of the current order lines, restating past periods as orders change."""
    _consume_sales_stream(
        warehouse, inbox, summary.name, partial(summary.update, warehouse)
    )
    return summary.table(warehouse).read()


def follow_new_orders(
    warehouse: Warehouse, inbox: str, dimensions: Sequence[DataFrame] | None = None
) -> DataFrame:
    """Append newly inserted order lines, enriched with customer and product attributes.

    ``dimensions`` defaults to the warehouse's current customer and product dimensions.
    """
    customers_df, products_df = dimensions or StoredModels(warehouse).dimensions()
    checkpoint = checkpoint_of(warehouse, "enriched_orders")
    sales_df = stream_unread_rows(warehouse.spark, inbox, SALES_FEED, checkpoint)
    inserts_df = sales_df.filter(is_operation(INSERT))
    lines_df = silver.clean_sales(
        silver.filter_after_initial_watermark(inserts_df)
    ).withColumnsRenamed(gold.LINE_COLUMN_RENAMES)
    enriched_df = gold.join_dimensions(lines_df, customers_df, products_df).select(
        "order_id",
        "cdc_lsn",
        "order_date",
        "total_amount",
        *_CUSTOMER_COLUMNS,
        *_PRODUCT_COLUMNS,
    )
    output_path = f"{warehouse.root}/{GOLD}/enriched_orders.parquet"
    drain_to_folder(enriched_df, output_path, checkpoint)
    return warehouse.spark.read.schema(enriched_df.schema).parquet(output_path)


def compute_sliding_quality(daily_counts_df: DataFrame) -> DataFrame:
    """Aggregate daily total and bad row counts into seven-day sliding windows."""
    days_back = explode(sequence(lit(0), lit(WINDOW_DAYS - 1)))
    row_count = F.sum("row_count")
    bad_count = F.sum("bad_rows")
    return (
        daily_counts_df.withColumn("days_back", days_back)
        .groupBy(date_sub("day", "days_back").alias("window_start"))
        .agg(
            row_count.alias("row_count"),
            bad_count.alias("bad_rows"),
            (bad_count / row_count).alias("bad_ratio"),
            (bad_count * 100 > row_count * ALERT_PERCENT).alias("alert"),
        )
    )


def follow_quality(warehouse: Warehouse, inbox: str) -> DataFrame:
    """Track the ratio of bad sales rows per sliding week. Streaming state is one row per day."""
    name = "sales_quality_windows"
    table = warehouse.table(AUDIT, name)
    checkpoint = checkpoint_of(warehouse, name)
    cleaned_columns = silver.sales_columns()
    required_columns = [
        "sales_order_id",
        "sales_qty",
        "sales_cst_id",
        "sales_order_date",
    ]
    is_bad = greatest(
        *(cleaned_columns[column].isNull() for column in required_columns)
    )
    daily_counts_df = (
        stream_unread_rows(warehouse.spark, inbox, SALES_FEED, checkpoint)
        .groupBy(col("extracted_at").cast("date").alias("day"))
        .agg(count("*").alias("row_count"), count_if(is_bad).alias("bad_rows"))
    )

    def overwrite_windows(all_days_df: DataFrame, batch_id: BatchId) -> None:
        table.replace(compute_sliding_quality(all_days_df), batch_id)

    drain_foreach_batch(daily_counts_df, overwrite_windows, checkpoint, mode="complete")
    return table.read()


def stream_sales_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Clean the sales stream and upsert it by order, including late-arriving files."""
    run_stream = partial(follow_order_lines, Warehouse.scratch(spark))
    return replay(spark, feed_dir, [SALES_FEED], run_stream)


def stream_daily_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Incrementally update daily order counts and revenue from the sales stream."""
    run_stream = partial(follow_summary, DAILY_REVENUE, Warehouse.scratch(spark))
    return replay(spark, feed_dir, [SALES_FEED], run_stream)


def stream_orders_enriched(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Enrich new order lines with customer and product attributes as they arrive."""
    customers_df, products_df = FeedModels(spark, feed_dir).dimensions()
    pruned_dimensions = [
        customers_df.select("customer_id", *_CUSTOMER_COLUMNS),
        products_df.select("product_number", *_PRODUCT_COLUMNS),
    ]
    dimensions = parallel_map(spark, materialize, pruned_dimensions)
    run_stream = partial(
        follow_new_orders, Warehouse.scratch(spark), dimensions=dimensions
    )
    return replay(spark, feed_dir, [SALES_FEED], run_stream)


def stream_quality_windows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monitor sales data quality over a sliding week, flagging windows with too many bad rows."""
    return replay(
        spark, feed_dir, [SALES_FEED], partial(follow_quality, Warehouse.scratch(spark))
    )
