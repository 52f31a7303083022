"""Feed delivery audits: freshness, volume, duplicates and ordering."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    get,
    isnull,
    lit,
    make_dt_interval,
    nullif,
    size,
    sort_array,
    struct,
    timestamp_diff,
    trunc,
    when,
)

from spokehouse.functions.dates import timestamp_literal
from spokehouse.functions.keys import strip_hyphens, strip_prefix
from spokehouse.functions.measures import first_matching_label
from spokehouse.operators.frames import labelled_union, literal_rows
from spokehouse.operators.statistics import fill_calendar
from spokehouse.plans import silver
from spokehouse.plans.runs import LATEST_RUN, Run
from spokehouse.sources import feeds
from spokehouse.sources.feeds import FEEDS, is_operation, read_feed
from spokehouse.storage.scratch import materialize

LATE_AFTER_HOURS = 24
STALLED_AFTER_HOURS = 72
BASELINE_DAYS = 7


def _read_feed_metadata(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the metadata columns of all feeds, tagging each row with its ``table_name``."""
    feed_dfs = {
        f.name: read_feed(spark, feed_dir, f).select(*feeds.FEED_COLUMNS) for f in FEEDS
    }
    return labelled_union(feed_dfs, "table_name")


def feed_freshness(
    spark: SparkSession, feed_dir: str, time: datetime = LATEST_RUN.time
) -> DataFrame:
    """Report the time since each feed's source system last synced, as a pre-run freshness check.

    A system syncs all its tables together, so the sync time is the latest extraction across them.
    This avoids flagging rarely updated tables as stalled. A feed with no rows is ``missing``.
    """
    visible_df = Run.replayed(time).sees(_read_feed_metadata(spark, feed_dir))
    latest_df = visible_df.groupBy("table_name").agg(
        F.max("cdc_lsn").alias("last_lsn"),
        F.max("extracted_at").alias("last_changed_at"),
    )
    feed_systems = [(feed.name, feed.system) for feed in FEEDS]
    expected_df = literal_rows(
        spark, feed_systems, "table_name string, source_system string"
    )
    last_sync = F.max("last_changed_at").over(Window.partitionBy("source_system"))
    age = (
        timestamp_diff("MICROSECOND", "last_synced_at", timestamp_literal(time))
        / 3_600_000_000
    )
    rules = {
        "missing": isnull("last_changed_at"),
        "stalled": age > STALLED_AFTER_HOURS,
        "late": age > LATE_AFTER_HOURS,
    }
    syncs_df = expected_df.join(latest_df, "table_name", "left").withColumn(
        "last_synced_at", last_sync
    )
    return syncs_df.withColumns(
        {"age_hours": age, "freshness": first_matching_label(rules, "fresh")}
    )


def feed_volume_monitor(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Check each feed by day for missed syncs, late files and row count anomalies.

    The baseline is the median row count of the previous week. A count is high if it is more than
    twice the baseline, and low if it is less than half.
    """
    deadline = col("extracted_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
    daily_df = materialize(
        _read_feed_metadata(spark, feed_dir)
        .groupBy("table_name", col("extracted_at").cast("date").alias("sync_date"))
        .agg(
            F.count("*").alias("row_count"),
            count_if(is_operation(feeds.DELETE)).alias("delete_rows"),
            count_if(col("landed_at") > deadline).alias("late_rows"),
        )
    )
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("sync_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    prior_counts = sort_array(collect_list("row_count").over(baseline_window))
    median = when(
        size(prior_counts) == BASELINE_DAYS, get(prior_counts, BASELINE_DAYS // 2)
    )
    count = col("row_count")
    baseline = col("usual_rows")
    rules = {
        "missing": count == 0,
        "high": count > 2 * baseline,
        "low": 2 * count < baseline,
    }
    return (
        fill_calendar(daily_df, ["table_name"], "sync_date")
        .withColumn("usual_rows", median)
        .withColumn("volume_status", first_matching_label(rules, otherwise="ok"))
    )


def feed_repeat_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count new changes, replays of earlier syncs and exact duplicates per feed and month.

    Duplicates are aggregated first, so each change's window has at most one row per sync.
    """
    counts_df = (
        _read_feed_metadata(spark, feed_dir)
        .groupBy("table_name", *feeds.LOG_ORDER)
        .count()
    )
    first_sync = F.min("extracted_at").over(Window.partitionBy("table_name", "cdc_lsn"))
    month = trunc(col("extracted_at").cast("date"), "month").alias("extracted_month")
    return (
        counts_df.withColumn("is_new", col("extracted_at") == first_sync)
        .groupBy("table_name", month)
        .agg(
            F.sum("count").alias("row_count"),
            count_if("is_new").alias("new_changes"),
            count_if(~col("is_new")).alias("replays"),
            F.sum(col("count") - 1).alias("copies"),
        )
    )


def _find_state_drift(
    changes_df: DataFrame, key: Column, precedence: Sequence[str]
) -> DataFrame:
    """Find keys whose row selected by ``precedence`` is stale or deleted in the CDC log."""
    key_states_df = changes_df.groupBy(key.cast("string").alias("key_value")).agg(
        F.max(struct(*precedence))["cdc_lsn"].alias("silver_lsn"),
        F.max("cdc_lsn").alias("last_lsn"),
        F.max(struct(*feeds.LOG_ORDER, "cdc_op"))["cdc_op"].alias("cdc_op"),
        F.max(struct(*feeds.SYNC_ORDER))["cdc_lsn"].alias("synced_lsn"),
    )
    is_stale = col("silver_lsn") < col("last_lsn")
    rules = {
        "deleted": is_operation(feeds.DELETE),
        "replayed": is_stale & (col("silver_lsn") == col("synced_lsn")),
        "outranked": is_stale,
    }
    finding = first_matching_label(rules).alias("finding")
    return key_states_df.select("key_value", "silver_lsn", "last_lsn", finding).dropna()


def master_data_drift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List master data keys whose row in silver does not reflect the current source state.

    Silver ignores deletes, so it retains rows ``deleted`` in the source. It orders by sync, so an
    old change is selected if it was ``replayed`` last. Customers are ordered by creation date
    first, so a later correction can be ``outranked`` by an older row. The audit uses silver's
    deduplication keys.
    """
    cid, customer_id = col("cid"), col("cst_id")
    dedup_rules = {
        feeds.CUSTOMER_FEED: (nullif(customer_id, lit("")), silver.CUSTOMER_PRECEDENCE),
        feeds.PRODUCT_FEED: (col("prd_id"), feeds.SYNC_ORDER),
        feeds.DEMOGRAPHICS_FEED: (
            strip_prefix(cid, silver.ERP_KEY_PREFIX),
            feeds.SYNC_ORDER,
        ),
        feeds.LOCATION_FEED: (strip_hyphens(cid), feeds.SYNC_ORDER),
        feeds.CATEGORY_FEED: (col("id"), feeds.SYNC_ORDER),
    }
    drift_by_feed = {
        feed.name: _find_state_drift(
            silver.filter_after_initial_watermark(read_feed(spark, feed_dir, feed)),
            *rule,
        )
        for feed, rule in dedup_rules.items()
    }
    return labelled_union(drift_by_feed, "table_name")
