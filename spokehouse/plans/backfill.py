"""Backfill the customer history that daily snapshots would have recorded, in a single job.

No per-day snapshots are computed. Each feed is reduced to the days on which a key's state changes,
and the two timelines are then joined on overlapping intervals. Every window runs over rows already
deduplicated to one per key and day, so no key has more rows than the feed has days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from spokehouse.functions.dates import date_literal
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.latest import latest_per_key
from spokehouse.plans import silver
from spokehouse.plans.runs import LATEST_RUN, Run
from spokehouse.plans.snapshot import TRACKED
from spokehouse.sources.feeds import CUSTOMER_FEED, LOCATION_FEED, SYNC_ORDER, read_feed
from spokehouse.storage.warehouse import GOLD, Warehouse

DAILY_HISTORY = "customer_daily_history"


def _add_valid_from(df: DataFrame) -> DataFrame:
    return df.withColumn("valid_from", col("extracted_at").cast("date"))


def _collapse_into_intervals(
    daily_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse runs of equal values into validity intervals, given one row per key and day."""
    window = Window.partitionBy(key).orderBy("valid_from")
    state = struct(*value_cols)
    flagged_df = daily_df.withColumn(
        "_changed", ~state.eqNullSafe(lag(state).over(window))
    )
    valid_to = lead("valid_from").over(window).alias("valid_to")
    return flagged_df.filter("_changed").select(
        key, *value_cols, "valid_from", valid_to
    )


def _build_crm_timeline(bronze_df: DataFrame) -> DataFrame:
    """Build validity intervals of customer number, marital status and gender per customer id.

    A row becomes current for its raw id on its extraction date if it outranks all earlier rows.
    It is then also newer than the current rows for other raw variants of the same id.
    """
    value_cols = ["cst_key", "cst_marital_status", "cst_gender"]
    cleaned_df = silver.select_cleaned_columns(
        bronze_df, silver.customer_columns(), col("cst_id").alias("raw_id")
    )
    customers = (
        _add_valid_from(cleaned_df)
        .dropna(subset="cst_id")
        .drop("cst_firstname", "cst_lastname")
    )
    daily_df = latest_per_key(
        customers, ["cst_id", "raw_id", "valid_from"], silver.CUSTOMER_PRECEDENCE
    )

    precedence = struct(*silver.CUSTOMER_PRECEDENCE)
    running_max = F.max(precedence).over(
        Window.partitionBy("raw_id").orderBy("valid_from")
    )
    superseding_df = daily_df.withColumn(
        "_takes_over", precedence == running_max
    ).filter("_takes_over")
    effective_df = latest_per_key(
        superseding_df.select("cst_id", "valid_from", *value_cols, *SYNC_ORDER),
        ["cst_id", "valid_from"],
        SYNC_ORDER,
    )
    return _collapse_into_intervals(effective_df, "cst_id", value_cols)


def _build_country_timeline(bronze_df: DataFrame) -> DataFrame:
    """Build each customer number's full country history, with null before its first ERP record."""
    locations = _add_valid_from(silver.clean_locations(bronze_df))
    daily_df = latest_per_key(locations, ["cid", "valid_from"], SYNC_ORDER)
    intervals = _collapse_into_intervals(daily_df, "cid", ["cntry"])
    is_first = row_number().over(Window.partitionBy("cid").orderBy("valid_from")) == 1

    def build_interval(country, since, until):
        return struct(
            country.alias("cntry"), since.alias("since"), until.alias("until")
        )

    start = col("valid_from")
    interval = build_interval(col("cntry"), start, col("valid_to"))
    null_interval = build_interval(
        lit(None).cast("string"), date_literal(date.min), start
    )
    interval_array = when(col("_is_first"), array(null_interval, interval)).otherwise(
        array(interval)
    )
    return intervals.withColumn("_is_first", is_first).select(
        "cid", inline(interval_array)
    )


def build_daily_history(
    customer_feed: DataFrame, location_feed: DataFrame
) -> DataFrame:
    """Build one SCD Type 2 row per customer and date interval with unchanged tracked attributes."""
    crm_start, crm_end, erp_start, erp_end = map(
        col, ["valid_from", "valid_to", "since", "until"]
    )
    overlaps = (crm_end.isNull() | (erp_start < crm_end)) & (
        erp_end.isNull() | (crm_start < erp_end)
    )
    joined_df = lookup_join(
        _build_crm_timeline(silver.filter_after_initial_watermark(customer_feed)),
        _build_country_timeline(silver.filter_after_initial_watermark(location_feed)),
        {"cst_key": "cid"},
        also=overlaps,
    ).select(
        col("cst_id").alias("customer_id"),
        col("cst_marital_status").alias("customer_marital_status"),
        col("cst_gender").alias("customer_gender"),
        col("cntry").alias("customer_country"),
        greatest(crm_start, erp_start).alias("valid_from"),
    )
    return _collapse_into_intervals(joined_df, "customer_id", TRACKED)


def build_history_from_feeds(
    spark: SparkSession, feed_dir: str, run: Run = LATEST_RUN
) -> DataFrame:
    """Build the daily history from the changes visible to a run, each dated by its extraction."""
    customers, locations = (
        read_feed(spark, feed_dir, feed) for feed in (CUSTOMER_FEED, LOCATION_FEED)
    )
    return build_daily_history(run.sees(customers), run.sees(locations))


def write_daily_history(warehouse: Warehouse, feed_dir: str, run: Run) -> DataFrame:
    """Overwrite the daily history table and return its new contents."""
    history = build_history_from_feeds(warehouse.spark, feed_dir, run)
    return warehouse.table(GOLD, DAILY_HISTORY).replace(history)


def customer_history_backfill(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rebuild and store the customer history that daily snapshots would have recorded."""
    return write_daily_history(Warehouse.scratch(spark), feed_dir, LATEST_RUN)
