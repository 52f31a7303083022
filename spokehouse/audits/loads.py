"""Incremental load audits: load history, upsert conflicts, missed rows and drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from spokehouse.functions.dates import timestamp_literal
from spokehouse.functions.measures import all_matching_labels, first_matching_label
from spokehouse.operators.frames import literal_rows, union_all
from spokehouse.operators.joins import lookup_join
from spokehouse.plans import gold, silver
from spokehouse.plans.incremental import (
    conflict_table,
    load_runs,
    silver_customer_incremental,
)
from spokehouse.plans.models import FeedModels, open_models
from spokehouse.plans.runs import RUN_HISTORY, Run
from spokehouse.plans.silver import SilverModel
from spokehouse.session import parallel_map
from spokehouse.sources.feeds import FEED_COLUMNS, SALES_FEED, read_feed
from spokehouse.storage.table import Version
from spokehouse.storage.warehouse import Warehouse

# Models whose batches can contain duplicate keys and whose size grows with business volume.
_TABLES_WITHOUT_DEDUP = (
    silver.PRODUCTS,
    silver.SALES,
    silver.DEMOGRAPHICS,
    silver.LOCATIONS,
)

_CONFLICT_SCHEMA = (
    "table_name string, run_time timestamp_ntz, key_value string, "
    "stored_rows bigint, batch_rows bigint"
)


def _get_metadata_timestamp(version: Version, name: str) -> datetime:
    return datetime.fromisoformat(version.notes[name])


def _is_incremental(version: Version) -> bool:
    return "high_water_mark" in version.notes


def _resolve_warehouse(
    spark: SparkSession,
    location: str,
    tables: Sequence[SilverModel],
    strict: bool = False,
) -> Warehouse:
    """Open the warehouse at ``location``, or replay a feed directory into a scratch warehouse."""
    models = open_models(spark, location)
    if isinstance(models, FeedModels):
        parallel_map(
            spark, partial(load_runs, models.warehouse, location, strict=strict), tables
        )
    return models.warehouse


def read_load_history(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's incremental load history from commit metadata."""
    loads = [
        (
            model.feed.name,
            _get_metadata_timestamp(version, "run_time"),
            _get_metadata_timestamp(version, "high_water_mark"),
            *(
                version.notes[name]
                for name in ("rows_removed", "rows_inserted", "rows_stored")
            ),
        )
        for model in silver.SILVER_MODELS
        for version in model.table(warehouse).versions()
        if _is_incremental(version)
    ]
    return literal_rows(
        warehouse.spark,
        loads,
        "table_name string, run_time timestamp_ntz, high_water_mark timestamp_ntz, "
        "rows_removed bigint, rows_inserted bigint, rows_stored bigint",
    )


def incremental_load_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Report each incremental load's high-water mark and removed, inserted and total row counts."""
    return read_load_history(_resolve_warehouse(spark, location, silver.SILVER_MODELS))


def upsert_conflicts(
    spark: SparkSession, location: str, strict: bool = False
) -> DataFrame:
    """Find the keys in each load that would have caused a strict merge to fail.

    With ``strict``, loading feeds fails on the first such batch, before it modifies the table.
    """
    warehouse = _resolve_warehouse(spark, location, _TABLES_WITHOUT_DEDUP, strict)
    tables = {
        model.feed.name: conflict_table(warehouse, model)
        for model in _TABLES_WITHOUT_DEDUP
    }
    conflict_dfs = (
        t.read().withColumn("table_name", lit(n))
        for n, t in tables.items()
        if t.exists()
    )
    return union_all([literal_rows(spark, [], _CONFLICT_SCHEMA), *conflict_dfs])


def late_rows_missed(
    spark: SparkSession, feed_dir: str, runs: Sequence[Run] = RUN_HISTORY
) -> DataFrame:
    """Find the sales rows that landed behind the high-water mark and will never be loaded.

    Each row includes the first run in which it was visible. ``order_loaded`` distinguishes a missed
    correction from an order that is missing entirely.
    """
    table = load_runs(Warehouse.scratch(spark), feed_dir, silver.SALES, runs)
    visible_runs = (
        when(
            run.is_seen(),
            struct(
                timestamp_literal(run.time).alias("run_time"),
                timestamp_literal(
                    _get_metadata_timestamp(version, "high_water_mark")
                ).alias("high_water_mark"),
            ),
        )
        for run, version in zip(runs, table.versions(), strict=True)
    )
    sales_df = silver.drop_missing_order_numbers(read_feed(spark, feed_dir, SALES_FEED))
    with_first_run_df = sales_df.withColumn("first", coalesce(*visible_runs))
    missed_df = with_first_run_df.select("sls_ord_num", *FEED_COLUMNS, "first.*")
    missed_df = missed_df.filter("extracted_at <= high_water_mark").distinct()
    orders_df = (
        table.read()
        .select("sales_order_id", lit(True).alias("order_loaded"))
        .distinct()
    )
    return lookup_join(missed_df, orders_df, {"sls_ord_num": "sales_order_id"}).fillna(
        False
    )


def diff_rows(
    actual_df: DataFrame, expected_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the missing, extra and changed keys in ``actual_df``, with any columns that differ."""
    left_df = actual_df.select(key, struct(*columns).alias("ours"))
    right_df = expected_df.select(key, struct(*columns).alias("theirs"))
    left, right = col("ours"), col("theirs")
    diff_type = first_matching_label(
        {"missing": left.isNull(), "extra": right.isNull(), "changed": left != right}
    )
    changed = all_matching_labels(
        {name: ~left[name].eqNullSafe(right[name]) for name in columns}
    )
    diff_df = left_df.join(right_df, key, "full").select(
        key,
        diff_type.alias("difference"),
        when(left != right, changed).alias("changed_columns"),
    )
    return diff_df.filter(col("difference").isNotNull())


def incremental_full_drift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List customers that differ between the incrementally loaded table and a full refresh."""
    compare_cols = [name for name in silver.customer_columns() if name != "cst_id"]
    incremental_df, full_refresh_df = (
        gold.get_latest_records(df, "cst_id", *compare_cols)
        for df in (
            silver_customer_incremental(spark, feed_dir),
            FeedModels(spark, feed_dir).silver(silver.CUSTOMERS),
        )
    )
    return diff_rows(incremental_df, full_refresh_df, "cst_id", compare_cols)
