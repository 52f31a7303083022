"""Reconciliation checks across warehouse layers and source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from spokehouse.functions.codes import UNKNOWN
from spokehouse.functions.dates import timestamp_literal, month_label
from spokehouse.functions.keys import is_filled
from spokehouse.functions.measures import total
from spokehouse.functions.parsing import parse_int_date, whole_units
from spokehouse.operators.frames import labelled_union
from spokehouse.plans import gold, silver
from spokehouse.plans.models import FeedModels, open_models
from spokehouse.plans.replica import get_live_sales
from spokehouse.sources.csv_exports import Exports, read_archived_lines
from spokehouse.sources.feeds import FEEDS, SALES_FEED, Feed, read_feed


def _parse_raw_sales(raw_sales_df: DataFrame) -> DataFrame:
    return raw_sales_df.select(
        col("sls_ord_num").alias("order_id"),
        parse_int_date("sls_order_dt").alias("order_date"),
        whole_units(col("sls_sales")).alias("total_amount"),
    )


def _monthly_totals(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy(month_label(col("order_date")).alias("order_month")).agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        total("total_amount").alias("revenue"),
    )


def revenue_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reconcile monthly rows, orders and revenue from the raw feed to the fact table and replica.

    Differences between layers are expected: silver repairs amounts, the current order lines drop
    older extractions, the fact table fans out on duplicate keys, and the replica applies deletes.
    """
    models = FeedModels(spark, feed_dir)
    bronze_df = models.bronze(SALES_FEED)
    unused_cols = [
        "sls_cust_id",
        "sls_ship_dt",
        "sls_due_dt",
        "sls_quantity",
        "sls_price",
    ]
    layers = {
        "bronze": _parse_raw_sales(bronze_df),
        "silver": models.silver(silver.SALES).withColumnsRenamed(
            gold.LINE_COLUMN_RENAMES
        ),
        "current": models.order_lines(),
        "fact": models.facts(),
        "replica": _parse_raw_sales(get_live_sales(bronze_df.drop(*unused_cols))),
    }
    return labelled_union(
        {name: _monthly_totals(df) for name, df in layers.items()}, "layer"
    )


def csv_feed_reconciliation(spark: SparkSession, directory: str) -> DataFrame:
    """Verify the initial replication by comparing the CSV exports with each feed's first sync.

    Only keys are compared. A key is reported if its row count differs between the two sources.
    """
    bronze_dfs = {feed.name: read_feed(spark, directory, feed) for feed in FEEDS}
    sync_time_dfs = {name: df.select("extracted_at") for name, df in bronze_dfs.items()}
    first_sync_df = (
        labelled_union(sync_time_dfs, "feed").groupBy("feed").agg(F.min("extracted_at"))
    )
    first_syncs = dict(first_sync_df.collect())
    exports = Exports(read_archived_lines(spark, directory))

    def union_csv_and_feed_keys(feed: Feed) -> DataFrame:
        exported_df = exports.loadable(feed.name, {"key_value": feed.key})
        is_first_sync = col("extracted_at") == timestamp_literal(
            first_syncs.get(feed.name)
        )
        replicated_df = bronze_dfs[feed.name].filter(is_first_sync)
        return exported_df.withColumn("in_csv", lit(True)).union(
            replicated_df.select(col(feed.key).cast("string"), lit(False))
        )

    in_csv = col("in_csv")
    return (
        labelled_union(
            {feed.name: union_csv_and_feed_keys(feed) for feed in FEEDS}, "table_name"
        )
        .groupBy("table_name", "key_value")
        .agg(count_if(in_csv).alias("csv_rows"), count_if(~in_csv).alias("feed_rows"))
        .filter(is_filled(col("key_value")) & (col("csv_rows") != col("feed_rows")))
    )


def crm_erp_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """List customer numbers that are missing from the CRM or ERP, or have conflicting genders."""
    models = open_models(spark, location)
    join_key = "customer_number"
    crm_df = gold.get_latest_records(
        models.silver(silver.CUSTOMERS), "cst_key", "cst_gender"
    )
    erp_df = gold.get_latest_records(
        models.silver(silver.DEMOGRAPHICS), "cst_id", "gender"
    )
    locations_df = (
        models.silver(silver.LOCATIONS).select(col("cid").alias(join_key)).distinct()
    )

    crm_gender = col("crm_gender")
    erp_gender = col("erp_gender")
    has_conflict = (
        (crm_gender != erp_gender) & (crm_gender != UNKNOWN) & (erp_gender != UNKNOWN)
    )
    return (
        crm_df.toDF(join_key, "crm_gender")
        .join(erp_df.toDF(join_key, "erp_gender"), join_key, "full")
        .join(locations_df.withColumn("located", lit(True)), join_key, "full")
        .select(
            join_key,
            crm_gender.isNotNull().alias("in_crm"),
            erp_gender.isNotNull().alias("in_demographics"),
            col("located").isNotNull().alias("in_location"),
            crm_gender,
            erp_gender,
            coalesce(has_conflict, lit(False)).alias("gender_conflict"),
        )
        .filter("gender_conflict OR NOT (in_crm AND in_demographics AND in_location)")
    )
