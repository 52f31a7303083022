"""Profiling and data quality audits of the raw feeds, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, when

from spokehouse.functions import codes
from spokehouse.functions.measures import first_matching_label
from spokehouse.functions.parsing import parse_iso_date
from spokehouse.operators.frames import labelled_union
from spokehouse.operators.ordered import add_lead_columns
from spokehouse.operators.profile import profile_columns
from spokehouse.plans import gold
from spokehouse.sources import feeds
from spokehouse.sources.feeds import FEEDS, read_feed

CODED_COLUMNS = {
    feeds.CUSTOMER_FEED: {
        "cst_marital_status": codes.MARITAL_STATUSES,
        "cst_gndr": codes.CRM_GENDERS,
    },
    feeds.PRODUCT_FEED: {"prd_line": codes.PRODUCT_LINES},
    feeds.DEMOGRAPHICS_FEED: {"gen": codes.ERP_GENDERS},
}


def bronze_column_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile every source column of the six feeds."""
    return profile_columns(
        {
            feed.name: read_feed(spark, feed_dir, feed).select(*feed.columns)
            for feed in FEEDS
        }
    )


def unmapped_codes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the raw codes that decoding would silently turn into ``n/a``."""

    def find_unmapped(feed: feeds.Feed) -> DataFrame:
        unmapped_cols = (
            when(~codes.normalise_code(col(name)).isin("", *mapping), col(name)).alias(
                name
            )
            for name, mapping in CODED_COLUMNS[feed].items()
        )
        df = read_feed(spark, feed_dir, feed).select("extracted_at", *unmapped_cols)
        return df.unpivot("extracted_at", None, "column_name", "raw_value").dropna()

    return (
        labelled_union(
            {feed.name: find_unmapped(feed) for feed in CODED_COLUMNS}, "table_name"
        )
        .groupBy("table_name", "column_name", "raw_value")
        .agg(
            count("*").alias("row_count"),
            F.min("extracted_at").alias("first_seen"),
            F.max("extracted_at").alias("last_seen"),
        )
    )


def product_interval_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Check the source's product validity intervals for inverted dates, overlaps and gaps."""
    products_df = read_feed(spark, feed_dir, feeds.PRODUCT_FEED)
    latest_df = gold.get_latest_records(
        products_df, "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )
    versions_df = latest_df.filter(col("prd_key").isNotNull()).select(
        "prd_id",
        "prd_key",
        parse_iso_date(col("prd_start_dt")).alias("start_date"),
        parse_iso_date(col("prd_end_dt")).alias("end_date"),
    )
    start = col("start_date")
    end = col("end_date")
    next_start = col("next_start")
    finding = first_matching_label(
        {
            "no_start": start.isNull(),
            "inverted": end < start,
            "out_of_order": next_start <= start,
            "overlap": coalesce(end, next_start) >= next_start,
            "gap": datediff(next_start, end) > 1,
        }
    )
    intervals_df = add_lead_columns(
        versions_df, ["prd_key"], ["prd_id"], {"next_start": start}
    )
    return intervals_df.withColumn("finding", finding).filter(
        col("finding").isNotNull()
    )
