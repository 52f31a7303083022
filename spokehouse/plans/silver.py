"""Cleaning transformations for the six silver models.

These are pure DataFrame functions, shared by full refreshes, incremental loads and streams.
They treat every CDC record as a regular row; deletes are applied only by jobs that explicitly
handle them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim

from spokehouse.functions import codes, keys
from spokehouse.functions.amounts import repair_amount, repair_unit_price
from spokehouse.functions.dates import timestamp_literal, only_before
from spokehouse.functions.parsing import (
    parse_int_date,
    parse_integer,
    parse_iso_date,
    whole_units,
)
from spokehouse.operators.latest import latest_per_key
from spokehouse.operators.merge import MIN_VALID_FROM
from spokehouse.operators.ordered import add_version_end_dates
from spokehouse.sources import feeds
from spokehouse.sources.feeds import SYNC_ORDER, Feed
from spokehouse.storage.table import Table
from spokehouse.storage.warehouse import SILVER, Warehouse

LINEAGE_COLUMNS = ("cdc_lsn", "extracted_at")

# A re-created customer record takes precedence over updates to the older record.
CUSTOMER_PRECEDENCE = ("cst_create_date", *SYNC_ORDER)

# Prefix on some of the ERP's customer numbers.
ERP_KEY_PREFIX = "NAS"


def filter_after_initial_watermark(bronze_df: DataFrame) -> DataFrame:
    """Keep rows after an empty table's high-water mark; older rows are never loaded."""
    return bronze_df.filter(col("extracted_at") > timestamp_literal(MIN_VALID_FROM))


def customer_columns() -> dict[str, Column]:
    """Return the cleaning expressions for raw customers. Non-integer ids become null."""
    return {
        "cst_id": parse_integer(col("cst_id")),
        "cst_key": col("cst_key"),
        "cst_firstname": trim("cst_firstname"),
        "cst_lastname": trim("cst_lastname"),
        "cst_marital_status": codes.decode(
            col("cst_marital_status"), codes.MARITAL_STATUSES
        ),
        "cst_gender": codes.decode(col("cst_gndr"), codes.CRM_GENDERS),
        "cst_create_date": col("cst_create_date"),
    }


def product_columns() -> dict[str, Column]:
    """Return the cleaning expressions for raw products. Unparseable costs default to 0."""
    return {
        "prd_id": col("prd_id"),
        "cat_id": keys.category_id(col("prd_key")),
        "prd_key": keys.product_number(col("prd_key")),
        "prd_name": col("prd_nm"),
        "prd_cost": coalesce(whole_units(col("prd_cost")), lit(0)),
        "prd_line": codes.decode(col("prd_line"), codes.PRODUCT_LINES),
        "prd_start_date": parse_iso_date(col("prd_start_dt")),
    }


def parse_sales_measures() -> tuple[Column, Column, Column]:
    """Parse a raw order line's amount, quantity and price as whole units, before any repair."""
    return (
        whole_units(col("sls_sales")),
        col("sls_quantity"),
        whole_units(col("sls_price")),
    )


def sales_columns() -> dict[str, Column]:
    """Return the cleaning expressions for raw sales. Invalid dates and customer ids become null."""
    amount, quantity, price = parse_sales_measures()
    return {
        "sales_order_id": col("sls_ord_num"),
        "sales_prd_key": col("sls_prd_key"),
        "sales_cst_id": parse_integer(col("sls_cust_id")),
        "sales_order_date": parse_int_date("sls_order_dt"),
        "sales_ship_date": parse_int_date("sls_ship_dt"),
        "sales_due_date": parse_int_date("sls_due_dt"),
        "sales_amount": repair_amount(amount, quantity, price),
        "sales_qty": quantity,
        "sales_unit_price": repair_unit_price(amount, quantity, price),
    }


def select_cleaned_columns(
    rows: DataFrame, columns: dict[str, Column], *extra: Column | str
) -> DataFrame:
    """Select the cleaned columns, followed by any ``extra`` columns and the lineage columns."""
    return rows.select(
        *(expr.alias(name) for name, expr in columns.items()), *extra, *LINEAGE_COLUMNS
    )


def clean_customers(rows: DataFrame) -> DataFrame:
    """Deduplicate customers on the raw CRM id and clean them. ``'7'`` and ``'007'`` remain two
    rows with id 7, so that the uniqueness check flags them."""
    valid_df = rows.filter(keys.is_filled(col("cst_id"))).drop("cdc_op", "landed_at")
    return select_cleaned_columns(
        latest_per_key(valid_df, ["cst_id"], CUSTOMER_PRECEDENCE), customer_columns()
    )


def clean_product_versions(rows: DataFrame) -> DataFrame:
    """Clean product versions without adding end dates, keeping the raw key as ``source_key``."""
    valid_df = rows.filter(col("prd_id").isNotNull())
    return select_cleaned_columns(
        valid_df, product_columns(), col("prd_key").alias("source_key")
    )


def add_end_dates(versions_df: DataFrame) -> DataFrame:
    """Derive end dates from the next version's start date; source end dates are unreliable."""
    end_dated_df = add_version_end_dates(
        versions_df,
        ["source_key"],
        ["prd_id", *SYNC_ORDER],
        "prd_start_date",
        "prd_end_date",
    )
    attribute_cols = versions_df.drop("source_key", *LINEAGE_COLUMNS).columns
    return end_dated_df.select(
        *attribute_cols, "prd_end_date", "source_key", *LINEAGE_COLUMNS
    )


def clean_products(rows: DataFrame) -> DataFrame:
    """Clean product changes with a non-null id, deriving end dates from these rows only."""
    return add_end_dates(clean_product_versions(rows)).drop("source_key")


def drop_missing_order_numbers(rows: DataFrame) -> DataFrame:
    """Drop raw sales rows with a null order number."""
    return rows.filter(col("sls_ord_num").isNotNull())


def clean_sales(rows: DataFrame) -> DataFrame:
    """Clean every order line change that has an order number."""
    return select_cleaned_columns(drop_missing_order_numbers(rows), sales_columns())


def clean_demographics(rows: DataFrame, today: date) -> DataFrame:
    """Clean demographic changes with a non-null key, normalising it to the CRM customer number.

    Birth dates on or after ``today`` become null.
    """
    columns = {
        "cst_id": keys.strip_prefix(col("cid"), ERP_KEY_PREFIX),
        "birth_date": only_before(parse_iso_date(col("bdate")), today),
        "gender": codes.decode(col("gen"), codes.ERP_GENDERS),
    }
    return select_cleaned_columns(rows.filter(col("cid").isNotNull()), columns)


def clean_locations(rows: DataFrame, *extra: str) -> DataFrame:
    """Clean location changes with a non-null key, normalising it to the CRM customer number.

    Any ``extra`` raw columns are passed through.
    """
    columns = {
        "cid": keys.strip_hyphens(col("cid")),
        "cntry": codes.standardise_country(col("cntry")),
    }
    return select_cleaned_columns(rows.filter(col("cid").isNotNull()), columns, *extra)


def clean_categories(rows: DataFrame) -> DataFrame:
    """Return category changes with a non-null id, leaving their values unchanged."""
    return rows.filter(col("id").isNotNull()).select(
        *feeds.CATEGORY_FEED.columns, *LINEAGE_COLUMNS
    )


@dataclass(frozen=True)
class SilverModel:
    """A silver table definition: its source feed, upsert key and cleaning function.

    With ``latest_only``, cleaned rows are deduplicated to the most recently synced row per key.
    """

    name: str
    feed: Feed
    key: str
    clean: Callable[..., DataFrame]
    needs_run_date: bool = False
    latest_only: bool = False

    def build(self, bronze_df: DataFrame, run_time: datetime) -> DataFrame:
        """Clean bronze rows and add the run time as ``dwh_create_date``."""
        rows = filter_after_initial_watermark(bronze_df)
        cleaned_df = (
            self.clean(rows, run_time.date())
            if self.needs_run_date
            else self.clean(rows)
        )
        if self.latest_only:
            cleaned_df = latest_per_key(cleaned_df, [self.key], SYNC_ORDER)
        return cleaned_df.withColumn("dwh_create_date", timestamp_literal(run_time))

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(SILVER, self.name)

    def source(self, warehouse: Warehouse, feed_dir: str) -> DataFrame:
        """Register the feed as a bronze table with its declared schema and read it by name."""
        return warehouse.attach(
            self.feed.name, self.feed.path(feed_dir), self.feed.schema
        )


CUSTOMERS = SilverModel(
    "silver_customer_info", feeds.CUSTOMER_FEED, "cst_id", clean_customers
)
PRODUCTS = SilverModel(
    "silver_product_info", feeds.PRODUCT_FEED, "prd_id", clean_products
)
SALES = SilverModel(
    "silver_sales_info", feeds.SALES_FEED, "sales_order_id", clean_sales
)
DEMOGRAPHICS = SilverModel(
    "silver_erp_cust",
    feeds.DEMOGRAPHICS_FEED,
    "cst_id",
    clean_demographics,
    needs_run_date=True,
)
LOCATIONS = SilverModel("silver_erp_loc", feeds.LOCATION_FEED, "cid", clean_locations)
CATEGORIES = SilverModel(
    "silver_erp_px_cat", feeds.CATEGORY_FEED, "id", clean_categories
)

SILVER_MODELS = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)
