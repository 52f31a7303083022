"""Gold models: a star schema of the order fact and the customer and product dimensions.

These are pure functions of silver DataFrames. Lines with no matching customer or product are kept
with a null key. Duplicate dimension ids cause join fan-out, which ``audits.keys`` reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.functions.keys import full_name
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.latest import latest_per_key_with_ties, latest_per_key
from spokehouse.operators.ordered import add_surrogate_key
from spokehouse.sources.feeds import SYNC_ORDER
from spokehouse.storage.warehouse import STAR_TABLES

DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS = STAR_TABLES

# Maps silver order line columns to their business names.
LINE_COLUMN_RENAMES = {
    "sales_order_id": "order_id",
    "sales_prd_key": "product_number",
    "sales_cst_id": "customer_id",
    "sales_order_date": "order_date",
    "sales_ship_date": "ship_date",
    "sales_due_date": "due_date",
    "sales_amount": "total_amount",
    "sales_qty": "order_qty",
    "sales_unit_price": "product_unit_price",
}

FACT_COLUMNS = (
    "order_id",
    "customer_key",
    "product_key",
    "order_date",
    "ship_date",
    "due_date",
    "total_amount",
    "order_qty",
    "product_unit_price",
)


def get_latest_records(df: DataFrame, key: str, *value_columns: str) -> DataFrame:
    """Return the given columns of each key's latest synced row, as sequential upserts would."""
    candidates = df.filter(col(key).isNotNull()).select(
        key, *value_columns, *SYNC_ORDER
    )
    return latest_per_key(candidates, [key], SYNC_ORDER).drop(*SYNC_ORDER)


def current_lines(sales: DataFrame, sift: bool = False) -> DataFrame:
    """Return the lines of each order's latest extraction; the CRM resends changed orders in full."""
    return latest_per_key_with_ties(
        sales.drop("dwh_create_date"), ["sales_order_id"], "extracted_at", sift
    )


def build_dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich CRM customers with ERP country and birth date, assigning surrogate keys in id order.

    The lookups are joined after key assignment, so Spark can prune those a report does not use.
    """
    keyed = add_surrogate_key(customers, ["cst_id", *SYNC_ORDER], "customer_key")
    countries = get_latest_records(locations, "cid", "cntry")
    birth_dates = get_latest_records(demographics, "cst_id", "birth_date")
    with_country = lookup_join(keyed, countries, {"cst_key": "cid"})
    return lookup_join(with_country, birth_dates, {"cst_key": "cst_id"}).select(
        "customer_key",
        col("cst_id").alias("customer_id"),
        col("cst_key").alias("customer_number"),
        col("cst_firstname").alias("customer_firstname"),
        col("cst_lastname").alias("customer_lastname"),
        full_name(col("cst_firstname"), col("cst_lastname")).alias("customer_fullname"),
        col("cst_marital_status").alias("customer_marital_status"),
        col("cst_gender").alias("customer_gender"),
        col("cntry").alias("customer_country"),
        col("birth_date").alias("customer_birth_date"),
        col("cst_create_date").alias("customer_created_on"),
    )


def filter_current_products(products: DataFrame) -> DataFrame:
    """Return the product versions that have no end date."""
    return products.filter(col("prd_end_date").isNull())


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Join current product versions to categories, assigning surrogate keys by start date and id."""
    order_by = ["prd_start_date", "prd_id", *SYNC_ORDER]
    keyed = add_surrogate_key(
        filter_current_products(products), order_by, "product_key"
    )
    latest_categories = get_latest_records(
        categories, "id", "cat", "subcat", "maintenance"
    )
    return lookup_join(keyed, latest_categories, {"cat_id": "id"}).select(
        "product_key",
        col("prd_id").alias("product_id"),
        col("prd_name").alias("product_name"),
        col("prd_key").alias("product_number"),
        col("prd_cost").alias("product_cost"),
        col("prd_line").alias("product_line"),
        col("cat_id").alias("category_id"),
        col("cat").alias("product_category_name"),
        col("subcat").alias("product_subcategory_name"),
        col("maintenance").alias("product_maintenance"),
        col("prd_start_date").alias("product_start_date"),
    )


def join_dimensions(
    lines: DataFrame, customers: DataFrame, products: DataFrame, strict: bool = False
) -> DataFrame:
    """Join all columns of both dimensions to order lines that use business column names.

    With ``strict``, fail if a duplicate dimension key would fan out a line.
    """
    with_customer = lookup_join(lines, customers, ["customer_id"], strict=strict)
    return lookup_join(with_customer, products, ["product_number"], strict=strict)


def build_fact_orders(
    lines: DataFrame, customers: DataFrame, products: DataFrame, strict: bool = False
) -> DataFrame:
    """Build the order fact with both dimension keys, assigning its own key by date and order id."""
    keyed = join_dimensions(lines, customers, products, strict).select(
        *FACT_COLUMNS, "cdc_lsn"
    )
    order_by = ["order_date", "order_id", "cdc_lsn", "customer_key", "product_key"]
    return add_surrogate_key(keyed, order_by, "order_key", compact=True).drop("cdc_lsn")
