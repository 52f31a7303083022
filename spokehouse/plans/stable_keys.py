"""Customer surrogate keys that are stable across rebuilds, for consumers that persist them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokehouse.functions.dates import timestamp_literal
from spokehouse.functions.parsing import parse_integer
from spokehouse.operators.ordered import add_surrogate_key
from spokehouse.plans import silver
from spokehouse.plans.runs import RUN_HISTORY, Run
from spokehouse.sources.feeds import CUSTOMER_FEED, read_feed
from spokehouse.storage.warehouse import GOLD, Warehouse

KEY_MAP = "customer_key_map"


def extend_key_map(warehouse: Warehouse, feed_dir: str, run: Run) -> None:
    """Assign the next surrogate keys to new customers in id order. The key map is append-only."""
    key_map = warehouse.table(GOLD, KEY_MAP)
    if key_map.has_applied(run.batch_id):
        return
    customers_df = silver.filter_after_initial_watermark(
        run.sees(read_feed(warehouse.spark, feed_dir, CUSTOMER_FEED))
    )
    ids_df = (
        customers_df.select(parse_integer(col("cst_id")).alias("customer_id"))
        .distinct()
        .dropna()
    )
    max_key = 0
    if key_map.exists():
        existing_df = key_map.read()
        ids_df = ids_df.join(existing_df, "customer_id", "left_anti")
        max_key = existing_df.agg(F.max("stable_key")).first()[0] or 0
    keyed_df = add_surrogate_key(
        ids_df, ["customer_id"], "stable_key", start=max_key + 1
    )
    new_keys_df = keyed_df.select(
        "customer_id", "stable_key", timestamp_literal(run.time).alias("assigned_at")
    )
    key_map.append(new_keys_df, run.batch_id)


def stable_customer_keys(
    spark: SparkSession, feed_dir: str, runs: Sequence[Run] = RUN_HISTORY
) -> DataFrame:
    """Assign dense, stable customer keys and return them with the keys a rebuild would assign."""
    warehouse = Warehouse.scratch(spark)
    for run in runs:
        extend_key_map(warehouse, feed_dir, run)
    key_map_df = warehouse.read(GOLD, KEY_MAP)
    return add_surrogate_key(key_map_df, ["customer_id"], "rebuilt_key").select(
        *key_map_df.columns, "rebuilt_key"
    )
