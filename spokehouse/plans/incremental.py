"""Incremental silver loads: read past the high-water mark, clean that batch and upsert it.

The high-water mark only advances, so a late-arriving row that lands after newer ones were loaded
is never picked up. ``audits.loads`` measures that loss. The streaming jobs are not affected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from spokehouse.functions.dates import timestamp_literal
from spokehouse.functions.measures import total
from spokehouse.operators.joins import matching, not_matching
from spokehouse.operators.latest import latest_per_key
from spokehouse.operators.merge import get_high_water_mark, read_matching_rows, upsert
from spokehouse.plans import silver
from spokehouse.plans.runs import RUN_HISTORY, Run
from spokehouse.plans.silver import SilverModel
from spokehouse.session import run_concurrently
from spokehouse.sources.feeds import SYNC_ORDER, build_new_files_filter
from spokehouse.storage.scratch import materialize
from spokehouse.storage.table import Table
from spokehouse.storage.warehouse import AUDIT, SILVER, Warehouse

PRODUCT_VERSIONS = "product_versions"


class _Increment:
    """The bronze ``rows`` past a table's high-water ``mark``, read from unprocessed files.

    Each load records its progress in the commit metadata, so the next can resume without a scan.
    """

    def __init__(
        self, warehouse: Warehouse, feed_dir: str, model: SilverModel, run: Run
    ):
        table = model.table(warehouse)
        self.base = table.current()
        self.noted = self.base.notes if self.base else {}
        if "loaded_until" in self.noted:
            self.mark = datetime.fromisoformat(self.noted["loaded_until"])
        else:
            self.mark = get_high_water_mark(table, "extracted_at")
        seen_files = self.noted.get("files")
        is_new_file, all_files = build_new_files_filter(
            warehouse.spark, model.feed.path(feed_dir), seen_files
        )
        self._exhausted = seen_files if run.landed_before else all_files
        bronze = model.source(warehouse, feed_dir).filter(is_new_file)
        self.rows = run.sees(
            bronze.filter(col("extracted_at") > timestamp_literal(self.mark))
        )

    def progress(self, batch: DataFrame) -> dict[str, Any]:
        count, max_extracted_at = batch.agg(F.count("*"), F.max("extracted_at")).first()
        loaded_until = max(max_extracted_at or self.mark, self.mark).isoformat()
        return {
            "rows_inserted": count,
            "loaded_until": loaded_until,
            "files": self._exhausted,
        }


def conflict_table(warehouse: Warehouse, model: SilverModel) -> Table:
    """Return the audit table of existing keys duplicated in a batch, which fail a SQL ``MERGE``."""
    return warehouse.table(AUDIT, f"{model.name}_conflicts")


def load_increment(
    warehouse: Warehouse,
    feed_dir: str,
    model: SilverModel,
    run: Run,
    strict: bool = False,
) -> None:
    """Upsert new rows into a silver table, creating it if it does not exist.

    Runs are idempotent. With ``strict``, a batch in which multiple rows match the same target row
    is rejected; otherwise those keys are recorded in the :func:`conflict_table`.
    """
    table = model.table(warehouse)
    if table.has_applied(run.batch_id):
        return
    increment = _Increment(warehouse, feed_dir, model, run)

    def audit_batch(batch: DataFrame) -> dict[str, Any]:
        progress, removed_count, previous_count = run_concurrently(
            warehouse.spark,
            lambda: increment.progress(batch),
            lambda: (
                _audit_upsert_conflicts(warehouse, model, batch, run)
                if increment.base
                else 0
            ),
            lambda: increment.noted.get("rows_stored")
            or (table.read().count() if increment.base else 0),
        )
        return progress | {
            "run_time": run.time.isoformat(),
            "high_water_mark": increment.mark.isoformat(),
            "rows_removed": removed_count,
            "rows_stored": previous_count - removed_count + progress["rows_inserted"],
        }

    batch = model.build(increment.rows, run.time)
    upsert(
        table,
        batch,
        [model.key],
        strict=strict,
        batch_id=run.batch_id,
        before_commit=audit_batch,
    )


def _audit_upsert_conflicts(
    warehouse: Warehouse, model: SilverModel, batch: DataFrame, run: Run
) -> int:
    """Record a batch's conflicts, and return the number of existing rows that it replaces."""
    existing = read_matching_rows(model.table(warehouse), batch, [model.key])
    tagged_keys = existing.select(model.key, lit(True).alias("is_stored"))
    tagged_keys = tagged_keys.union(batch.select(model.key, lit(False)))
    counts = tagged_keys.groupBy(model.key).agg(
        count_if("is_stored").alias("stored_rows"),
        count_if(~col("is_stored")).alias("batch_rows"),
    )
    matched = materialize(counts.filter("stored_rows > 0"))
    removed_count, has_duplicates = matched.agg(
        total("stored_rows"), F.max("batch_rows") > 1
    ).first()
    if has_duplicates:
        conflicts = matched.filter("batch_rows > 1").select(
            timestamp_literal(run.time).alias("run_time"),
            col(model.key).cast("string").alias("key_value"),
            "stored_rows",
            "batch_rows",
        )
        conflict_table(warehouse, model).append(conflicts, run.batch_id)
    return removed_count


def load_runs(
    warehouse: Warehouse,
    feed_dir: str,
    model: SilverModel,
    runs: Sequence[Run] = RUN_HISTORY,
    strict: bool = False,
) -> Table:
    """Load a silver table incrementally, one batch per run."""
    for run in runs:
        load_increment(warehouse, feed_dir, model, run, strict)
    return model.table(warehouse)


def load_product_versions(warehouse: Warehouse, feed_dir: str, run: Run) -> None:
    """Upsert new product versions, and correct the end dates of adjacent existing versions.

    Only products that gain a version, or lose one through an update, are recomputed.
    """
    model = replace(silver.PRODUCTS, name=PRODUCT_VERSIONS)
    table = model.table(warehouse)
    if table.has_applied(run.batch_id):
        return
    increment = _Increment(warehouse, feed_dir, model, run)
    versions = latest_per_key(
        silver.clean_product_versions(increment.rows), ["prd_id"], SYNC_ORDER
    )
    if table.exists():
        versions = materialize(versions)
        updated = read_matching_rows(table, versions, ["prd_id"]).drop("prd_end_date")
        existing = table.read().drop("prd_end_date")
        affected = versions.unionByName(updated)
        related_versions = matching(existing, affected, ["source_key"], null_safe=True)
        versions = versions.unionByName(
            not_matching(related_versions, versions, ["prd_id"])
        )
    with_end_dates = silver.add_end_dates(versions)
    upsert(
        table,
        with_end_dates,
        ["prd_id"],
        batch_id=run.batch_id,
        before_commit=increment.progress,
    )


def product_versions_incremental(
    spark: SparkSession, feed_dir: str, runs: Sequence[Run] = RUN_HISTORY
) -> DataFrame:
    """Load one row per product version, closing existing versions when they are superseded."""
    warehouse = Warehouse.scratch(spark)
    for run in runs:
        load_product_versions(warehouse, feed_dir, run)
    return warehouse.read(SILVER, PRODUCT_VERSIONS).drop(*silver.LINEAGE_COLUMNS)


def silver_customer_incremental(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load customers incrementally, upserting each batch's latest row per id."""
    return load_runs(Warehouse.scratch(spark), feed_dir, silver.CUSTOMERS).read()


def silver_product_incremental(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load products incrementally, keyed by version id, deriving end dates within each batch."""
    return load_runs(Warehouse.scratch(spark), feed_dir, silver.PRODUCTS).read()


def silver_sales_incremental(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load sales incrementally; a batch replaces all existing lines of its orders."""
    return load_runs(Warehouse.scratch(spark), feed_dir, silver.SALES).read()


def silver_erp_cust_incremental(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load demographics incrementally, keyed by the customer number without its prefix."""
    return load_runs(Warehouse.scratch(spark), feed_dir, silver.DEMOGRAPHICS).read()


def silver_erp_loc_incremental(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load locations incrementally, keyed by the customer number without hyphens."""
    return load_runs(Warehouse.scratch(spark), feed_dir, silver.LOCATIONS).read()


def silver_erp_loc_latest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load only each customer's latest location, so that strict merges and plain joins are safe."""
    model = replace(silver.LOCATIONS, name="silver_erp_loc_latest", latest_only=True)
    return load_runs(Warehouse.scratch(spark), feed_dir, model, strict=True).read()


def silver_erp_px_cat_incremental(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load product categories incrementally, keyed by category id."""
    return load_runs(Warehouse.scratch(spark), feed_dir, silver.CATEGORIES).read()
