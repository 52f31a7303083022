"""Bootstrap a complete warehouse from CSV exports alone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from spokehouse.operators.frames import literal_rows, row_counts
from spokehouse.plans.daily import Outcome, run_daily
from spokehouse.plans.quality import QUALITY_REPORT
from spokehouse.plans.runs import LATEST_RUN, Run
from spokehouse.plans.silver import SILVER_MODELS
from spokehouse.plans.snapshot import SNAPSHOT
from spokehouse.sources.csv_exports import read_archived_lines
from spokehouse.sources.seeding import (
    FEED_NAMES,
    filter_feed_lines,
    seed_feeds_leniently,
)
from spokehouse.storage.warehouse import (
    AUDIT,
    BRONZE,
    GOLD,
    SILVER,
    STAR_TABLES,
    Warehouse,
)

EXPECTED_TABLES = (
    dict.fromkeys(FEED_NAMES, BRONZE)
    | {model.name: SILVER for model in SILVER_MODELS}
    | dict.fromkeys([*STAR_TABLES, SNAPSHOT], GOLD)
)


def bootstrap(
    warehouse: Warehouse,
    lines: DataFrame,
    exported_at: datetime,
    run: Run,
    strict: bool = False,
) -> Outcome:
    """Load exported lines into the warehouse's own bronze tables, and run the daily job on them.

    To resume an interrupted bootstrap, call this again with the same timestamps.
    """
    seed_feeds_leniently(lines, warehouse.bronze_dir, exported_at)
    return run_daily(warehouse, warehouse.bronze_dir, run, strict=strict)


def verify_tables(warehouse: Warehouse) -> DataFrame:
    """Query each bronze, silver and gold table by name; report row counts and failed checks."""
    tables = {
        name: warehouse.by_name(layer, name) for name, layer in EXPECTED_TABLES.items()
    }
    counts = row_counts(tables)
    count_records = [
        (layer, name, counts[name])
        for layer in (BRONZE, SILVER, GOLD)
        for name in warehouse.table_names(layer)
        if EXPECTED_TABLES.get(name) == layer
    ]
    by_table = warehouse.read(AUDIT, QUALITY_REPORT).groupBy("table_name")
    checks = by_table.agg(
        count_if(~col("passed")).alias("checks_failed"),
        F.sum("failures").alias("failures"),
    )
    schema = "schema_name string, table_name string, row_count bigint"
    counts_df = literal_rows(warehouse.spark, count_records, schema)
    report_df = counts_df.join(checks, "table_name", "left").fillna(0)
    return report_df.select(*counts_df.columns, "checks_failed", "failures")


def warehouse_bootstrap(
    spark: SparkSession,
    directory: str,
    exported_at: datetime = datetime(2025, 9, 30),
    strict: bool = False,
) -> DataFrame:
    """Build a warehouse from the archived exports, reopen it and verify all its tables by name."""
    warehouse = Warehouse.scratch(spark)
    lines = filter_feed_lines(read_archived_lines(spark, directory))
    outcome = bootstrap(warehouse, lines, exported_at, LATEST_RUN, strict)
    return verify_tables(warehouse.reopened()).withColumn(
        "run_status", lit(outcome.status)
    )
