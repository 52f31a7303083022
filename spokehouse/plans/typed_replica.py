"""Typed replicas of the source tables, loaded from CDC logs with schema evolution.

A log entry holds a full row as a list of fields, each with a name, a declared type and a string
value. Every load infers the schema of its own batch. Schema changes are limited to adding columns
and widening types, so no data is rewritten: older layers are upcast on read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from spokehouse.functions.dates import timestamp_literal
from spokehouse.functions.parsing import parse_decimal, parse_integer
from spokehouse.operators.frames import literal_rows
from spokehouse.operators.latest import latest_per_key
from spokehouse.operators.merge import upsert
from spokehouse.plans.replica import LINE_KEY
from spokehouse.plans.runs import LATEST_RUN, Run
from spokehouse.session import parallel_map
from spokehouse.sources.feeds import DELETE, FEEDS, INSERT, SALES_FEED, UPDATE, Feed
from spokehouse.storage.scratch import materialize
from spokehouse.storage.table import Table
from spokehouse.storage.task_size import tune_task_size_for_files
from spokehouse.storage.warehouse import SOURCE, Warehouse

SYNCS = (
    Run.replayed(datetime(2025, 4, 1)),
    Run.replayed(datetime(2025, 7, 1)),
    LATEST_RUN,
)

# Spark types mapped to source type names, ordered from narrowest to widest.
TYPE_NAMES = {"bigint": "BIGINT", "double": "FLOAT", "string": "TEXT"}

_LOG_SCHEMA = (
    "lsn bigint, committed_at timestamp_ntz, table_name string, op string, "
    "fields array<struct<name: string, type: string, value: string>>"
)

# Keys are stored as their raw logged strings, prefixed to avoid collisions with source columns.
_KEY_PREFIX = "key-"


def replica_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(SOURCE, f"{feed.name}_replica")


def load_replica(warehouse: Warehouse, log_dir: str, feed: Feed, run: Run) -> None:
    """Merge the changes after the table's last LSN that are visible to a sync, including deletes.

    Changes with a null in any key column are skipped. The load is idempotent.
    """
    table = replica_table(warehouse, feed)
    key_names = LINE_KEY if feed is SALES_FEED else [feed.key]
    version = table.current()
    keys = {_KEY_PREFIX + name: _get_field(name)["value"] for name in key_names}
    entries_df = _read_captured_changes(
        warehouse.spark, log_dir, feed, version and version.batch_id, run
    )
    changes = materialize(entries_df.withColumns(keys).dropna(subset=list(keys)))
    declared_cols = _resolve_declared_columns(changes).collect()
    if not declared_cols:
        return

    type_order = list(TYPE_NAMES)
    schema = dict(version.columns) if version else dict.fromkeys(keys, "string")
    for name, type_rank, _ in sorted(declared_cols):
        schema[name] = max(
            type_order[type_rank], schema.get(name, type_order[0]), key=type_order.index
        )
    typed_cols = (
        _typed(name, dtype).alias(name)
        for name, dtype in schema.items()
        if name not in keys
    )
    max_lsn = max(column.last_lsn for column in declared_cols)
    # Parse before sorting to shrink the rows: raw entries repeat every field name and type.
    typed_df = changes.select(*keys, "lsn", "op", struct(*typed_cols).alias("row"))
    latest_df = latest_per_key(typed_df, list(keys), ["lsn"]).filter(
        col("op") != DELETE
    )
    upserts_df = latest_df.select(*keys, "row.*")
    upsert(table, upserts_df, list(keys), evolve=True, scope=changes, batch_id=max_lsn)


def load_replicas(warehouse: Warehouse, log_dir: str, run: Run) -> None:
    """Update the replicas of all six source tables in parallel."""
    parallel_map(
        warehouse.spark, lambda feed: load_replica(warehouse, log_dir, feed, run), FEEDS
    )


def describe_columns(table: Table) -> list[tuple]:
    """Return the name, type, row count, null count and sum of each source column in a replica."""
    version = table.current()
    if version is None:
        return []
    schema = {
        name: dtype
        for name, dtype in version.columns.items()
        if not name.startswith(_KEY_PREFIX)
    }

    def build_column_stats(name: str, kind: str) -> Column:
        numeric_exprs = {"bigint": col(name).cast("decimal(38,0)"), "double": col(name)}
        total = F.sum(numeric_exprs[kind]) if kind in numeric_exprs else lit(None)
        return struct(count("*"), count_if(isnull(name)), total.cast("double"))

    stats_row = (
        table.read(version)
        .agg(*(build_column_stats(*column) for column in schema.items()))
        .first()
    )
    return [
        (name, TYPE_NAMES[dtype], *stats)
        for (name, dtype), stats in zip(schema.items(), stats_row)
    ]


def replica_schema_evolution(
    spark: SparkSession, log_dir: str, syncs: Sequence[Run] = SYNCS
) -> DataFrame:
    """Load the typed replicas and report their column types and statistics after each sync."""
    warehouse = Warehouse.scratch(spark)

    def sync_and_profile(feed: Feed) -> list[tuple]:
        report = []
        for run in syncs:
            load_replica(warehouse, log_dir, feed, run)
            column_stats = describe_columns(replica_table(warehouse, feed))
            report += [(run.time, feed.name, *stats) for stats in column_stats]
        return report

    return literal_rows(
        spark,
        [
            row
            for report in parallel_map(spark, sync_and_profile, FEEDS)
            for row in report
        ],
        "sync_time timestamp_ntz, table_name string, column_name string, data_type string, "
        "row_count bigint, null_count bigint, value_sum double",
    )


def _read_captured_changes(
    spark: SparkSession, log_dir: str, feed: Feed, confirmed: int | None, run: Run
) -> DataFrame:
    """Read a table's changes after the ``confirmed`` LSN, up to the last commit before the sync."""
    path = f"{log_dir}/{feed.system}_change_log.parquet"
    tune_task_size_for_files(spark, path)
    log_df = spark.read.schema(_LOG_SCHEMA).parquet(path)
    if confirmed is not None:
        log_df = log_df.filter(col("lsn") > confirmed)
    if run.landed_before:
        committed_df = log_df.filter(
            col("committed_at") < timestamp_literal(run.landed_before)
        )
        log_df = log_df.filter(col("lsn") <= committed_df.agg(F.max("lsn")).first()[0])
    is_change = (col("table_name") == feed.name) & col("op").isin(
        INSERT, UPDATE, DELETE
    )
    return log_df.filter(is_change).select("lsn", "op", "fields")


def _resolve_declared_columns(changes: DataFrame) -> DataFrame:
    """Return each validly named column with the rank of its widest type and its last LSN.

    If a row repeats a field name, only the first occurrence is used.
    """
    fields_df = changes.select(
        "lsn", "fields.name", posexplode("fields").alias("place", "field")
    )
    name = col("field.name")
    declared_type = col("field.type")
    is_valid = name.rlike(r"\A[a-z0-9_]+\z") & (
        array_position("name", name) == col("place") + 1
    )
    type_rank = (
        when(declared_type == "BIGINT", 0)
        .when(declared_type == "FLOAT", 1)
        .otherwise(2)
    )
    return (
        fields_df.filter(is_valid)
        .groupBy(name)
        .agg(F.max(type_rank), F.max("lsn").alias("last_lsn"))
    )


def _get_field(name: str) -> Column:
    return get("fields", array_position("fields.name", name).cast("int") - 1)


def _typed(name: str, kind: str) -> Column:
    """Cast a field to the column's type. Numbers invalid for their declared type become null."""
    raw_value = _get_field(name)["value"]
    declared_type = _get_field(name)["type"]
    integer_value = parse_integer(raw_value, padding=" ")
    decimal_value = parse_decimal(raw_value)
    if kind == "bigint":
        return integer_value
    numeric_value = when(
        declared_type == "BIGINT", integer_value.cast("double")
    ).otherwise(decimal_value)
    if kind == "double":
        return numeric_value
    return when(
        declared_type.isin("BIGINT", "FLOAT") & numeric_value.isNull(), None
    ).otherwise(raw_value)
