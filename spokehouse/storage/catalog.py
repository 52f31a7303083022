"""Spark catalog helpers: views for stored tables, and external tables for plain Parquet folders."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.storage.files import Folder

_LOCKS = [threading.RLock() for _ in range(64)]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    with _get_lock(name):
        # Unlike CREATE OR REPLACE, ALTER never leaves the view temporarily missing.
        command = (
            "ALTER VIEW"
            if spark.catalog.tableExists(name)
            else "CREATE VIEW IF NOT EXISTS"
        )
        spark.sql(f"{command} {name} AS {query}")


def drop_view(spark: SparkSession, name: str) -> None:
    with _get_lock(name):
        spark.sql(f"DROP VIEW IF EXISTS {name}")


def register_external(
    spark: SparkSession, name: str, path: str, schema: str | None = None
) -> None:
    """Register Parquet files as an external table, inferring the schema if none is given.

    This is idempotent. An external table with a different location or schema is recreated without
    touching its files; a managed table or view with the same name is never replaced.
    """
    location = Folder(spark, path).uri
    declared_schema = schema and StructType.fromDDL(schema)
    with _get_lock(name):
        if spark.catalog.tableExists(name):
            describe_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
            details = {row.col_name: row.data_type for row in describe_rows}
            if details.get("Type") != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external table")
            schema_matches = all(
                details.get(f.name) == f.dataType.simpleString()
                for f in declared_schema or ()
            )
            if schema_matches and Folder(spark, details["Location"]).uri == location:
                spark.catalog.refreshTable(name)
                return
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(
            name, path=location, source="parquet", schema=declared_schema
        )


def resolve(spark: SparkSession, name: str, register: Callable[[], None]) -> DataFrame:
    """Register and read a table or view under a lock, so no thread can redefine it in between."""
    with _get_lock(name):
        register()
        return spark.table(name)


def _get_lock(name: str) -> threading.RLock:
    return _LOCKS[hash(name) % len(_LOCKS)]
