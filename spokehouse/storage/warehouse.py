"""Warehouse layout: one root directory, with a catalog schema and a subdirectory per layer."""

from __future__ import annotations

import re
import threading
import uuid
import zlib
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from spokehouse.storage import catalog
from spokehouse.storage.files import Folder, Journal
from spokehouse.storage.scratch import is_scratch, new_scratch_dir
from spokehouse.storage.table import Table
from spokehouse.storage.task_size import tune_task_size_for_files

SOURCE = "source"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
AUDIT = "audit"
DEFAULT_LAYER = SILVER

# Every rebuild reassigns the surrogate keys, so these tables are always committed together.
STAR_TABLES = ("dim_customers", "dim_products", "fact_orders")

PREFIX_SETTING = "spark.spokehouse.schemaPrefix"

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_]*")


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe both as a directory name and as a SQL identifier."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} must consist of letters, digits and underscores")
    return name


def sanitize_table_name(text: str) -> str:
    """Convert text to a valid identifier. Modified names get a checksum to avoid collisions."""
    if _IDENTIFIER_PATTERN.fullmatch(text):
        return text
    return "_".join(
        [*_IDENTIFIER_PATTERN.findall(text), f"{zlib.crc32(text.encode()):08x}"]
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """The tables under ``root``. Feeds managed by the warehouse are stored in ``bronze_dir``.

    ``schema_prefix`` isolates environments that share a catalog. It defaults to the session's
    ``spark.spokehouse.schemaPrefix``, or to no prefix.
    """

    # Schema prefixes of the persistent warehouses that this application has opened.
    _claimed: ClassVar[set[str]] = set()

    def __init__(
        self, spark: SparkSession, root: str, schema_prefix: str | None = None
    ):
        if schema_prefix is None:
            schema_prefix = spark.conf.get(PREFIX_SETTING, "")
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.bronze_dir = f"{self.root}/{BRONZE}"
        self.schema_prefix = schema_prefix
        self._created: set[str] = set()
        self._lock = threading.Lock()
        self.releases = Journal(spark, f"{self.root}/{GOLD}/_releases")
        if not is_scratch(spark, root):
            self._claimed.add(schema_prefix)

    @classmethod
    def scratch(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory for a one-off job.

        Its schemas are unprefixed only in an in-memory catalog where no persistent warehouse uses
        those names. Otherwise they get a unique prefix to avoid colliding with real schemas.
        """
        is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        can_omit_prefix = is_in_memory and "" not in cls._claimed
        prefix = "" if can_omit_prefix else f"scratch_{uuid.uuid4().hex[:8]}_"
        return cls(spark, root or new_scratch_dir(spark, "warehouse"), prefix)

    def reopened(self) -> Warehouse:
        """Return a new handle to this warehouse with no cached state."""
        return Warehouse(self.spark, self.root, self.schema_prefix)

    def schema(self, layer: str | None = None) -> str:
        """Return the catalog schema named after a layer, creating it if missing."""
        layer = DEFAULT_LAYER if layer is None else layer.strip()
        name = validate_identifier(self.schema_prefix + layer)
        with self._lock:
            if name not in self._created:
                location = _quote_sql_string(f"{self.root}/{layer}")
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION {location}"
                )
                self._created.add(name)
        return name

    def table(self, layer: str | None, name: str) -> Table:
        """Return a handle to a table, whether or not it has been written yet."""
        layer = self.schema(layer).removeprefix(self.schema_prefix)
        path = f"{self.root}/{layer}/{validate_identifier(name)}"
        journal = self.releases if layer == GOLD and name in STAR_TABLES else None
        return Table(self.spark, path, self._catalog_name(layer, name), journal)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def attach(self, name: str, path: str, schema: str | None = None) -> DataFrame:
        """Persistently register Parquet files as an external bronze table, and read it."""
        source = {"path": Folder(self.spark, path).uri, "schema": schema}
        journal = self._source_of(name)
        if journal.last() != source:
            journal.add(journal.last_number() + 1, source)
        return self.by_name(BRONZE, name)

    def attached(self) -> dict[str, str]:
        """Return the location of each external bronze table, keyed by table name."""
        names = Folder(self.spark, f"{self.root}/_sources").names()
        return {
            name: source["path"]
            for name in names
            if (source := self._source_of(name).last())
        }

    def by_name(self, layer: str, name: str) -> DataFrame:
        """Read a stored or external table through the catalog, as a SQL query would."""
        full_name = self._catalog_name(layer, name)
        if layer == BRONZE and (source := self._source_of(name).last()):
            tune_task_size_for_files(self.spark, source["path"])
            register = partial(
                catalog.register_external, self.spark, full_name, **source
            )
        else:
            register = self.table(layer, name).publish
        return catalog.resolve(self.spark, full_name, register)

    def table_names(self, layer: str) -> list[str]:
        """List the tables registered in the catalog for a layer."""
        rows = self.spark.sql(f"SHOW TABLES IN `{self.schema(layer)}`").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def stored_tables(self) -> list[Table]:
        """Return every written table, whether or not it is registered in this session's catalog."""
        tables = (
            self.table(layer, name)
            for layer in Folder(self.spark, self.root).names()
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
            if _IDENTIFIER_PATTERN.fullmatch(layer)
            and _IDENTIFIER_PATTERN.fullmatch(name)
        )
        return [table for table in tables if table.exists()]

    def publish(self) -> None:
        """Register all tables in the catalog, as required for sessions without a metastore."""
        for name in self.attached():
            self.by_name(BRONZE, name)
        for table in self.stored_tables():
            table.publish()

    def _catalog_name(self, layer: str, name: str) -> str:
        return f"`{self.schema(layer)}`.`{validate_identifier(name)}`"

    def _source_of(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.root}/_sources/{validate_identifier(name)}")
