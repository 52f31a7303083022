"""Versioned Parquet tables with atomic commits.

Plain Parquet has no ``MERGE``, and overwriting a directory in place exposes a partial table if the
job fails. Each load therefore writes its rows as a new layer, then commits a small journal entry
that lists the table's layers. A layer can mask older rows by key (merge-on-read), so an upsert only
has to write one layer. Nothing is overwritten or physically deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import MAX_BROADCAST_BYTES, not_matching
from spokehouse.storage import catalog
from spokehouse.storage.batches import BatchId, is_applied
from spokehouse.storage.catalog import quoted
from spokehouse.storage.files import Folder, Journal
from spokehouse.storage.layout import build_range_sorted_writer
from spokehouse.storage.scratch import COMPACT_PARQUET
from spokehouse.storage.task_size import tune_task_size

# Above this count the newest layers are compacted, along with older ones at most twice their size.
MAX_LAYERS = 8

Columns = dict[str, str]

_LOAD_PREFIX = "load-"

# Approximate size of a key hash table relative to the Parquet size of full rows, or of keys only.
_ROWS_GROWTH, _KEYS_GROWTH = 8, 80


@dataclass(frozen=True)
class Layer:
    """A data directory. ``hides`` names a directory of delete keys that apply to older layers."""

    folder: str
    columns: Columns
    size: int
    hides: str | None = None


@dataclass(frozen=True)
class Version:
    """A table snapshot. Layers with fewer or narrower ``columns`` are widened on read."""

    columns: Columns
    layers: Sequence[Layer]
    keys: Sequence[str] = ()
    batch_id: BatchId | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)
    number: int = 0


class Table:
    """A table that supports one writer at a time and any number of readers.

    If ``catalog_name`` is set, the current version can also be queried under that name. Tables that
    share a ``journal`` can be committed atomically and share version numbers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalog_name: str | None = None,
        journal: Journal | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.catalog_name = catalog_name
        self.journal = journal or Journal(spark, f"{path}/_versions")

    def version(self, number: int) -> Version | None:
        record = self.journal.read(number).get(self.name)
        if record is None:
            return None
        layers = [Layer(**layer) for layer in record["layers"]]
        return Version(**record | {"layers": layers, "number": number})

    def current(self) -> Version | None:
        return self.version(self.journal.last_number())

    def versions(self) -> list[Version]:
        """Return all versions of the table, oldest first."""
        return list(
            filter(None, map(self.version, range(1, self.journal.last_number() + 1)))
        )

    def exists(self) -> bool:
        return self.current() is not None

    def has_applied(self, batch_id: BatchId | None) -> bool:
        """Return whether this batch, or a later one, has already been committed."""
        version = self.current()
        return is_applied(batch_id, version and version.batch_id)

    def read(
        self, version: Version | None = None, keys_within: Column | None = None
    ) -> DataFrame:
        """Read a version, by default the current one. Later loads do not affect the result.

        ``keys_within`` is a filter on the key columns that is also pushed down to the delete keys.
        """
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        key_filter = lit(True) if keys_within is None else keys_within
        key_columns = {key: version.columns[key] for key in version.keys}
        layer_dfs = []
        for layer, delete_dirs in _get_layers_with_deletes(version):
            df = self.scan(layer).selectExpr(
                *_build_widening_casts(layer.columns, version.columns)
            )
            if delete_dirs:
                delete_keys_df = self._scan(delete_dirs, key_columns).filter(key_filter)
                if self._hash_table_bytes(version, delete_dirs) > MAX_BROADCAST_BYTES:
                    delete_keys_df = delete_keys_df.hint("merge")
                df = not_matching(df, delete_keys_df, version.keys)
            layer_dfs.append(df.filter(key_filter))
        return (
            union_all(layer_dfs) if layer_dfs else self.spark.sql(self._as_sql(version))
        )

    def scan(self, layer: Layer) -> DataFrame:
        tune_task_size(self.spark, layer.size)
        return self._scan([layer.folder], layer.columns)

    def holds(self, layer: Layer) -> bool:
        return Folder(self.spark, self.path).holds(layer.folder)

    def stage(self, df: DataFrame, key: str | None = None) -> Layer:
        """Write an uncommitted layer, sorted by the lookup ``key`` if one is given."""
        folder = _new_folder_name()
        build_range_sorted_writer(df, key).options(**COMPACT_PARQUET).parquet(
            f"{self.path}/{folder}"
        )
        return self._layer(folder, df)

    def stage_apart(self, df: DataFrame, partition_col: Column) -> dict[str, Layer]:
        """Stage one layer per partition value in a single pass. Expects a few path-safe values."""
        folder = _new_folder_name()
        writer = df.withColumn("part", partition_col).write.options(**COMPACT_PARQUET)
        writer.partitionBy("part").parquet(f"{self.path}/{folder}")
        partitions = Folder(self.spark, f"{self.path}/{folder}").names()
        return {
            part.partition("=")[2]: self._layer(f"{folder}/{part}", df)
            for part in partitions
        }

    def compacted(self, version: Version) -> Version:
        """Compact a version to at most ``MAX_LAYERS`` layers, rarely rewriting large old ones."""
        if len(version.layers) <= MAX_LAYERS:
            return version
        retained = list(version.layers[:-2])
        to_compact = list(version.layers[-2:])
        while retained and retained[-1].size <= 2 * sum(
            layer.size for layer in to_compact
        ):
            to_compact.insert(0, retained.pop())
        key = next(iter(version.keys), None)
        layer = self.stage(self.read(replace(version, layers=to_compact)), key)
        if retained and (
            delete_dirs := [source.hides for source in to_compact if source.hides]
        ):
            delete_keys_df = self._scan(
                delete_dirs, {name: version.columns[name] for name in version.keys}
            )
            layer = replace(
                layer, hides=self.stage(delete_keys_df.distinct(), key).folder
            )
        return replace(version, layers=[*retained, layer])

    def commit(self, base: Version | None, version: Version) -> None:
        """Commit ``version`` on top of ``base``; fail if a concurrent writer committed first."""
        if version.batch_id is None and base:
            version = replace(version, batch_id=base.batch_id)
        base_number = (
            base.number if base else 0 if self.exists() else self.journal.last_number()
        )
        commit_atomically(base_number, {self: version})

    def replace(
        self, df: DataFrame, batch_id: BatchId | None = None, key: str | None = None
    ) -> DataFrame:
        """Replace the table's contents and return the stored rows."""
        base, layer = self.current(), self.stage(df, key)
        self.commit(base, Version(layer.columns, [layer], batch_id=batch_id))
        return self.scan(layer)

    def append(
        self, df: DataFrame, batch_id: BatchId | None = None, key: str | None = None
    ) -> None:
        """Append rows, unless the batch has already been applied."""
        if not self.has_applied(batch_id):
            base, layer = self.current(), self.stage(df, key)
            layers = [*(base.layers if base else ()), layer]
            new_version = Version(layer.columns, layers, [key] if key else [], batch_id)
            self.commit(base, self.compacted(new_version))

    def publish(self) -> None:
        """Point the table's catalog view at its current version."""
        if self.catalog_name and (version := self.current()):
            catalog.create_or_alter_view(
                self.spark, self.catalog_name, self._as_sql(version)
            )

    def superseded(self) -> list[str]:
        """List directories of old versions and failed loads. Expire them only between loads."""
        version = self.current()
        layers = version.layers if version else ()
        live_dirs = {
            folder
            for layer in layers
            for folder in (layer.folder, layer.hides)
            if folder
        }
        candidates = []
        for name in Folder(self.spark, self.path).names():
            if any(folder.startswith(f"{name}/") for folder in live_dirs):
                partitions = Folder(self.spark, f"{self.path}/{name}").names()
                candidates += [f"{name}/{part}" for part in partitions]
            elif name.startswith(_LOAD_PREFIX):
                candidates.append(name)
        return [
            f"{self.path}/{folder}" for folder in candidates if folder not in live_dirs
        ]

    def _hash_table_bytes(self, version: Version, delete_dirs: Sequence[str]) -> int:
        """Estimate the broadcast size of the delete keys. Spark only considers compressed bytes."""
        sizes = {layer.folder: layer.size * _ROWS_GROWTH for layer in version.layers}
        folder = Folder(self.spark, self.path)
        return sum(
            sizes.get(name) or folder.size(name) * _KEYS_GROWTH for name in delete_dirs
        )

    def _layer(self, folder: str, df: DataFrame) -> Layer:
        return Layer(
            folder, dict(df.dtypes), Folder(self.spark, self.path).size(folder)
        )

    def _scan(self, folders: Sequence[str], columns: Columns) -> DataFrame:
        schema = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def _as_sql(self, version: Version) -> str:
        """Build the SQL view definition equivalent to :meth:`read`."""

        def parquet_source(folders: Sequence[str]) -> str:
            return "parquet." + quoted(f"{self.path}/{{{','.join(folders)}}}")

        join_keys = ", ".join(map(quoted, version.keys))
        selects = []
        for layer, delete_dirs in _get_layers_with_deletes(version):
            columns = ", ".join(_build_widening_casts(layer.columns, version.columns))
            anti_join = (
                f" ANTI JOIN {parquet_source(delete_dirs)} USING ({join_keys})"
                if delete_dirs
                else ""
            )
            selects.append(
                f"SELECT {columns} FROM {parquet_source([layer.folder])}{anti_join}"
            )
        empty_select = (
            f"SELECT {', '.join(_build_widening_casts({}, version.columns))} LIMIT 0"
        )
        return " UNION ALL ".join(selects) or empty_select


def commit_atomically(base_number: int, versions: Mapping[Table, Version]) -> None:
    """Commit new versions of tables that share a journal in one entry after ``base_number``.

    Catalog views can only be updated one at a time. The last table's view is dropped during the
    update, so no query can join it to a different release of the others, even if the job fails.
    """
    *other_tables, last_table = versions
    records = last_table.journal.read(base_number)
    for table, version in versions.items():
        records[table.name] = vars(version) | {
            "layers": list(map(vars, version.layers))
        }
    last_table.journal.add(base_number + 1, records)
    if other_tables and last_table.catalog_name:
        catalog.drop_view(last_table.spark, last_table.catalog_name)
    for table in versions:
        table.publish()


def _new_folder_name() -> str:
    return f"{_LOAD_PREFIX}{uuid.uuid4().hex[:16]}"


def _get_layers_with_deletes(version: Version) -> list[tuple[Layer, list[str]]]:
    """Pair each layer with the delete key directories of all newer layers."""
    return [
        (layer, [newer.hides for newer in version.layers[index + 1 :] if newer.hides])
        for index, layer in enumerate(version.layers)
    ]


def _build_widening_casts(source: Columns, target: Columns) -> list[str]:
    if list(source.items()) == list(target.items()):
        return list(map(quoted, target))
    exprs = {name: quoted(name) if name in source else "NULL" for name in target}
    return [
        f"CAST({exprs[name]} AS {dtype}) AS {quoted(name)}"
        for name, dtype in target.items()
    ]
