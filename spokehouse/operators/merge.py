"""Merge batches into stored tables at a cost proportional to the batch size, not the table size.

A merge writes only the rows for the batch's keys, as a layer that supersedes their older rows.
When it needs those rows, it reads only the pages of the key-sorted files that can contain them.
A batch may have an increasing ``batch_id``; the table records the last, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from spokehouse.functions.measures import total
from spokehouse.operators.joins import find_fan_out_keys, matching
from spokehouse.operators.latest import latest_per_key
from spokehouse.storage.batches import BatchId, is_applied
from spokehouse.storage.layout import build_key_range_filter, build_range_sorted_writer
from spokehouse.storage.plain_folder import PlainFolder
from spokehouse.storage.scratch import materialize
from spokehouse.storage.table import Table, Version

# The high-water mark of a table that has no rows yet.
MIN_VALID_FROM = datetime(1900, 1, 1)


class UpsertConflictError(ValueError):
    """Raised when multiple rows of a batch match the same stored row."""


def get_high_water_mark(table: Table, column: str) -> datetime:
    """Return the maximum of a timestamp column, or 1900-01-01 if the table is missing or empty."""
    max_value = table.read().agg(F.max(column)).first()[0] if table.exists() else None
    return max_value or MIN_VALID_FROM


def read_matching_rows(
    table: Table, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows of an existing table whose keys occur in ``keys_df``."""
    return matching(
        table.read(keys_within=build_key_range_filter(keys_df, keys[0])), keys_df, keys
    )


def upsert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    strict: bool = False,
    evolve: bool = False,
    scope: DataFrame | None = None,
    batch_id: BatchId | None = None,
    before_commit: Callable[[DataFrame], Mapping[str, Any] | None] | None = None,
) -> None:
    """Insert all rows of the batch, replacing any stored rows with the same keys.

    Null keys never match. With ``strict``, the batch is rejected if multiple rows match one stored
    row, as in a SQL ``MERGE``. A schema mismatch is also rejected unless ``evolve`` is set.
    ``scope`` specifies the keys to replace, for when some of them have no rows in the batch.
    ``before_commit`` receives the staged batch and may return metadata to commit with it.
    """
    if table.has_applied(batch_id):
        return
    base = table.current()
    if base and not evolve and list(base.columns.items()) != batch.dtypes:
        raise TypeError(
            f"{table.path} has the columns {base.columns}; refresh it in full"
        )
    if base and base.keys and list(base.keys) != list(keys):
        raise TypeError(f"{table.path} has the keys {base.keys}; refresh it in full")
    layer = table.stage(batch, keys[0])
    batch = table.scan(layer)
    if base:
        if (
            strict
            and not find_fan_out_keys(
                read_matching_rows(table, batch, keys), batch, keys
            ).isEmpty()
        ):
            raise UpsertConflictError(
                f"several batch rows match one stored {', '.join(keys)}"
            )
        delete_layer = (
            layer
            if scope is None
            else table.stage(scope.select(*keys).distinct(), keys[0])
        )
        layer = replace(layer, hides=delete_layer.folder)
    metadata = before_commit(batch) if before_commit else None
    layers = [*(base.layers if base else ()), layer]
    table.commit(
        base,
        table.compacted(Version(layer.columns, layers, keys, batch_id, metadata or {})),
    )


def merge(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    batch_id: BatchId | None = None,
    *,
    drops_keys: bool = False,
    on_change: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Union the batch with the stored rows for its keys, apply ``resolve`` and upsert the result.

    ``resolve`` must process each key independently and return at least one row per key, unless
    ``drops_keys`` is set. Keys must not be null. Just before the commit, ``on_change`` receives
    the old and new rows for the batch's keys, so that it can update a dependent table.
    """
    if table.has_applied(batch_id):
        return
    existing_df = (
        materialize(read_matching_rows(table, batch, keys))
        if table.exists()
        else batch.limit(0)
    )
    upsert(
        table,
        resolve(existing_df.unionByName(batch)).select(*batch.columns),
        keys,
        scope=batch if drops_keys else None,
        batch_id=batch_id,
        before_commit=on_change
        and (lambda merged_df: on_change(existing_df, merged_df)),
    )


def apply_changes(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    batch_id: BatchId | None = None,
) -> None:
    """Keep the latest change per key by ``order_by``, even if batches arrive out of order.

    Deletes are stored like any other change. They act as tombstones that stop a late-arriving
    older change from restoring the row; readers filter them out.
    """
    merge(table, changes, keys, lambda df: latest_per_key(df, keys, order_by), batch_id)


def append_new_rows(
    folder: PlainFolder, batch: DataFrame, position_col: str, batch_id: BatchId
) -> None:
    """Deduplicate a batch and append the rows not already in the folder. Nulls compare as equal.

    Only stored rows that match the batch on the non-null column ``position_col`` are compared.
    """
    folder.finish()
    if is_applied(batch_id, folder.noted("batch_id")):
        return
    new_df = batch.distinct()
    if folder.noted("batch_id") is not None:
        existing_df = folder.spark.read.schema(batch.schema).parquet(folder.path)
        candidates = matching(
            existing_df.filter(build_key_range_filter(batch, position_col)),
            batch,
            [position_col],
        )
        combined_df = batch.select("*", lit(False).alias("_seen")).union(
            candidates.select("*", lit(True))
        )
        grouped_df = combined_df.groupBy(*batch.columns).agg(
            bool_or("_seen").alias("_seen")
        )
        new_df = grouped_df.filter("NOT _seen").drop("_seen")
    folder.commit(
        folder.stage(build_range_sorted_writer(new_df, position_col)),
        {"batch_id": batch_id},
    )


def add_to_summary(
    table: Table,
    deltas: DataFrame,
    keys: Sequence[str],
    count_col: str,
    batch_id: BatchId,
) -> None:
    """Add signed ``deltas`` to a summary table, deleting groups whose ``count_col`` drops to 0."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = (total(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*sums).filter(col(count_col) > 0)

    if table.has_applied(batch_id):
        return
    deltas = materialize(deltas) if table.exists() else deltas
    merge(table, deltas, keys, sum_by_key, batch_id, drops_keys=True)
