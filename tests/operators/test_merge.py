"""Tests for merging batches into stored tables."""

import random
from datetime import datetime
from itertools import permutations

import pytest

from spokehouse.operators.frames import literal_rows
from spokehouse.operators.merge import (
    MIN_VALID_FROM,
    UpsertConflictError,
    add_to_summary,
    append_new_rows,
    apply_changes,
    get_high_water_mark,
    read_matching_rows,
    upsert,
)
from spokehouse.session import parallel_map
from spokehouse.storage.plain_folder import PlainFolder
from tests.comparison import assert_rows_equal
from tests.feeds import NAN


@pytest.fixture
def batch(spark):
    return lambda *rows: literal_rows(
        spark, rows, "key string, period bigint"
    ).coalesce(1)


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "merged")


def test_upsert_replaces_all_matching_rows_and_is_idempotent(table, batch):
    upsert(table, batch(("a", 1), ("a", 2), ("b", 1), (None, 1)), ["key"], batch_id=1)
    initial_layers = table.current().layers
    updates = [("a", 3), ("c", 3), ("c", 3), (None, 3)]
    for _ in range(2):
        upsert(table, batch(*updates), ["key"], batch_id=2)

    assert table.current().layers[:-1] == initial_layers
    for df in (table.read(), table.spark.table(table.catalog_name)):
        assert_rows_equal(df, [("b", 1), (None, 1), *updates])


def test_repeated_upserts_and_deletes_compact_layers_correctly(
    table, batch, monkeypatch
):
    monkeypatch.setattr("spokehouse.storage.table.MAX_LAYERS", 3)
    rng = random.Random(1)
    expected = {f"k{n}": n for n in range(20_000)}
    upsert(table, batch(*expected.items()), ["key"])
    [base_layer] = table.current().layers
    for period in range(6):
        updated_key, deleted_key = (f"k{n}" for n in rng.sample(range(5), 2))
        upsert(
            table,
            batch((updated_key, period)),
            ["key"],
            scope=batch((updated_key, 0), (deleted_key, 0)),
        )
        expected[updated_key] = period
        expected.pop(deleted_key, None)
    assert len(table.current().layers) <= 3 and table.current().layers[0] == base_layer
    for df in (table.read(), table.spark.table(table.catalog_name)):
        assert_rows_equal(df, expected.items())


@pytest.mark.parametrize("wanted", [3, 300, 2500])
def test_read_matching_rows_handles_special_characters_at_any_key_count(
    table, batch, wanted
):
    rows = [
        (f"{prefix}{n}", n)
        for n in range(600)
        for prefix in ("", "'\\", "é", "😀", "Ｓ")
    ]
    upsert(table, batch(*rows), ["key"])
    sampled_rows = random.Random(wanted).sample(rows, wanted)
    assert_rows_equal(
        read_matching_rows(table, batch(*sampled_rows, (None, 0), ("", 0)), ["key"]),
        sampled_rows,
    )


def test_strict_upsert_raises_on_conflict_and_leaves_table_unchanged(table, batch):
    upsert(table, batch(("a", 1), ("a", 1)), ["key"], strict=True)
    version_before = table.current()
    with pytest.raises(UpsertConflictError):
        upsert(table, batch(("a", 2), ("a", 2)), ["key"], strict=True)
    assert table.current() == version_before


def test_upsert_rejects_schema_mismatch(table, batch):
    upsert(table, batch(("a", 1)), ["key"])
    with pytest.raises(TypeError, match="refresh it in full"):
        upsert(table, batch(("a", 2)).selectExpr("*", "1 AS added"), ["key"])


def test_high_water_mark_defaults_for_missing_and_empty_tables(spark, warehouse):
    table = warehouse.table("silver", "marked")
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    assert get_high_water_mark(table, "time") == MIN_VALID_FROM
    table.replace(literal_rows(spark, [], "time timestamp_ntz"))
    assert get_high_water_mark(table, "time") == MIN_VALID_FROM
    table.append(literal_rows(spark, [(timestamp,)], "time timestamp_ntz"))
    assert get_high_water_mark(table, "time") == timestamp


def test_apply_changes_keeps_latest_change_regardless_of_batch_order(
    spark, warehouse, batch
):
    batches = {
        "x": [("a", 1), ("b", 6)],
        "y": [("a", 3), ("a", 1)],
        "z": [("a", 2), ("b", 5)],
    }

    def apply_and_verify(batch_order: tuple[str, ...]) -> None:
        table = warehouse.table("silver", "".join(batch_order))
        for batch_id, name in enumerate(batch_order):
            apply_changes(table, batch(*batches[name]), ["key"], ["period"], batch_id)
        assert_rows_equal(table.read(), [("a", 3), ("b", 6)])

    parallel_map(spark, apply_and_verify, permutations(batches))


def test_append_new_rows_deduplicates_rows_with_null_and_nan(spark, tmp_path):
    folder = PlainFolder(spark, str(tmp_path))
    old_rows = [(1, None), (2, NAN)]
    new_rows = [(2, 0.5), (3, None)]
    for batch_id, rows in enumerate([old_rows * 2, [], old_rows + new_rows * 2]):
        append_new_rows(
            folder, literal_rows(spark, rows, "lsn long, value double"), "lsn", batch_id
        )
    assert_rows_equal(spark.read.parquet(folder.path), old_rows + new_rows)


def test_summary_group_is_deleted_when_last_row_is_retracted(spark, table):
    first_batch = [(1, 2, 30), (2, 1, 5)]
    second_batch = [(1, -1, -10), (2, -1, -5), (3, 1, None)]
    for batch_id, rows in [(0, first_batch), (1, second_batch), (1, second_batch)]:
        deltas_df = literal_rows(
            spark, rows, "period bigint, lines bigint, revenue bigint"
        )
        add_to_summary(table, deltas_df, ["period"], "lines", batch_id)
    assert_rows_equal(table.read(), [(1, 1, 20), (3, 1, 0)])
