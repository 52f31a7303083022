"""Tests that table commits are atomic and scratch storage is accessible to every executor."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from spokehouse.storage.scratch import CHECKPOINT_SETTING, Workspace, get_scratch_root
from spokehouse.storage.table import Table, Version
from spokehouse.storage.warehouse import PREFIX_SETTING, Warehouse
from tests.comparison import assert_rows_equal
from tests.running import make_warehouse


def numbers(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=2)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("gold", "numbers")
    table.replace(numbers(spark, 0, 2))
    failing_df = numbers(spark, 5, 9).selectExpr(
        "IF(id < 8, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert_rows_equal(spark.table(table.catalog_name), [(0,), (1,)])


def test_uncommitted_layer_is_listed_as_superseded(spark, warehouse):
    table = warehouse.table("gold", "numbers")
    table.replace(numbers(spark, 0, 2))
    uncommitted_layer = table.stage(numbers(spark, 2, 4))
    assert table.superseded() == [f"{table.path}/{uncommitted_layer.folder}"]


def test_reader_keeps_snapshot_after_table_is_replaced(spark, warehouse):
    table = warehouse.table("gold", "numbers")
    snapshot_df = table.replace(numbers(spark, 0, 1))
    table.replace(snapshot_df.selectExpr("id + 7 AS renamed"))

    assert_rows_equal(snapshot_df, [(0,)])
    assert_rows_equal(spark.table(table.catalog_name).select("renamed"), [(7,)])
    assert table.superseded() == [
        f"{table.path}/{table.versions()[0].layers[0].folder}"
    ]


def test_conflicting_commit_is_rejected(spark, warehouse):
    table = warehouse.table("gold", "numbers")
    df = numbers(spark, 0, 1)
    base_version = table.current()
    table.replace(df)
    with pytest.raises(FileExistsError):
        table.commit(base_version, Version({"id": "bigint"}, []))
    assert table.read().count() == 1


def test_current_returns_latest_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.current() is None and not table.exists()
    for version_number in range(1, 11):
        table.commit(
            table.current(), Version({"id": "bigint"}, [], batch_id=version_number * 10)
        )
        assert table.current().number == version_number
    assert table.has_applied(100) and not table.has_applied(101)


def test_publish_discovers_stored_tables_under_path_with_special_characters(
    spark, tmp_path
):
    base_dir = tmp_path / "it's a `lake`"
    original_warehouse = make_warehouse(spark, base_dir)
    original_warehouse.table(None, "filled").replace(numbers(spark, 0, 2))
    original_warehouse.table(" silver ", "bare").commit(
        None, Version({"id": "bigint"}, [])
    )

    new_warehouse = make_warehouse(spark, base_dir)
    assert new_warehouse.table_names("silver") == []
    new_warehouse.publish()
    table_names = [
        f"{new_warehouse.schema('silver')}.{name}"
        for name in new_warehouse.table_names("silver")
    ]
    assert [spark.table(name).select("id").count() for name in table_names] == [0, 2]


def test_schema_name_combines_session_prefix_and_layer(spark, configure, tmp_path):
    assert Warehouse(spark, str(tmp_path)).schema("gold") == "gold"
    configure({PREFIX_SETTING: "dev_"})
    assert Warehouse(spark, str(tmp_path)).schema("gold") == "dev_gold"


@pytest.mark.parametrize("name", ["", "../other", "a.b", "_runs", "a`b"])
def test_unsafe_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table("source", name)


def test_remove_rejects_paths_outside_workspace(spark, tmp_path):
    workspace = Workspace(spark, "test")
    for path in (str(tmp_path), f"{workspace.path}/..", f"{workspace.path}-other/x"):
        with pytest.raises(PermissionError):
            workspace.remove(path)


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    session = Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///scratch"})
    get_scratch_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(mock_cluster_session({}))
