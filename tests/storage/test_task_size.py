"""Tests that larger inputs increase task count rather than task size. All orders are synthetic."""

import pytest

from spokehouse.operators.joins import lookup_join
from spokehouse.sources.feeds import SALES_FEED, read_feed
from spokehouse.storage.task_size import (
    SKEWED_BLOCKS_SETTING,
    TASK_BYTES_SETTING,
    tune_task_size,
)
from tests.feeds import deliver, make_sale
from tests.running import make_warehouse


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set(TASK_BYTES_SETTING, "16k")
    isolated_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", False
    )
    isolated_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    return isolated_session


def write_orders(feed_dir, count: int) -> str:
    deliver(
        feed_dir,
        SALES_FEED.name,
        [make_sale(n, "2024-01-01", f"SO{n}", 1.0) for n in range(count)],
    )
    return str(feed_dir)


def get_max_rows_per_task(df) -> int:
    partition_ids_df = (
        df.select("sls_ord_num").distinct().selectExpr("spark_partition_id() AS task")
    )
    return max(
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    )


def test_task_size_is_stable_when_feed_grows_tenfold(session, tmp_path):
    small_feed_max, large_feed_max = (
        get_max_rows_per_task(
            read_feed(session, write_orders(tmp_path / str(count), count), SALES_FEED)
        )
        for count in (4_000, 40_000)
    )
    assert large_feed_max < 1.5 * small_feed_max


def test_tuning_skips_small_inputs_and_preserves_lower_settings(session):
    session.conf.set("spark.sql.files.maxPartitionBytes", "2KB")
    original_conf = session.conf.getAll
    tune_task_size(session, 2**14)
    assert session.conf.getAll == original_conf
    tune_task_size(session, 2**20)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "2KB"


def test_bronze_table_read_by_name_is_split_into_small_tasks(session, tmp_path):
    path = SALES_FEED.path(write_orders(tmp_path, 40_000))
    assert (
        get_max_rows_per_task(make_warehouse(session, tmp_path).attach("sales", path))
        < 4_000
    )


def test_stored_table_is_split_into_small_tasks(session, tmp_path):
    orders_df = session.range(40_000).selectExpr("md5(STRING(id)) AS sls_ord_num")
    table = make_warehouse(session, tmp_path).table("gold", "orders")
    assert get_max_rows_per_task(table.replace(orders_df)) < 4_000


def test_skewed_join_key_is_split_with_thousands_of_shuffle_partitions(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    tune_task_size(session, 700 * 2**14)
    order_lines_df = session.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS customer"
    )
    customers_df = session.range(0, 100, 1, 1).toDF("customer")
    joined_df = lookup_join(order_lines_df, customers_df, ["customer"])
    partition_ids = joined_df.selectExpr(
        "spark_partition_id() AS task", "id"
    ).toPandas()["task"]
    assert len(partition_ids) == 60_000
    assert partition_ids.value_counts().max() < 10_000


@pytest.mark.parametrize("factor, partitions", [("-1", "2000"), ("5", "3000")])
def test_partition_count_increases_only_while_skew_is_detectable(
    session, monkeypatch, factor, partitions
):
    startup_conf = {SKEWED_BLOCKS_SETTING: factor}
    monkeypatch.setattr(session.sparkContext, "getConf", lambda: startup_conf)
    tune_task_size(session, 1_000 * 2**14)
    initial_partitions = session.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    assert initial_partitions == partitions


@pytest.mark.parametrize("switch", ["enabled", "coalescePartitions.enabled"])
def test_task_size_is_stable_without_partition_coalescing(session, tmp_path, switch):
    session.conf.set(f"spark.sql.adaptive.{switch}", False)
    small_feed_max, large_feed_max = (
        get_max_rows_per_task(
            read_feed(session, write_orders(tmp_path / str(count), count), SALES_FEED)
        )
        for count in (4_000, 40_000)
    )
    assert large_feed_max < 1.5 * small_feed_max
