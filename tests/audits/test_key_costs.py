"""Tests that key audits scale by task count rather than task size. All orders are synthetic."""

import pytest

from spokehouse.audits.keys import (
    fact_match_rates,
    join_fanout_audit,
    orphan_references,
)
from spokehouse.sources.feeds import SALES_FEED
from spokehouse.specifications import build_specification_query
from spokehouse.storage.files import Folder
from spokehouse.storage.task_size import TASK_BYTES_SETTING
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.feeds import make_sale, write_feeds
from tests.plans.test_load_costs import measure_row_io
from tests.running import CLUSTER_LIKE_SETTINGS


def test_task_size_stays_bounded_with_10x_orphans(spark, tmp_path):
    session = spark.newSession()
    for name, value in (CLUSTER_LIKE_SETTINGS | {TASK_BYTES_SETTING: "32k"}).items():
        session.conf.set(name, value)

    def get_max_rows_per_task(count: int) -> int:
        sales = [
            make_sale(n, "2024-01-01", f"SO{n}", 1.0, sls_cust_id=str(n))
            for n in range(count)
        ]
        orphans_df = orphan_references(
            session, write_feeds(tmp_path / str(count), sales_info=sales)
        )
        orphans_pdf = orphans_df.selectExpr(
            "spark_partition_id() AS task", "relationship"
        ).toPandas()
        assert orphans_pdf["relationship"].value_counts().to_dict() == {
            "customer": count,
            "product": 1,
        }
        return orphans_pdf["task"].value_counts().max()

    baseline_max_rows, scaled_max_rows = map(get_max_rows_per_task, (2_000, 20_000))
    assert scaled_max_rows < 1.5 * baseline_max_rows


def session_with_small_tasks(spark, feed_dir: str):
    """Create a session whose target task size is half the size of the sales feed."""
    session = spark.newSession()
    task_bytes = Folder(spark, feed_dir).size(SALES_FEED.entry) // 2
    for name, value in (
        CLUSTER_LIKE_SETTINGS | {TASK_BYTES_SETTING: task_bytes}
    ).items():
        session.conf.set(name, value)
    return session


def test_counts_unrevised_order_lines_without_shuffling_them(spark, tmp_path):
    sales = [make_sale(n, "2024-01-01", f"SO{n // 10}", 1.0) for n in range(20_000)]
    revisions = [
        make_sale(20_000 + n, "2024-01-02", f"SO{n}", 1.0, sls_cust_id="2")
        for n in range(20)
    ]
    feed_dir = write_feeds(tmp_path, sales_info=sales + revisions)
    session = session_with_small_tasks(spark, feed_dir)
    actual = []
    _, shuffled_rows, _ = measure_row_io(
        session, lambda: actual.extend(orphan_references(session, feed_dir).collect())
    )
    expected = [
        ("customer", "1", 19_800),
        ("customer", "2", 20),
        ("product", "P1", 19_820),
    ]
    assert_rows_equal(actual, expected)
    assert shuffled_rows < 4_000


@pytest.mark.parametrize(
    "audit", [orphan_references, join_fanout_audit, fact_match_rates]
)
def test_audits_match_sql_on_dirty_feed_with_multiple_tasks(spark, odd_dir, audit):
    actual_df = audit(session_with_small_tasks(spark, odd_dir), odd_dir)
    assert_matches_sql(actual_df, odd_dir, build_specification_query(audit.__name__))
