"""Hand-written test cases for jobs that interpret the CDC log. All records are synthetic."""

from datetime import date, datetime

from spokehouse.audits.delivery import feed_freshness, master_data_drift
from spokehouse.plans.order_status import UNNUMBERED_CHANGES, write_order_status
from spokehouse.plans.runs import LATEST_RUN
from tests.comparison import assert_rows_equal
from tests.feeds import make_change, make_sale, write_feeds

SHIP_DATE = 20250105


def test_order_status_counts_all_lines_of_each_valid_order(warehouse, tmp_path):
    change_log = [
        ("no product", None, "I", 0, 7.0),
        ("twice", "P1", "I", 0, 10.0),
        ("twice", "P1", "I", 0, 20.0),
        ("half", "P1", "I", 0, 10.0),
        ("half", "P1", "I", 0, 10.0),
        ("half", "P1", "U", SHIP_DATE, 10.0),
        ("garbled", "P1", "I", 20251341, 10.0),
        ("cancelled", "P1", "I", 0, 10.0),
        ("cancelled", "P1", "D", 0, 10.0),
        ("revived", "P1", "D", 0, 10.0),
        ("revived", "P1", "U", SHIP_DATE, 10.0),
        ("", "P1", "I", 0, 10.0),
        (None, "P1", "I", 0, 10.0),
    ]
    rows = [
        make_sale(
            lsn,
            sync_time,
            order_id,
            amount,
            op=op,
            sls_prd_key=product,
            sls_ship_dt=ship_date,
        )
        for lsn, (order_id, product, op, ship_date, amount) in enumerate(change_log)
        for sync_time in ("2025-01-01", "2025-01-02")
    ]
    status_df = write_order_status(
        warehouse, write_feeds(tmp_path, sales_info=rows), LATEST_RUN
    )
    assert_rows_equal(
        status_df.drop("first_seen_at", "next_due_date", "last_ship_date"),
        [
            ("no product", 1, 0, 0, 0, 7, "open"),
            ("twice", 2, 0, 0, 0, 30, "open"),
            ("half", 1, 1, 0, 0, 10, "partly shipped"),
            ("garbled", 0, 0, 1, 0, 0, "unclear"),
            ("cancelled", 0, 0, 0, 1, 0, "deleted"),
            ("revived", 0, 1, 0, 0, 0, "shipped"),
        ],
    )
    assert warehouse.read("audit", UNNUMBERED_CHANGES).count() == 4


def test_drift_uses_silver_deduplication_rule(spark, tmp_path):
    older = {"cst_create_date": date(2020, 1, 1)}
    newer = {"cst_create_date": date(2021, 1, 1)}
    feed_dir = write_feeds(
        tmp_path,
        customer_info=[
            make_change(1, "2025-01-01", cst_id="1", **newer),
            make_change(2, "2025-01-02", "U", cst_id="1", **older),
            make_change(4, "2025-01-02", cst_id="2", **newer),
            make_change(3, "2025-01-03", cst_id="2", **older),
        ],
        erp_loc_a101=[
            make_change(2, "2025-01-02", cid="KD-1"),
            make_change(1, "2025-01-03", cid="K-D1"),
            make_change(3, "2025-01-03", "D", cid="KD-2"),
        ],
    )
    assert_rows_equal(
        master_data_drift(spark, feed_dir),
        [
            ("customer_info", "1", 1, 2, "outranked"),
            ("erp_loc_a101", "KD1", 1, 2, "replayed"),
            ("erp_loc_a101", "KD2", 3, 3, "deleted"),
        ],
    )


def test_idle_feed_is_fresh_when_its_source_system_synced_recently(spark, tmp_path):
    feed_dir = write_feeds(
        tmp_path,
        erp_px_cat_g1v2=[make_change(1, "2024-01-01")],
        erp_loc_a101=[make_change(1, "2025-01-09 01:00")],
        sales_info=[make_change(1, "2025-01-08 23:30")],
    )
    report_df = feed_freshness(spark, feed_dir, datetime(2025, 1, 10)).filter(
        "freshness != 'missing'"
    )
    assert_rows_equal(
        report_df.select("table_name", "age_hours", "freshness"),
        [
            ("erp_px_cat_g1v2", 23.0, "fresh"),
            ("erp_loc_a101", 23.0, "fresh"),
            ("sales_info", 24.5, "late"),
        ],
    )
