"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from spokehouse.audits.keys import heavy_join_keys
from spokehouse.reports.estimates import (
    approx_distinct_buyers,
    approx_order_value_quantiles,
)
from tests.comparison import assert_rows_equal, query_specifications


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def feed_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_is_within_five_percent(spark, feed_dir):
    exact_rows = query_specifications(
        feed_dir,
        """
        SELECT
            coalesce(product_category_name, 'n/a'), period, count(*), count(DISTINCT customer_key)
        FROM fact_orders LEFT JOIN dim_products USING (product_key),
            unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS p (period)
        WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
        GROUP BY ALL
        """,
    )
    approx_rows = sorted(approx_distinct_buyers(spark, feed_dir).collect())
    for approx_row, exact_row in zip(approx_rows, sorted(exact_rows), strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row.approx_buyers == pytest.approx(exact_row[3], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, feed_dir):
    order_values_sql = """
        SELECT period, list(value ORDER BY value) FROM (
            SELECT min(sales_order_date) AS day, coalesce(sum(sales_amount), 0) AS value
            FROM current_order_lines WHERE sales_order_date IS NOT NULL GROUP BY sales_order_id
        ), unnest([strftime(day, '%Y-%m'), 'all']) AS p (period)
        GROUP BY ALL
    """
    values_by_period = dict(query_specifications(feed_dir, order_values_sql))
    approx_rows = approx_order_value_quantiles(spark, feed_dir).collect()
    expected = [
        (period, pct, len(values_by_period[period]))
        for period in values_by_period
        for pct in (50, 90, 95, 99)
    ]
    assert_rows_equal([row[:3] for row in approx_rows], expected)
    for period, percentile, count, value in approx_rows:
        lower_rank = bisect_left(values_by_period[period], value)
        upper_rank = bisect_right(values_by_period[period], value)
        assert lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.001) * count + 1
        assert upper_rank >= (percentile / 100 - 0.001) * count - 1


def test_heavy_join_keys_include_one_percent_and_exclude_below_half_percent(
    spark, feed_dir
):
    report_rows = heavy_join_keys(spark, feed_dir).collect()
    for column in ("sls_cust_id", "sls_prd_key"):
        values = query_specifications(
            feed_dir, f"SELECT {column} FROM sales_info WHERE {column} NOTNULL"
        )
        exact_counts, total_rows = Counter(value for (value,) in values), len(values)
        heavy_keys = {
            row.key_value: row for row in report_rows if row.column_name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= total_rows / 100
        } <= heavy_keys.keys()
        for value, row in heavy_keys.items():
            assert (
                row.total_rows == total_rows and exact_counts[value] >= total_rows / 200
            )
            assert abs(row.approx_rows - exact_counts[value]) <= max(
                total_rows / 1000, 1
            )
