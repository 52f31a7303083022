"""Tests that the ML models use full purchase histories and lead times. All orders are synthetic."""

import pytest

from spokehouse.learning.recommendations import recommend
from spokehouse.learning.shipments import late_shipment_model
from spokehouse.operators.frames import literal_rows
from tests.feeds import make_sale, write_feeds


@pytest.mark.parametrize("names", ["abcdefghijklmnop", "pbcdefghijklmnoa"])
def test_recommends_co_purchased_products_regardless_of_name_order(spark, names):
    # Eight products are bought together by a few customers, and eight others by many.
    baskets = [names[:8]] * 6 + [names[8:]] * 12 + [names[0]]
    purchases = [
        (customer, name) for customer, basket in enumerate(baskets) for name in basket
    ]
    schema = "cdc_lsn bigint, customer_id bigint, product_number string"
    history_df = literal_rows(
        spark, [(lsn, *pair) for lsn, pair in enumerate(purchases)], schema
    )
    recommendations = (
        recommend(history_df, offers=7, passes=3).filter("customer_id = 18").collect()
    )
    assert {row.product_number for row in recommendations} == set(names[1:8])


def test_late_shipment_model_distinguishes_long_lead_times(spark, tmp_path):
    rows = [
        make_sale(n, "2025-09-01", f"SO{n}", 1.0)
        | {
            "sls_order_dt": year * 10_000 + 101,
            "sls_ship_dt": year * 10_000 + 401,
            "sls_due_dt": year * 10_000 + due_mmdd,
        }
        for n, (year, due_mmdd) in enumerate(
            [(2024, 301), (2024, 601), (2025, 301), (2025, 601)] * 5
        )
    ]
    orders = late_shipment_model(
        spark, write_feeds(tmp_path, sales_info=rows)
    ).collect()
    assert len(orders) == 10
    assert all(abs(order.probability - order.was_late) < 0.1 for order in orders)
