"""Tests for the ML models: output rows, holdout accuracy and data leakage."""

from collections import Counter, defaultdict
from itertools import islice, product
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from spokehouse.jobs import JOBS
from spokehouse.learning.products import forecast_total_demand
from spokehouse.sources.feeds import FEEDS
from tests.comparison import assert_rows_equal, query_specifications
from tests.running import submit_test_cases

# SQL for each model's leading output columns, which do not depend on training.
DETERMINISTIC_COLUMN_QUERIES = {
    "customer_segments": """
        SELECT customer_id, recency_days, frequency, monetary FROM customer_rfm_scores
    """,
    "repeat_purchase_model": """
        SELECT
            sales_cst_id,
            count(DISTINCT sales_order_id) FILTER (sales_order_date < '2025-04-01') AS past,
            bool_or(sales_order_date - DATE '2025-04-01' BETWEEN 0 AND 179)
        FROM current_order_lines WHERE sales_cst_id NOTNULL GROUP BY 1 HAVING past > 0
    """,
    "late_shipment_model": """
        SELECT order_id, min(order_date) AS day, max(ship_date) > max(due_date) AS late
        FROM fact_orders WHERE order_id <> '' GROUP BY 1 HAVING day >= '2025-01-01' AND late NOTNULL
    """,
    "product_recommendations": """
        WITH history AS (
            SELECT DISTINCT sales_cst_id, sales_prd_key FROM current_order_lines
            WHERE sales_cst_id NOTNULL AND sales_prd_key <> '' AND sales_order_date < '2025-04-01'
        )
        SELECT sales_cst_id, unnest(generate_series(
            1, least(5, (SELECT count(DISTINCT sales_prd_key) FROM history) - count(*))
        ))
        FROM history GROUP BY 1
    """,
    "product_demand_forecast": """
        SELECT
            sales_prd_key, target::DATE,
            sum(if(date_trunc('month', sales_order_date) = target::DATE, sales_qty, 0)),
            sum(if(date_trunc('month', sales_order_date) = '2025-06-01', sales_qty, 0))
        FROM current_order_lines, unnest(['2025-07-01', '2025-08-01', '2025-09-01']) AS m (target)
        WHERE sales_qty > 0 AND sales_prd_key <> ''
        GROUP BY 1, 2 HAVING min(sales_order_date) < '2025-07-01'
    """,
    "product_line_imputation": """
        SELECT product_key, product_number, product_line FROM dim_products
        WHERE (product_line <> 'n/a' AND product_start_date < '2025-01-01') IS NOT TRUE
    """,
}

# For each model, a SQL predicate that every prediction must satisfy.
ESTIMATE_CONSTRAINTS = {
    "customer_segments": "segment BETWEEN 0 AND 4",
    "repeat_purchase_model": "probability BETWEEN 0 AND 1",
    "late_shipment_model": "probability BETWEEN 0 AND 1",
    "product_recommendations": "product_number != ''",
    "product_demand_forecast": "forecast_qty BETWEEN 0 AND 1e300",
    "product_line_imputation": "predicted_line != 'n/a'",
}


@pytest.fixture(scope="module")
def model_runs(request, spark, medium_dir, odd_dir, empty_dir):
    feed_dirs = {"ordinary": medium_dir, "odd": odd_dir, "empty": empty_dir}

    def check_output(case: tuple[str, str]) -> None:
        name, dataset = case
        result_df = JOBS[name](spark, feed_dirs[dataset])
        rows = result_df.selectExpr(
            "*", f"{ESTIMATE_CONSTRAINTS[name]} AS valid"
        ).collect()
        assert all(row.valid for row in rows)
        assert_rows_equal(
            [row[:-2] for row in rows],
            query_specifications(
                feed_dirs[dataset], DETERMINISTIC_COLUMN_QUERIES[name]
            ),
        )

    yield from submit_test_cases(request, check_output)


@pytest.mark.parametrize(
    "case",
    list(product(DETERMINISTIC_COLUMN_QUERIES, ["ordinary", "odd", "empty"])),
    ids="-".join,
)
def test_every_expected_row_has_a_valid_prediction(model_runs, case):
    model_runs[case].result()


@pytest.fixture
def learned(spark, medium_dir):
    return lambda name: JOBS[name](spark, medium_dir).toPandas()


def area_under_roc_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 100
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_segments_are_compact_and_non_empty(learned):
    customers_pdf = learned("customer_segments")
    log_features = np.log1p(
        customers_pdf[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.segment).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assigned_distances = squared_distances[
        np.arange(len(scaled_features)), customers_pdf.segment
    ]

    assert len(centroids) == 5
    assert (assigned_distances <= squared_distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() / (scaled_features**2).to_numpy().sum() <= 0.35


def test_repeat_purchase_model_meets_auc_threshold_and_beats_constant_baseline(learned):
    customers_pdf = learned("repeat_purchase_model")
    probabilities = customers_pdf.probability
    labels = customers_pdf.bought_again
    assert area_under_roc_curve(probabilities, labels) >= 0.75
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def test_late_shipment_model_meets_auc_threshold(learned):
    orders_pdf = learned("late_shipment_model")
    assert area_under_roc_curve(orders_pdf.probability, orders_pdf.was_late) >= 0.9


def test_demand_forecast_beats_naive_baseline(learned):
    forecast_pdf = learned("product_demand_forecast")
    errors = (
        forecast_pdf[["forecast_qty", "naive_qty"]]
        .sub(forecast_pdf.actual_qty, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_qty / errors.naive_qty <= 0.95


def test_product_line_imputation_meets_accuracy_threshold(learned):
    products_pdf = learned("product_line_imputation").query("product_line != 'n/a'")
    assert len(products_pdf) >= 50
    assert (products_pdf.predicted_line == products_pdf.product_line).mean() >= 0.6


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    learned, medium_dir
):
    purchases_sql = """
        SELECT sales_cst_id, sales_prd_key, sales_order_date < '2025-04-01' AS past
        FROM current_order_lines WHERE sales_cst_id NOTNULL AND sales_prd_key <> '' AND past NOTNULL
    """
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for customer, item, is_past in query_specifications(medium_dir, purchases_sql):
        (train_items if is_past else holdout_items)[customer].add(item)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    recommendations = (
        learned("product_recommendations")
        .groupby("customer_id")
        .product_number.agg(set)
    )
    hits = baseline_hits = 0
    for customer, items in train_items.items():
        baseline_items = set(
            islice((item for item in best_sellers if item not in items), 5)
        )
        recommended_items = recommendations.get(customer, set())
        assert (
            len(recommended_items) == len(baseline_items)
            and not recommended_items & items
        )
        hits += bool(recommended_items & holdout_items[customer])
        baseline_hits += bool(baseline_items & holdout_items[customer])
    assert hits > baseline_hits


# For each model, a feed and a SQL expression that perturbs only its holdout data.
FUTURE_DATA_PERTURBATIONS = {
    "repeat_purchase_model": (
        "sales_info",
        "if(sls_order_dt >= 20250401, '10000', sls_cust_id) AS sls_cust_id",
    ),
    "late_shipment_model": (
        "sales_info",
        """if(
            bool_and(sls_order_dt >= 20250101) OVER (PARTITION BY sls_ord_num)
                AND sls_ship_dt BETWEEN 20250301 AND 20250331,
            20251231, sls_ship_dt
        ) AS sls_ship_dt""",
    ),
    "product_recommendations": (
        "sales_info",
        "if(sls_order_dt >= 20250401, 'MISC', sls_prd_key) AS sls_prd_key",
    ),
    "product_demand_forecast": (
        "sales_info",
        "if(sls_order_dt >= 20250701, 99, sls_quantity) AS sls_quantity",
    ),
    "product_line_imputation": (
        "product_info",
        "if(prd_start_dt >= '2025-01-01', 'T', prd_line) AS prd_line",
    ),
}


@pytest.fixture(scope="module")
def other_futures(request, spark, small_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("futures")

    def check_no_leakage(name: str) -> None:
        perturbed_feed, replacement = FUTURE_DATA_PERTURBATIONS[name]
        Path(root, name).mkdir()
        for feed in FEEDS:
            columns = (
                f"* REPLACE ({replacement})" if feed.name == perturbed_feed else "*"
            )
            with duckdb.connect() as connection:
                relation = connection.sql(
                    f"SELECT {columns} FROM '{feed.path(small_dir)}'"
                )
                relation.write_parquet(feed.path(f"{root}/{name}"))

        original, perturbed = (
            JOBS[name](spark, d).toPandas() for d in (small_dir, f"{root}/{name}")
        )
        key_columns = list(original.columns[:2])
        prediction_column = original.columns[-1]
        original, perturbed = (
            pdf.set_index(key_columns)[prediction_column].sort_index()
            for pdf in (original, perturbed)
        )
        pd.testing.assert_series_equal(original, perturbed)

    yield from submit_test_cases(request, check_no_leakage)


@pytest.mark.parametrize("case", FUTURE_DATA_PERTURBATIONS)
def test_predictions_have_no_target_leakage(other_futures, case):
    other_futures[case].result()


def test_total_demand_forecast_scales_prior_year_seasonality_to_current_level():
    last_year = {12: 50, 11: 80} | dict.fromkeys(range(13, 19), 10)
    assert forecast_total_demand(last_year | dict.fromkeys(range(1, 7), 20), 3) == [
        100,
        160,
        20,
    ]
    assert forecast_total_demand({1: 30, 2: 10}, 2) == [20, 20]
    assert forecast_total_demand({}, 1) == [0]
