"""Registry of the built-in jobs exposed by the CLI.

A job takes a SparkSession and a feed directory and returns a DataFrame. If the path parameter is
named ``location``, it also accepts a warehouse root, in which case the job reads the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.audits import bronze, delivery, identity, keys, loads, reconciliation
from spokehouse.audits import sales as sales_audits
from spokehouse.learning import customers as customer_models
from spokehouse.learning import products as product_models
from spokehouse.learning import recommendations, shipments
from spokehouse.plans import (
    backfill,
    bootstrap,
    daily,
    erasure,
    incremental,
    order_status,
    quality,
    refresh,
    releases,
    replica,
    snapshot,
    stable_keys,
    star,
    summaries,
    typed_replica,
)
from spokehouse.reports import affinity, estimates, revenue, shipping
from spokehouse.reports import customers as customer_reports
from spokehouse.reports import products as product_reports
from spokehouse.sources import (
    change_capture,
    compaction,
    csv_exports,
    registration,
    seeding,
)
from spokehouse.streaming import customers as customer_streams
from spokehouse.streaming import landing
from spokehouse.streaming import sales as sales_streams

Job = Callable[[SparkSession, str], DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Getting data into the lake": (
        csv_exports.csv_source_load,
        csv_exports.csv_sales_typed_load,
        seeding.csv_feed_seed,
        change_capture.source_database_sync,
        landing.bronze_feed_landing,
        registration.bronze_register_tables,
        compaction.bronze_compaction,
    ),
    "Silver, in full": (
        refresh.silver_customer_info,
        refresh.silver_product_info,
        refresh.silver_sales_info,
        refresh.silver_erp_cust,
        refresh.silver_erp_loc,
        refresh.silver_erp_px_cat,
        star.current_order_lines,
    ),
    "Incremental loads": (
        incremental.silver_customer_incremental,
        incremental.silver_product_incremental,
        incremental.silver_sales_incremental,
        incremental.silver_erp_cust_incremental,
        incremental.silver_erp_loc_incremental,
        incremental.silver_erp_px_cat_incremental,
        incremental.silver_erp_loc_latest,
        incremental.product_versions_incremental,
        replica.sales_apply_changes,
        typed_replica.replica_schema_evolution,
        summaries.monthly_revenue_incremental,
    ),
    "Gold": (
        star.dim_customers,
        star.dim_products,
        star.fact_orders,
        star.fact_orders_preview,
        releases.star_release_changes,
        order_status.fact_order_status,
        stable_keys.stable_customer_keys,
    ),
    "Customer history": (
        snapshot.dim_customers_snapshot,
        snapshot.snapshot_hard_deletes,
        snapshot.snapshot_schema_evolution,
        snapshot.customers_as_of,
        snapshot.customer_attribute_changes,
        snapshot.orders_point_in_time,
        backfill.customer_history_backfill,
    ),
    "The daily job and its checks": (
        daily.daily_run,
        daily.daily_run_restart,
        bootstrap.warehouse_bootstrap,
        erasure.customer_erasure,
        quality.quality_report,
        quality.quality_failing_values,
    ),
    "Streams": (
        landing.stream_sales_dedup,
        sales_streams.stream_sales_upsert,
        sales_streams.stream_daily_revenue,
        sales_streams.stream_orders_enriched,
        sales_streams.stream_quality_windows,
        customer_streams.stream_customer_changes,
        customer_streams.stream_country_history,
        customer_streams.stream_crm_erp_match,
    ),
    "Audits": (
        delivery.feed_freshness,
        delivery.feed_volume_monitor,
        delivery.feed_repeat_audit,
        delivery.master_data_drift,
        bronze.bronze_column_profile,
        bronze.unmapped_codes,
        bronze.product_interval_audit,
        loads.incremental_load_ledger,
        loads.late_rows_missed,
        loads.upsert_conflicts,
        loads.incremental_full_drift,
        keys.join_fanout_audit,
        keys.orphan_references,
        keys.fact_match_rates,
        keys.late_arriving_customers,
        keys.heavy_join_keys,
        reconciliation.revenue_reconciliation,
        reconciliation.csv_feed_reconciliation,
        reconciliation.crm_erp_reconciliation,
        sales_audits.sales_repair_audit,
        sales_audits.sales_quarantine,
        sales_audits.unit_price_outliers,
        identity.customer_near_duplicates,
        identity.customer_identity_clusters,
    ),
    "Reports": (
        revenue.sales_cube,
        revenue.monthly_revenue_trend,
        revenue.revenue_by_demographics,
        revenue.revenue_as_was_as_is,
        shipping.shipping_performance,
        product_reports.orders_cost_at_order_date,
        product_reports.gross_margin_by_category,
        product_reports.top_products_by_category,
        product_reports.product_abc_report,
        customer_reports.customer_report,
        customer_reports.customer_order_sequence,
        customer_reports.customer_rfm_scores,
        customer_reports.cohort_retention,
        customer_reports.rolling_active_customers,
        customer_reports.country_moves,
        affinity.products_bought_together,
        affinity.frequent_product_bundles,
        affinity.product_copurchase_rank,
        estimates.approx_distinct_buyers,
        estimates.approx_order_value_quantiles,
    ),
    "Learned models": (
        customer_models.customer_segments,
        customer_models.repeat_purchase_model,
        shipments.late_shipment_model,
        recommendations.product_recommendations,
        product_models.product_demand_forecast,
        product_models.product_line_imputation,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}

# Loaders for tables outside the daily job. Each takes a warehouse, a feed directory and a run.
EXTRA_TABLES = {
    incremental.PRODUCT_VERSIONS: incremental.load_product_versions,
    stable_keys.KEY_MAP: stable_keys.extend_key_map,
    snapshot.LIVE_SNAPSHOT: snapshot.snapshot_live_customers,
    backfill.DAILY_HISTORY: backfill.write_daily_history,
    order_status.ORDER_STATUS: order_status.write_order_status,
}

# Streaming jobs. Each takes a warehouse and a feed directory, and processes all available files.
STREAMS = {
    "bronze": landing.land_feeds,
    "distinct_sales": landing.land_distinct_changes,
    "customers": customer_streams.follow_customers,
    "country_history": customer_streams.follow_country_history,
    "location_matches": customer_streams.follow_location_matches,
    "order_lines": sales_streams.follow_order_lines,
    "sales_replica": sales_streams.follow_replica,
    "enriched_orders": sales_streams.follow_new_orders,
    "daily_revenue": partial(sales_streams.follow_summary, summaries.DAILY_REVENUE),
    "monthly_revenue": partial(
        sales_streams.follow_summary, summaries.MONTHLY_PRODUCT_REVENUE
    ),
    "sales_quality": sales_streams.follow_quality,
}
