"""Tables maintained incrementally from the customer and location CDC streams.

Changes can arrive arbitrarily late, so no watermark could safely evict state. State is therefore
kept in Parquet tables where, unlike in a state store, the rows of a hot key can be spread across
many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    unix_date,
    when,
)

from spokehouse.functions.keys import is_filled
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.latest import earliest_per_key
from spokehouse.operators.merge import apply_changes, read_matching_rows, upsert
from spokehouse.operators.ordered import drop_consecutive_duplicates, add_lead_columns
from spokehouse.plans import silver
from spokehouse.plans.replica import drop_tombstones
from spokehouse.sources import feeds
from spokehouse.sources.feeds import CUSTOMER_FEED, LOCATION_FEED, is_operation
from spokehouse.storage.batches import BatchId
from spokehouse.storage.table import Table
from spokehouse.storage.warehouse import AUDIT, GOLD, SILVER, Warehouse
from spokehouse.streaming.inbox import stream_unread_rows
from spokehouse.streaming.replay import replay
from spokehouse.streaming.sinks import checkpoint_of, drain_foreach_batch

MATCH_DAYS = 7


def follow_customers(warehouse: Warehouse, inbox: str) -> DataFrame:
    """Apply customer inserts, updates and deletes in log order; return non-deleted customers."""
    name = "customer_last_changes"
    table = warehouse.table(SILVER, name)

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        apply_changes(table, batch, ["cst_id"], feeds.LOG_ORDER, batch_id)

    checkpoint = checkpoint_of(warehouse, name)
    raw_df = stream_unread_rows(warehouse.spark, inbox, CUSTOMER_FEED, checkpoint)
    changes_df = silver.select_cleaned_columns(
        raw_df, silver.customer_columns(), "cdc_op"
    ).dropna(subset="cst_id")
    drain_foreach_batch(changes_df, process_batch, checkpoint)
    return drop_tombstones(table.read())


def _recompute_batch_keys(
    log: Table,
    result: Table,
    key: str,
    derive: Callable[[DataFrame], DataFrame],
    batch: DataFrame,
    batch_id: BatchId,
) -> None:
    """Append a batch to the log, then recompute its keys from the log and upsert the results."""
    is_initial_load = not result.exists()
    log.append(batch, batch_id, key)
    affected_df = (
        log.read() if is_initial_load else read_matching_rows(log, batch, [key])
    )
    upsert(result, derive(affected_df), [key], scope=batch, batch_id=batch_id)


def country_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from each location change's first delivery; deletes leave gaps."""
    deduped_df = earliest_per_key(changes, ["cid", "cdc_lsn"], ["extracted_at"])
    states_df = deduped_df.withColumn(
        "cntry", when(~is_operation(feeds.DELETE), col("cntry"))
    )
    transitions_df = drop_consecutive_duplicates(
        states_df, ["cid"], ["cdc_lsn"], "cntry"
    )
    end_columns = {"to_lsn": col("cdc_lsn"), "valid_to": col("extracted_at")}
    versions_df = add_lead_columns(
        transitions_df, ["cid"], ["cdc_lsn"], end_columns
    ).filter(col("cntry").isNotNull())
    return versions_df.select(
        "cid",
        "cntry",
        col("cdc_lsn").alias("from_lsn"),
        "to_lsn",
        col("extracted_at").alias("valid_from"),
        "valid_to",
    )


def follow_country_history(warehouse: Warehouse, inbox: str) -> DataFrame:
    """Maintain each customer's country history, applying late-arriving changes retroactively."""
    name = "country_history"
    log = warehouse.table(SILVER, "location_changes")
    history = warehouse.table(GOLD, name)
    process_batch = partial(
        _recompute_batch_keys, log, history, "cid", country_versions
    )
    checkpoint = checkpoint_of(warehouse, name)
    raw_df = silver.filter_after_initial_watermark(
        stream_unread_rows(warehouse.spark, inbox, LOCATION_FEED, checkpoint)
    )
    drain_foreach_batch(
        silver.clean_locations(raw_df, "cdc_op"), process_batch, checkpoint
    )
    return history.read()


def location_matches(entries: DataFrame) -> DataFrame:
    """Left join CRM entries to ERP entries with the same customer number at most a week apart.

    The join key includes a week bucket, so a frequent number is not compared across all history.
    """

    def select_system(system: str, *extra_columns: str) -> DataFrame:
        system_df = entries.filter(col("system") == system).distinct()
        return system_df.select(
            "customer_number",
            floor(unix_date(col("extracted_at").cast("date")) / MATCH_DAYS).alias(
                "week"
            ),
            col("cdc_lsn").alias(f"{system}_lsn"),
            col("extracted_at").alias(f"{system}_extracted_at"),
            *extra_columns,
        )

    week = col("week")
    crm_time = col("crm_extracted_at")
    erp_df = select_system(feeds.ERP, "cntry").withColumn(
        "week", explode(sequence(week - 1, week + 1))
    )
    tolerance = make_dt_interval(lit(MATCH_DAYS))
    in_window = col("erp_extracted_at").between(
        crm_time - tolerance, crm_time + tolerance
    )
    joined_df = lookup_join(
        select_system(feeds.CRM), erp_df, ["customer_number", "week"], also=in_window
    )
    return joined_df.drop("week")


def follow_location_matches(warehouse: Warehouse, inbox: str) -> DataFrame:
    """Match new CRM customers with new ERP locations, regardless of arrival order."""
    name = "location_matches"
    log = warehouse.table(SILVER, "customer_entries")
    matches = warehouse.table(AUDIT, name)
    process_batch = partial(
        _recompute_batch_keys, log, matches, "customer_number", location_matches
    )

    def select_inserts(
        df: DataFrame, system: str, key_column: str, country: Column
    ) -> DataFrame:
        return df.filter(
            is_operation(feeds.INSERT) & is_filled(col(key_column))
        ).select(
            lit(system).alias("system"),
            col(key_column).alias("customer_number"),
            country.alias("cntry"),
            *silver.LINEAGE_COLUMNS,
        )

    checkpoint = checkpoint_of(warehouse, name)
    crm_df = stream_unread_rows(warehouse.spark, inbox, CUSTOMER_FEED, checkpoint)
    locations_df = stream_unread_rows(warehouse.spark, inbox, LOCATION_FEED, checkpoint)
    erp_df = silver.clean_locations(locations_df, "cdc_op")
    inserts_df = select_inserts(crm_df, feeds.CRM, "cst_key", lit(None)).unionByName(
        select_inserts(erp_df, feeds.ERP, "cid", col("cntry"))
    )
    drain_foreach_batch(inserts_df, process_batch, checkpoint)
    return matches.read()


def stream_customer_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Apply the customer CDC stream to a silver table, handling late and duplicate changes."""
    run_stream = partial(follow_customers, Warehouse.scratch(spark))
    return replay(spark, feed_dir, [CUSTOMER_FEED], run_stream)


def stream_country_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Maintain SCD Type 2 history of customer countries directly from the location stream."""
    run_stream = partial(follow_country_history, Warehouse.scratch(spark))
    return replay(spark, feed_dir, [LOCATION_FEED], run_stream)


def stream_crm_erp_match(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Join the CRM and ERP streams to check whether new customers get a location within a week."""
    run_stream = partial(follow_location_matches, Warehouse.scratch(spark))
    return replay(spark, feed_dir, [CUSTOMER_FEED, LOCATION_FEED], run_stream)
