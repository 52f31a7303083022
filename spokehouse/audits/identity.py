"""Duplicate customer detection and identity resolution."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, translate, trim, when

from spokehouse.functions.keys import is_filled
from spokehouse.functions.parsing import parse_integer
from spokehouse.operators.graph import connected_components
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.similarity import find_one_edit_links, find_one_edit_pairs
from spokehouse.plans.models import FeedModels, open_models
from spokehouse.plans.snapshot import one_row_per_customer
from spokehouse.sources.feeds import CUSTOMER_FEED
from spokehouse.storage.scratch import materialize

# Placeholders used during data entry when the real value is not yet known.
PLACEHOLDER_BIRTH_DATE = "1900-01-01"
PLACEHOLDER_NUMBER = "PENDING"


def _names_by_birth_date(dim_df: DataFrame) -> DataFrame:
    """Return each identifiable customer's lowercase name, with birth date as the blocking key."""
    birth_date = col("customer_birth_date")
    is_identifiable = (
        is_filled(col("customer_firstname"))
        & is_filled(col("customer_lastname"))
        & (birth_date > PLACEHOLDER_BIRTH_DATE)
    )
    name = when(is_identifiable, lower("customer_fullname"))
    names_df = dim_df.select(
        "customer_id", "customer_key", birth_date.alias("block"), name.alias("text")
    )
    customers_df = one_row_per_customer(names_df).filter(col("text").isNotNull())
    return materialize(
        customers_df.select(col("customer_id").alias("id"), "block", "text")
    )


def customer_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of customers with the same birth date and names at most one edit apart.

    Names are compared in lowercase. Customers with a missing name or a placeholder birth date are
    excluded to avoid false matches.
    """
    names_df = _names_by_birth_date(open_models(spark, location).dim_customers())
    pairs_df = find_one_edit_pairs(names_df)
    return pairs_df.toDF(
        "customer_id_a", "customer_id_b", "birth_date", "edit_distance"
    )


def _historical_customer_numbers(customer_feed_df: DataFrame) -> DataFrame:
    """Return all current and past customer numbers per id, trimmed and ASCII-uppercased."""
    number = translate(trim("cst_key"), string.ascii_lowercase, string.ascii_uppercase)
    numbers_df = customer_feed_df.select(parse_integer(col("cst_id")), number)
    return materialize(
        numbers_df.toDF("customer_id", "number").distinct().dropna(subset="customer_id")
    )


def _shared_number_links(numbers_df: DataFrame) -> DataFrame:
    """Link ids that share a customer number to the smallest such id, keeping edge count linear."""
    valid_df = numbers_df.filter(~col("number").isin("", PLACEHOLDER_NUMBER))
    number_stats_df = valid_df.groupBy("number").agg(F.min("customer_id"), count("*"))
    shared_df = number_stats_df.toDF("number", "first_holder", "holders").filter(
        "holders > 1"
    )
    links_df = lookup_join(valid_df, shared_df, ["number"], "inner")
    return links_df.select("customer_id", "first_holder").toDF("a", "b")


def customer_identity_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster ids that are transitively linked by shared customer numbers or near-duplicate records.

    The smallest id in each cluster becomes the ``master_id``, under which its records can be
    merged. Historical customer numbers also count as links.
    """
    models = FeedModels(spark, feed_dir)
    numbers_df = _historical_customer_numbers(models.bronze(CUSTOMER_FEED))
    name_links_df = find_one_edit_links(_names_by_birth_date(models.dim_customers()))
    links_df = _shared_number_links(numbers_df).unionByName(name_links_df)
    master_ids_df = connected_components(links_df).toDF("customer_id", "master_id")

    members_df = (
        numbers_df.select("customer_id")
        .distinct()
        .join(master_ids_df, "customer_id", "left")
    )
    members_df = members_df.withColumn(
        "master_id", coalesce("master_id", "customer_id")
    )
    sizes_df = master_ids_df.groupBy("master_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    return lookup_join(members_df, sizes_df, ["master_id"]).fillna(1, "cluster_size")
