"""Product recommendations based on the best sellers in each customer's community.

Communities (the ``taste`` column) are detected by label propagation on the bipartite
customer-product graph. Customers and products alternately adopt the community in which their
purchase count most exceeds the count expected by chance (Barber and Clark, "Detecting network
communities by propagating labels under constraints", 2009). Each iteration uses every purchase,
and each step is linear in the number of purchases: there is no pairwise comparison of purchases,
and no customer is scored against the full catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from spokehouse.functions.dates import date_literal
from spokehouse.functions.keys import is_filled
from spokehouse.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    lookup_join,
)
from spokehouse.operators.ordered import add_surrogate_key, add_running_columns
from spokehouse.plans.models import open_models
from spokehouse.storage.scratch import materialize

ITERATIONS = 6

# Weight of the global popularity prior, as an equivalent number of community members.
PRIOR_CUSTOMERS = 5

_CUSTOMER, _PRODUCT = _KEY = ["customer_id", "product_number"]
_LABEL_BYTES = 96
_VOLUME_BYTES = 32

# Number of global best sellers to broadcast.
_BROADCAST_RANKS = 10_000


def _community_volumes(labels: DataFrame, size_bytes: int) -> DataFrame:
    """Count purchases per community, broadcasting the result if it is small enough.

    Communities quickly converge to a few hot keys, regardless of the size of ``labels``.
    """
    volumes_df = labels.groupBy("taste").agg(F.sum("degree").alias("volume"))
    if size_bytes > MAX_BROADCAST_BYTES:
        volumes_df = materialize(volumes_df)
        size_bytes = volumes_df.count() * _VOLUME_BYTES
    return broadcast_if_small(volumes_df, size_bytes)


def _propagate_labels(
    purchases_df: DataFrame, node_col: str, labels: DataFrame, num_purchases: int
) -> DataFrame:
    """Assign each customer or product a community based on its neighbours' ``labels``."""
    neighbour_col = labels.columns[0]
    size_bytes = labels.count() * _LABEL_BYTES
    labelled_df = lookup_join(
        purchases_df,
        broadcast_if_small(labels.drop("degree"), size_bytes),
        [neighbour_col],
        "inner",
    )
    label_counts_df = labelled_df.groupBy(
        node_col, col(f"{node_col}_degree").alias("degree"), "taste"
    ).count()
    candidates_df = lookup_join(
        label_counts_df, _community_volumes(labels, size_bytes), ["taste"], "inner"
    )
    modularity_gain = col("count") - col("degree") * (col("volume") / num_purchases)
    best_label = F.max(struct(modularity_gain, "taste"))["taste"].alias("taste")
    return materialize(candidates_df.groupBy(node_col, "degree").agg(best_label))


def _candidate_ranks(purchases_df: DataFrame, offers: int) -> DataFrame:
    """Generate enough candidate ranks per customer to cover ``offers`` unpurchased products.

    Each purchase adds one rank, so even the largest account is distributed across tasks.
    """
    position = col("place")
    numbered_df = add_running_columns(
        purchases_df.select(_CUSTOMER), [_CUSTOMER], [], totals={"place": lit(1)}
    )
    ranks = sequence(
        when(position == 1, position).otherwise(position + offers), position + offers
    )
    return numbered_df.select(_CUSTOMER, explode(ranks).alias("rank"))


def _lookup_ranks(candidate_ranks_df: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Join candidate ranks to the ranked products.

    The top ranks are hot keys shared by all customers, so broadcast them and shuffle only the rest.
    """
    is_top_rank = col("rank") <= _BROADCAST_RANKS
    top_df = broadcast(ranked_df.filter(is_top_rank))
    tail_df = ranked_df.filter(~is_top_rank).hint("merge")
    return lookup_join(
        candidate_ranks_df.filter(is_top_rank), top_df, ["rank"], "inner"
    ).unionByName(
        lookup_join(candidate_ranks_df.filter(~is_top_rank), tail_df, ["rank"], "inner")
    )


def recommend(
    history_df: DataFrame, offers: int, passes: int = ITERATIONS
) -> DataFrame:
    """Return the top ``offers`` products that each customer has not yet bought.

    A product's score is its buyer count in the customer's community plus a global popularity prior.
    The best products therefore top either the community or the global ranking, so limiting
    candidates to the top of those two rankings does not change the result.
    """
    pairs_df = materialize(
        history_df.groupBy(*_KEY).agg(F.min("cdc_lsn").alias("first_sale"))
    )
    degree = count("*").alias("degree")
    # Initialise each product as its own community, labelled with the LSN of its first sale.
    initial_label = F.min("first_sale").alias("taste")
    products_df = materialize(pairs_df.groupBy(_PRODUCT).agg(degree, initial_label))
    purchases_df = pairs_df.select(*_KEY)
    for node_col in _KEY:
        degrees_df = pairs_df.groupBy(node_col).agg(degree.alias(f"{node_col}_degree"))
        purchases_df = lookup_join(purchases_df, degrees_df, [node_col], "inner")
    purchases_df = materialize(purchases_df)

    num_purchases = max(purchases_df.count(), 1)
    customer_labels_df = _propagate_labels(
        purchases_df, _CUSTOMER, products_df, num_purchases
    )
    for _ in range(passes - 1):
        product_labels_df = _propagate_labels(
            purchases_df, _PRODUCT, customer_labels_df, num_purchases
        )
        customer_labels_df = _propagate_labels(
            purchases_df, _CUSTOMER, product_labels_df, num_purchases
        )
    customer_labels_df = customer_labels_df.drop("degree")

    prior = (
        col("degree") * PRIOR_CUSTOMERS / max(customer_labels_df.count(), 1)
    ).alias("score")
    global_scores_df = products_df.select(_PRODUCT, prior)
    score_order = [desc("score"), _PRODUCT]
    buyer_counts_df = (
        lookup_join(pairs_df, customer_labels_df, [_CUSTOMER], "inner")
        .groupBy("taste", _PRODUCT)
        .count()
    )
    # Discount buyer counts by 0.5 to down-weight one-off purchases.
    community_scores_df = lookup_join(
        buyer_counts_df, global_scores_df, [_PRODUCT], "inner"
    )
    community_scores_df = community_scores_df.select(
        "taste", _PRODUCT, (col("count") - 0.5 + col("score")).alias("score")
    )
    community_scores_df = add_running_columns(
        community_scores_df, ["taste"], score_order, totals={"rank": lit(1)}
    )

    candidate_ranks_df = materialize(
        lookup_join(
            _candidate_ranks(purchases_df, offers), customer_labels_df, [_CUSTOMER]
        )
    )
    candidates_df = lookup_join(
        candidate_ranks_df, community_scores_df, ["taste", "rank"], "inner"
    ).unionByName(
        _lookup_ranks(
            candidate_ranks_df, add_surrogate_key(global_scores_df, score_order, "rank")
        )
    )
    offer_rank = row_number().over(Window.partitionBy(_CUSTOMER).orderBy(*score_order))
    return (
        candidates_df.groupBy(*_KEY)
        .agg(F.max("score").alias("score"))
        .join(pairs_df.hint("merge"), _KEY, "left_anti")
        .select(_CUSTOMER, offer_rank.alias("offer_rank"), _PRODUCT)
        .filter(col("offer_rank") <= offers)
    )


def product_recommendations(
    spark: SparkSession,
    location: str,
    cut_off: date = date(2025, 4, 1),
    offers: int = 5,
) -> DataFrame:
    """Recommend unpurchased products to each customer based on purchases before the cut-off."""
    lines_df = open_models(spark, location).customer_lines()
    is_train = is_filled(col("product_number")) & (
        col("order_date") < date_literal(cut_off)
    )
    return recommend(lines_df.filter(is_train), offers)
