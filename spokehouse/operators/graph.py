"""Iterative graph algorithms built from joins and aggregations, with periodic checkpointing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from spokehouse.operators.joins import broadcast_if_small, lookup_join
from spokehouse.storage.scratch import materialize, materialize_as_parquet

# Iterations between two checkpoints run as one query, so they can reuse shuffles.
ITERATIONS_PER_CHECKPOINT = 4

_NODE_BYTES = 32


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``root``, its component's smallest node.

    Root nodes have no row of their own. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected components in MapReduce and beyond" (2014), which never increase the
    edge count and converge in a logarithmic number of iterations, even on a long chain.
    """
    edges = links.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    with_min_neighbour = lookup_join(edges, _min_neighbour(edges), {"root": "node"})
    return with_min_neighbour.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    with_min_neighbour = lookup_join(edges, _min_neighbour(edges), ["node"], "inner")
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return with_min_neighbour.select(
        relinked_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter("is_upper = 1 AND n > 1").isEmpty()


def pagerank(hops: Sequence[DataFrame], iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` with a fixed number of iterations.

    Each hop is an edge list with bigint ``source`` and ``target`` columns and a ``weight``. Every
    node must have both incoming and outgoing edges. Usually a single hop holds all the edges, but
    a dense subgraph is cheaper to model as two hops through an intermediate node. Hops after the
    first must conserve the total score, so their weights must sum to 1 per source.
    """
    out_weights = materialize(
        hops[0].groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    node_count = max(out_weights.count(), 1)
    max_lookup_rows = max([node_count, *(hop.count() for hop in hops[1:])])

    def join_on_source(hop: DataFrame, lookup: DataFrame) -> DataFrame:
        return lookup_join(
            hop,
            broadcast_if_small(lookup, max_lookup_rows * _NODE_BYTES),
            ["source"],
            "inner",
        )

    normalised_weight = (col("weight") / col("outgoing")).alias("weight")
    transitions = materialize_as_parquet(
        join_on_source(hops[0], out_weights).select(
            "source", "target", normalised_weight
        )
    )
    incoming_score = F.sum(col("score") * col("weight"))
    scores = out_weights.select("source", lit(1 / node_count).alias("score"))
    for iteration in range(1, iterations + 1):
        for hop in (transitions, *hops[1:]):
            scores = (
                join_on_source(hop, scores)
                .groupBy("target")
                .agg(incoming_score)
                .toDF("source", "score")
            )
        scores = scores.withColumn(
            "score", (1 - damping) / node_count + damping * col("score")
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.toDF("node", "score")
