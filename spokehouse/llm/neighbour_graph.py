"""Approximate nearest neighbours using an NN-descent graph and greedy beam search.

A neighbour of a neighbour is likely to be a neighbour too (Dong, Charikar and Li, "Efficient
k-nearest neighbor graph construction for generic similarity measures", 2011). Each iteration
self-joins the graph: every node's neighbours are compared pairwise, and closer candidates replace
existing edges. A search repeatedly joins each query's best unvisited nodes with their neighbours.

Both stages use int8-quantised vectors to keep shuffles small. Results are rescored on the original
vectors. Rows with identical vectors are deduplicated into a single node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    lit,
    pmod,
    row_number,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from spokehouse.llm.tasks import (
    checkpoint_and_clean_shuffles,
    map_batches,
    map_groups,
    map_values,
    pack,
    unpack,
)
from spokehouse.llm.vectors import as_matrix, top_k_per_query, finite_vectors
from spokehouse.operators.frames import literal_array
from spokehouse.operators.joins import broadcast_if_small, lookup_join

DEGREE = 32
MAX_ITERATIONS = 4

# NN-descent stops early when an iteration updates at most this fraction of the edges.
MIN_UPDATE_RATE = 0.02

BEAM_WIDTH = 256
TARGET_RECALL = 0.92
RECALL_QUERIES = 128

# Number of nodes sampled by hash to fit the quantiser and provide search entry points.
SAMPLE_NODES = 4096

_RANDOM_GROUP_SIZE = 512
_CANDIDATES_PER_GROUP = 2
_INITIAL_VISITS = 32
_EDGE_SCHEMA = "node bigint, neighbour bigint, distance float, fresh boolean"


@dataclass(frozen=True)
class ScalarQuantiser:
    """Quantises a vector's offset from ``centre`` to int8 values with a per-vector scale."""

    centre: np.ndarray
    unit: float

    @property
    def layout(self) -> np.dtype:
        return np.dtype([("step", "<f4"), ("direction", "i1", (len(self.centre),))])

    def encode(self, vectors: pa.Array) -> pa.Array:
        centred = (as_matrix(vectors, len(self.centre)) - self.centre) / self.unit
        scales = np.maximum(np.abs(centred).max(axis=1) / 127, 1e-30)
        codes = np.empty(len(vectors), self.layout)
        codes["step"], codes["direction"] = scales.clip(max=1e12), np.rint(
            centred / scales[:, None]
        )
        return pack(codes.view(np.uint8), np.arange(len(codes) + 1) * codes.itemsize)

    def decode(self, codes: pa.Array) -> np.ndarray:
        fields, _ = unpack(codes, self.layout)
        return fields["direction"] * fields["step"][:, None]


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-nearest-neighbour graph index.

    ``points`` has one row per ``node`` with its ``vector``, ``code``, row ``ids`` and
    ``neighbours``. Zero vectors are excluded, in addition to those dropped by
    :func:`finite_vectors`. Shorter vectors are treated as zero-padded. Ties are broken by smallest
    id, so each node only needs to store its ``k + 1`` smallest ids.
    """

    points: DataFrame
    size: int
    k: int
    degree: int
    coder: ScalarQuantiser
    entries: list[int]

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        k: int,
        degree: int = DEGREE,
        max_iterations: int = MAX_ITERATIONS,
    ) -> NeighbourGraph:
        """Build an index over the embeddings for ``k``-nearest-neighbour search."""
        degree = max(degree, k)
        duplicate_rank = row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        capped_rows = (
            _nonzero_vectors(embeddings)
            .withColumn("copy", duplicate_rank)
            .filter(f"copy <= {k + 1}")
        )
        id_aggs = F.min("vec_id").alias("node"), collect_list("vec_id").alias("ids")
        points = checkpoint_and_clean_shuffles(
            capped_rows.groupBy("vector").agg(*id_aggs)
        )
        num_nodes, dim = points.agg(count("*"), F.max(F.size("vector"))).first()

        sample = points.orderBy(xxhash64("node")).limit(SAMPLE_NODES).toArrow()
        sample_vectors = (
            as_matrix(sample["vector"], dim) if num_nodes else np.zeros((1, 1))
        )
        centre = np.median(sample_vectors, axis=0)
        quantiser = ScalarQuantiser(
            centre, np.median(np.abs(sample_vectors - centre).max(axis=1)) or 1.0
        )
        points = checkpoint_and_clean_shuffles(
            points.withColumn("code", _encode_vectors(quantiser))
        )

        edges = _run_nn_descent(
            points.select("node", "code"), num_nodes, quantiser, degree, max_iterations
        )
        edges_by_node = _add_reverse_neighbours(edges, degree).groupBy(
            col("hub").alias("node")
        )
        adjacency = edges_by_node.agg(collect_set("node").alias("neighbours"))
        points = checkpoint_and_clean_shuffles(points.join(adjacency, "node", "left"))
        return cls(points, num_nodes, k, degree, quantiser, sample["node"].to_pylist())

    def search(
        self,
        queries: DataFrame,
        beam: int = BEAM_WIDTH,
        target_recall: float = TARGET_RECALL,
    ) -> DataFrame:
        """Return approximate neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the exact Euclidean distance. The row with the query's own id is excluded, and
        ties are broken by smallest id. If there are fewer than k candidates, all are returned.

        Recall is measured against brute force on a sample of ``RECALL_QUERIES`` queries and
        reported in the last column, ``recall``. The ``beam`` width is doubled until recall reaches
        ``target_recall`` or the beam is at least four times the node count.
        """
        encoded_queries = _nonzero_vectors(queries).select(
            "vec_id", "vector", _encode_vectors(self.coder)
        )
        encoded_queries = checkpoint_and_clean_shuffles(
            encoded_queries.toDF("query_id", "query", "query_code")
        )
        sample_queries = (
            encoded_queries.orderBy(xxhash64("query_id"))
            .limit(RECALL_QUERIES)
            .toArrow()
        )
        ground_truth = checkpoint_and_clean_shuffles(
            self._rescore(encoded_queries, self._brute_force(sample_queries))
        )

        # A query that is in the index starts at its own node as well as at the entry points.
        exact_matches = lookup_join(
            encoded_queries,
            self.points.select("vector", "node"),
            {"query": "vector"},
            "inner",
        )
        candidates = exact_matches.select("query_id", "node")
        beam = max(beam, self.k + 1)
        while True:
            entry_points = literal_array(self.entries[: math.ceil(beam / 4)], "bigint")
            candidates = candidates.union(
                encoded_queries.select("query_id", explode(entry_points))
            )
            candidates = self._walk(encoded_queries, candidates, beam)
            results = checkpoint_and_clean_shuffles(
                self._rescore(encoded_queries, candidates)
            )
            measured_recall = recall(results, ground_truth)
            if measured_recall >= target_recall or beam >= 4 * self.size:
                return results.withColumn("recall", lit(measured_recall))
            beam *= 2

    def _walk(self, queries: DataFrame, start_nodes: DataFrame, beam: int) -> DataFrame:
        """Run beam search until each query's ``beam`` nearest candidates have all been visited."""
        quantiser = self.coder
        row_bytes = self.coder.layout.itemsize + 32
        codes = self.points.select(col("node").alias("neighbour"), "code")
        codes = broadcast_if_small(codes, self.size * row_bytes)
        adjacency = self.points.select(
            col("node").alias("neighbour"), "neighbours"
        ).hint("merge")
        query_codes = queries.select(col("query_id").alias("node"), "query_code")
        query_codes = broadcast_if_small(query_codes, queries.count() * row_bytes)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                diffs = quantiser.decode(batch["code"]) - quantiser.decode(
                    batch["query_code"]
                )
                sq_distances = np.einsum("ij,ij->i", diffs, diffs)
                edges = _build_edge_batch(
                    batch["node"], batch["neighbour"], sq_distances
                )
                yield edges.filter(sq_distances < batch["radius"].to_numpy())

        def score_and_prune(edges: DataFrame) -> DataFrame:
            edges = lookup_join(edges, codes, ["neighbour"], "inner")
            return map_batches(
                lookup_join(edges, query_codes, ["node"], "inner"),
                score_batches,
                _EDGE_SCHEMA,
            )

        # The candidate pool is an edge list from queries to their best nodes; fresh means unvisited.
        initial_edges = start_nodes.toDF("node", "neighbour").withColumn(
            "radius", lit(math.inf)
        )
        pool = _checkpoint_nearest_edges(score_and_prune(initial_edges), beam)
        max_visits = _INITIAL_VISITS
        while pool.filter("fresh").count():
            should_visit = col("fresh") & (col("turn") <= max_visits)
            frontier = lookup_join(
                pool.filter(should_visit), adjacency, ["neighbour"], "inner"
            )
            new_edges = frontier.select(
                "node", "radius", explode("neighbours").alias("neighbour")
            )
            existing_edges = pool.select(
                "node", "neighbour", "distance", col("fresh") & ~should_visit
            )
            pool = _checkpoint_nearest_edges(
                score_and_prune(new_edges).union(existing_edges), beam
            )
            max_visits = min(2 * max_visits, beam // 2 + 1)
        return pool.select("node", "neighbour").toDF("query_id", "node")

    def _brute_force(self, sample_queries: pa.Table) -> DataFrame:
        """Find the exact nearest nodes for a small sample of queries."""
        dim = len(self.coder.centre)
        num_candidates = self.k + 1
        queries = list(
            zip(
                sample_queries["query_id"].to_pylist(),
                as_matrix(sample_queries["query"], dim),
            )
        )

        def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes = batch["node"].to_numpy()
                vectors = as_matrix(batch["vector"], dim)
                for query_id, query in queries:
                    diffs = vectors - query
                    scores = np.einsum("ij,ij->i", diffs, diffs)
                    best_idx = scores.argsort()[:num_candidates]
                    columns = [
                        np.full(len(best_idx), query_id),
                        nodes[best_idx],
                        scores[best_idx],
                    ]
                    yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

        schema = "query_id bigint, vec_id bigint, score double"
        scored = map_batches(self.points.select("node", "vector"), find_nearest, schema)
        nearest_nodes = top_k_per_query(scored, num_candidates, asc("score"))
        return nearest_nodes.select("query_id", col("vec_id").alias("node"))

    def _rescore(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        points = self.points.select("node", "vector", "ids")
        pairs = lookup_join(candidates, points, ["node"], "inner")
        pairs = lookup_join(
            pairs, queries.select("query_id", "query"), ["query_id"], "inner"
        )
        diffs = zip_with("query", "vector", lambda a, b: zeroifnull(a) - zeroifnull(b))
        score = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
        scored = pairs.select(
            "query_id", score.alias("score"), explode("ids").alias("vec_id")
        )
        return top_k_per_query(
            scored.filter("vec_id != query_id"), self.k, asc("score")
        )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Compute recall, counting distance ties as hits. Return 1 if the ground truth is empty."""
    thresholds = ground_truth.groupBy("query_id").agg(F.max("score").alias("bar"))
    num_expected = ground_truth.count()
    return (
        results.join(thresholds, "query_id").filter("score <= bar").count()
        / num_expected
        if num_expected
        else 1.0
    )


def _nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return finite_vectors(embeddings).filter(exists("vector", lambda x: x != 0))


def _encode_vectors(quantiser: ScalarQuantiser) -> Column:
    return map_values("vector", quantiser.encode, "binary")


def _run_nn_descent(
    codes: DataFrame,
    num_nodes: int,
    quantiser: ScalarQuantiser,
    degree: int,
    max_iterations: int,
) -> DataFrame:
    """Initialise each node's neighbours from two random groups, then refine with local joins."""
    num_groups = max(num_nodes // max(_RANDOM_GROUP_SIZE, 4 * degree), 1)
    group_ids = [
        pmod(xxhash64("node", lit(seed)), num_groups) * 2 + seed for seed in (0, 1)
    ]
    initial_members = codes.withColumns({"radius": lit(math.inf), "fresh": lit(True)})
    initial_members = initial_members.withColumn("hub", explode(array(*group_ids)))
    edges = _checkpoint_nearest_edges(
        _local_join(initial_members, quantiser, degree), degree
    )
    for _ in range(max_iterations):
        node_lookup = codes.join(
            edges.filter("place = 1").select("node", "radius"), "node"
        )
        node_lookup = broadcast_if_small(
            node_lookup, num_nodes * (quantiser.layout.itemsize + 40)
        )
        members = lookup_join(
            _add_reverse_neighbours(edges, degree), node_lookup, ["node"], "inner"
        )
        existing_edges = edges.select("node", "neighbour", "distance", lit(False))
        edges = _checkpoint_nearest_edges(
            _local_join(members, quantiser, _CANDIDATES_PER_GROUP).union(
                existing_edges
            ),
            degree,
        )
        if edges.filter("fresh").count() <= MIN_UPDATE_RATE * num_nodes * degree:
            break
    return edges


def _add_reverse_neighbours(edges: DataFrame, degree: int) -> DataFrame:
    """Pair each ``hub`` node with its forward and reverse neighbours.

    Only the ``2 * degree`` shortest incoming edges of each node are used.
    """
    rank = row_number().over(
        Window.partitionBy("neighbour").orderBy("distance", "node")
    )
    nearest_edges = edges.withColumn("place", rank).filter(col("place") <= 2 * degree)
    return nearest_edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (hub, node)", "fresh"
    )


def _local_join(
    members: DataFrame, quantiser: ScalarQuantiser, num_candidates: int
) -> DataFrame:
    """Generate candidate edges from each node to the nearest others in its ``hub`` group.

    Only edges within the node's ``radius`` are emitted. Pairs where neither node is ``fresh`` are
    skipped because they were compared in an earlier iteration.
    """

    def compare_members(
        batch: pa.RecordBatch, groups: list[slice]
    ) -> Iterator[pa.RecordBatch]:
        nodes = batch["node"].to_numpy()
        vectors = quantiser.decode(batch["code"])
        is_old = ~batch["fresh"].to_numpy(zero_copy_only=False)
        candidate_rows = np.zeros((len(nodes), num_candidates), np.int64)
        distances = np.full((len(nodes), num_candidates), np.inf, np.float32)
        for group in groups:
            rows = group.start + np.unique(nodes[group], return_index=True)[1]
            centred = vectors[rows] - vectors[group.start]
            gram = centred @ centred.T
            idx = np.arange(len(rows))
            sq_distances = gram.diagonal()[:, None] - 2 * gram + gram.diagonal()
            sq_distances[is_old[rows, None] & is_old[rows]] = sq_distances[idx, idx] = (
                np.inf
            )
            for rank in range(num_candidates):
                best_idx = sq_distances.argmin(axis=1)
                candidate_rows[rows, rank], distances[rows, rank] = (
                    rows[best_idx],
                    sq_distances[idx, best_idx],
                )
                sq_distances[idx, best_idx] = np.inf
        in_radius = distances < batch["radius"].to_numpy()[:, None]
        yield _build_edge_batch(
            nodes[in_radius.nonzero()[0]],
            nodes[candidate_rows[in_radius]],
            distances[in_radius],
        )

    return map_groups(members, "hub", compare_members, _EDGE_SCHEMA)


def _build_edge_batch(
    nodes: np.ndarray, neighbours: np.ndarray, distances: np.ndarray
) -> pa.RecordBatch:
    columns = [nodes, neighbours, distances, np.ones(len(distances), bool)]
    return pa.record_batch(columns, ["node", "neighbour", "distance", "fresh"])


def _checkpoint_nearest_edges(edges: DataFrame, max_neighbours: int) -> DataFrame:
    """Deduplicate edges and checkpoint the nearest ``max_neighbours`` for each node.

    Adds ``place`` (rank by distance), ``turn`` (rank among fresh edges) and ``radius`` (the
    distance a new candidate must be below to enter the node's neighbour list).
    """
    partitioned = edges.repartition("node")
    deduplicated = partitioned.groupBy("node", "neighbour").agg(
        F.min("distance").alias("distance"), bool_and("fresh").alias("fresh")
    )
    by_distance = Window.partitionBy("node").orderBy("distance", "neighbour")
    nearest_edges = deduplicated.withColumn(
        "place", row_number().over(by_distance)
    ).filter(f"place <= {max_neighbours}")
    cutoff_distance = F.max(when(col("place") == max_neighbours, col("distance")))
    radius = coalesce(cutoff_distance.over(Window.partitionBy("node")), lit(math.inf))
    fresh_rank = count_if("fresh").over(
        by_distance.rowsBetween(Window.unboundedPreceding, 0)
    )
    return checkpoint_and_clean_shuffles(
        nearest_edges.withColumns({"turn": fresh_rank, "radius": radius})
    )
