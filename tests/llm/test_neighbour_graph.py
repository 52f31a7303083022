"""Test the neighbour graph's recall and exact distances against brute-force search."""

import math

import numpy as np
import pytest

from spokehouse.llm.neighbour_graph import NeighbourGraph
from spokehouse.llm.queries import nearest_neighbours
from tests.comparison import assert_rows_equal
from tests.llm.corpora import query_corpus, make_embeddings_df


def find_exact_neighbours(vectors, query, k, exclude_id=None):
    ranked = np.argsort(np.linalg.norm(vectors - query, axis=1), kind="stable")
    return set(ranked[ranked != exclude_id][:k].tolist())


@pytest.fixture(scope="module")
def cloud():
    return (
        (1000 + np.random.default_rng(1).normal(size=(4000, 12)))
        .astype("f4")
        .astype("f8")
    )


@pytest.fixture(scope="module")
def graph(spark, cloud):
    return NeighbourGraph.build(
        make_embeddings_df(spark, enumerate(cloud.tolist())), k=10, degree=12
    )


def test_nn_descent_finds_most_true_neighbours(graph, cloud):
    rows = graph.points.filter("node < 200").select("node", "neighbours").collect()
    hits = sum(
        len(find_exact_neighbours(cloud, cloud[node], 10, node) & set(neighbours))
        for node, neighbours in rows
    )
    # A node's two initial random groups cover about a quarter of the points.
    assert hits >= 0.85 * 200 * 10


def test_unseen_queries_reach_target_recall_from_narrow_beam(spark, graph, cloud):
    queries = (1000 + np.random.default_rng(2).normal(size=(60, 12))).astype("f4")
    queries_df = make_embeddings_df(spark, enumerate(queries.tolist(), start=10_000))
    rows = graph.search(queries_df, beam=12, target_recall=0.97).collect()
    hits = 0
    for row in rows:
        query = queries[row.query_id - 10_000]
        hits += row.vec_id in find_exact_neighbours(cloud, query, 10)
        assert row.score == pytest.approx(
            np.linalg.norm(cloud[row.vec_id] - query), rel=1e-12
        )
    assert len(rows) == 600 and hits / 600 == rows[0].recall >= 0.97


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    duplicates = [(i, [1.0, 0.0]) for i in range(10, 400)]
    invalid = enumerate(
        [None, [None, 1.0], [math.nan, 1.0], [math.inf], [0.0, -0.0], []], 500
    )
    rows = [
        (1, [1.0, 3.0]),
        (1, [1.0, 3.0]),
        (2, [5.0]),
        (None, [1.0, 2.9]),
        *duplicates,
        *invalid,
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    queries_df = embeddings_df.filter("vec_id IN (1, 11, 399) OR vec_id >= 500")
    result_df = (
        NeighbourGraph.build(embeddings_df, k=2).search(queries_df).drop("recall")
    )
    expected = {
        1: [(10, 3.0), (11, 3.0)],
        11: [(10, 0.0), (12, 0.0)],
        399: [(10, 0.0), (11, 0.0)],
    }
    assert_rows_equal(
        result_df,
        [(q, i + 1, *top_k[i]) for q, top_k in expected.items() for i in (0, 1)],
    )


@pytest.mark.parametrize("count, expected", [(0, []), (1, []), (2, [(0, 1, 1, 5.0)])])
def test_search_with_fewer_than_k_candidates(spark, count, expected):
    rows = [(0, [3.0]), (1, [0.0, 4.0])]
    graph = NeighbourGraph.build(make_embeddings_df(spark, rows[:count]), k=10)
    assert_rows_equal(
        graph.search(make_embeddings_df(spark, rows[:1])).drop("recall"), expected
    )


def test_job_reaches_target_recall(spark, medium_dir):
    embedding_rows = query_corpus(
        medium_dir, "SELECT embedding FROM embeddings ORDER BY vec_id"
    )
    vectors = np.array([vector for (vector,) in embedding_rows])
    rows = nearest_neighbours(spark, medium_dir).collect()
    hits = [
        r.vec_id in find_exact_neighbours(vectors, vectors[r.query_id], 10, r.query_id)
        for r in rows
    ]
    assert len(hits) == 10 * math.ceil(len(vectors) / 100) and np.mean(hits) >= 0.9
