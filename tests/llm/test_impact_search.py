"""Test the impact-ordered index against brute-force scoring."""

import math

import numpy as np
import pytest

from spokehouse.llm.impact_search import ImpactIndex, Shard
from spokehouse.llm.queries import top_inner_products
from spokehouse.llm.specifications import TOP_INNER_PRODUCTS_SQL
from tests.comparison import assert_rows_equal
from tests.llm.corpora import query_corpus, make_embeddings_df

VECTOR_GENERATORS = {
    "dense": lambda rng: rng.normal(0, 32, (1500, 24)),
    "ties": lambda rng: rng.integers(-1, 2, (1500, 3)),
    "sparse": lambda rng: rng.exponential(90, (1500, 40))
    * (rng.random((1500, 40)) < 0.1),
    "heavy tails": lambda rng: rng.standard_cauchy((1500, 8)).clip(-1e4, 1e4) * 5e4,
    "huge and close": lambda rng: 2**28 + rng.integers(0, 3, (1500, 6)),
    "all zero": lambda rng: np.zeros((300, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_pruning_never_drops_top_k_results(shape):
    components = VECTOR_GENERATORS[shape](np.random.default_rng(1)).astype(np.int64)
    ids = np.arange(len(components))
    queries = components[:60] * np.where(ids[:60, None] % 3, 1, -1)
    results = list(Shard.of(ids, components).possible_members(ids[:60], queries, 5))
    assert sorted(query_id for query_id, *_ in results) == list(range(60))
    for query_id, candidates, _ in results:
        ranked = np.argsort(-(components @ queries[query_id]), kind="stable")
        assert query_id not in candidates and set(
            ranked[ranked != query_id][:5]
        ) <= set(candidates)


def test_early_termination_skips_low_impact_postings():
    components = VECTOR_GENERATORS["dense"](np.random.default_rng(2)).astype(np.int64)
    shard = Shard.of(np.arange(len(components)), components)
    assert (np.diff(np.abs(shard.segments["impact"])) <= 0).all()
    postings_read = [
        n for *_, n in shard.possible_members(shard.ids[:50], components[:50], 5)
    ]
    assert np.mean(postings_read) < 0.8 * len(shard.postings)


def test_edge_case_vectors_across_shards_and_query_blocks(spark, like_a_cluster):
    vectors = np.random.default_rng(3).normal(size=(150, 5)).astype("f4").tolist()
    valid_rows = list(enumerate([*vectors, *[vectors[0]] * 60, [0.0] * 5, [], [2.5]]))
    invalid_vectors = [None, [None, 1.0], [math.nan], [-math.inf], [1e30]]
    rows = [
        *valid_rows,
        valid_rows[3],
        (None, vectors[1]),
        *enumerate(invalid_vectors, start=1000),
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    result_df = ImpactIndex.build(embeddings_df, shard_rows=40).search(
        embeddings_df, k=3, query_block=70
    )

    quantized = {i: [math.floor(256 * x) for x in vector] for i, vector in valid_rows}
    expected = []
    for query_id, query in quantized.items():
        others = ((i, vector) for i, vector in quantized.items() if i != query_id)
        top_k = sorted(
            (-sum(map(math.prod, zip(query, vector))), i) for i, vector in others
        )[:3]
        expected += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_k, start=1)
        ]
    assert_rows_equal(result_df, expected)


def test_search_with_fewer_than_k_candidates(spark):
    pair_df = make_embeddings_df(spark, [(1, [1.0]), (2, [-0.5])])
    empty_df = make_embeddings_df(spark, [])
    index = ImpactIndex.build(pair_df)
    assert_rows_equal(
        index.search(pair_df, k=5), [(1, 1, 2, -32768), (2, 1, 1, -32768)]
    )
    assert (
        index.search(empty_df, k=5).isEmpty()
        and ImpactIndex.build(empty_df).search(pair_df, k=5).isEmpty()
    )


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query_corpus(medium_dir, TOP_INNER_PRODUCTS_SQL)
    assert_rows_equal(top_inner_products(spark, medium_dir), expected)


def test_large_scores_are_exact_until_int64_overflow(spark):
    vectors = [[2.0**40], [2.0**-8], [2.0**40], *[[-(2.0**40)]] * 4]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    result_df = ImpactIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 0"), k=3
    )
    assert_rows_equal(
        result_df, [(0, 1, 2, 2**63 - 1), (0, 2, 1, 2**48), (0, 3, 3, 1 - 2**63)]
    )
