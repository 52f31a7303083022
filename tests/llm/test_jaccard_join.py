"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from spokehouse.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from spokehouse.llm.queries import near_duplicate_groups
from spokehouse.llm.set_skipping import BlockIndex, Member, OverlapCounter
from spokehouse.llm.specifications import NEAR_DUPLICATE_GROUPS_SQL
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_documents_df,
    apply_random_edits,
    generate_text,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    count = max(len(words) - width + 1, 1) if words else 0
    return {tuple(words[start : start + width]) for start in range(count)}


def brute_force_jaccard_join(texts, width, threshold):
    """Return all similar pairs and a (doc ID, shingle count, component ID) row per text."""
    sets = [shingles(text, width) for text in texts]
    pairs = []
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(sets[a] & sets[b])
        similarity = Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap or 1)
        if similarity >= Fraction(str(threshold)):
            pairs.append((a, b, float(similarity)))
            low, high = sorted((roots[a], roots[b]))
            roots = (
                roots
                if low == high
                else [low if root == high else root for root in roots]
            )
    return pairs, [(i, len(sets[i]), roots[i]) for i in range(len(texts))]


def generate_mixed_corpus(seed):
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, "", " ", "X", "É a", "é a", "a\x0bB", "A \t b"]
    shared_prefix = generate_text(rng, 100)
    edited_text = generate_text(rng, 150)
    for _ in range(25):
        original = generate_text(rng, rng.choice([3, 8, 30, 200]))
        texts += [
            apply_random_edits(rng, original, rng.randrange(3))
            for _ in range(rng.randint(1, 6))
        ]
        edited_text = apply_random_edits(rng, edited_text, 2)
        texts += [
            edited_text,
            f"{shared_prefix} {generate_text(rng, rng.randrange(30))}",
        ]
    # These two texts share exactly 85 of 100 four-word shingles.
    texts += [" ".join(f"t{i}" for i in range(count)) for count in (103, 88)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, tile", [(4, 0.85, 2**19), (5, 0.8, 1500), (1, 0.5, 900)]
)
def test_pairs_and_components_match_brute_force(spark, width, threshold, tile):
    texts = generate_mixed_corpus(width)
    pairs, components = brute_force_jaccard_join(texts, width, threshold)
    join = JaccardJoin.of(
        make_documents_df(spark, enumerate(texts)), width, threshold, tile
    )
    assert_rows_equal(join.components(), components)
    representatives = {row.representative for row in join.membership().collect()}
    assert_rows_equal(
        join.pairs(), [pair for pair in pairs if {*pair[:2]} <= representatives]
    )
    degrees = Counter(doc_id for pair in pairs for doc_id in pair[:2])
    assert_rows_equal(join.link_counts(), [(i, degrees[i]) for i in range(len(texts))])


def test_components_are_unchanged_with_more_batches_than_tasks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": 3})
    monkeypatch.setattr("spokehouse.llm.shingles.MAX_TASKS", 5)
    monkeypatch.setattr("spokehouse.llm.shingles.BATCH_BYTES", 2000)
    texts = generate_mixed_corpus(11)
    join = JaccardJoin.of(make_documents_df(spark, enumerate(texts)))
    assert join.corpus.sets.rdd.getNumPartitions() <= 5
    assert_rows_equal(join.components(), brute_force_jaccard_join(texts, 5, 0.8)[1])


def test_large_near_duplicate_group_needs_few_tiles(spark, like_a_cluster, monkeypatch):
    rng = random.Random(8)
    original = generate_text(rng, 120)
    texts = [
        apply_random_edits(rng, original, 1 if i % 50 else 4) for i in range(700)
    ] + [original] * 100
    row_counts = []
    original_compare = JaccardJoin._compare

    def compare_spy(join, tiled_df, *args):
        row_counts.append(tiled_df.count())
        return original_compare(join, tiled_df, *args)

    monkeypatch.setattr(JaccardJoin, "_compare", compare_spy)
    join = JaccardJoin.of(
        make_documents_df(spark, enumerate(texts)), 4, 0.85, tile_shingles=1200
    )
    assert_rows_equal(join.components(), brute_force_jaccard_join(texts, 4, 0.85)[1])
    join.pairs()
    assert len(row_counts) == 3 and row_counts[0] + row_counts[1] < row_counts[2] / 3


def test_repeated_rows_are_duplicates_and_null_ids_are_ignored(spark):
    documents_df = make_documents_df(
        spark, [(4, "a b"), (4, "a b"), (9, "A b"), (None, "a b"), (1, None)]
    )
    join = JaccardJoin.of(documents_df)
    assert_rows_equal(join.components(), [(4, 1, 4), (4, 1, 4), (9, 1, 4), (1, 0, 1)])
    assert_rows_equal(join.link_counts(), [(4, 2), (4, 2), (9, 2), (1, 0)])
    reordered_df = documents_df.select(*documents_df.columns[::-1])
    deduplicated_df = drop_near_duplicates(reordered_df)
    assert deduplicated_df.columns == reordered_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(4,), (None,), (1,)])


def test_redelivered_documents_are_deduplicated(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr("spokehouse.operators.joins.MAX_BROADCAST_BYTES", 0)
    rows = [(1, "a b", "web"), (1, "a b", "books"), (2, "a b", "web")] * 50
    rows += [
        (3, "one text", "web"),
        (3, "another", "web"),
        *[(4, None, None)] * 2,
        (5, "c", None),
    ]
    documents_df = make_documents_df(spark, rows).selectExpr(
        "*", "map('a', 1) AS row", "7 AS leads"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "source"),
        [(1, "a b", "books"), *rows[-5:-3], (4, None, None), (5, "c", None)],
    )


def test_empty_input_produces_no_components(spark):
    join = JaccardJoin.of(make_documents_df(spark, []))
    assert join.components().collect() == join.link_counts().collect() == []
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin.of(make_documents_df(spark, []), threshold=0)


def test_block_scan_stops_when_position_filter_fails():
    def make_member(position):
        return Member(np.arange(100), position, np.array([7]), 1, True)

    members = [make_member(position) for position in (12, 0, 11, 30, 0)]
    # Two sets of 100 must share 89 shingles, so the first match must be at position 11 or earlier.
    index = BlockIndex(members, Fraction(4, 5))
    assert index.candidates(4, members[4]).tolist() == [1, 2]
    assert index.candidates(4, make_member(12)).tolist() == []


def test_overlap_counts_are_derived_from_similar_set():
    rng = np.random.default_rng(9)
    sets = [np.sort(rng.choice(210, 200, replace=False)) for _ in range(30)]
    overlaps = OverlapCounter([Member(s, 0, s, 0, True) for s in sets])
    candidates = np.arange(20)
    for probe in range(29, 19, -1):
        actual = overlaps.between(
            probe, candidates, donor=probe + 1 if probe < 29 else None
        )
        assert actual.tolist() == [
            len(np.intersect1d(sets[probe], sets[i])) for i in candidates
        ]
    assert overlaps.derived == 9


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query_corpus(medium_dir, NEAR_DUPLICATE_GROUPS_SQL)
    assert_rows_equal(near_duplicate_groups(spark, medium_dir), expected)
