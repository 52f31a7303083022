"""Test that sequence packing preserves all tokens, fills windows and follows the source mixture."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from spokehouse.llm import packing
from spokehouse.llm.packing import WeightedRoundRobin, assemble_windows, pack_pieces
from spokehouse.llm.queries import WORD_TOKENIZER, packed_pieces
from spokehouse.llm.tokenizing import read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    encode_with_reference_tokenizer,
    generate_text,
)


def layout(scheduler, sizes):
    """Return the queue assigned to each token position, querying slots in unaligned chunks."""
    queue_by_position = {}
    for queue, size in enumerate(sizes):
        for start in range(0, size, 37):
            stop = min(start + 37, size)
            slot_starts, windows, offsets = scheduler.slots(queue, start, stop)
            for position in range(start, stop):
                slot = np.searchsorted(slot_starts, position, "right") - 1
                offset = offsets[slot] + position - slot_starts[slot]
                assert 0 <= offset < scheduler.window
                queue_by_position[windows[slot] * scheduler.window + offset] = queue
    return [queue_by_position[i] for i in range(sum(sizes))]


def simulate_rounds_sequentially(sizes, window):
    queue_order = sorted(range(len(sizes)), key=lambda q: -sizes[q])
    deficits = Counter()
    schedule = []
    while len(schedule) < sum(sizes):
        capacity = min(window, sum(sizes) - len(schedule))
        remaining_weight = sum(sizes)
        for queue in queue_order:
            deficits[queue] += Fraction(capacity * sizes[queue], remaining_weight or 1)
            num_tokens, deficits[queue] = divmod(deficits[queue], 1)
            schedule += [queue] * num_tokens
            capacity = capacity - num_tokens
            remaining_weight = remaining_weight - sizes[queue]
    return schedule


@pytest.mark.parametrize("seed", range(15))
def test_schedule_from_any_offset_matches_sequential_deficit_round_robin(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 3, 50, 50, 700, 2000]) for _ in range(rng.randint(1, 8))]
    assert layout(
        WeightedRoundRobin(sizes, sizes, 16), sizes
    ) == simulate_rounds_sequentially(sizes, 16)

    weights = [rng.choice([0, 0.1, 1, 2.5]) for _ in sizes]
    assert Counter(layout(WeightedRoundRobin(sizes, weights, 16), sizes)) == Counter(
        dict(enumerate(sizes))
    )


def test_exhausted_queue_share_is_redistributed():
    sizes = [30, 400, 400, 25]
    schedule = layout(WeightedRoundRobin(sizes, [2, 1, 1, 0], 20), sizes)
    windows = [
        Counter(schedule[start : start + 20]) for start in range(0, len(schedule), 20)
    ]
    assert windows[:3] == [{0: 10, 1: 5, 2: 5}] * 3
    assert windows[3:40] == [{1: 10, 2: 10}] * 37
    assert schedule[-25:] == [3] * 25


def test_deficits_stay_exact_for_trillions_of_tokens():
    sizes = [30_000_000_000_007, 9_999_999_999_999, 5]
    scheduler = WeightedRoundRobin(sizes, sizes, 2048)
    [slot_start], [window], _ = scheduler.slots(0, sizes[0] - 1, sizes[0])
    assert slot_start == int(window) * 2048 * sizes[0] // sum(sizes)
    slot_starts, windows, _ = scheduler.slots(2, 0, 5)
    assert slot_starts.tolist() == [0, 1, 2, 3, 4] and min(np.diff(windows)) > 10**9


def pack_rows(spark, rows, **options):
    return pack_pieces(
        make_documents_df(spark, rows), read_tokenizer(WORD_TOKENIZER), 1, **options
    )


def assert_gapless(pieces, window):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.sequence_id * window + piece.offset == position
        assert 0 < piece.length <= window - piece.offset
        position += piece.length


def test_edge_case_documents_are_fully_packed_under_any_partitioning(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(packing, "OWN_QUEUES", 2)
    sources = ["web", None, "", "web", "books"]
    rows = [(i, text, sources[i % 5]) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", "x")
    ]
    pieces = pack_rows(spark, rows + [(50, "one", "web")] * 2, window=512).collect()
    assert_gapless(pieces, 512)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.start == len(tokens_by_doc[piece.doc_id]) % piece.doc_tokens
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert (
        tokens_by_doc.pop(50)
        == (encode_with_reference_tokenizer(WORD_TOKENIZER, "one") + [1]) * 2
    )
    assert tokens_by_doc == {
        doc_id: encode_with_reference_tokenizer(WORD_TOKENIZER, text) + [1]
        for doc_id, text, _ in rows
    }

    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 5})
    repacked = pack_rows(
        spark, [(50, "one", "web")] * 2 + rows[::-1], window=512
    ).collect()
    assert sorted(map(repr, repacked)) == sorted(map(repr, pieces))


def test_every_window_matches_target_mixture(spark, like_a_cluster):
    rng = random.Random(2)
    rows = [
        (i, generate_text(rng, rng.randint(5, 90)), "ab"[i % 2]) for i in range(120)
    ]
    pieces_df = pack_rows(spark, rows, weights={"a": 0.7, "b": 0.3}, window=128).cache()
    source_a_counts = Counter()
    for piece in pieces_df.filter("source = 'a'").collect():
        source_a_counts[piece.sequence_id] += piece.length
    steady_counts = [source_a_counts[window] for window in range(max(source_a_counts))]
    assert set(steady_counts) == {89, 90}
    assert (
        abs(
            np.cumsum(steady_counts) - 0.7 * 128 * np.arange(1, len(steady_counts) + 1)
        ).max()
        < 2
    )

    windows = (
        assemble_windows(pieces_df, pad_id=7, window=128)
        .orderBy("sequence_id")
        .collect()
    )
    stream = b"".join(
        piece.ids for piece in pieces_df.orderBy("sequence_id", "offset").collect()
    )
    assert {len(row.ids) for row in windows} == {512} and {
        row.offsets[0] for row in windows
    } == {0}
    padding = b"\7\0\0\0" * (128 - windows[-1].n_tokens)
    assert b"".join(row.ids for row in windows) == stream + padding


def assert_complete_and_ordered(pieces, rows):
    streams = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        ids = enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        streams[piece.source] += [(piece.doc_id, *token) for token in ids]
    for doc_id, text, source in rows:
        ids = enumerate(encode_with_reference_tokenizer(WORD_TOKENIZER, text) + [1])
        expected[source] += [(doc_id, *token) for token in ids]
    assert streams == expected


def max_token_deficit(pieces):
    """Return the largest token deviation of any source from its corpus share at any window end."""
    source_index = {
        source: i for i, source in enumerate({piece.source for piece in pieces})
    }
    counts = np.zeros(
        (max(piece.sequence_id for piece in pieces) + 1, len(source_index))
    )
    for piece in pieces:
        counts[piece.sequence_id, source_index[piece.source]] += piece.length
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    return abs(np.cumsum(counts - expected, axis=0)).max()


@pytest.mark.parametrize("window", [64, 2048])
def test_many_sources_are_mixed_proportionally(spark, like_a_cluster, window):
    rng = random.Random(3)
    sources = [None, *(f"site-{i}" for i in range(199))]
    rows = [
        (i, generate_text(rng, rng.randint(20, 60)), sources[i % 200])
        for i in range(600)
    ]
    rows.append((600, generate_text(rng, 12_000), "one long book"))
    pieces = pack_rows(spark, rows, window=window).collect()
    assert_gapless(pieces, window)
    assert_complete_and_ordered(pieces, rows)
    # Rounding remainders from earlier queues in a round sum to at most 1 + 1/2 + ... + 1/64.
    assert max_token_deficit(pieces) < 5


def test_unweighted_sources_are_mixed_by_size(spark):
    rng = random.Random(4)
    rows = [(i, generate_text(rng, 3**i), f"site-{i}") for i in range(7)]
    pieces = pack_rows(spark, rows, weights={"absent": 1}, window=32).collect()
    assert_gapless(pieces, 32)
    assert_complete_and_ordered(pieces, rows)
    assert max_token_deficit(pieces) < 3


def test_power_of_two_window_is_not_padded(spark):
    [window] = assemble_windows(
        pack_rows(spark, [(1, "one two three", "a")]), pad_id=0
    ).collect()
    assert (window.n_tokens, len(window.ids)) == (4, 16)


def test_empty_input_produces_no_pieces(spark):
    assert pack_rows(spark, []).collect() == []
    with pytest.raises(ValueError, match="negative"):
        pack_rows(spark, [], weights={"a": -1})


def test_job_packs_every_document(spark, small_dir):
    pieces = packed_pieces(spark, small_dir).collect()
    assert_gapless(pieces, 2048)
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert (
        len(token_counts)
        == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    )
    assert sum(token_counts.values()) == sum(piece.length for piece in pieces)
