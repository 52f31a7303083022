"""Sequence packing: fill each training window with a target mixture of document sources.

Each source is a queue of tokens in ``doc_id`` order, and each window is one round of deficit
round-robin (Shreedhar and Varghese, 1995). On its turn, a queue is credited with its share of the
window's remaining capacity, emits that many whole tokens, and carries the fractional part into the
next window as its deficit. The last queue gets all remaining capacity, so windows have no gaps.

Only a few queues are known to every task. All other sources share a single turn, which is split
recursively by the same rule over a binary tree of source groups. Each source therefore has its own
target and deficit, and needs only the token totals of its ancestor groups.

Documents can be split at any token, so the deficits after any number of windows can be computed
with one division per queue. Each task can therefore compute its exact position in the schedule
without waiting for earlier tasks, and the result is independent of partitioning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
)

from spokehouse.llm.tasks import (
    map_batches,
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_bounds,
    bounded_slices,
    unpack,
)
from spokehouse.llm.tokenizing import TOKEN, shard_by_doc_id, library_encoder
from spokehouse.operators.frames import literal_array
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.ordered import add_surrogate_key
from spokehouse.storage.scratch import materialize, new_scratch_dir

WINDOW = 2048

# Number of largest sources given a dedicated queue when no weights are set; the rest share one.
OWN_QUEUES = 64

_PIECE_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
_QUEUE_SCHEMA = (
    "doc_id bigint, source string, shard int, ahead bigint, size bigint, ids binary"
)
_QUEUE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 * 2**20,
}
_START_ROW_BYTES = 40


class WeightedRoundRobin:
    """A schedule that drains queues of the given ``sizes`` in proportion to their ``weights``.

    When a queue is exhausted, a new phase begins and its share is redistributed to the others.
    """

    def __init__(self, sizes: Sequence[int], weights: Sequence[float], window: int):
        self.window = window
        self.turns = sorted(range(len(sizes)), key=lambda queue: -weights[queue])
        phases, remaining = [], list(sizes)
        while any(remaining):
            rates = [
                Fraction(weight) if size else 0
                for weight, size in zip(weights, remaining)
            ]
            rates = rates if any(rates) else remaining
            duration = min(
                Fraction(size) / rate for size, rate in zip(remaining, rates) if rate
            )
            phases.append([int(duration * rate) for rate in rates])
            remaining = [size - emitted for size, emitted in zip(remaining, phases[-1])]
        # Tokens emitted per phase by each queue (_share), and by it plus all later queues (_pool).
        self._share = np.array(phases, np.int64).reshape(-1, len(sizes))[:, self.turns]
        self._pool = np.maximum(np.cumsum(self._share[:, ::-1], axis=1)[:, ::-1], 1)
        self._earlier = np.cumsum(self._share, axis=0) - self._share
        self._phase_starts = lengths_to_offsets(self._share.sum(axis=1))

    def slots(
        self, queue: int, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the turns in which a queue emits its tokens in the range ``[start, stop)``.

        Returns each turn's starting position in the queue, window index and offset in the window.
        """
        first_window, last_window = self.window_of(queue, np.array([start, stop - 1]))
        if last_window - first_window < stop - start:
            windows = np.arange(first_window, last_window + 1)
        else:
            # A sparse source accumulates deficit over many windows per token, so look up by token.
            windows = np.unique(self.window_of(queue, np.arange(start, stop)))
        emitted_before, emitted_after, offsets = self.turns_in(queue, windows)
        non_empty = emitted_after > emitted_before
        return emitted_before[non_empty], windows[non_empty], offsets[non_empty]

    def turns_in(self, queue: int, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return a queue's position before and after each window, and its offset in that window."""
        turn = self.turns.index(queue)
        emitted_before, capacity_before = self._carried_into(windows, turn)
        emitted_after, capacity_after = self._carried_into(windows + 1, turn)
        offsets = (
            self._filled(windows + 1)
            - self._filled(windows)
            - (capacity_after - capacity_before)
        )
        return emitted_before, emitted_after, offsets

    def _filled(self, windows: np.ndarray) -> np.ndarray:
        return np.minimum(windows * self.window, self._phase_starts[-1])

    def _carried_into(
        self, windows: np.ndarray, turn: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a queue's cumulative emitted tokens and available capacity before each window."""
        total_emitted = self._filled(windows)
        phase = np.searchsorted(self._phase_starts[:-1], total_emitted, "right") - 1
        capacity = total_emitted - self._phase_starts[phase]
        emitted = 0
        for i in range(turn + 1):
            capacity = capacity - emitted
            emitted, _deficit = _token_quota(
                capacity, self._share[phase, i], self._pool[phase, i]
            )
        prior_tokens = self._earlier[:, turn:]
        return (
            emitted + prior_tokens[phase, 0],
            capacity + prior_tokens.sum(axis=1)[phase],
        )

    def window_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Return the window index assigned to each of the given token positions in a queue."""
        turn = self.turns.index(queue)
        phase = np.searchsorted(self._earlier[:, turn], positions, "right") - 1
        required_tokens = positions - self._earlier[phase, turn] + 1
        capacity, deficit = _token_quota(
            required_tokens, self._pool[phase, turn], self._share[phase, turn]
        )
        capacity += deficit > 0
        for i in reversed(range(turn)):
            capacity = (
                _token_quota(
                    capacity - 1, self._pool[phase, i], self._pool[phase, i + 1]
                )[0]
                + 1
            )
        return (self._phase_starts[phase] + capacity - 1) // self.window


def _token_quota(
    capacity: np.ndarray, share: np.ndarray, total: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``divmod(capacity * share, total)``: the whole-token quota and the deficit.

    The products may overflow int64, but their difference is small, so the result is still exact.
    """
    estimate = (capacity * (share / total)).astype(np.int64)
    correction, deficit = np.divmod(capacity * share - estimate * total, total)
    return estimate + correction, deficit


def pack_pieces(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    weights: Mapping[str, float] | None = None,
    window: int = WINDOW,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece a window and offset.

    Each piece has a ``doc_id``, ``source``, ``start`` within the document, ``length``, the
    document's ``doc_tokens``, the window's ``sequence_id``, an ``offset`` within that window, and
    token ``ids`` as little-endian 32-bit integers. All windows except the last are full.

    ``weights`` sets each source's target proportion. Unweighted sources, including the null
    source, are packed in proportion to their sizes once the others are exhausted. The default is
    each source's share of the corpus, the only mixture that exhausts no source early.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows
    with null ids. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("the window must be positive and no weight negative")
    documents = documents.select(col("doc_id").cast("bigint"), "source", "text")
    tokenized = _queue_tokens(documents, tokenizer, end_id)

    # Aggregate to one row per source and shard, however skewed the sources are.
    shard_totals = tokenized.groupBy("source", "shard").agg(
        F.sum("size").alias("tokens")
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("shard")
    ) - col("tokens")
    shard_offsets = materialize(shard_totals.withColumn("before", prior_tokens))
    totals = shard_offsets.groupBy("source").agg(
        F.sum("tokens").alias("tokens"), count("*").alias("n")
    )

    dedicated_sources = sorted(weights) if weights else _largest_sources(totals)
    queue = coalesce(
        array_position(literal_array(dedicated_sources, "string"), col("source")),
        lit(0),
    )
    row_bytes = _START_ROW_BYTES + coalesce(octet_length("source"), lit(0))
    aggs = F.sum("tokens"), count("*"), F.sum("n"), F.sum(col("n") * row_bytes)
    queue_stats = np.zeros((len(dedicated_sources) + 1, len(aggs)), np.int64)
    for queue_id, *stats in totals.groupBy(queue).agg(*aggs).collect():
        queue_stats[queue_id] = stats
    sizes, source_counts, offset_rows, offset_bytes = queue_stats.T.tolist()
    schedule = WeightedRoundRobin(
        sizes, [0, *map(weights.get, dedicated_sources)] if weights else sizes, window
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["ids"]):
                rows = batch[chunk]
                if rows["rank"].null_count < len(rows):
                    yield _split_shared_queue(
                        rows.filter(rows["rank"].is_valid()), schedule
                    )
                    rows = rows.filter(rows["rank"].is_null())
                yield from (_split_run(run, schedule) for run in _contiguous_runs(rows))

    # Wrap the source in a struct to make the join null-safe.
    join_key = struct("source").alias("key")
    shard_offsets = shard_offsets.select(join_key, "shard", "before")
    if tree_depth := max(source_counts[0] - 1, 0).bit_length():
        groups = _nested_groups(totals.filter(queue == 0), tree_depth)
        shard_offsets = shard_offsets.join(
            groups.select(join_key, "rank", "pools").hint("merge"), "key", "left"
        )
    else:
        shard_offsets = shard_offsets.withColumn("rank", lit(None).cast("bigint"))
    shard_offsets = broadcast_if_small(
        shard_offsets, sum(offset_bytes) + offset_rows[0] * 8 * (tree_depth + 1)
    )
    positioned = tokenized.select("*", join_key).join(shard_offsets, ["key", "shard"])
    positioned = positioned.withColumns(
        {"queue": queue, "position": col("before") + col("ahead")}
    )
    return map_batches(
        positioned.drop("key", "shard", "before", "ahead"),
        split_documents,
        _PIECE_SCHEMA,
    )


def assemble_windows(pieces: DataFrame, pad_id: int, window: int = WINDOW) -> DataFrame:
    """Build one row per ``sequence_id`` with its ``n_tokens``, piece ``offsets`` and ``ids``.

    A short window is padded to full length, unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(np.array(pad_id, TOKEN).tobytes())
    padded = rpad(ids, (length * TOKEN.itemsize).cast("int"), padding)
    offsets = col("pieces.offset").alias("offsets")
    return windows.select("sequence_id", "n_tokens", offsets, padded.alias("ids"))


def _largest_sources(totals: DataFrame) -> list[str]:
    sources_by_size = totals.filter("source IS NOT NULL").orderBy(
        desc("tokens"), "source"
    )
    return sorted(row.source for row in sources_by_size.take(OWN_QUEUES))


def _nested_groups(totals: DataFrame, tree_depth: int) -> DataFrame:
    """Return each source's ``rank`` and ``pools``, its groups' token totals from leaf to root."""
    ranked = add_surrogate_key(
        totals.select("source", "tokens"), ["source"], "rank", start=0
    )
    levels = ranked.withColumn("level", explode(sequence(lit(0), lit(tree_depth))))
    members = levels.withColumn("group", expr("shiftright(rank, level)"))
    # Materialize so that adaptive query execution can split skewed partitions in the join.
    group_totals = materialize(
        members.groupBy("level", "group").agg(F.sum("tokens").alias("pool"))
    )
    joined = members.join(
        broadcast_if_small(group_totals, 2 * 2**tree_depth * _START_ROW_BYTES),
        ["level", "group"],
    )
    return joined.groupBy("source", "rank").agg(
        sort_array(collect_list("pool")).alias("pools")
    )


def _queue_tokens(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenize documents and stage their token ids in Parquet.

    ``ahead`` is the number of tokens preceding each document in the same shard and source.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        running_totals = Counter()
        for batch in batches:
            for chunk in bounded_slices(batch["text"]):
                rows = batch[chunk].select(["doc_id", "source", "shard"])
                ids, offsets = encoder.encode(batch["text"][chunk], end_id)
                sizes, prior_tokens = np.diff(offsets), []
                sources = rows["source"].cast(pa.large_binary()).to_pylist()
                for source, size in zip(sources, sizes.tolist()):
                    prior_tokens.append(running_totals[source])
                    running_totals[source] += size
                rows = rows.append_column("ahead", pa.array(prior_tokens, pa.int64()))
                rows = rows.append_column("size", pa.array(sizes))
                yield rows.append_column("ids", pack(ids, offsets))

    scratch_dir = new_scratch_dir(documents.sparkSession, "queues")
    sharded = shard_by_doc_id(documents)
    map_batches(sharded, encode, _QUEUE_SCHEMA).write.options(
        **_QUEUE_WRITE_OPTIONS
    ).parquet(scratch_dir)
    return documents.sparkSession.read.schema(_QUEUE_SCHEMA).parquet(scratch_dir)


def _contiguous_runs(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group documents into runs that are contiguous within a single queue."""
    rows = rows.sort_by([("queue", "ascending"), ("position", "ascending")])
    gaps = (
        rows["position"].to_numpy() - lengths_to_offsets(rows["size"].to_numpy())[:-1]
    )
    bounds = np.union1d(run_bounds(rows["queue"].to_numpy()), run_bounds(gaps)).tolist()
    return (rows[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _split_run(run: pa.RecordBatch, schedule: WeightedRoundRobin) -> pa.RecordBatch:
    """Split a contiguous run into pieces at document and turn boundaries."""
    ids, doc_offsets = unpack(run["ids"], TOKEN)
    run_start = run["position"][0].as_py()
    slot_starts, windows, offsets = schedule.slots(
        run["queue"][0].as_py(), run_start, run_start + len(ids)
    )
    slot_starts = slot_starts - run_start
    bounds = np.union1d(doc_offsets, slot_starts[1:])
    starts = bounds[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    slot_idx = np.searchsorted(slot_starts, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": run["doc_id"].take(doc_idx),
            "source": run["source"].take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(bounds),
            "doc_tokens": run["size"].take(doc_idx),
            "sequence_id": windows[slot_idx],
            "offset": offsets[slot_idx] + starts - slot_starts[slot_idx],
            "ids": pack(ids, bounds),
        }
    )


def _split_shared_queue(
    rows: pa.RecordBatch, schedule: WeightedRoundRobin
) -> pa.RecordBatch:
    """Split documents from the sources sharing queue 0 into pieces in one vectorised pass."""
    ids, doc_offsets = unpack(rows["ids"], TOKEN)
    position, size, rank = (
        rows[name].to_numpy() for name in ("position", "size", "rank")
    )
    group_totals = rows["pools"].flatten().to_numpy().reshape(len(rows), -1).T
    # Per tree level: whether the source is in the right child, and the child and parent totals.
    levels = [
        (rank >> n & 1 > 0, group_totals[n], group_totals[n + 1])
        for n in range(len(group_totals) - 1)
    ]

    def find_windows(doc_idx: np.ndarray, token_idx: np.ndarray | int) -> np.ndarray:
        required_tokens = position[doc_idx] + token_idx + 1
        for level in levels:
            is_right, child_total, parent_total = (values[doc_idx] for values in level)
            capacity, deficit = _token_quota(
                required_tokens - is_right, parent_total, child_total
            )
            required_tokens = capacity + (is_right | (deficit > 0))
        return schedule.window_of(0, required_tokens - 1)

    row_idx = np.arange(len(rows))
    first_window = find_windows(row_idx, 0)
    last_window = find_windows(row_idx, size - 1)
    counts = np.minimum(last_window - first_window + 1, size)
    doc_idx, windows = np.repeat(row_idx, counts), concat_ranges(
        first_window, first_window + counts
    )
    # Look up windows by token for documents that span more windows than they have tokens.
    is_sparse = (last_window - first_window >= size)[doc_idx]
    windows[is_sparse] = find_windows(
        doc_idx[is_sparse], (windows - first_window[doc_idx])[is_sparse]
    )
    is_new_pair = (np.diff(doc_idx, prepend=-1) != 0) | (
        np.diff(windows, prepend=-1) != 0
    )
    doc_idx, windows = doc_idx[is_new_pair], windows[is_new_pair]

    unique_windows, inverse = np.unique(windows, return_inverse=True)
    emitted_before, emitted_after, offsets = (
        values[inverse] for values in schedule.turns_in(0, unique_windows)
    )
    capacity = np.stack([emitted_before, emitted_after])
    for level in reversed(levels):
        is_right, child_total, parent_total = (values[doc_idx] for values in level)
        left_quota, _deficit = _token_quota(
            capacity,
            np.where(is_right, parent_total - child_total, child_total),
            parent_total,
        )
        offsets += is_right * (left_quota[1] - left_quota[0])
        capacity = np.where(is_right, capacity - left_quota, left_quota)

    slot_bounds = capacity - position[doc_idx]
    starts, stops = np.clip(slot_bounds, 0, size[doc_idx])
    offsets += starts - slot_bounds[0]
    non_empty = stops > starts
    doc_idx, starts, lengths = (
        doc_idx[non_empty],
        starts[non_empty],
        (stops - starts)[non_empty],
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(doc_idx),
            "source": rows["source"].take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": size[doc_idx],
            "sequence_id": windows[non_empty],
            "offset": offsets[non_empty],
            "ids": pack(ids, lengths_to_offsets(lengths)),
        }
    )
