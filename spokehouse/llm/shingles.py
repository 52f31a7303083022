"""Build the shingle sets of a corpus, using each set's rarest shingles for prefix filtering.

Two sets can only be similar if their prefixes overlap (Xiao et al., "Efficient similarity joins for
near duplicate detection", 2008). Shingle frequencies are counted over the whole corpus. Shingles
that occur once cannot match, so most documents have no prefix and are pruned before the join.

Texts are partitioned into batches once. Each batch pre-aggregates its shingles and shuffles them to
buckets as four-byte fingerprints (``marks``) with counts, so even a shingle found in every document
adds only one entry per batch. The buckets return the global counts of the repeated fingerprints.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    substring,
    unhex,
)
from xxhash import xxh3_64_intdigest

from spokehouse.llm.tasks import (
    checkpoint_and_clean_shuffles,
    lengths_to_offsets,
    pack,
    prepare_workers,
    run_bounds,
    unpack,
)
from spokehouse.storage.scratch import materialize

BATCH_BYTES = 6 * 2**20

# Task limit, unless the session has more shuffle partitions. Above the limit, batches share tasks.
MAX_TASKS = 2000

# A text is a heavy hitter if its copies exceed 1 / HEAVY_TEXTS of the corpus bytes, so there are
# always fewer than HEAVY_TEXTS of them.
HEAVY_TEXTS = 200_000

_ROW_BYTES = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PARTIAL_COUNT_SCHEMA = "batch int, bucket int, marks binary, counts binary"
_SET_SCHEMA = (
    "digest binary, doc_id bigint, size bigint, unshared bigint, prefix array<bigint>, "
    "shingles binary"
)


@dataclass(frozen=True)
class ShingledCorpus:
    """``members`` maps every ``doc_id`` to its text ``digest``; ``sets`` has one row per digest.

    Each set records its ``size`` and the smallest ``doc_id`` with that text. In ascending frequency
    order, the ``unshared`` shingles come first, followed by the ``prefix`` tokens. A token is the
    leading bits of a shingle's hash. Only sets with a prefix keep their ``shingles``, as sorted
    64-bit hashes.
    """

    members: DataFrame
    sets: DataFrame


def shingle_corpus(
    documents: DataFrame, width: int, threshold: Fraction
) -> ShingledCorpus:
    """Shingle the ``text`` of rows with a non-null ``doc_id`` for a join at ``threshold``."""
    spark = documents.sparkSession
    prepare_workers(spark)
    text = coalesce("text", lit(""))
    texts_df = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), text.alias("text"), _digest(text).alias("digest")
    )
    row_bytes = (octet_length("text") + _ROW_BYTES).alias("bytes")
    members_df = materialize(texts_df.select("doc_id", "digest", row_bytes))
    corpus_bytes = members_df.agg(F.sum("bytes")).first()[0] or 0

    # Each batch is deduplicated later, but deduplicate heavy hitters now to avoid shuffle skew.
    heavy_hitters_df = (
        members_df.groupBy("digest")
        .agg(
            F.min("doc_id").alias("kept"),
            F.count("*").alias("n"),
            F.sum("bytes").alias("bytes"),
        )
        .filter((col("n") > 1) & (col("bytes") > corpus_bytes // HEAVY_TEXTS))
        .select(col("digest").alias("heavy"), "kept")
    )
    filtered_df = texts_df.join(
        broadcast(heavy_hitters_df), expr("digest = heavy AND doc_id > kept"), "anti"
    )
    num_batches = max(
        math.ceil(corpus_bytes / BATCH_BYTES), spark.sparkContext.defaultParallelism
    )
    batched_df = filtered_df.withColumn("batch", pmod(F.hash("digest"), num_batches))
    by_batch = _group_round_robin(batched_df, "batch", num_batches)

    counter = _TokenFrequencyCounter(
        width, threshold, bucket_bits=num_batches.bit_length() - 1
    )
    num_buckets = 2**counter.bucket_bits
    counts_df = by_batch.applyInArrow(
        lambda batch: counter.count(batch), _PARTIAL_COUNT_SCHEMA
    )
    totals_df = _group_round_robin(counts_df, "bucket", num_buckets).applyInArrow(
        _merge_partial_counts, _PARTIAL_COUNT_SCHEMA
    )
    cogrouped = by_batch.cogroup(_group_round_robin(totals_df, "batch", num_batches))
    sets_df = cogrouped.applyInArrow(
        lambda batch, global_counts: counter.sets(batch, global_counts), _SET_SCHEMA
    )
    return ShingledCorpus(
        members_df.drop("bytes"), checkpoint_and_clean_shuffles(sets_df)
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``width`` words yields a single shingle of all its words; a text with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    pad_positions = np.repeat(offsets[1:], width - 1)
    padded = np.insert(hashes[words.indices.to_numpy()[is_word]], pad_positions, 0)

    shingles = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for position in range(width):
        shingles += padded[position : position + len(shingles)]
        shingles *= _ODD_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)

    sets, start = [], 0
    for num_words in np.diff(offsets).tolist():
        doc_shingles = np.sort(
            shingles[start : start + max(num_words - width + 1, min(num_words, 1))]
        )
        sets.append(doc_shingles[run_bounds(doc_shingles)[:-1]])
        start += num_words + width - 1
    return sets


@dataclass(frozen=True)
class _TokenFrequencyCounter:
    """Process a batch in two passes: count its tokens, then build its sets and prefixes.

    A token's upper bits are its bucket id and its lower 32 bits are its fingerprint.
    """

    width: int
    threshold: Fraction
    bucket_bits: int

    def count(self, batch: pa.Table) -> pa.Table:
        tokens = self._tokens(np.concatenate(self._distinct(batch)[1]))
        tokens.sort()
        bounds = run_bounds(tokens)
        tokens = tokens[bounds[:-1]]
        bucket_offsets = run_bounds(tokens >> 32)
        return pa.table(
            {
                "batch": pa.repeat(batch["batch"][0], len(bucket_offsets) - 1),
                "bucket": pa.array(tokens[bucket_offsets[:-1]] >> 32, pa.int32()),
                "marks": pack(tokens.astype(np.uint32), bucket_offsets),
                "counts": pack(np.diff(bounds).astype(np.uint32), bucket_offsets),
            }
        )

    def sets(self, batch: pa.Table, global_counts: pa.Table) -> pa.Table:
        texts, sets = self._distinct(batch)
        global_counts = global_counts.sort_by("bucket")
        fingerprints, bucket_offsets = unpack(
            global_counts["marks"].combine_chunks(), np.uint32
        )
        totals, _ = unpack(global_counts["counts"].combine_chunks(), np.uint32)
        buckets = global_counts["bucket"].to_numpy().astype(np.int64)
        repeated_tokens = (
            np.repeat(buckets, np.diff(bucket_offsets)) << 32 | fingerprints
        )
        padded = np.append(repeated_tokens, -1)

        unshared_counts, prefixes, payloads = [], [], []
        for shingles in sets:
            tokens = self._tokens(shingles)
            indices = repeated_tokens.searchsorted(tokens)
            indices = indices[padded[indices] == tokens]
            prefix_length = len(indices) - math.ceil(self.threshold * len(tokens)) + 1
            has_prefix = prefix_length > 0 and len(indices) > 0
            rarest_indices = (
                indices[totals[indices].argsort(kind="stable")[:prefix_length]]
                if has_prefix
                else None
            )
            unshared_counts.append(len(tokens) - len(indices))
            prefixes.append(repeated_tokens[rarest_indices] if has_prefix else None)
            payloads.append(shingles.tobytes() if has_prefix else None)
        return pa.table(
            {
                "digest": texts["digest"],
                "doc_id": texts["doc_id"],
                "size": pa.array(map(len, sets), pa.int64()),
                "unshared": pa.array(unshared_counts, pa.int64()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "shingles": pa.array(payloads, pa.binary()),
            }
        )

    def _distinct(self, batch: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
        id_order = pc.sort_indices(batch["doc_id"])
        digests = batch["digest"].take(id_order)
        texts = batch.take(id_order.take(pc.index_in(digests.unique(), digests)))
        return texts, shingle_sets(texts["text"].combine_chunks(), self.width)

    def _tokens(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles >> np.uint64(32 - self.bucket_bits)).view(np.int64)


def _group_round_robin(df: DataFrame, key: str, num_keys: int) -> GroupedData:
    """Group by ``key``, assigning keys to partitions round-robin to avoid hash partitioning skew.

    A shuffle creates one block per map/reduce task pair, so the partition count is capped.
    """
    max_partitions = max(
        MAX_TASKS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(min(num_keys, max_partitions), key).groupBy(key)


def _merge_partial_counts(parcels: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return each batch's repeated fingerprints with totals."""
    fingerprints, offsets = unpack(parcels["marks"].combine_chunks(), np.uint32)
    counts, _ = unpack(parcels["counts"].combine_chunks(), np.uint32)
    sorted_keys = np.sort(
        fingerprints.astype(np.uint64) << np.uint64(32)
        | np.arange(len(fingerprints), dtype="u8")
    )
    order = sorted_keys.astype(np.uint32)
    bounds = run_bounds(sorted_keys >> np.uint64(32))
    sums = np.diff(lengths_to_offsets(counts[order])[bounds]).clip(max=2**32 - 1)
    totals = np.empty(len(fingerprints), np.uint32)
    totals[order] = np.repeat(sums, np.diff(bounds))
    repeated_indices = np.flatnonzero(totals > 1)
    offsets = repeated_indices.searchsorted(offsets)
    global_counts = parcels.select(["batch", "bucket"])
    global_counts = global_counts.append_column(
        "marks", pack(fingerprints[repeated_indices], offsets)
    )
    global_counts = global_counts.append_column(
        "counts", pack(totals[repeated_indices], offsets)
    )
    return global_counts.filter(np.diff(offsets) > 0)


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))
