"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

Each dimension is a term whose postings are grouped into segments of equal quantised impact, and
segments are processed in descending impact order (Anh, de Kretser and Moffat, "Vector-space
ranking with effective early termination", 2001). By the Cauchy-Schwarz inequality, a vector's
residual can change its accumulator by at most the residual norm times the query norm. A query
terminates early only when this bound excludes all but a few rows from its top k. The remaining
candidates are rescored exactly in integer arithmetic.

The index is split into shards of bounded size, and every query block is run against every shard.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from spokehouse.llm.tasks import (
    checkpoint_and_clean_shuffles,
    prepare_workers,
    run_bounds,
    run_slices,
)
from spokehouse.llm.vectors import as_matrix, top_k_per_query, finite_vectors

SCALE = 256
SHARD_ROWS = 4096
SHARD_POSTINGS = 2**20
QUERY_BLOCK = 1024

# Number of significant bits of a component's magnitude retained in its impact.
IMPACT_BITS = 3

# A query terminates once at most this many candidates remain per requested result.
RESCORED_PER_RESULT = 24

_MAX_COMPONENT = 2.0**53
_SEGMENT = np.dtype(
    [("impact", "<f4"), ("dimension", "<i4"), ("start", "<i4"), ("stop", "<i4")]
)
_SHARD_SCHEMA = (
    "shard bigint, ids binary, components binary, segments binary, postings binary"
)
_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class ImpactIndex:
    """An index of vectors quantised as ``floor(scale * x)``; ``shards`` has one row per shard.

    In addition to the :func:`finite_vectors` filters, vectors with a quantised component above
    2**53 in magnitude are excluded. Scores are clamped to 64 bits. Shorter vectors are zero-padded.
    """

    shards: DataFrame
    shard_count: int
    scale: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, scale: int = SCALE, shard_rows: int = SHARD_ROWS
    ) -> ImpactIndex:
        prepare_workers(embeddings.sparkSession)
        vectors = _quantise_vectors(embeddings, scale)
        vector_count, n_dims = vectors.agg(count("*"), F.max(size("vector"))).first()
        n_dims = n_dims or 1
        shard_count = max(
            math.ceil(vector_count / min(shard_rows, SHARD_POSTINGS / n_dims)), 1
        )
        by_shard = vectors.withColumn("shard", _hash_partition_id(shard_count)).groupBy(
            "shard"
        )
        shards = by_shard.applyInArrow(
            lambda rows: _index_shard(rows, n_dims), _SHARD_SCHEMA
        )
        return cls(checkpoint_and_clean_shuffles(shards), shard_count, scale)

    def search(
        self, queries: DataFrame, k: int, query_block: int = QUERY_BLOCK
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The row with the query's own id is excluded. Ties go to the smaller id. If there are fewer
        than ``k`` candidates, all are returned, so an empty index returns no rows.
        """
        vectors = _quantise_vectors(queries, self.scale)
        block_count = max(math.ceil(vectors.count() / query_block), 1)
        query_groups = vectors.withColumn("block", _hash_partition_id(block_count))
        query_groups = query_groups.withColumn(
            "shard", _explode_partition_ids(self.shard_count)
        ).groupBy("shard", "block")
        shard_groups = self.shards.withColumn(
            "block", _explode_partition_ids(block_count)
        ).groupBy("shard", "block")
        scored = shard_groups.cogroup(query_groups).applyInArrow(
            lambda s, q: _search_shard(s, q, k), _SCORE_SCHEMA
        )
        return top_k_per_query(scored, k, desc("score"))


@dataclass(frozen=True)
class Shard:
    """An index shard with rows sorted by ``ids``. Each segment is a range of ``postings``."""

    ids: np.ndarray
    components: np.ndarray
    segments: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, components: np.ndarray) -> Shard:
        rows, dimensions = np.nonzero(components)
        mantissa, exponent = np.frexp(components[rows, dimensions])
        impacts = np.ldexp(np.round(mantissa * 2**IMPACT_BITS), exponent - IMPACT_BITS)
        order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
        impacts = impacts[order]
        dimensions = dimensions[order]
        bounds = np.union1d(run_bounds(impacts), run_bounds(dimensions))
        starts, stops = bounds[:-1], bounds[1:]
        segments = np.rec.fromarrays(
            [impacts[starts], dimensions[starts], starts, stops], _SEGMENT
        )
        return cls(ids, components, segments, rows[order].astype(np.int32))

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield each query's index, its top-k candidate rows and the number of postings read."""
        active, weights = np.arange(len(queries)), queries.T.astype(
            np.float32, order="C"
        )
        accumulators = np.where(
            self.ids[:, None] == query_ids, np.float32("-inf"), np.float32(0)
        )
        residuals = self.components.astype(np.float64)
        postings_read = 0
        rounding_error = (
            np.linalg.norm(residuals, axis=1) * (residuals.shape[1] + 8) * 2.0**-22
        )
        for level in [*run_slices(np.abs(self.segments["impact"])), None]:
            for impact, dimension, start, postings_read in (
                self.segments[level].tolist() if level else ()
            ):
                rows = self.postings[start:postings_read]
                accumulators[rows] += impact * weights[dimension]
                residuals[rows, dimension] -= impact

            error_bounds = (np.linalg.norm(residuals, axis=1) + rounding_error).astype(
                np.float32
            )
            query_norms = np.linalg.norm(weights, axis=0)
            # Only attempt early termination once the error bounds are small relative to top scores.
            if (
                level
                and (
                    3 * np.median(error_bounds) * query_norms > accumulators.max(axis=0)
                ).mean()
                > 0.5
            ):
                continue
            thresholds = self._proven_score(accumulators, queries[active], k)
            is_candidate = (
                accumulators + np.outer(error_bounds, query_norms) >= thresholds
            )
            done = (is_candidate.sum(axis=0) <= RESCORED_PER_RESULT * k) | (
                level is None
            )
            for column in np.flatnonzero(done):
                yield active[column], np.flatnonzero(
                    is_candidate[:, column]
                ), postings_read
            if done.all():
                return
            active, accumulators, weights = (
                x.compress(~done, -1) for x in (active, accumulators, weights)
            )

    def _proven_score(
        self, accumulators: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Lower-bound the k-th best score by the minimum exact score of the top k accumulators."""
        if len(accumulators) <= k:
            return np.full(len(queries), np.finfo(np.float32).min)
        top_rows = np.argpartition(np.ascontiguousarray(accumulators.T), -k)[:, -k:]
        scores = [_exact_scores(self.components[rows], queries) for rows in top_rows.T]
        lower_bounds = np.nextafter(
            np.min(scores, axis=0).astype(np.float32), np.float32("-inf")
        )
        return np.where(
            lower_bounds < -(2.0**63), np.finfo(np.float32).min, lower_bounds
        )


def _exact_scores(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute inner products along the last axis, using Python ints if int64 could overflow."""
    limit = np.iinfo(np.int64).max
    if (
        int(np.abs(rows).max(initial=0)) * int(np.abs(queries).max()) * rows.shape[1]
        <= limit
    ):
        return (rows * queries).sum(axis=1)
    return (
        (rows.astype(object) * queries).sum(axis=1).clip(-limit, limit).astype(np.int64)
    )


def _quantise_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    in_range = forall("vector", lambda x: F.abs(x * scale) <= _MAX_COMPONENT)
    valid_vectors = finite_vectors(embeddings).filter(in_range)
    quantised = transform("vector", lambda x: floor(x * scale))
    return checkpoint_and_clean_shuffles(valid_vectors.withColumn("vector", quantised))


def _hash_partition_id(partition_count: int) -> Column:
    return pmod(xxhash64("vec_id"), partition_count)


def _explode_partition_ids(partition_count: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(partition_count - 1)))


def _index_shard(rows: pa.Table, n_dims: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    shard = Shard.of(rows["vec_id"].to_numpy(), as_matrix(rows["vector"], n_dims))
    arrays = {
        name: [_serialise_downcast(values)] for name, values in vars(shard).items()
    }
    return pa.table({"shard": rows["shard"][:1], **arrays})


def _serialise_downcast(values: np.ndarray) -> bytes:
    """Serialise an array, downcasting integers since each shard is shuffled once per query block."""
    if values.dtype.kind == "i":
        signed_bound = min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
        values = values.astype(np.min_scalar_type(signed_bound))
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.getvalue()


def _deserialise_upcast(data: bytes) -> np.ndarray:
    values = np.load(io.BytesIO(data))
    return values.astype(np.int64) if values.dtype.kind == "i" else values


def _search_shard(shard_table: pa.Table, query_table: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(shard_table) and len(query_table):
        [row] = shard_table.to_pylist()
        shard = Shard(
            *(_deserialise_upcast(row[field.name]) for field in fields(Shard))
        )
        ids, components = shard.ids, shard.components
        query_ids = query_table["vec_id"].to_numpy()
        queries = as_matrix(query_table["vector"], components.shape[1])
        for query_idx, rows, _ in shard.possible_members(query_ids, queries, k):
            scores = _exact_scores(components[rows], queries[query_idx])
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                [
                    np.full(len(top_k), query_ids[query_idx]),
                    ids[rows[top_k]],
                    scores[top_k],
                ]
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )
