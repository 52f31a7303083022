"""Shared vector search helpers for input validation, matrix conversion and top-k ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, row_number


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` of doubles per ``vec_id``, taken from the ``embedding`` column.

    Drops other columns and rows with a null id, a null vector or a null or non-finite component.
    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    valid = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    by_id = valid.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.max("embedding").cast("array<double>").alias("vector"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Build a matrix with one row per vector, truncated or zero-padded to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def top_k_per_query(scored: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Return the top ``k`` rows per ``query_id`` with their ``rank``; ties go to the smaller id."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)
