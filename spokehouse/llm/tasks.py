"""Helpers for running NumPy and Arrow code on size-bounded slices inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from spokehouse.storage.scratch import materialize

# Split Spark's batches into slices of about this many bytes or list elements to bound memory use.
SLICE_SIZE = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])


def prepare_workers(spark: SparkSession) -> None:
    """Add the source checkout to the Python workers' ``PYTHONPATH`` and limit the Arrow batch size.

    Each batch is copied several times during transfer to Python, so Spark's 64 MB default would use
    a tenth of a small executor's memory. A batch size already set on the session is preserved.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_SIZE * 15 // 16)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_ROOT])


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, then delete its upstream shuffle files.

    This limits a multi-step job's peak disk usage to that of its largest step.
    """
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def bounded_slices(values: pa.Array) -> list[slice]:
    """Return consecutive slices of about ``SLICE_SIZE`` over a string, binary or list array.

    Individual values are never split, regardless of their size.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = (pc.list_value_length if is_list else pc.binary_length)(values)
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    return run_slices(end_offsets // SLICE_SIZE)


def map_values(
    column: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF, one size-bounded slice at a time."""
    prepare_workers(SparkSession.active())

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(batch):
                yield func(batch[row_slice])
        _release_memory()

    return arrow_udf(process_slices, result_type)(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Prepare the workers and apply ``func`` to each partition with ``mapInArrow``."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Release unused pool memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, list[slice]], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with batches of complete groups, each sorted by ``order``, and their slices.

    Intended for many small, bounded groups, where ``applyInArrow`` costs a round trip per group.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            if last_group_start := run_slices(batch[key].to_numpy())[-1].start:
                complete_groups = pa.concat_batches(
                    [*buffered, batch[:last_group_start]]
                )
                buffered = []
                yield from func(
                    complete_groups, run_slices(complete_groups[key].to_numpy())
                )
            buffered.append(batch[last_group_start:])
        if buffered:
            complete_groups = pa.concat_batches(buffered)
            yield from func(
                complete_groups, run_slices(complete_groups[key].to_numpy())
            )

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order), process_groups, schema
    )


def run_slices(values: np.ndarray) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(run_bounds(values).tolist())]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the indices of all ``[start, stop)`` ranges into one array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def unpack(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings or binaries to a flat ``dtype`` array and offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat array into binary values; the inverse of :func:`unpack`.

    Spark transfers binary values much faster than numeric arrays.
    """
    data = np.ascontiguousarray(flat)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_lists(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
