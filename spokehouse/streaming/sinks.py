"""Streaming sinks that run with the ``availableNow`` trigger.

Each streaming job processes the available data and then stops, so any scheduler can run it.
The checkpoint ensures that the next run reads only new files.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.storage.batches import StreamMismatchError, StreamBatch
from spokehouse.storage.files import Folder
from spokehouse.storage.plain_folder import STREAM_SINK_LOG
from spokehouse.storage.warehouse import Warehouse, validate_identifier


def checkpoint_of(warehouse: Warehouse, stream_name: str) -> str:
    """Return a stream's checkpoint path, kept in the warehouse to stay in sync with its tables."""
    return f"{warehouse.root}/_streams/{validate_identifier(stream_name)}"


def drain_to_folder(stream_df: DataFrame, output_path: str, checkpoint: str) -> None:
    """Append to a Parquet directory, with exactly-once semantics from the sink's commit log.

    Raises ``StreamMismatchError`` if a new checkpoint is used with existing output, because
    Spark would silently skip the first batches.
    """
    sink_log_path = f"{output_path}/{STREAM_SINK_LOG}"
    offsets_path = f"{checkpoint}/offsets"
    spark = stream_df.sparkSession
    if Folder(spark, sink_log_path).names() and not Folder(spark, offsets_path).names():
        raise StreamMismatchError(
            f"{output_path} was filled from another checkpoint than {checkpoint}"
        )
    _drain(
        stream_df.writeStream.format("parquet").option("path", output_path), checkpoint
    )


def drain_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, StreamBatch], None],
    checkpoint: str,
    mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. A crash can replay a batch."""
    checkpoint_dir = Folder(stream_df.sparkSession, checkpoint)

    def process_with_id(batch_df: DataFrame, batch_number: int) -> None:
        process_batch(
            batch_df,
            StreamBatch(
                batch_number, json.loads(checkpoint_dir.read_text("metadata"))["id"]
            ),
        )

    _drain(
        stream_df.writeStream.outputMode(mode).foreachBatch(process_with_id), checkpoint
    )


def _drain(writer: DataStreamWriter, checkpoint: str) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
