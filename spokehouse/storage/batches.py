"""Detection of already applied batches, for idempotent writes."""

from __future__ import annotations

from typing import NamedTuple


class StreamBatch(NamedTuple):
    """A streaming micro-batch ID. Batch numbers restart at 0 with each new checkpoint."""

    number: int
    stream: str | None


BatchId = int | StreamBatch


class StreamMismatchError(RuntimeError):
    """A batch is from a different stream than earlier batches, so its number is not comparable."""


def is_applied(batch_id: BatchId | None, last_batch_id: BatchId | None) -> bool:
    """Return whether ``batch_id`` is at or before the last batch applied to a table."""
    if batch_id is None or last_batch_id is None:
        return False
    (number, stream), (last_number, last_stream) = (
        (batch, None) if isinstance(batch, int) else batch
        for batch in (batch_id, last_batch_id)
    )
    if stream != last_stream:
        raise StreamMismatchError(
            f"the table was filled by stream {last_stream}, not by {stream}; "
            "restore that stream's checkpoint, or follow the feed into a new warehouse"
        )
    return number <= last_number
