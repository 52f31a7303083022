"""Job runs: the logical run time and the rows visible to each run.

No model reads the system clock. The run time is passed in, so every run is reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from spokehouse.functions.dates import timestamp_literal


@dataclass(frozen=True)
class Run:
    """A run at ``time`` (timezone-naive UTC). By default, every row in the lake is visible to it.

    ``attempt`` is the number of times the run has already completed a step that it must now rerun.
    """

    time: datetime
    landed_before: datetime | None = None
    attempt: int = 0

    @classmethod
    def replayed(cls, time: datetime) -> Run:
        """Create a historical run, limited to rows that landed before ``time``."""
        return cls(time, landed_before=time)

    @property
    def batch_id(self) -> int:
        """An id that increases monotonically with run time, then with attempt."""
        return (self.time - datetime.min) // timedelta(
            microseconds=1
        ) * 1000 + self.attempt

    def is_seen(self) -> Column:
        """Return a predicate for the feed rows visible to this run."""
        if self.landed_before is None:
            return lit(True)
        return col("landed_at") < timestamp_literal(self.landed_before)

    def sees(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_seen())


# Default runs for the built-in jobs.
LATEST_RUN = Run(datetime(2025, 10, 1))
RUN_HISTORY = (
    Run.replayed(datetime(2024, 1, 1)),
    Run.replayed(datetime(2025, 1, 1)),
    LATEST_RUN,
)


def filter_landed_between(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return rows that landed at or after ``start`` and before ``end``; ``None`` is unbounded."""
    if start:
        df = df.filter(col("landed_at") >= timestamp_literal(start))
    if end:
        df = df.filter(col("landed_at") < timestamp_literal(end))
    return df


def split_by_landing_time(
    df: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split all rows into batches by landing time: before, between and after the ``cutoffs``."""
    return [
        filter_landed_between(df, start, end)
        for start, end in pairwise([None, *cutoffs, None])
    ]
