"""Select the latest or earliest rows per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from spokehouse.operators.joins import lookup_join, split_by_bloom_filter
from spokehouse.storage.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values (nulls lowest).

    This uses an aggregate, so each task shuffles only one candidate per key, regardless of skew.
    Ties on ``order_by`` are broken by the remaining columns, so the result is deterministic across
    task retries. Null keys form one group.
    """
    return _select_per_key(F.max, df, keys, order_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`latest_per_key`, but keep the earliest row for each key."""
    return _select_per_key(F.min, df, keys, order_by)


def latest_per_key_with_ties(
    df: DataFrame, keys: Sequence[str], time_col: str, sift: bool = False
) -> DataFrame:
    """Return all rows with their key's latest ``time_col`` value, including duplicates.

    Keys and times must not be null. Most keys have only one distinct time and are excluded from the
    lookup to keep it small. With ``sift``, a Bloom filter also lets most of their rows skip the
    shuffle. That costs an extra scan, so use it only when ``df`` is cheap to re-read.
    """
    time_ranges = df.groupBy(*keys).agg(
        F.min(time_col).alias("_oldest"), F.max(time_col).alias("_newest")
    )
    updated_keys = time_ranges.filter("_oldest < _newest").drop("_oldest")
    is_older = col(time_col) < col("_newest")
    if not sift:
        return lookup_join(df, updated_keys, keys, "left_anti", also=is_older)
    updated_keys = materialize(updated_keys)
    candidates, unchanged = split_by_bloom_filter(df, updated_keys, keys)
    latest = lookup_join(
        candidates, updated_keys.hint("merge"), keys, "left_anti", also=is_older
    )
    return unchanged.unionByName(latest)


def _select_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_picked")
    )
    return selected.select(*keys, "_picked.*").select(*df.columns)
