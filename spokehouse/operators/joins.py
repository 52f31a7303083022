"""Joins that stay balanced when the join keys are heavily skewed."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    unix_date,
    when,
    xxhash64,
)

from spokehouse.storage.scratch import materialize

JoinKeys = Sequence[str] | Mapping[str, str]

# Broadcast threshold for a join side whose size has been measured.
MAX_BROADCAST_BYTES = 32 * 2**20

# Maximum number of 64-bit words (one per row) in a Bloom filter, regardless of key count.
BLOOM_FILTER_WORDS = 2**20

# Keys with more than SHORT_HISTORY versions are joined in time buckets of BUCKET_DAYS days.
SHORT_HISTORY = 32
BUCKET_DAYS = 32


class FanOutError(ValueError):
    """A lookup key occurs more than once, so the join would multiply rows."""


def broadcast_if_small(rows: DataFrame, size_in_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size of ``rows`` allows it, else a sort-merge join.

    Intended for derived DataFrames, whose size Spark estimates poorly: it ignores ``explode`` and
    estimates a join's size as the product of its inputs.
    """
    return (
        broadcast(rows) if size_in_bytes <= MAX_BROADCAST_BYTES else rows.hint("merge")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    also: Column | None = None,
    null_safe: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build an equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream depends on the join's partitioning. A lookup side that was just grouped by the join
    key silently disables this. Mixing a seed into the keys gives the join its own partitioning
    without changing the result. No broadcast hint is added: Spark broadcasts the lookup side only
    if its size is below the session's threshold.

    ``on`` lists the join keys, or maps key columns of ``rows`` to those of ``lookup``. The lookup's
    key columns are dropped. ``also`` is an additional join condition. With ``strict``, raises
    :class:`FanOutError` if a row would match more than once.
    """
    keys = _key_pairs(on)
    if strict and not find_fan_out_keys(rows, lookup, keys).isEmpty():
        raise FanOutError(
            f"the lookup side repeats values of {', '.join(keys.values())}"
        )
    types = _column_types(rows, keys)
    lookup_types = _column_types(lookup, keys.values())
    if types != lookup_types:
        raise TypeError(
            f"the join keys {keys} differ in type: {types} and {lookup_types}"
        )

    prefix, existing_names = "_lookup_", [
        name.lower() for name in (*rows.columns, *lookup.columns)
    ]
    while any(name.startswith(prefix) for name in existing_names):
        prefix += "_"
    aliases = {lookup_key: prefix + lookup_key for lookup_key in keys.values()}
    seed = zlib.crc32(",".join([how, *lookup.columns]).encode())
    left = _seeded_key_expressions(keys, types, seed)
    right = _seeded_key_expressions(aliases.values(), types, seed)
    equality_op = "<=>" if null_safe else "="
    keys_match = expr(
        " AND ".join(f"{a} {equality_op} {b}" for a, b in zip(left, right))
    )
    condition = keys_match if also is None else keys_match & also
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def matching(
    rows: DataFrame, others: DataFrame, on: JoinKeys, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key occurs in ``others`` (left semi join)."""
    keys = others.select(*_key_pairs(on).values()).distinct()
    return lookup_join(rows, keys, on, "left_semi", null_safe=null_safe)


def not_matching(rows: DataFrame, others: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key is null or does not occur in ``others`` (left anti join)."""
    return lookup_join(
        rows, others.select(*_key_pairs(on).values()).distinct(), on, "left_anti"
    )


def split_by_bloom_filter(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those whose key may be in ``others`` and the rest.

    Each key of ``others`` sets one bit in a broadcast bitmap of bounded size. False positives are
    possible, so the first output still needs an exact join. ``rows`` is scanned once per output.
    """
    if _column_types(rows, keys) != _column_types(others, keys):
        raise TypeError(f"the keys {keys} differ in type")
    word_index = pmod(shiftright(xxhash64(*keys), 6), lit(num_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), F.hash(*keys).bitwiseAND(63)
    )
    bitmap = broadcast(
        others.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def find_fan_out_keys(rows: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Find the keys that would cause join fan-out, using row counts instead of running the join."""
    keys = _key_pairs(on)
    left = rows.select(*keys, lit(True).alias("is_left"))
    both_sides = left.union(lookup.select(*keys.values(), lit(False))).dropna()
    is_left = col("is_left")
    return (
        both_sides.groupBy(*keys)
        .agg(
            count_if(is_left).alias("left_rows"), count_if(~is_left).alias("right_rows")
        )
        .filter("left_rows > 0 AND right_rows > 1")
        .withColumn("extra_rows", col("left_rows") * (col("right_rows") - 1))
    )


def point_in_time_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    as_of: Column,
    bucket_threshold: int = SHORT_HISTORY,
) -> DataFrame:
    """Left join each row to the version of its key that was valid at ``as_of``.

    A version is valid over ``[valid_from, valid_to)``, with a null ``valid_to`` if it is
    open-ended. A key's versions must not overlap. Each row is compared with at most
    ``bucket_threshold`` versions or, for keys that have more, with those in one time bucket.
    ``versions`` is scanned more than once, so it should be stored or materialized.
    """
    start = col("valid_from")
    end = col("valid_to")
    is_valid = (start <= as_of) & (end.isNull() | (as_of < end))
    long_histories = materialize(
        versions.groupBy(key)
        .agg(
            count("*").alias("_versions"),
            F.min(_time_bucket(start)).alias("_first"),
            F.max(_time_bucket(start)).alias("_last"),
        )
        .filter(col("_versions") > bucket_threshold)
        .drop("_versions")
    )
    if long_histories.isEmpty():
        return lookup_join(rows, versions, [key], also=is_valid)

    def clamp_bucket(timestamp: Column) -> Column:
        clamped = greatest(least(_time_bucket(timestamp), "_last"), "_first")
        return when(col("_first").isNotNull(), clamped).otherwise(0)

    def add_bucket(df: DataFrame, bucket: Column) -> DataFrame:
        with_bounds = lookup_join(df, long_histories, [key])
        return with_bounds.withColumn("_bucket", bucket).drop("_first", "_last")

    bucketed_versions = add_bucket(
        versions, explode(sequence(clamp_bucket(start), clamp_bucket(end)))
    )
    bucketed_rows = add_bucket(rows, clamp_bucket(as_of))
    return lookup_join(
        bucketed_rows, bucketed_versions, [key, "_bucket"], also=is_valid
    ).drop("_bucket")


def _time_bucket(timestamp: Column) -> Column:
    return floor(unix_date(timestamp.cast("date")) / BUCKET_DAYS)


def _key_pairs(on: JoinKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def _column_types(rows: DataFrame, names: Iterable[str]) -> list[str]:
    return [rows.schema[name].dataType.simpleString() for name in names]


def _seeded_key_expressions(
    names: Iterable[str], types: Sequence[str], seed: int
) -> list[str]:
    """Build SQL expressions that preserve key equality exactly but partition differently.

    A single bigint key stays a bigint, because Spark has a faster hash table and sort for it. Other
    keys are prefixed with a hash, which also sorts faster than strings with a common prefix.
    """
    columns = [f"`{name}`" for name in names]
    if types == ["bigint"]:
        return [f"({columns[0]} ^ {seed})"]
    return [f"hash({seed}, {', '.join(columns)})", *columns]
