"""Check URL captures against the blocklists and allowlists in effect at fetch time.

Timestamped list entries are converted to validity intervals. Captures and interval boundaries are
then sorted into one range-partitioned timeline per pattern. This handles skew: a host with a third
of all captures and any number of list changes is spread over many tasks, at a cost proportional to
its row count. No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    trim,
)

from spokehouse.operators.joins import lookup_join
from spokehouse.operators.ordered import add_running_columns, add_lead_columns
from spokehouse.storage.scratch import materialize_as_parquet

# Actions in ascending priority, which breaks ties between entries of equal time or specificity.
ACTIONS = ("remove", "allow", "block")

_URL = (
    r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)(?::[0-9]*+)?(/[^?#\s]*+)?"
)
_RULE_KEYS = ["list_name", "pattern"]
_CAPTURE_KEYS = ["url", "fetched_at"]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to the intervals during which a list blocks or allows a pattern.

    An entry has a ``list_name``, a ``pattern``, one of the ``ACTIONS``, an ``effective_at`` time
    and an optional ``expires_at``. A pattern is a host, which also matches its subdomains,
    optionally followed by whole path segments. Intervals are half-open: ``[valid_from, valid_to)``.
    ``valid_to`` is the earlier of the entry's expiry and the start of the list's next entry for the
    pattern, or null if the interval is open-ended.

    Entries without a host, an effective time or a known action are ignored. Duplicates have no
    effect, and a null list name is treated as an empty string.
    """
    action = lower(trim("action"))
    parsed = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        *_host_and_path("pattern"),
        action.alias("action"),
        array_position(lit(list(ACTIONS)), action).alias("priority"),
        col("effective_at").alias("valid_from"),
        "expires_at",
    ).filter("size(labels) > 0 AND priority > 0 AND valid_from IS NOT NULL")
    normalised = parsed.withColumns(
        {
            "pattern": _format_pattern(col("labels"), col("segments")),
            "labels": size("labels"),
            "segments": size("segments"),
            "endless": col("expires_at").isNull(),
        }
    )
    order_by = ["valid_from", "priority", "endless", "expires_at"]
    with_replaced_at = add_lead_columns(
        normalised, _RULE_KEYS, order_by, {"replaced_at": col("valid_from")}
    )
    valid_to = least("replaced_at", "expires_at").alias("valid_to")
    intervals = with_replaced_at.select(
        *_RULE_KEYS, "labels", "segments", "action", "valid_from", valid_to
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the applied ``rule``, based on each capture's ``url`` and ``fetched_at``.

    Among the entries active at fetch time, the longest host takes precedence, then the longest
    path, then block over allow, then the list name that sorts last. Host matching is
    case-insensitive, and the scheme, user info, port, query and fragment are ignored.

    A capture without a fetch time, a host or an active entry is not blocked and has a null rule.
    Every input row is returned once, including duplicates. Existing ``blocked`` and ``rule``
    columns are overwritten.
    """
    with_ids = validity_intervals(entries).withColumn(
        "entry", monotonically_increasing_id() + 1
    )
    intervals = materialize_as_parquet(with_ids)
    candidates = _match_patterns(captures.select(*_CAPTURE_KEYS).dropna(), intervals)
    active = lookup_join(
        _entries_as_of(candidates, intervals), intervals, ["entry"], "inner"
    )

    rule = struct(*_RULE_KEYS, "action", "valid_from", "valid_to")
    top_rule = F.max(struct("labels", "segments", "action", rule.alias("rule")))["rule"]
    rules = active.groupBy(*_CAPTURE_KEYS).agg(top_rule.alias("rule"))
    with_rules = lookup_join(captures.drop("rule", "blocked"), rules, _CAPTURE_KEYS)
    return with_rules.withColumn("blocked", col("rule.action").eqNullSafe("block"))


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter out captures that were blocked at fetch time, preserving all columns."""
    blocked = flag_blocked_captures(
        captures.select(*_CAPTURE_KEYS).distinct(), entries
    ).filter("blocked")
    return lookup_join(
        captures, blocked.select(*_CAPTURE_KEYS), _CAPTURE_KEYS, "left_anti"
    )


def _match_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture to every list pattern that matches its URL, regardless of time."""
    max_labels, max_segments = intervals.agg(F.max("labels"), F.max("segments")).first()

    def explode_depths(array_col: str, min_depth: int, max_depth: int | None) -> Column:
        return explode(
            sequence(
                lit(min_depth), least(size(array_col), lit(max_depth or min_depth))
            )
        )

    depths = (
        captures.select(*_CAPTURE_KEYS, *_host_and_path("url"))
        .filter("size(labels) > 0")
        .withColumn("host_depth", explode_depths("labels", 1, max_labels))
        .withColumn("path_depth", explode_depths("segments", 0, max_segments))
    )
    host_suffix = F.slice("labels", -col("host_depth"), col("host_depth"))
    pattern = _format_pattern(host_suffix, F.slice("segments", 1, col("path_depth")))
    candidates = depths.select(*_CAPTURE_KEYS, pattern.alias("pattern"))
    return lookup_join(
        candidates, intervals.select(*_RULE_KEYS).distinct(), ["pattern"], "inner"
    )


def _entries_as_of(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to the ``entry`` id active at fetch time, dropping unmatched rows.

    Each interval adds its id to a running total at its start and subtracts it at its end. A rule's
    intervals never overlap, so the running total is the id of the active interval.
    """
    deltas_expr = "stack(2, valid_from, entry, valid_to, -entry) AS (time, change)"
    boundaries = intervals.selectExpr(*_RULE_KEYS, deltas_expr).filter(
        "time IS NOT NULL"
    )
    fetch_events = candidates.withColumn("time", col("fetched_at"))
    timeline = fetch_events.unionByName(boundaries, allowMissingColumns=True)
    # Interval boundaries have a null URL, so they sort before captures with the same timestamp.
    totals = add_running_columns(
        timeline, _RULE_KEYS, ["time", "url"], totals={"entry": col("change")}
    )
    return totals.filter("url IS NOT NULL AND entry != 0").select(
        *_CAPTURE_KEYS, "entry"
    )


def _host_and_path(url_col: str) -> tuple[Column, Column]:
    labels = array_remove(split(lower(regexp_extract(url_col, _URL, 1)), r"\."), "")
    segments = array_remove(split(regexp_extract(url_col, _URL, 2), "/"), "")
    return labels.alias("labels"), segments.alias("segments")


def _format_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
