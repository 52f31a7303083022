"""Column expressions shared by reports and audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def _condition_labels(conditions: Mapping[str, Column]) -> list[Column]:
    return [when(condition, label) for label, condition in conditions.items()]


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    return coalesce(*_condition_labels(conditions), lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return comma-separated labels of all true conditions, or an empty string if none match."""
    return concat_ws(",", *_condition_labels(conditions))
