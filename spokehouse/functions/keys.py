"""Normalisation rules for join keys and names across the two source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, lit, replace, substr, translate, when

# Length of the category prefix in a composite product key: <category><separator><product number>.
CATEGORY_LENGTH = 5


def is_filled(value: Column) -> Column:
    """Check that a value of any type is not null or an empty string. Whitespace is non-empty."""
    return value.isNotNull() & (value.cast("string") != "")


def strip_prefix(key: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive) from a key."""
    return when(key.startswith(prefix), substr(key, lit(len(prefix) + 1))).otherwise(
        key
    )


def strip_hyphens(key: Column) -> Column:
    """Remove ASCII hyphens from a key, preserving other dash characters."""
    return replace(key, lit("-"))


def category_id(product_key: Column) -> Column:
    """Extract the category ID from a composite product key, in ERP format."""
    return translate(left(product_key, lit(CATEGORY_LENGTH)), "-", "_")


def product_number(product_key: Column) -> Column:
    """Extract the product number, which order lines reference, from a composite product key."""
    return substr(product_key, lit(CATEGORY_LENGTH + 2))


def full_name(first: Column, last: Column) -> Column:
    """Concatenate the first and last name with a space.

    The result is null if either is null, which the data quality checks then report.
    """
    return concat(first, lit(" "), last)
