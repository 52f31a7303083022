"""Mappings from source system codes to warehouse labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, trim, upper

UNKNOWN = "n/a"

# Uppercase CRM and ERP codes mapped to their warehouse labels.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
CRM_GENDERS = {"M": "Male", "F": "Female"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "T": "Touring", "S": "Other Sales"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _lookup_label(code: Column, labels: Mapping[str, str]) -> Column:
    return create_map(*(lit(text) for pair in labels.items() for text in pair))[code]


def or_unknown(label: Column | str) -> Column:
    """Replace a null label with ``n/a``."""
    return coalesce(label, lit(UNKNOWN))


def normalise_code(code: Column) -> Column:
    """Trim and uppercase a code to match the keys of the label mappings."""
    return upper(trim(code))


def decode(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces; return ``n/a`` if unmapped."""
    return or_unknown(_lookup_label(normalise_code(code), labels))


def standardise_country(country: Column) -> Column:
    """Map known country codes (case-sensitive) to names; other values are only trimmed.

    Null and blank values become ``n/a``.
    """
    trimmed = trim(country)
    return coalesce(
        _lookup_label(trimmed, {**COUNTRIES, "": UNKNOWN}), trimmed, lit(UNKNOWN)
    )
