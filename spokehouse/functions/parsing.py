"""Parsers that return null for invalid input instead of failing, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

_INTEGER = r"\A{pad}[+-]?[0-9]+{pad}\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_integer(text: Column, padding: str = r"\s") -> Column:
    """Parse optionally signed ASCII digits as a bigint, allowing surrounding characters that match
    ``padding``. ``' 007'`` returns 7; ``'7.0'`` and values that overflow 64 bits return null.
    """
    return when(text.rlike(_INTEGER.format(pad=f"{padding}*")), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, allowing an exponent and surrounding spaces."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def whole_units(number: Column) -> Column:
    """Truncate a number toward zero to a bigint; return null for NaN or 64-bit overflow."""
    return when(number < 2.0**63, number.try_cast("bigint"))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date; return null if invalid."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_int_date(column_name: str) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` integer column as a date; return null if invalid.

    Integer arithmetic is several times faster than casting to a string and parsing it.
    Avoiding ``BETWEEN`` and an outer condition lets Spark codegen emit the expression once, in its
    own method, which keeps the code for cleaning an order line small enough for the JVM to compile.
    """
    column = f"`{column_name}`"
    year = f"{column} div 10000"
    month = f"{column} div 100 % 100"
    day = f"INT({column} % 100)"
    has_valid_month = f"{column} >= 10000000 AND {column} <= 99999999 AND {month} >= 1 AND {month} <= 12"
    date_expr = f"date_add(make_date(IF({has_valid_month}, {year}, NULL), {month}, 1), {day} - 1)"
    # An out-of-range day rolls over into another month; adding NULL days then nulls the result.
    return expr(f"date_add({date_expr}, IF(day({date_expr}) = {day}, 0, NULL))")
