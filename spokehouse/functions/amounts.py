"""Repair rules for order lines with an inconsistent amount, quantity and price.

All three arguments are bigint columns holding the raw source values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, try_divide, try_multiply, when


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Keep a positive amount unless it conflicts with quantity * price; otherwise recompute it.

    A negative price is treated as a sign error. The product is null on 64-bit overflow.
    """
    expected_amount = try_multiply(quantity, price)
    is_valid = (amount > 0) & (coalesce(expected_amount, amount) == amount)
    sign = when(price < 0, -1).otherwise(1)
    return when(is_valid, amount).otherwise(try_multiply(expected_amount, sign))


def repair_unit_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the price if positive, otherwise the raw amount divided by quantity, as a double."""
    return when(price > 0, price.cast("double")).otherwise(try_divide(amount, quantity))
