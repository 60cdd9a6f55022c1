"""Exact arithmetic on counts, and guards against NaN and infinite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, nullif, when


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def percentage(part: Column, total: Column, decimals: int) -> Column:
    """Return 100 * part / total for two counts, rounded half up, or null if `total` is zero."""
    scale = 10**decimals
    return integer_divide(200 * scale * part + total, nullif(2 * total, lit(0))) / scale


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)
