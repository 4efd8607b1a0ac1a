"""Arithmetic expressions that return null for missing or undefined values, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinities with null. One comparison covers both because Spark orders NaN above infinity."""
    return F.expr(f"IF(abs({name}) < double('inf'), {name}, NULL)")


def relative_change(value: Column | str, previous: Column | str) -> Column:
    """Return (value - previous) / previous, or null if either input is null or previous is 0."""
    return F.try_divide(F.try_subtract(value, previous), previous)


def drawdown(price: Column | str, high: Column | str) -> Column:
    """Return the fractional decline from ``high`` to ``price``, rounded half to even at three decimal places."""
    return F.rint((1 - F.try_divide(price, high)) * 1000) / 1000
