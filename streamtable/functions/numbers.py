"""Exact integer arithmetic and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, when

from streamtable.functions.text import matches

MONEY = "decimal(38,2)"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def parse_amount(text: Column) -> Column:
    """Parse an amount such as ``12``, ``12.5`` or ``-12.50``; null for any other format."""
    return when(
        matches(text, r"-?\d{1,12}(\.\d{1,2})?"), text.try_cast("decimal(14,2)")
    )


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
