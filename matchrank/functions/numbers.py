"""Rounding rules and small arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exp, lit, rint


def comparable(value: Column | str) -> Column:
    """Round ``value`` to nine decimals for comparisons in rankings and picks.

    Floating-point sums vary in their last bits depending on partitioning, which must not affect the sort order.
    Rounding to twelve decimals first keeps equal values equal even when they fall exactly on a rounding boundary.
    ``rint`` is used because Spark's ``round`` converts to a string in every sort comparison.
    """
    return (
        rint(rint((col(value) if isinstance(value, str) else value) * 1e12) / 1e3) / 1e9
    )


def two_decimals(value: Column) -> Column:
    """Multiply ``value`` by 100, round half to even and divide by 100. Adding 0.0 normalises negative zero."""
    return rint(value * 100) / 100 + 0.0


def null_as_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def logistic(value: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-value))


def sql_double(value: float) -> str:
    """Format ``value`` as an exact SQL DOUBLE literal, since Spark SQL parses a bare ``0.3`` as a DECIMAL."""
    return f"({float(value)!r}D)"
