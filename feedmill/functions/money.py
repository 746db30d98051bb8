"""Exact decimal arithmetic on prices, quantities and totals."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Maximum absolute difference at which two amounts are considered equal.
TOLERANCE = "0.01"


def is_within_tolerance(actual: str, expected: str) -> Column:
    """Return whether two SQL amounts differ by at most ``TOLERANCE``; null if either is null."""
    return expr(f"abs(({actual}) - ({expected})) <= {TOLERANCE}")


def format_amount(value: str) -> Column:
    """Format an amount with at least two decimal places and no further trailing zeros."""
    return expr(f"format_number({value}, '0.00##########')")


def exact_sum(value: str) -> Column:
    """Return the exact sum of an amount column, treating nulls as zero."""
    return expr(f"coalesce(sum(cast({value} AS decimal(38,6))), 0)")
