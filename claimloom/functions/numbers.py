"""Numeric column expressions. Monetary amounts stay decimal so sums don't depend on partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_DECIMAL = "decimal(38,0)"
MONEY = "decimal(38,6)"

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_UNDERFLOW_THRESHOLD = 1e-40


def parse_decimal(name: str, data_type: str = INTEGER_DECIMAL) -> Column:
    """Parse a string column as a decimal, returning null on invalid input or overflow.

    Accepts a sign, a fraction, an exponent and surrounding spaces. Rounds half away from zero.
    """
    # Check for underflow first: a decimal cast would expand e-999999999 digit by digit.
    underflows = f"abs(try_cast({name} AS double)) < {_UNDERFLOW_THRESHOLD}"
    validated_sql = rf"""CASE
        WHEN {name} RLIKE r'\A *{_MANTISSA} *\z' THEN {name}
        WHEN {name} RLIKE r'\A *{_MANTISSA}[eE][+-]?[0-9]+ *\z' THEN if({underflows}, '0', {name})
    END"""
    return F.expr(f"try_cast({validated_sql} AS {data_type})")


def decimal_literal(value: float) -> Column:
    """Build a decimal literal from a float's string form to avoid binary rounding error."""
    return F.lit(Decimal(str(value)))


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor`` as a double, or null if ``divisor`` is 0."""
    return F.try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def rounded_ratio(dividend: Column | str, divisor: Column | str, scale: int) -> Column:
    """Return the ratio of two counts, rounded half up using decimal arithmetic."""
    quotient = F.try_divide(_to_column(dividend).cast("decimal(20,0)"), divisor)
    return F.round(quotient, scale).cast("double")


def equal_share(amount: Column | str, share_count: Column | str) -> Column:
    """Divide an amount by ``share_count``, rounding half away from zero to six decimal places."""
    return F.try_divide(amount, share_count).cast(MONEY)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
