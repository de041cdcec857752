"""Exact arithmetic and null-safe predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    pmod,
)

ColumnOrName = Column | str

# Smallest absolute value that overflows decimal(10,2), the type BI tools use for durations.
DECIMAL_SECONDS_LIMIT = 10**8


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def truncating_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, avoiding the precision loss of floating-point division."""
    return call_function("div", as_column(dividend), lit(divisor))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide and round down, including for negative dividends."""
    dividend = as_column(dividend)
    return truncating_div(dividend - pmod(dividend, lit(divisor)), divisor)


def integer_mean(total: str, count: str) -> Column:
    """Return ``total / count`` truncated toward zero, or null when ``count`` is 0."""
    return expr(f"{total} div nullif({count}, 0)")


def six_decimal_mean(total: str, count: str) -> Column:
    """Return ``total / count`` truncated toward zero at six decimals, or null when ``count`` is 0.

    Spark's built-in decimal average rounds half up, which differs in the last digit. The quotient
    and remainder are scaled separately so that large totals do not overflow.
    """
    scaled_mean = (
        f"{total} div {count} * 1000000 + {total} % {count} * 1000000 div {count}"
    )
    return expr(
        f"CAST(if({count} = 0, NULL, {scaled_mean}) * 0.000001 AS DECIMAL(38, 6))"
    )


def as_decimal_seconds(seconds: ColumnOrName) -> Column:
    """Cast seconds to decimal(10,2), returning null on overflow."""
    return as_column(seconds).try_cast("decimal(10,2)")


def exceeds_decimal_seconds(seconds: ColumnOrName) -> Column:
    """Return whether a duration overflows decimal(10,2). The result is never null."""
    return is_true(F.abs(as_column(seconds).cast("bigint")) >= DECIMAL_SECONDS_LIMIT)


def clamp_non_negative(value: ColumnOrName) -> Column:
    """Replace null and negative values with 0."""
    return greatest(value, lit(0))


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return coalesce(condition, lit(False))
