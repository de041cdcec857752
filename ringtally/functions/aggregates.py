"""Aggregates that support map-side partial aggregation and keep one value per group."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from ringtally.functions.numeric import ColumnOrName, as_column


def sum_where(value: ColumnOrName, condition: ColumnOrName) -> Column:
    """Sum ``value`` over the group's rows that match ``condition``, or return 0 if none match."""
    return F.sum(when(as_column(condition), as_column(value)).otherwise(0))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null mode of pre-counted values, breaking ties by the smallest value.

    Unlike ``F.mode``, this keeps one candidate per group instead of a map of all its values.
    """
    candidate = f"named_struct('rarity', -{count_col}, 'value', {value_col})"
    return expr(f"min({candidate}) FILTER (WHERE {value_col} IS NOT NULL)")["value"]
