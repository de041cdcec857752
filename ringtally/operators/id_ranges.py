"""Build range filters from a delivery's ids for Parquet predicate pushdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

_NUM_BINS = 4096
_MAX_RANGES = 32


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate of a few ranges that cover every non-null value of an integer column.

    Ranges are split at the largest gaps, so a delivery of new tickets with some corrections to
    old ones does not match all the ids in between.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return lit(False)
    bins = df.groupBy(expr(f"{column} div {(max_value - min_value) // _NUM_BINS + 1}"))
    bounds = sorted(
        (low, high) for _, low, high in bins.agg(F.min(column), F.max(column)).collect()
    )
    indexes_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    range_starts = [0, *sorted(indexes_by_gap[: _MAX_RANGES - 1])]
    predicates = (
        f"({column} >= {bounds[start][0]}L AND {column} <= {bounds[stop - 1][1]}L)"
        for start, stop in zip(
            range_starts, [*range_starts[1:], len(bounds)], strict=True
        )
    )
    return expr(" OR ".join(predicates))
