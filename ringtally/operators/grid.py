"""Gap filling for sparse counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    inline,
    lit,
    struct,
    transform,
)


def fill_with_zeros(
    counts: DataFrame, keys: Sequence[str], axis_col: str, axis_values: Column
) -> DataFrame:
    """Ensure every group has a row for each value of ``axis_col`` in the array ``axis_values``.

    ``counts`` must have at most one row per group and axis value, so each collected list is no
    longer than ``axis_values``. The input is scanned once. Measure columns are 0 in the added rows.
    """
    measures = [name for name in counts.columns if name not in (*keys, axis_col)]
    zeros = [lit(0).alias(name) for name in measures]
    existing_rows = col("_present")
    missing_rows = transform(
        array_except(axis_values, existing_rows[axis_col]),
        lambda value: struct(value.alias(axis_col), *zeros),
    )
    return (
        counts.groupBy(*keys)
        .agg(collect_list(struct(axis_col, *measures)).alias("_present"))
        .select(*keys, inline(concat(existing_rows, missing_rows)))
    )
