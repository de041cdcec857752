"""Equi-joins on nullable keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringtally.functions.tickets import MISSING_LABEL
from ringtally.schemas import LABEL_COLUMNS, SUMMARY_KEY


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``.

    Also use this to join aggregates back to their source rows. A plain join would reuse the
    aggregate's partitioning, and AQE only splits skewed partitions if both sides are reshuffled.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def drop_matching_summary_rows(
    existing: DataFrame, updates: DataFrame, null_safe: bool
) -> DataFrame:
    """Return the existing summary rows whose key has no match in ``updates``.

    Null labels are compared as ``MISSING_LABEL``. Unless ``null_safe`` is set, a key with any other
    null column never matches, so its existing rows are retained and every load adds a duplicate.
    """
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        (
            f"nvl({key}, '{MISSING_LABEL}') = nvl(_fresh_{key}, '{MISSING_LABEL}')"
            if key in LABEL_COLUMNS
            else f"{key} {equality_op} _fresh_{key}"
        )
        for key in SUMMARY_KEY
    )
    update_keys = updates.selectExpr(*(f"{key} AS _fresh_{key}" for key in SUMMARY_KEY))
    return existing.join(update_keys, expr(condition), "left_anti")
