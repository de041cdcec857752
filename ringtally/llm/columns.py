"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from ringtally.llm.staging import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(column, lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), body)[0]


def fingerprint(*columns: str | Column) -> list[Column]:
    """Return a 128-bit hash for matching equal values, as the columns ``high`` and ``low``."""
    return [xxhash64(lit(name), *columns).alias(name) for name in ("high", "low")]


def document_sort_key(*extra_columns: str | Column) -> Column:
    """Build a struct that sorts documents by ``doc_id`` (nulls last), then by ``row_key``."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "row_key", *extra_columns
    )


def sum_arrays(column: str, length: int) -> Column:
    """Aggregate fixed-length arrays by element-wise sum."""
    return array(*(F.sum(col(column)[index]) for index in range(length)))


def row_key(columns: Sequence[str]) -> Column:
    """Return a hash key that distinguishes rows with a duplicate or null ``doc_id``."""
    return xxhash64("doc_id", *columns, *(isnull(name) for name in columns)).alias(
        "row_key"
    )


def join_decisions(
    docs: DataFrame, decisions: DataFrame, key_columns: Sequence[str], how: str
) -> DataFrame:
    """Join documents to a materialized table of decisions on ``doc_id`` and `row_key`.

    Document columns are nested in the ``doc`` struct to avoid column name collisions.
    """
    nested_df = docs.select(
        struct("*").alias("doc"), row_key(key_columns).alias("doc_key")
    )
    join_condition = col("doc.doc_id").eqNullSafe(col("doc_id")) & expr(
        "doc_key = row_key"
    )
    return nested_df.join(broadcast_if_small(decisions), join_condition, how)
