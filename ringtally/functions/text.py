"""Text normalization and comparison."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    collate,
    expr,
    lower,
    rtrim,
    split,
    upper,
)

from ringtally.functions.numeric import ColumnOrName

# Under this collation, case mappings follow Unicode rather than the JVM's locale.
_UNICODE_COLLATION = "UNICODE"


def fold_case(text: ColumnOrName) -> Column:
    """Lowercase text and trim trailing spaces to match case-insensitive database comparisons."""
    return lower(collate(rtrim(text), _UNICODE_COLLATION)).cast("string")


def upper_case(text: ColumnOrName) -> Column:
    """Convert text to uppercase, independent of locale."""
    return upper(collate(text, _UNICODE_COLLATION)).cast("string")


def words(text: ColumnOrName) -> Column:
    """Split text into an array of alphanumeric tokens."""
    return array_remove(split(text, r"[^\p{L}\p{N}]+"), "")


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit row hash, as two columns, to compare rows without shuffling long text.

    For a trillion distinct rows, the probability of any collision is about 1 in 10^15.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return [
        expr(f"xxhash64({salt}, {hash_args}) AS fingerprint_{salt}") for salt in (1, 2)
    ]
