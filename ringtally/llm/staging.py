"""Helpers for materializing intermediate tables to shared storage and joining against them.

A materialized table survives executor loss. It also gives each side of the next join its own
shuffle, which adaptive query execution needs in order to split skewed partitions.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, lit, octet_length

from ringtally.session import overridden, scratch_folder, new_work_path

MaterializeFn = Callable[[DataFrame], DataFrame]

BROADCAST_BYTES = "spark.ringtally.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
# Upstream shuffle files are never read again once a table is written, so they can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back. The files are not cleaned up."""
    return _write(df, new_work_path(df.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[MaterializeFn]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    with scratch_folder(spark, purpose) as temp_dir:
        yield lambda df: _write(df, temp_dir / uuid.uuid4().hex)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table's estimated size is within the `BROADCAST_BYTES` limit.

    Assumes that the columns are scalars, or arrays or structs of numbers.
    """
    row_bytes = lit(8 * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif dtype.startswith("array"):
            row_bytes += 8 * coalesce(array_size(name), lit(0))
        elif dtype.startswith("struct"):
            row_bytes += 8 * (len(df.schema[name].dataType) + 1)
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small, or leave it for a shuffle join."""
    return broadcast_hint_for(df)(df)


def broadcast_hint_for(df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds a broadcast hint if the materialized table ``df`` is small.

    Use it only for join sides that cannot be larger than ``df``.
    """
    return broadcast if is_broadcastable(df) else lambda join_side: join_side


def _write(df: DataFrame, path: str) -> DataFrame:
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
