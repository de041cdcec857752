"""Detect skewed keys that have too many rows for one task, and compute their split points."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ringtally.session import cached

# Session config key for the row count at which a key is considered hot.
HOT_KEY_ROWS = "spark.ringtally.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 500_000
# Expected sample count for a key exactly at the threshold. Keys are flagged at half this count.
_EXPECTED_SAMPLE_HITS = 40
_MAX_LISTED_KEYS = 1000
# Above _MAX_LISTED_KEYS, hot keys are matched by hash bucket to bound the size of the IN list.
_KEY_BUCKETS = 100_000
_MAX_BLOCKS = 20_000


@dataclass(frozen=True)
class HotKeys:
    """A predicate for hot-key rows, and ascending split points that give evenly sized blocks."""

    condition: Column
    cuts: Sequence[float]


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> HotKeys | None:
    """Detect hot keys from a small sample, returning None if there are none.

    False positives are possible, so use this only to choose a query plan, never to compute results.
    """
    row_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / row_threshold)
    sample_threshold = row_threshold * fraction / 2
    key_hash = f"xxhash64({', '.join(keys)})"
    with cached(df.select(*keys, position_col).sample(fraction, seed=0)) as sample:
        key_counts = sample.groupBy(expr(f"{key_hash} AS key")).count()
        hot_key_counts = key_counts.filter(col("count") >= sample_threshold)
        hot_keys = hot_key_counts.take(_MAX_LISTED_KEYS + 1)
        if not hot_keys:
            return None
        if len(hot_keys) > _MAX_LISTED_KEYS:
            key_hash = f"pmod({key_hash}, {_KEY_BUCKETS})"
            hot_keys = (
                hot_key_counts.selectExpr(f"pmod(key, {_KEY_BUCKETS}) AS key")
                .distinct()
                .collect()
            )
        condition = expr(
            f"{key_hash} IN ({', '.join(f'{row.key}L' for row in hot_keys)})"
        )
        hot_sample = sample.filter(condition)
        num_blocks = min(int(hot_sample.count() / sample_threshold) + 1, _MAX_BLOCKS)
        probabilities = [block / num_blocks for block in range(1, num_blocks)]
        split_points = hot_sample.approxQuantile(
            position_col, probabilities, relativeError=0.5 / num_blocks
        )
    return HotKeys(condition, sorted(set(split_points))) if split_points else None


def spread(df: DataFrame) -> DataFrame:
    """Repartition round-robin before a step that multiplies rows, such as an explode.

    The partition count is explicit because AQE would otherwise coalesce the still-small partitions.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
