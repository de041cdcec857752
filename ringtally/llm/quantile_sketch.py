"""A mergeable quantile sketch with bounded relative error, stored as DataFrame rows.

Based on Masson et al., "DDSketch" (2019): values are counted in buckets with geometrically growing
boundaries. Sketches are merged by summing counts, so results do not depend on partitioning or
retries. A sketch of values up to a billion has at most about 1,500 rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, isnotnull, lit, ln, when

RELATIVE_ERROR = 0.01
MIN_INDEXABLE_VALUE = 1e-4
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key, skipping nulls and clamping values up to `MIN_INDEXABLE_VALUE`."""
    bucket = ceil(
        ln(greatest(value_col, lit(MIN_INDEXABLE_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(isnotnull(value_col)).groupBy(*keys, bucket.alias("bucket")).count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches of finer-grained groups or separate subsets of the data into one per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's value ``count`` and a quantile column per named probability (0 to 1)."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = (
        F.min(when(col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    )
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
