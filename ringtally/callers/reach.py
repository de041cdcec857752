"""Approximate distinct caller counts and heavy-hitter detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    to_date,
    unix_date,
    xxhash64,
)

from ringtally.operators.calls import finished_calls, inbound_calls, with_known_caller
from ringtally.schemas import BIGINT, BINARY, DATE, struct
from ringtally.sources.versioned import VersionedTable

CALLER_SKETCHES = struct(client_id=BIGINT, call_date=DATE, calls=BIGINT, sketch=BINARY)

# 2**14 registers: at most about 8 KiB per sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14
_NUM_HASH_BUCKETS = 2**14


def sketch_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of daily caller sketches at ``path``."""
    return VersionedTable(spark, path, CALLER_SKETCHES)


def store_daily_sketches(tickets: DataFrame, target: VersionedTable) -> None:
    """Store a HyperLogLog sketch of callers for each client and date in ``tickets``.

    Existing sketches for dates in ``tickets`` are overwritten; other dates are preserved.
    """
    daily_sketches = (
        with_known_caller(finished_calls(tickets))
        .groupBy("client_id", to_date("start_time").alias("call_date"))
        .agg(
            F.count("*").alias("calls"),
            hll_sketch_agg("caller", _HLL_PRECISION).alias("sketch"),
        )
    )
    with target.revise() as revision:
        new_sketches = revision.read_back(revision.add(daily_sketches))
        revision.retain(
            None, lambda existing: existing.join(new_sketches, "call_date", "left_anti")
        )


def rolling_unique_callers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, 7-day and cumulative distinct callers per client from daily sketches."""
    window = Window.partitionBy("client_id").orderBy(unix_date("call_date"))
    hll_union = hll_union_agg("sketch")
    return sketches.select(
        "client_id",
        "call_date",
        "calls",
        hll_sketch_estimate("sketch").alias("callers_day"),
        hll_sketch_estimate(hll_union.over(window.rangeBetween(-6, 0))).alias(
            "callers_7d"
        ),
        hll_sketch_estimate(hll_union.over(window)).alias("callers_to_date"),
    )


def unique_callers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct callers per client over an inclusive date range from daily sketches."""
    return (
        sketches.filter(col("call_date").between(start_date, end_date))
        .groupBy("client_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("callers"))
    )


def frequent_callers(tickets: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find the phone numbers that make at least ``1 / inverse_support`` of all inbound calls.

    The first pass counts calls in a fixed number of hash buckets. A frequent number always falls
    in a frequent bucket, so the second pass counts only the numbers in those few buckets and the
    long tail is never shuffled (Fang et al., "Computing Iceberg Queries Efficiently", 1998). There
    are no false negatives.
    """
    bucket = pmod(xxhash64("caller"), lit(_NUM_HASH_BUCKETS))
    calls = with_known_caller(inbound_calls(tickets)).select(
        "caller", bucket.alias("bucket")
    )
    bucket_counts = dict(calls.groupBy("bucket").count().collect())
    total_calls = sum(bucket_counts.values())
    frequent_buckets = [
        b
        for b, count in bucket_counts.items()
        if count * inverse_support >= total_calls
    ]
    return (
        calls.filter(col("bucket").isin(frequent_buckets))
        .groupBy("caller")
        .agg(F.count("*").alias("estimated_calls"))
        .withColumn("all_calls", lit(total_calls).cast("bigint"))
        .filter(col("estimated_calls") * inverse_support >= total_calls)
    )
