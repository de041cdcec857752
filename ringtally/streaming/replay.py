"""Replay a stored table through a streaming job, for backfills or testing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, pmod, when, xxhash64

from ringtally.functions.clock import to_seconds
from ringtally.session import overridden, scratch_folder
from ringtally.streaming.runtime import StartJob, read_parquet_stream, running

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BYTES_PER_PARTITION = 32 * 2**20
# Each batch is written by only a few tasks; small row groups let all tasks read it in parallel.
_ROW_GROUP_BYTES = 4 * 2**20


def replay(
    df: DataFrame,
    start_job: StartJob,
    order_by: str | None = None,
    num_batches: int = 3,
) -> None:
    """Feed all rows of ``df``, unchanged, to the job in micro-batches of similar size.

    With ``order_by``, batches are ordered by that timestamp column, nulls first; otherwise rows
    are assigned by hash. The table is staged once, without a shuffle or a sort, and the staged
    copy is deleted afterwards.
    """
    spark = df.sparkSession
    with scratch_folder(spark, "replay") as temp_dir:
        batched_df = df.withColumn(
            "delivery", _assign_batch_number(df, order_by, num_batches)
        )
        with overridden(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)}
        ):
            writer = batched_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.partitionBy("delivery").parquet(temp_dir / "pending")
        stream = read_parquet_stream(spark, temp_dir.make_folder("inbox"), df.schema)
        # A streaming query retains the configuration it was started with.
        with overridden(spark, _stream_settings(spark, temp_dir.size())):
            started_query = start_job(
                stream, checkpoint=temp_dir / "checkpoint", interval=timedelta(0)
            )
        with running(started_query) as query:
            for partition in (
                f"delivery={batch_number}" for batch_number in range(num_batches)
            ):
                if temp_dir.contains(f"pending/{partition}"):
                    temp_dir.move(f"pending/{partition}", f"inbox/{partition}")
                    query.processAllAvailable()


def _assign_batch_number(
    df: DataFrame, order_by: str | None, num_batches: int
) -> Column:
    if order_by is None or num_batches == 1:
        return pmod(xxhash64(*df.columns), lit(num_batches))
    time_sec = to_seconds(order_by)
    percentiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.agg(percentile_approx(time_sec, percentiles, 100)).first()[0] or []
    return sum(
        (when(time_sec > boundary, 1).otherwise(0) for boundary in boundaries), lit(0)
    )


def _stream_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Cap shuffle partitions for small inputs, since state partitions are never coalesced."""
    max_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // _BYTES_PER_PARTITION
    )
    return {
        _SHUFFLE_PARTITIONS_KEY: str(
            min(max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
        )
    }
