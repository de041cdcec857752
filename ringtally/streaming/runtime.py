"""Helpers for streaming from an input directory and running a handler on each micro-batch."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ringtally.sources.versioned import Revision, VersionedTable

# Takes the stream plus ``checkpoint`` and ``interval`` keywords, like every ``start_`` function.
StartJob = Callable[..., StreamingQuery]


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories using an explicit schema.

    With ``max_files_per_batch``, a backlog is processed in several batches, oldest file first.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def stream_writer(
    df: DataFrame, checkpoint: str, interval: timedelta | None
) -> DataStreamWriter:
    """Return a writer that triggers every ``interval``, or uses ``availableNow`` if it is None."""
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{interval.total_seconds()} seconds")


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame], None],
    checkpoint: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Start passing each batch's new or updated rows to ``handler``, which must be idempotent."""
    writer = stream_writer(df, checkpoint, interval).outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: handler(batch_df)).start()


def for_each_batch_once(
    df: DataFrame,
    handler: Callable[[Revision, DataFrame], None],
    target: VersionedTable,
    checkpoint: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Like :func:`for_each_batch`, for a stateless stream and a handler that is not idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch_once(
            target, checkpoint, batch_id, lambda revision: handler(revision, batch_df)
        )

    return stream_writer(df, checkpoint, interval).foreachBatch(process_batch).start()


def apply_batch_once(
    target: VersionedTable,
    checkpoint: str,
    batch_id: int,
    apply_fn: Callable[[Revision], object],
) -> None:
    """Commit a batch's changes together with its id, skipping a retry of the last committed one."""
    progress_key = f"last batch of {checkpoint}"
    with target.revise() as revision:
        if revision.progress.get(progress_key) != batch_id:
            apply_fn(revision)
            revision.progress[progress_key] = batch_id


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it when the context exits."""
    try:
        yield query
    finally:
        query.stop()
