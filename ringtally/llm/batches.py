"""Vectorized NumPy text processing in Spark tasks, using size-bounded Arrow batches."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringtally.llm.columns import sanitize_text

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 4 << 20
# Spark ends a batch after the row that exceeds this size, so most batches fit in a single slice.
_BATCH_BYTES = 2 << 20

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_texts(
    df: DataFrame,
    keep_columns: Sequence[str | Column],
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    text: str = "text",
) -> DataFrame:
    """Apply ``func`` to batches of texts and return ``keep_columns`` plus its output columns.

    ``output_ddl`` is the schema of those output columns. Null texts are passed as empty strings.
    """
    limit_arrow_batch_size(df.sparkSession)
    projected_df = df.select(*keep_columns, sanitize_text(text).alias("text"))
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            result = batch.drop_columns("text")
            for field, values in zip(arrow_schema, func(batch["text"]), strict=True):
                result = result.append_column(field, pa.array(values, field.type))
            yield result
        pa.default_memory_pool().release_unused()

    return projected_df.mapInArrow(
        process_batches,
        StructType(projected_df.schema.fields[:-1] + output_schema.fields),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set `ARROW_BATCH_BYTES` to a small default unless the session already configures it.

    Executors and their reused Python workers retain off-heap buffers as large as the largest
    batch.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, _BATCH_BYTES)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with a few megabytes of ``text`` each."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _SLICE_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
        ):
            yield batch.slice(start, end - start)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to an object array of UTF-8 ``bytes``."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, deterministic across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary)), np.uint64
        )

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split a flat array of per-word values into one array per text."""
        return [values[start:end] for start, end in pairwise(self.offsets.tolist())]

    def totals(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum a count or flag, given per vocabulary entry, over the words of each text."""
        word_values = vocab_values.to_numpy(zero_copy_only=False)[self.codes]
        return np.diff(lengths_to_offsets(word_values)[self.offsets])


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of ``width`` consecutive words."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_windows]
    for offset in range(1, width):
        hashes = (hashes ^ (hashes >> 29)) * 0xBF58476D1CE4E5B9 + word_hashes[
            offset : offset + num_windows
        ]
    return hashes
