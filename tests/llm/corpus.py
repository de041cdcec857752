"""Synthetic text and tables for tests, plus reference implementations of several operators."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row_key",
    "node",
    "kept",
    "size",
    "count",
    "copies",
    "line",
    "blob",
    "host",
)
ENGLISH_SYLLABLES = (
    "th er on an re he in ed nd ha at en es of or nt ea ti to it".split()
)
GERMAN_SYLLABLES = "sch ein ung ich ber ver gen ü ö ä keit zu ie au pf tz".split()
SPANISH_SYLLABLES = "ción os as que ll ñ ez rr ado ja ó í ue mi co ga".split()


class TextGenerator:
    """Seeded generator of synthetic words and text."""

    def __init__(self, seed: int, syllables: Sequence[str] = ENGLISH_SYLLABLES):
        self.random = random.Random(seed)
        self._syllables = syllables

    def word(self, syllables: int | None = None) -> str:
        num_syllables = syllables or self.random.randint(1, 4)
        return "".join(self.random.choices(self._syllables, k=num_syllables))

    def text(self, num_words: int, syllables: int | None = None) -> str:
        return " ".join(self.word(syllables) for _ in range(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.word(4)
        return " ".join(words)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(id, text[, lang[, source]])`` rows, plus conflicting columns."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    docs = table(
        spark,
        padded_rows,
        doc_id="int64",
        text="string",
        lang="string",
        source="string",
    )
    return docs.withColumn("n_chars", length("text").cast("long"))


def table(spark: SparkSession, rows: Sequence[tuple], **column_types) -> DataFrame:
    """Build a three-partition DataFrame with the given Arrow types, plus conflicting columns."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x"))
    return (
        spark.createDataFrame(arrow_table)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[int]:
    """Return the smallest index in each item's connected component, by comparing all pairs."""
    roots = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if roots[i] != roots[j] and is_linked(items[i], items[j]):
            low, high = sorted([roots[i], roots[j]])
            roots = [low if root == high else root for root in roots]
    return roots


def meets_jaccard_threshold(left: set, right: set, threshold_percent: int) -> bool:
    intersection_size = len(left & right)
    return intersection_size > 0 and 100 * intersection_size >= threshold_percent * (
        len(left) + len(right) - intersection_size
    )


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
