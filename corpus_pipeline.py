"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes the session, the previous stage's output and the data directory. Its result is
written to shared storage as Parquet and read back, so losing an executor only requires
recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ringtally.llm.line_dedup import drop_repeated_lines
from ringtally.llm.mixing import cyclic_weights, mix_documents
from ringtally.llm.near_dedup import drop_near_duplicates
from ringtally.llm.quality import drop_low_quality_documents
from ringtally.llm.queries import tokenize_and_check
from ringtally.llm.staging import materialize
from ringtally.llm.tables import read_documents


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, unchanged. Drop null and very short texts."""
    return drop_low_quality_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen lines, drop documents left empty and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster, and all documents with no words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mix weights, keeping its id."""
    return mix_documents(docs, cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and their digests for each row. Null text yields no tokens."""
    return tokenize_and_check(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory. Empty input yields an empty result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
