"""Queries that run each corpus operator with production settings on a full data directory table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, sha2

from ringtally.llm.bpe import BytePairTokenizer, encode_and_decode
from ringtally.llm.embedding_dedup import find_similar_vectors
from ringtally.llm.html_text import extract_text
from ringtally.llm.language import identify_languages, train_text_model
from ringtally.llm.line_dedup import dedup_lines
from ringtally.llm.mixing import cyclic_weights, plan_mix
from ringtally.llm.near_dedup import find_near_duplicates
from ringtally.llm.pseudo_likelihood import score_documents, train_masked_model
from ringtally.llm.quality import evaluate_document_quality
from ringtally.llm.tables import read_documents, read_embeddings, read_pages
from ringtally.session import new_work_path


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard similarity threshold of 0.85."""
    return find_near_duplicates(read_documents(spark, data_dir), threshold=0.85).drop(
        "row_key"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster within its label, at a cosine threshold of 0.93."""
    return find_similar_vectors(read_embeddings(spark, data_dir))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the labelled documents."""
    model = train_text_model(read_documents(spark, data_dir))
    return identify_languages(extract_text(read_pages(spark, data_dir)), model)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    return tokenize_and_check(read_documents(spark, data_dir)).drop("token_ids")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a model trained on the whole corpus."""
    docs = read_documents(spark, data_dir)
    return score_documents(docs, train_masked_model(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan for a mix of 150% of the corpus, capped at two epochs."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, cyclic_weights(docs)).drop("row_key")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    return extract_text(read_pages(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is kept, and the quality signals it failed."""
    results = evaluate_document_quality(read_documents(spark, data_dir)).drop("row_key")
    return results.withColumn("failed_signals", array_join("failed_signals", ","))


def tokenize_and_check(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each document's packed ``token_ids``, with digests of the IDs and the decoded text.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = BytePairTokenizer.from_file(path)
    return encode_and_decode(docs, tokenizer).select(
        "doc_id",
        expr("length(token_ids) div 4 AS n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
