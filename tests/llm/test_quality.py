"""Tests for document quality filtering. All low-quality texts in this file are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from ringtally.llm import quantile_sketch, queries
from ringtally.llm.quality import evaluate_document_quality, drop_low_quality_documents
from ringtally.llm.tables import read_documents
from tests.llm.corpus import TextGenerator, documents, table, split_words


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def generate_text_with_symbols(generator):
    return " ".join(
        word + "#" * (generator.random.random() < 0.5)
        for word in generator.text(100).split()
    )


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(1)
    text_factories = {
        ("en", "web"): lambda: generator.text(100),
        ("en", "news"): lambda: generator.text(100),
        ("en", None): lambda: generator.text(100),
        ("en", "books"): lambda: generator.text(100),
        ("en", "code"): lambda: generate_text_with_symbols(generator),
        ("de", "web"): lambda: generator.text(100, syllables=6),
    }
    baseline_rows = [
        (0, make_text(), *group)
        for group, make_text in text_factories.items()
        for _ in range(40)
    ]
    return [
        *baseline_rows,
        (1, generate_text_with_symbols(generator), "en", "web"),
        (2, generator.text(100, syllables=6), "en", None),
        (3, generator.text(100), "de", "web"),
        (4, generator.text(100).upper(), "en", "news"),
        (
            5,
            " ".join(f"{word} {word}" for word in generator.text(50).split()),
            "en",
            "web",
        ),
        (6, generator.text(100, syllables=6), "de", "small source"),
        (7, generator.text(100), "de", "small source"),
        (8, generate_text_with_symbols(generator), None, "small language"),
        (9, None, None, None),
        (10, "", "en", "web"),
        (11, "a b\n\n \n\n \na b\r\na b\n😀\xa0<é>\x1c", "en", "web"),
        (12, "x " * 7 + generator.text(28, syllables=3), "en", "web"),
        (13, "x " * 7 + generator.text(27, syllables=3), "en", "web"),
        *[(None, generator.text(60_000), "en", "web")] * 2,
    ]


@pytest.fixture(scope="module")
def verdicts(spark, rows):
    return evaluate_document_quality(documents(spark, rows)).collect()


def test_counts_match_reference_implementation(rows, verdicts):
    expected = Counter(
        (doc_id, *compute_reference_counts(text)) for doc_id, text, *_ in rows
    )
    assert Counter(row[:7] for row in verdicts) == expected


def test_thresholds_fall_back_from_group_to_language_to_corpus(verdicts):
    rejected = {
        r.doc_id: r.failed_signals for r in verdicts if not r.kept and not r.base_failed
    }
    assert rejected == {
        1: ["symbols"],
        2: ["word_length"],
        3: ["word_length"],
        4: ["upper_case"],
        5: ["doubled_words"],
        7: ["word_length"],
        8: ["symbols"],
    }
    assert {row.doc_id for row in verdicts if row.base_failed and not row.kept} == {
        9,
        10,
        11,
        13,
    }


def test_filter_returns_passing_rows_unchanged(spark, rows):
    docs_df = documents(spark, [*rows, (0, "too short")])
    filtered_df = drop_low_quality_documents(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = Counter(row for row in rows if row[0] in (0, 6, 12, None))
    assert Counter(row[:4] for row in filtered_df.collect()) == expected


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.random.default_rng(0).lognormal(0, 2, 3000)
    rows = table(
        spark, [(n % 7, x) for n, x in enumerate(values)], part="int8", x="float64"
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(rows, ["doc", "part"], "x"), ["doc"]
    )
    probabilities = {"low": 0.01, "middle": 0.5, "top": 1.0}

    (actual,) = quantile_sketch.quantiles(merged_df, ["doc"], probabilities).collect()

    expected = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert actual[2:] == pytest.approx(expected, rel=quantile_sketch.RELATIVE_ERROR)


def test_query_matches_reference_counts_and_sample_labels(spark, sample_dir):
    result = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc in read_documents(spark, sample_dir).collect():
        assert result[doc.doc_id][1:7] == compute_reference_counts(doc.text)
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    eligible_labels = [
        label for label in labels if not result[label.doc_id].base_failed
    ]
    assert (
        np.mean(
            [result[label.doc_id].kept == label.quality for label in eligible_labels]
        )
        >= 0.98
    )
