"""Document quality filters with adaptive thresholds per language and source.

Document statistics are computed in one pass and summarised in quantile sketches per language and
source. A document is rejected if any signal is far outside the interquartile range (IQR) of its
group. Long German words or the symbols in a programming forum are therefore not penalised, and a
clean group loses no documents, unlike with a fixed percentile cutoff. For the same reason, a defect
shared by more than a quarter of a source's documents is treated as normal for that source.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    size,
    struct,
    try_divide,
    when,
)

from ringtally.llm import quantile_sketch
from ringtally.llm.batches import Words, as_bytes, map_texts, window_hashes
from ringtally.llm.columns import join_decisions, row_key
from ringtally.llm.staging import broadcast_if_small, materialize
from ringtally.operators.joins import join_null_safe

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_REPEAT_WINDOW = 5
_GROUP_COLUMNS = ["lang", "source"]
_ROW_KEY_COLUMNS = ["text", *_GROUP_COLUMNS]
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
    "n_doubled_words",
)


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, flagged when it is too high or, if ``two_sided``, also when too low.

    ``least_margin`` is the minimum gap between a quartile and its threshold, which keeps the
    thresholds from being too tight for low-variance groups.
    """

    name: str
    part: str
    whole: str
    least_margin: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 2.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.1),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.4),
    Signal("upper_case", "n_upper_words", "n_words", 0.3),
    Signal("letterless_words", "n_letterless_words", "n_words", 0.35),
    Signal("doubled_words", "n_doubled_words", "n_words", 0.25),
)


def evaluate_document_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_group_size: int = 30
) -> DataFrame:
    """Return each document's counts, ``base_failed``, ``kept`` and ``failed_signals``.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``. Regardless of its group, a document is
    marked ``base_failed`` and rejected if it has fewer than `MIN_WORDS` words (including null and
    empty texts) or more than `MAX_REPEATED_PERCENT` of its words in repeated n-grams. A null
    language or source forms its own group, thresholds are inclusive, and duplicate rows are each
    counted and evaluated. See `adaptive_thresholds` for the parameters.
    """
    doc_stats = materialize(compute_document_stats(docs), "quality-counts")
    sketches = materialize(sketch_signals(doc_stats), "quality-sketches")
    threshold_columns = (
        F.max(when(col("signal") == signal.name, col(bound))).alias(
            f"{signal.name}_{bound}"
        )
        for signal in SIGNALS
        for bound in ("low", "high")
    )
    thresholds = (
        adaptive_thresholds(sketches, iqr_multiplier, min_group_size)
        .groupBy(*_GROUP_COLUMNS)
        .agg(*threshold_columns)
    )
    thresholds = broadcast_if_small(materialize(thresholds, "quality-thresholds"))
    failures = (
        when(
            ~try_divide(s.part, s.whole).between(
                col(f"{s.name}_low"), col(f"{s.name}_high")
            ),
            s.name,
        )
        for s in SIGNALS
    )
    failed_signals = array_compact(array(*failures))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return join_null_safe(doc_stats, thresholds, _GROUP_COLUMNS, "left").select(
        "doc_id",
        *_COUNT_COLUMNS[:5],
        base_failed.alias("base_failed"),
        (~base_failed & (size(failed_signals) == 0)).alias("kept"),
        failed_signals.alias("failed_signals"),
        "row_key",
    )


def drop_low_quality_documents(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that pass `evaluate_document_quality`, with all their columns."""
    rejected = (
        evaluate_document_quality(docs, **options)
        .filter("NOT kept")
        .select("doc_id", "row_key")
    )
    rejected = materialize(rejected.distinct(), "quality-rejects")
    return join_decisions(docs, rejected, _ROW_KEY_COLUMNS, "left_anti").select("doc.*")


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the quality signals over each document's full text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_repeat_words`` counts
    words covered by 5-grams that occur more than once, and ``n_doubled_words`` counts words equal to
    the previous word.
    """
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return map_texts(
        docs, ["doc_id", *_GROUP_COLUMNS, row_key(_ROW_KEY_COLUMNS)], _count, schema
    )


def sketch_signals(doc_stats: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and ``signal``, mergeable across crawls."""
    ratios = (
        try_divide(signal.part, signal.whole).alias(signal.name) for signal in SIGNALS
    )
    values = doc_stats.select(*_GROUP_COLUMNS, *ratios).unpivot(
        _GROUP_COLUMNS, None, "signal", "value"
    )
    return quantile_sketch.sketch(values, [*_GROUP_COLUMNS, "signal"], "value")


def adaptive_thresholds(
    sketches: DataFrame, iqr_multiplier: float, min_group_size: int
) -> DataFrame:
    """Compute the ``low`` and ``high`` thresholds per language, source and signal.

    Thresholds lie ``iqr_multiplier`` IQRs outside the quartiles. A group with fewer than
    ``min_group_size`` documents falls back to its language's merged sketch, then to the corpus's.
    """

    def compute_quartiles(keys: list[str], name: str, min_count: int) -> DataFrame:
        merged = quantile_sketch.merge(sketches, keys)
        estimates = quantile_sketch.quantiles(merged, keys, {"q1": 0.25, "q3": 0.75})
        reliable_quartiles = when(col("count") >= min_count, struct("q1", "q3"))
        return estimates.select(*keys, reliable_quartiles.alias(name))

    quartiles_by_level = compute_quartiles(
        [*_GROUP_COLUMNS, "signal"], "own", min_group_size
    )
    for keys, name, min_count in (["lang", "signal"], "language", min_group_size), (
        ["signal"],
        "corpus",
        0,
    ):
        quartiles_by_level = join_null_safe(
            quartiles_by_level, compute_quartiles(keys, name, min_count), keys
        )
    quartiles = coalesce("own", "language", "corpus")
    min_margin = coalesce(
        *(when(col("signal") == s.name, s.least_margin) for s in SIGNALS)
    )
    margin = greatest(iqr_multiplier * (quartiles.q3 - quartiles.q1), min_margin)
    is_two_sided = col("signal").isin(
        [signal.name for signal in SIGNALS if signal.two_sided]
    )
    low = when(is_two_sided, quartiles.q1 - margin).otherwise(0.0)
    return quartiles_by_level.select(
        *_GROUP_COLUMNS,
        "signal",
        low.alias("low"),
        (quartiles.q3 + margin).alias("high"),
    )


def _count(texts: pa.Array) -> list:
    words = Words.of(texts)
    vocabulary = words.vocabulary
    hashes_per_doc = words.per_text(words.hashes()[words.codes])
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in as_bytes(texts)
    ]
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": words.totals(pc.utf8_length(vocabulary)),
        "n_symbols": words.totals(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": [
            _count_repeated_ngram_words(hashes) for hashes in hashes_per_doc
        ],
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_upper_words": words.totals(pc.utf8_is_upper(vocabulary)),
        "n_letterless_words": words.totals(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "n_doubled_words": [
            np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in hashes_per_doc
        ],
    }
    return [counts[name] for name in _COUNT_COLUMNS]


def _count_repeated_ngram_words(word_hashes: np.ndarray) -> int:
    ngrams = window_hashes(word_hashes, _REPEAT_WINDOW)
    sorted_ngrams = np.sort(ngrams)
    repeated = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(ngrams, repeated))
    return int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum()) + _REPEAT_WINDOW
