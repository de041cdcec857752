"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    posterior(l) ~ P(text | l) * P(declared language | l) * P(l | suffix, domain, host)

The text model is naive Bayes over byte trigrams. The other two factors are estimated from the crawl
itself, using each page's text-based language probabilities as a soft vote. The votes give the
reliability of language declarations and a hierarchical prior: each host is smoothed towards its
domain, the domain towards its suffix (TLD), and the suffix towards the whole crawl. Estimates are
leave-one-out, so they exclude the page's own vote. As a result, the text model dominates for long
texts, while short and empty texts fall back on the declaration and the prior.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    transform,
    when,
    zip_with,
)

from ringtally.llm.batches import as_bytes, map_texts, slice_batches
from ringtally.llm.columns import let, sum_arrays, sanitize_text
from ringtally.llm.staging import broadcast_if_small, materialize

# Country-code TLDs, keyed by the majority language of their pages.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
# Priors assumed before any votes from the crawl are counted.
_COUNTRY_ODDS = 20.0
_DECLARATION_ACCURACY = 0.9

_NGRAM_ORDER = 3
_BUCKET_BITS = 16
_SMOOTHING_FRACTION = 0.01
# Non-letter ASCII characters carry no language signal, so treat them as word separators.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.0-9][^.]*))$"
)


@dataclass(frozen=True)
class TextModel:
    """The log-probability of each trigram bucket (rows) in each language (columns)."""

    languages: tuple[str, ...]
    log_probs: np.ndarray


def train_text_model(docs: DataFrame, max_languages: int = 256) -> TextModel:
    """Train a naive Bayes trigram model on the ``text`` of rows with a non-null ``lang``.

    The model uses 256 KB per language. Raises ``ValueError`` if there are more than
    ``max_languages`` distinct labels, which suggests that the column does not hold language codes.
    """
    labelled_docs = docs.filter(isnotnull("lang")).select(
        "lang", sanitize_text("text").alias("text")
    )
    labels = labelled_docs.select("lang").distinct().limit(max_languages + 1).collect()
    if len(labels) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    languages = tuple(sorted(row.lang for row in labels))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((1 << _BUCKET_BITS, len(languages)), np.int64)
        for batch in slice_batches(batches):
            for language in batch["lang"].unique():
                trigrams = _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                bucket_counts = np.bincount(
                    np.concatenate(trigrams), minlength=len(totals)
                )
                totals[:, languages.index(language.as_py())] += bucket_counts
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_cells, "count": totals.flat[nonzero_cells]}
        )

    partition_counts = labelled_docs.mapInArrow(count_trigrams, "cell long, count long")
    total_counts = (
        partition_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((1 << _BUCKET_BITS, len(languages)))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    # Unseen trigrams get the same probability in every language, so they do not bias the result.
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    smoothed_probs = (
        1 - _SMOOTHING_FRACTION
    ) * frequencies + _SMOOTHING_FRACTION / len(counts)
    return TextModel(languages, np.log(smoothed_probs).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Return each page's most probable ``lang``, its ``confidence`` and per-signal predictions.

    Reads ``page_id``, ``url``, ``text`` and ``declared_lang``, as produced by `extract_text`. Each
    level of the prior weights its parent level with a pseudo-count of ``smoothing`` pages. Null or
    unusable signals are ignored, so a page with no signal gets the crawl's most common language.
    Ties are broken alphabetically, and duplicate rows each contribute a vote. A model with no
    languages yields null predictions.
    """
    if not model.languages:
        placeholder_model = TextModel(
            (None,), np.zeros((1 << _BUCKET_BITS, 1), np.float32)
        )
        result = identify_languages(pages, placeholder_model, smoothing)
        return result.withColumn("confidence", lit(None).cast("double"))

    num_languages = len(model.languages)
    evidence = materialize(_extract_page_evidence(pages, model), "language-evidence")
    votes_by_declared = (
        evidence.groupBy("declared").agg(sum_arrays("vote", num_languages)).collect()
    )
    declaration_votes = np.zeros((num_languages + 1, num_languages))
    for declared, votes in votes_by_declared:
        declaration_votes[declared] = votes
    crawl_votes = _leave_one_out_votes(lit(declaration_votes.sum(axis=0).tolist()))

    prior = _smooth_votes(
        crawl_votes, lit([1 / num_languages] * num_languages), smoothing
    )
    prior = _normalise(_elementwise_product(prior, _country_odds(model.languages)))
    for level in ("suffix_votes", "domain_votes", "host_votes"):
        prior = _smooth_votes(_leave_one_out_votes(col(level)), prior, smoothing)
    markup_likelihood = _declaration_likelihood(
        declaration_votes, crawl_votes, smoothing
    )
    host_votes = broadcast_if_small(
        materialize(_aggregate_host_votes(evidence, num_languages), "host-votes")
    )
    scored = evidence.join(host_votes, "host").withColumn("prior", prior)
    scored = scored.withColumn(
        "joint",
        _elementwise_product(
            _elementwise_product(col("likelihood"), markup_likelihood), "prior"
        ),
    )

    language_codes = lit(list(model.languages)).cast("array<string>")

    def argmax_language(scores_col: str) -> Column:
        return language_codes[array_position(scores_col, array_max(scores_col)) - 1]

    return scored.select(
        "page_id",
        argmax_language("joint").alias("lang"),
        (array_max("joint") / _array_sum(col("joint"))).alias("confidence"),
        when(col("has_text"), argmax_language("likelihood")).alias("text_lang"),
        "declared_lang",
        argmax_language("prior").alias("host_lang"),
        nullif("host", lit("")).alias("host"),
    )


def _extract_page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's text likelihood, vote, host and declared language.

    ``declared`` is the 1-based index into the model's languages, or 0 if missing or unknown.
    """
    log_probs = pages.sparkSession.sparkContext.broadcast(model.log_probs)

    def score_texts(texts: pa.Array) -> list:
        trigrams = _hash_trigrams(texts)
        # Trigrams overlap, so divide by the n-gram order to count each byte only once.
        scores = (
            np.array([np.ones(len(t)) @ log_probs.value.take(t, 0) for t in trigrams])
            / _NGRAM_ORDER
        )
        likelihood = np.exp(scores - scores.max(axis=1, keepdims=True))
        likelihood /= likelihood.sum(axis=1, keepdims=True)
        has_text = np.array([len(buckets) > 0 for buckets in trigrams])
        return [list(likelihood), list(likelihood * has_text[:, None]), has_text]

    added_schema = "likelihood array<double>, vote array<double>, has_text boolean"
    scored = map_texts(
        pages, ["page_id", "url", "declared_lang"], score_texts, added_schema
    )
    declared_code = regexp_extract(lower("declared_lang"), r"^\s*([a-z]+)", 1)
    declared_index = array_position(
        lit(list(model.languages)).cast("array<string>"), declared_code
    )
    host = regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1)
    return scored.withColumns(
        {"host": host, "declared": coalesce(declared_index, lit(0))}
    ).drop("url")


def _aggregate_host_votes(evidence: DataFrame, num_languages: int) -> DataFrame:
    """Return each host's suffix and its vote totals at the host, domain and suffix levels."""
    hosts = evidence.groupBy("host").agg(
        sum_arrays("vote", num_languages).alias("host_votes")
    )
    domain = coalesce(
        nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit("")), "host"
    )
    suffix = regexp_extract("host", r"\.([^.0-9][^.]*)$", 1)
    # Pages without a host are unrelated to each other, so do not pool their votes.
    votes = when(col("host") != "", col("host_votes")).otherwise(
        lit([0.0] * num_languages)
    )
    hosts = hosts.withColumns({"domain": domain, "suffix": suffix, "host_votes": votes})
    result = hosts = materialize(hosts, "hosts")
    for level in ("domain", "suffix"):
        totals = hosts.groupBy(level).agg(
            sum_arrays("host_votes", num_languages).alias(f"{level}_votes")
        )
        result = result.join(materialize(totals, f"{level}-votes"), level)
    return result.drop("domain")


def _declaration_likelihood(
    declaration_votes: np.ndarray, crawl_votes: Column, smoothing: float
) -> Column:
    """Estimate P(this page's declared language | l) for each language l."""
    num_languages = declaration_votes.shape[1]
    matching_votes = _leave_one_out_votes(
        F.slice(
            lit(declaration_votes.ravel()),
            col("declared") * num_languages + 1,
            num_languages,
        )
    )

    def add_pseudo_count(votes: Column, index: Column) -> Column:
        is_declared = col("declared") == index + 1
        error_prob = (1 - _DECLARATION_ACCURACY) / max(num_languages - 1, 1)
        return votes + smoothing * when(is_declared, _DECLARATION_ACCURACY).otherwise(
            error_prob
        )

    likelihood = zip_with(
        transform(matching_votes, add_pseudo_count),
        crawl_votes,
        lambda a, b: a / (b + smoothing),
    )
    return when(col("declared") > 0, likelihood).otherwise(lit([1.0] * num_languages))


def _country_odds(languages: tuple[str, ...]) -> Column:
    suffix_matches = (
        col("suffix").isin(*COUNTRY_SUFFIXES.get(language, ()))
        for language in languages
    )
    return F.array(
        *(when(is_match, _COUNTRY_ODDS).otherwise(1.0) for is_match in suffix_matches)
    )


def _leave_one_out_votes(votes: Column) -> Column:
    return zip_with(
        votes, "vote", lambda total, page_vote: greatest(total - page_vote, lit(0.0))
    )


def _smooth_votes(votes: Column, parent_prior: Column, smoothing: float) -> Column:
    return _normalise(
        zip_with(votes, parent_prior, lambda vote, prob: vote + smoothing * prob)
    )


def _elementwise_product(left: Column, right: Column | str) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalise(values: Column) -> Column:
    def divide_by_sum(array: Column) -> Column:
        return let(
            _array_sum(array),
            lambda total: transform(array, lambda value: value / total),
        )

    return let(values, divide_by_sum)


def _hash_trigrams(texts: pa.Array) -> list[np.ndarray]:
    """Hash each text's lowercase byte trigrams into buckets, keeping those centred on a letter."""
    result = []
    for text in as_bytes(pc.utf8_lower(texts)):
        codes = np.frombuffer(
            b" %b " % text.translate(_LETTERS_ONLY_TABLE), np.uint8
        ).astype(np.uint32)
        trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[codes[1:-1] != 32]
        result.append(trigrams * 0x9E3779B1 >> (32 - _BUCKET_BITS))
    return result
