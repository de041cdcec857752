"""Corpus-wide exact and near-duplicate line removal, using only built-in Spark functions.

Exact duplicates are merged first. Each distinct line then gets a MinHash signature of its character
shingles, lines that share an LSH band are verified on their full shingle sets, and only the first
occurrence in each connected component is kept.

The signature uses one-permutation hashing (Li et al., 2012): each shingle is hashed once and
assigned to one bin, so a character costs one hash instead of one per signature coordinate. Empty
bins are densified from the other bins, each in its own fixed random order (Shrivastava, 2017). All
shingles are hashed, so the signature depends only on a line's shingle set, regardless of its length
or repeated content.
"""

import random
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ringtally.llm.columns import (
    WORD_PATTERN,
    fingerprint,
    join_decisions,
    let,
    document_sort_key,
    row_key,
    sanitize_text,
)
from ringtally.llm.linking import Similarity, find_duplicate_clusters
from ringtally.llm.staging import (
    MaterializeFn,
    broadcast_if_small,
    materialize,
    workspace,
)

_ROW_KEY_COLUMNS = ["text"]
# Indexing a Spark string by character is O(n), whereas indexing UTF-32 bytes is O(1).
_BYTES_PER_CHAR = 4


def dedup_lines(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_removed`` per row.

    Reads ``doc_id`` and ``text``, and accepts the options of `kept_lines`. Lines are split on
    ``\\n``. Blank lines (those with no words) are neither counted nor removed. Null text stays null.
    Rows with the same ID and text are treated as one document, and each gets the same result.
    """
    return _rewrite_documents(docs, **options).select(
        "doc.doc_id", "text", "n_lines", "n_removed"
    )


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Apply `dedup_lines` to the text of ``docs``, dropping documents that lose every line."""
    is_blank = ~_has_word(sanitize_text("doc.text"))
    retained_docs = _rewrite_documents(docs, **options).filter(
        isnotnull("kept") | is_blank
    )
    return retained_docs.select(
        col("doc").withField("text", col("text")).alias("doc")
    ).select("doc.*")


def kept_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 8,
    bands: int = 10,
    rows: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and the 0-based line numbers ``kept`` in each document.

    Lines are compared as sets of shingles of ``shingle_chars`` code points; a shorter line is a
    single shingle. Each cluster keeps the line with the lowest ``doc_id`` (nulls last), then the
    lowest line number. Lines with similarity ``s`` share a band with probability of about
    ``1 - (1 - s**rows)**bands``: by default 0.995 at the threshold and 0.99998 at 0.9. Lines with
    fewer than about 25 shingles fill few bins, so their recall at the threshold is about 0.992.
    """
    similarity = Similarity(partial(_shingle_hashes, width=shingle_chars), threshold)
    with workspace(docs.sparkSession, "line-dedup") as save:
        nodes = save(
            _compute_lsh_bands(_distinct_lines(docs), shingle_chars, bands, rows)
        )
        duplicates = find_duplicate_clusters(
            nodes, partial(_fetch_lines, docs, save), similarity, save
        )
        representatives = nodes.join(
            broadcast_if_small(duplicates.select("node")), "node", "left_anti"
        )
        by_document = representatives.select("place.*").groupBy("doc_id", "row_key")
        return materialize(
            by_document.agg(collect_list("line_no").alias("kept")), "kept-lines"
        )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return distinct non-blank lines with their first position (``place``) and count (``copies``)."""
    # Explode forces one hash per document; codegen would otherwise defer it and rehash per line.
    keyed_docs = docs.select(
        "doc_id", explode(array(row_key(_ROW_KEY_COLUMNS))).alias("row_key"), "text"
    )
    lines = keyed_docs.select(
        "doc_id", "row_key", posexplode(_lines("text")).alias("line_no", "line")
    )
    return (
        lines.filter(_has_word(col("line")))
        .groupBy(*fingerprint("line"))
        .agg(
            F.min(document_sort_key("line_no")).alias("place"),
            count("*").alias("copies"),
            first("line").alias("line"),
        )
    )


def _compute_lsh_bands(
    lines: DataFrame, width: int, bands: int, rows: int
) -> DataFrame:
    """Replace each line with its LSH band keys.

    Shingles are grouped by the lines' existing partition key, so they stream through generated code
    into the min aggregates without being materialized or shuffled.
    """
    encoded_lines = lines.select(
        "high", "low", "copies", "place.*", _encode_utf32(col("line")).alias("chars")
    )
    shingles = _binned_shingles(encoded_lines, width, bands * rows)
    bin_minima_sql = ", ".join(
        f"min(hash) FILTER (WHERE bin = {n})" for n in range(bands * rows)
    )
    passthrough_cols = ("copies", "doc_id", "row_key", "line_no")
    signatures = shingles.groupBy("high", "low").agg(
        expr(f"array({bin_minima_sql}) AS minima"),
        *(
            expr(f"min({name}) FILTER (WHERE start = 1) AS {name}")
            for name in passthrough_cols
        ),
    )

    def build_minhash_sql(band: int, row: int) -> str:
        bin_index = row * bands + band
        fallback_bins = [i for i in range(bands * rows) if i != bin_index]
        random.Random(bin_index).shuffle(fallback_bins)
        return (
            f"coalesce({', '.join(f'bins[{i}]' for i in (bin_index, *fallback_bins))})"
        )

    def build_band_key_sql(band: int) -> str:
        return f"xxhash64({band}, {', '.join(build_minhash_sql(band, row) for row in range(rows))})"

    # Wrap this large expression in a lambda to keep the generated code within the JIT size limit.
    band_keys_sql = f"transform(array(minima), bins -> array({', '.join(map(build_band_key_sql, range(bands)))}))[0]"
    nodes = signatures.withColumn("node", monotonically_increasing_id())
    sort_key = document_sort_key("line_no").alias("place")
    return nodes.select("node", sort_key, "copies", expr(band_keys_sql).alias("bands"))


def _binned_shingles(lines: DataFrame, width: int, num_bins: int) -> DataFrame:
    """Explode lines into one row per shingle, with its ``start`` offset, ``hash`` and ``bin``."""
    chars = col("chars")
    exploded = lines.select("*", explode(_shingle_offsets(chars, width)).alias("start"))
    hashed = exploded.withColumn(
        "hash", F.hash(_shingle_at(chars, col("start"), width))
    )
    return hashed.withColumn("bin", pmod("hash", lit(num_bins)))


def _fetch_lines(
    docs: DataFrame, save: MaterializeFn, suspects: DataFrame
) -> DataFrame:
    line_refs = collect_list(struct("node", "line_no"))
    by_document = suspects.select("node", "place.*").groupBy("doc_id", "row_key")
    requested_lines = save(
        by_document.agg(*(line_refs[name].alias(name) for name in ("node", "line_no")))
    )

    def select_lines(lines: Column) -> Column:
        return zip_with(
            "node", "line_no", lambda node, line_no: struct(node, lines[line_no])
        )

    matched_docs = join_decisions(docs, requested_lines, _ROW_KEY_COLUMNS, "inner")
    return (
        matched_docs.select(inline(let(_lines("doc.text"), select_lines)))
        .toDF("node", "text")
        .distinct()
    )


def _rewrite_documents(docs: DataFrame, **options) -> DataFrame:
    joined = join_decisions(docs, kept_lines(docs, **options), _ROW_KEY_COLUMNS, "left")
    with_lines = joined.select("doc", "kept", _lines("doc.text").alias("lines"))
    blank_line_nos = transform(
        "lines", lambda line, line_no: when(~_has_word(line), line_no)
    )
    with_blanks = with_lines.withColumn("blank", array_compact(blank_line_nos))
    output_line_nos = sort_array(concat("blank", coalesce("kept", array())))
    text = array_join(
        transform(output_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    return with_blanks.select(
        "doc",
        "kept",
        text.alias("text"),
        zeroifnull(array_size("lines") - array_size("blank"))
        .cast("long")
        .alias("n_lines"),
        zeroifnull(array_size("lines") - array_size(output_line_nos))
        .cast("long")
        .alias("n_removed"),
    )


def _lines(text_col: str) -> Column:
    return split(make_valid_utf8(text_col), "\n")


def _has_word(text: Column) -> Column:
    """Check whether the text contains a word.

    Most texts start with a word, so a cheap string comparison usually short-circuits the regex.
    """
    return (text >= "!") | text.rlike(WORD_PATTERN)


def _encode_utf32(line: Column) -> Column:
    return encode(line, "UTF-32")


def _shingle_offsets(chars: Column, width: int) -> Column:
    last_offset = greatest(length(chars) - width * _BYTES_PER_CHAR, lit(0)) + 1
    return sequence(lit(1), last_offset, lit(_BYTES_PER_CHAR))


def _shingle_at(chars: Column, start: Column, width: int) -> Column:
    return substring(chars, start, width * _BYTES_PER_CHAR)


def _shingle_hashes(line: Column, width: int) -> Column:
    """Return a 64-bit hash of each shingle. About 1 in 1e13 line pairs has a hash collision."""

    def hash_shingles(chars: Column) -> Column:
        offsets = _shingle_offsets(chars, width)
        return transform(
            offsets, lambda start: xxhash64(_shingle_at(chars, start, width))
        )

    return let(_encode_utf32(line), hash_shingles)
