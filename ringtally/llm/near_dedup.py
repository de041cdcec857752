"""Detect near-duplicate documents with circulant MinHash (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation per signature coordinate. C-MinHash needs only two: the first
permutes the shingles, and the second, shifted by one position per coordinate, produces the whole
signature. All coordinates of a shingle are therefore one contiguous slice of a lookup table. The
signature is split into LSH bands, and documents that share a band are verified against their full
shingle sets.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
)

from ringtally.llm.batches import Words, map_texts, window_hashes
from ringtally.llm.columns import (
    WORD_PATTERN,
    join_decisions,
    let,
    document_sort_key,
    row_key,
    sanitize_text,
)
from ringtally.llm.linking import Similarity, find_duplicate_clusters
from ringtally.llm.staging import broadcast_if_small, materialize, workspace

HASH_UNIVERSE_SIZE = 1 << 20
_ROW_KEY_COLUMNS = ["text"]
_SHINGLE_BATCH_SIZE = 1024
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    rows: int = 6,
    false_negative_rate: float = 1e-5,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the cluster's ``component_id`` and ``kept`` for each row.

    Reads ``doc_id`` and ``text``. Each document is represented as a set of word n-grams of length
    ``shingle_size``, with A-Z lowercased; a shorter document is a single shingle. Documents whose
    Jaccard similarity is at least ``threshold`` are linked, and each cluster is identified by its
    smallest ``doc_id``, which is kept. The number of bands, each of ``rows`` coordinates, is chosen
    so that a pair at the threshold is missed with probability at most ``false_negative_rate``.

    Null texts and texts without words never match. Null IDs sort last. Rows with the same ID and
    text are treated as one document, and each receives its result.
    """
    similarity = Similarity(partial(_shingles, width=shingle_size), threshold)
    num_bands = math.ceil(
        math.log(false_negative_rate)
        / math.log(max(1 - threshold**rows, false_negative_rate))
    )

    def fetch_texts(candidates: DataFrame) -> DataFrame:
        candidate_keys = candidates.select("node", "place.doc_id", "place.row_key")
        matched = join_decisions(docs, candidate_keys, _ROW_KEY_COLUMNS, "inner")
        return matched.select("node", "doc.text").distinct()

    with workspace(docs.sparkSession, "near-dedup") as materialize_temp:
        signatures = materialize_temp(
            _compute_minhash_bands(docs, shingle_size, num_bands, rows, seed)
        )
        distinct_sets = (
            signatures.filter("n_shingles > 0")
            .groupBy("set_hash")
            .agg(
                F.min(document_sort_key()).alias("place"),
                count("*").alias("copies"),
                first("bands").alias("bands"),
            )
        )
        nodes = materialize_temp(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )
        cluster_members = broadcast_if_small(
            find_duplicate_clusters(nodes, fetch_texts, similarity, materialize_temp)
        )
        duplicates = nodes.join(cluster_members, "node", "left").filter(
            "copies > 1 OR leader IS NOT NULL"
        )
        canonical_keys = materialize_temp(
            duplicates.select("set_hash", coalesce("leader", "place").alias("leader"))
        )
        canonical_key = coalesce("leader", document_sort_key())
        result = signatures.join(
            broadcast_if_small(canonical_keys), "set_hash", "left"
        ).select(
            "doc_id",
            "n_shingles",
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == document_sort_key()).alias("kept"),
            "row_key",
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row of ``docs`` per `find_near_duplicates` cluster, even if that row is repeated."""
    row_counts = (
        find_near_duplicates(docs, **options)
        .groupBy("doc_id", "row_key", "kept")
        .count()
    )
    duplicates = materialize(
        row_counts.filter("NOT kept OR count > 1"), "dropped-duplicates"
    )
    repeated_rows = join_decisions(
        docs, duplicates.filter("kept"), _ROW_KEY_COLUMNS, "inner"
    )
    deduplicated = repeated_rows.dropDuplicates(["doc_id", "row_key"]).select("doc.*")
    return (
        join_decisions(docs, duplicates, _ROW_KEY_COLUMNS, "left_anti")
        .select("doc.*")
        .union(deduplicated)
    )


def generate_permutations(seed: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate two permutations of the integers below `HASH_UNIVERSE_SIZE`.

    The second is extended cyclically to allow ``length`` shifts.
    """
    rng = np.random.default_rng(seed)
    initial_perm, circulant_perm = (
        rng.permutation(HASH_UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
    )
    return initial_perm, np.resize(circulant_perm, HASH_UNIVERSE_SIZE + length - 1)


def circulant_signature(
    shingles: np.ndarray, initial_perm: np.ndarray, circulant_perm: np.ndarray
) -> np.ndarray:
    """Compute the C-MinHash signature of a set of shingle hashes.

    Coordinate ``k`` is the minimum of ``circulant_perm[initial_perm[s] + k]`` over the hashes ``s``.
    """
    shifts = np.lib.stride_tricks.sliding_window_view(
        circulant_perm, len(circulant_perm) - HASH_UNIVERSE_SIZE + 1
    )
    indices = initial_perm[shingles % HASH_UNIVERSE_SIZE]
    signature = np.full(shifts.shape[1], HASH_UNIVERSE_SIZE, np.int32)
    for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
        batch_min = shifts[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0)
        np.minimum(signature, batch_min, out=signature)
    return signature


def _compute_minhash_bands(
    docs: DataFrame, width: int, num_bands: int, rows: int, seed: int
) -> DataFrame:
    """Return the size, 128-bit hash and LSH band keys of each document's shingle set."""
    permutations = docs.sparkSession.sparkContext.broadcast(
        generate_permutations(seed, num_bands * rows)
    )
    multipliers = (
        np.random.default_rng(seed).integers(1 << 62, size=(num_bands, rows)) * 2 + 1
    )

    def hash_batch(texts: pa.Array) -> list:
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.per_text(words.hashes()[words.codes])
        shingle_sets = [
            _sorted_unique(window_hashes(hashes, min(width, max(len(hashes), 1))))
            for hashes in word_hashes
        ]
        signatures = np.array(
            [
                circulant_signature(shingles, *permutations.value)
                for shingles in shingle_sets
            ]
        )
        band_keys = ((signatures.reshape(-1, num_bands, rows) + 1) * multipliers).sum(
            axis=2
        )
        return [
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            list(band_keys),
        ]

    schema = "n_shingles long, set_hash binary, bands array<long>"
    return map_texts(docs, ["doc_id", row_key(_ROW_KEY_COLUMNS)], hash_batch, schema)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _shingles(text: Column, width: int) -> Column:
    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start, width))
        )

    lowercased = translate(
        sanitize_text(text), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return let(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0), build_ngrams)
