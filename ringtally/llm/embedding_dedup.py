"""Detect near-duplicate embeddings with a pivot-permutation index (Chavez et al., 2008).

A vector's signature is the ranked list of its nearest pivots, which are reference points sampled
from the data. The vector is added to the inverted lists of its first few pivots. Two vectors in a
list are candidates if their signatures share enough pivots, and are verified by exact cosine.

Lists are split into tiles of bounded size, and each tile emits link counts and a spanning forest
instead of pairs. Large duplicate groups skip pairwise comparison: identical vectors are
deduplicated, and all vectors within half the threshold angle of a pivot (its core) are linked by
the triangle inequality.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ringtally.llm.batches import lengths_to_offsets
from ringtally.llm.columns import fingerprint
from ringtally.llm.staging import materialize, workspace
from ringtally.llm.union_find import find_roots
from ringtally.operators.joins import join_null_safe

_INVERTED_LIST_KEY = ["label", "length", "pivot"]
_NO_CORE = -1
_PIVOT_ASSIGNMENT_BATCH_SIZE = 512


@dataclass(frozen=True)
class PivotIndex:
    """Index settings. Raising ``posted`` or lowering ``min_shared`` trades runtime for recall.

    Pivots are chosen from a sample of size twice the square root of the vector count, capped at
    ``max_pivots``. Every vector is indexed.
    """

    threshold: float = 0.93
    described: int = 16
    posted: int = 6
    min_shared: int = 3
    max_pivots: int = 8192
    tile_side: int = 1024
    seed: int = 0


def find_similar_vectors(
    vectors: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Reads ``vec_id``, ``embedding`` and ``label``. Two rows are linked if they have the same non-null
    label, the same dimension, and a double-precision cosine similarity at or above the threshold.
    Each connected component is identified by its minimum ``vec_id``, which is kept. Vectors that
    are null, empty or zero, or contain null or non-finite values, have no links. Duplicate rows are
    linked to each other.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = isnotnull("label") & is_finite & exists(vector, lambda x: x != 0)
    keyed_df = vectors.select(
        "vec_id", "label", vector.alias("vector"), is_valid.alias("usable")
    )
    keyed_df = keyed_df.select("*", *fingerprint("usable", "label", "vector"))

    with workspace(vectors.sparkSession, "embedding-dedup") as save:
        distinct_df = (
            keyed_df.filter("usable")
            .groupBy("high", "low")
            .agg(
                *(first(name).alias(name) for name in ("label", "vector")),
                count("*").alias("copies"),
                F.min("vec_id").alias("least_id"),
            )
        )
        nodes_df = save(distinct_df.withColumn("node", monotonically_increasing_id()))
        signatures_df = save(
            _assign_pivots(nodes_df, _choose_pivots(nodes_df, index), index)
        )
        links_df = save(
            _find_inverted_list_links(signatures_df, index).unionByName(
                _find_core_links(signatures_df)
            )
        )

        link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
        roots_df = find_roots(links_df.select("node", "root"), save)
        node_roots_df = (
            nodes_df.drop("vector")
            .join(roots_df, "node", "left")
            .join(link_counts_df, "node", "left")
        )
        components_df = save(
            node_roots_df.withColumn("class", coalesce("root", "node"))
        )
        component_ids_df = components_df.groupBy("class").agg(
            F.min("least_id").alias("class_id")
        )
        assignments_df = save(
            join_null_safe(components_df, component_ids_df, ["class"])
        )
        component_id = coalesce("class_id", "vec_id")
        result_df = keyed_df.join(assignments_df, ["high", "low"], "left").select(
            "vec_id",
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return materialize(result_df, "similar-vectors")


def _choose_pivots(nodes_df: DataFrame, index: PivotIndex) -> np.ndarray:
    """Select pivots from a seeded sample so that no two are within twice the threshold angle.

    Pivots in one tight cluster would be ranked by noise, splitting its members across lists.
    """
    sample_size = min(2 * math.isqrt(nodes_df.count()), index.max_pivots)
    sample_df = (
        nodes_df.orderBy(xxhash64("high", lit(index.seed)))
        .limit(sample_size)
        .select("vector")
    )
    vectors = sample_df.toArrow()["vector"].combine_chunks()
    candidates = _to_unit_vectors(
        vectors, max(vectors.value_lengths().to_pylist(), default=1)
    )
    keep = np.ones(len(candidates), bool)
    max_cosine = 2 * index.threshold**2 - 1
    for i, pivot in enumerate(candidates):
        if keep[i]:
            keep[i + 1 :] &= candidates[i + 1 :] @ pivot < max_cosine
    return candidates[keep]


def _assign_pivots(
    nodes_df: DataFrame, pivots: np.ndarray, index: PivotIndex
) -> DataFrame:
    """Add each vector's ranked nearest pivots (``order``) and the pivot whose ``core`` it is in."""
    broadcast_pivots = nodes_df.sparkSession.sparkContext.broadcast(pivots)
    top_k = min(index.described, len(pivots))
    min_core_cosine = math.sqrt((1 + index.threshold) / 2) + 1e-9

    def compute_batch_signatures(vectors: pa.Array) -> pa.Array:
        cosines = (
            _to_unit_vectors(vectors, broadcast_pivots.value.shape[1])
            @ broadcast_pivots.value.T
        )
        nearest = np.argpartition(-cosines, top_k - 1, axis=1)[:, :top_k]
        sort_indices = np.argsort(-np.take_along_axis(cosines, nearest, axis=1), axis=1)
        order = np.take_along_axis(nearest, sort_indices, axis=1).astype(np.int32)
        core = np.where(cosines.max(axis=1) >= min_core_cosine, order[:, 0], _NO_CORE)
        return pa.StructArray.from_arrays([list(order), core], ["order", "core"])

    @arrow_udf("order array<int>, core int")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _PIVOT_ASSIGNMENT_BATCH_SIZE)
        batches = (
            vectors.slice(start, _PIVOT_ASSIGNMENT_BATCH_SIZE) for start in starts
        )
        return pa.concat_arrays(list(map(compute_batch_signatures, batches)))

    columns = ["node", "copies", "label", "vector", size("vector").alias("length")]
    return nodes_df.withColumn("about", compute_signatures("vector")).select(
        *columns, "about.*"
    )


def _find_core_links(signatures_df: DataFrame) -> DataFrame:
    members_df = signatures_df.filter(col("core") != _NO_CORE)
    join_keys = ["label", "length", "core"]
    cores_df = members_df.groupBy(join_keys).agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    return join_null_safe(members_df, cores_df, join_keys).selectExpr(
        "node", "rows - copies AS links", "root"
    )


def _find_inverted_list_links(signatures_df: DataFrame, index: PivotIndex) -> DataFrame:
    """Compare the members of each inverted list, skipping pairs within its largest core.

    Members outside that core form the list's first blocks, each compared once with every block.
    """
    postings_df = signatures_df.withColumn(
        "pivot", explode(F.slice("order", 1, index.posted))
    )
    core_stats = when(col("core") != _NO_CORE, struct("count", "core"))
    max_core_size = zeroifnull(F.max(core_stats)["count"])
    list_stats_df = (
        postings_df.groupBy(*_INVERTED_LIST_KEY, "core")
        .count()
        .groupBy(*_INVERTED_LIST_KEY)
        .agg(
            F.max(core_stats)["core"].alias("major"),
            ceil((F.sum("count") - max_core_size) / index.tile_side).alias(
                "loose_blocks"
            ),
            ceil(max_core_size / index.tile_side).alias("core_blocks"),
            F.sum("count").alias("members"),
        )
        .filter("loose_blocks > 0 AND members > 1")
    )
    block_sql = """if(core <=> major, loose_blocks + pmod(xxhash64(node), core_blocks),
        pmod(xxhash64(node), loose_blocks))"""
    paired_blocks_sql = (
        "sequence(0, loose_blocks + if(core <=> major, 0, core_blocks) - 1)"
    )
    tiled_df = (
        join_null_safe(postings_df, list_stats_df, _INVERTED_LIST_KEY)
        .selectExpr(
            "*", f"{block_sql} AS block", f"explode({paired_blocks_sql}) AS partner"
        )
        .selectExpr(
            *_INVERTED_LIST_KEY,
            *("node", "copies", "vector", "order", "core", "block"),
            "least(block, partner) AS left_block",
            "greatest(block, partner) AS right_block",
        )
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, index)

    tiles = tiled_df.groupBy(*_INVERTED_LIST_KEY, "left_block", "right_block")
    return tiles.applyInArrow(compare, "node long, links long, root long")


def _compare_tile(tile: pa.Table, index: PivotIndex) -> pa.Table:
    """Return the number of linked rows and the local component root for each linked node."""
    node, copies, core, block = (
        tile[n].to_numpy() for n in ("node", "copies", "core", "block")
    )
    left = np.flatnonzero(block == tile["left_block"][0].as_py())
    right = np.flatnonzero(block == tile["right_block"][0].as_py())
    order = tile["order"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
    indexed_pivots = order[:, : index.posted]
    # Count a pair that appears in several lists only in the list with the lowest pivot ID.
    lower_pivots = np.where(
        indexed_pivots < tile["pivot"][0].as_py(), indexed_pivots, -1
    )

    candidates = _count_shared_pivots(order[left], order[right]) >= min(
        index.min_shared, order.shape[1]
    )
    candidates &= _count_shared_pivots(lower_pivots[left], lower_pivots[right]) == 0
    candidates &= (core[left, None] != core[right]) | (core[right] == _NO_CORE)
    candidates &= (block[left, None] != block[right]) | (left[:, None] < right)
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    candidates = candidates[row_mask][:, column_mask]

    unit_vectors = _to_unit_vectors(
        tile["vector"].combine_chunks(), tile["length"][0].as_py()
    )
    left_matches, right_matches = np.nonzero(
        candidates & (unit_vectors[left] @ unit_vectors[right].T >= index.threshold)
    )
    src = left[left_matches]
    dst = right[right_matches]
    link_counts = np.bincount(src, copies[dst], len(node)) + np.bincount(
        dst, copies[src], len(node)
    )
    result = {
        "node": node,
        "links": link_counts.astype(np.int64),
        "root": node[_find_component_roots(len(node), src, dst)],
    }
    return pa.table(result).filter(link_counts > 0)


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of ``left`` and ``right`` rows, ignoring -1 entries."""
    pivots, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    left_codes, right_codes = np.split(codes.reshape(-1, left.shape[1]), [len(left)])
    membership = np.zeros((len(pivots), len(right)), np.int16)
    membership[right_codes, np.arange(len(right))[:, None]] = right >= 0
    return sum(membership[column] for column in left_codes.T)


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum index in each node's connected component, given edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize vectors and return them as matrix rows, padded or truncated to ``width``."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    row = np.repeat(np.arange(len(lengths)), lengths)
    # Divide by the largest absolute component first to avoid overflow when squaring.
    values = values / np.maximum.reduceat(np.abs(values), starts)[row]
    values /= np.sqrt(np.add.reduceat(values * values, starts))[row]
    column = np.arange(len(values)) - starts[row]
    unit_vectors = np.zeros((len(lengths), width))
    in_bounds = column < width
    unit_vectors[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return unit_vectors
