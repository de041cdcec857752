"""Cluster near-duplicates from MinHash LSH bands without materializing all pairs in a bucket.

Two texts are connected by an edge if they share a band and the Jaccard similarity of their full
shingle sets meets the threshold. The clusters are exactly the connected components of this graph,
but most edges need no verification because their endpoints are already connected:

1. Each text is verified against one hub in each of its buckets. This is linear in the bucket size
   and connects nearly all members of a true near-duplicate group.
2. If a bucket still spans multiple clusters, members outside its largest cluster are compared with
   the other members in tiles of bounded size. A parity bitmap (Sandes et al., 2020) gives a lower
   bound on the symmetric difference of two sets, and only pairs that pass this filter are verified.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    first,
    greatest,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ringtally.llm.staging import MaterializeFn, broadcast_if_small, broadcast_hint_for
from ringtally.llm.union_find import find_roots
from ringtally.operators.joins import join_null_safe

_TILE_SIDE = 256
_SHINGLES_PER_WORD = 32


@dataclass(frozen=True)
class Similarity:
    """A shingling function and the Jaccard threshold at which two texts are near-duplicates."""

    shingles: Callable[[Column], Column]
    threshold: float

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold {self.threshold} is not above 0 and at most 1"
            )

    def reached(self, shared: Column, total: Column) -> Column:
        """Check whether ``shared / total`` meets the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return (
            shared.cast("long") * ratio.denominator
            >= total.cast("long") * ratio.numerator
        )


def find_duplicate_clusters(
    nodes: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    save: MaterializeFn,
) -> DataFrame:
    """Map each duplicate ``node`` to its ``leader``, the minimum ``place`` in its cluster.

    The leaders themselves are omitted. ``nodes`` is a materialized table of distinct texts with a
    unique ``node`` ID, a sort key (``place``), an occurrence count (``copies``) and LSH ``bands``.
    ``fetch_texts`` maps rows of ``node`` and ``place`` to rows of ``node`` and ``text``; it receives
    only nodes that share a band with another node.
    """
    bucket_entries = nodes.select("node", "copies", explode("bands").alias("bucket"))
    shared_buckets = save(
        bucket_entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = save(bucket_entries.join(broadcast_if_small(shared_buckets), "bucket"))
    apply_join_hint = broadcast_hint_for(members)

    def join_lookup(
        df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        return join_null_safe(df, apply_join_hint(lookup), [key], how)

    def assign_clusters(df: DataFrame, edges: DataFrame) -> DataFrame:
        with_roots = join_lookup(df, find_roots(edges, save), "node", "left")
        return save(
            with_roots.withColumn("class", coalesce("root", "node")).drop("root")
        )

    candidates = save(
        join_lookup(
            nodes.select("node", "place"), members.select("node").distinct(), "node"
        )
    )
    texts = save(fetch_texts(candidates))
    non_hub_members = save(
        join_lookup(members, _select_bucket_hubs(members), "bucket").filter(
            "node <> hub"
        )
    )
    hub_pairs = (
        non_hub_members.groupBy("node").agg(explode(collect_set("hub"))).toDF("a", "b")
    )
    clusters = assign_clusters(
        candidates, _verify_candidate_pairs(hub_pairs, texts, similarity, save)
    )

    clustered_members = join_lookup(
        non_hub_members.filter("size > 2")["bucket", "node"],
        clusters.drop("place"),
        "node",
    )
    unresolved_members = save(
        join_lookup(
            clustered_members, _find_multi_cluster_buckets(clustered_members), "bucket"
        )
    )
    if not unresolved_members.isEmpty():
        node_buckets = unresolved_members.groupBy("node").agg(
            collect_list("bucket").alias("buckets")
        )
        bitmaps = save(
            _build_shingle_bitmaps(texts.join(node_buckets, "node"), similarity).join(
                node_buckets, "node"
            )
        )
        pairs = _find_cross_cluster_pairs(
            unresolved_members.join(broadcast_if_small(bitmaps), "node"), similarity
        )
        edges = clusters.drop("place").union(
            _verify_candidate_pairs(pairs, texts, similarity, save)
        )
        clusters = assign_clusters(candidates, edges)

    leaders = clusters.groupBy("class").agg(F.min("place").alias("leader"))
    return save(
        join_lookup(clusters, leaders, "class")
        .filter("leader <> place")
        .select("node", "leader")
    )


def _select_bucket_hubs(members: DataFrame) -> DataFrame:
    """Return each bucket's ``size`` and ``hub``, its most frequent text and the likely original."""
    hub = max_by("node", struct("copies", "node")).alias("hub")
    return members.groupBy("bucket").agg(hub, count("*").alias("size"))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity, save: MaterializeFn
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose full shingle sets meet the Jaccard threshold."""
    joined = pairs
    for side in ("a", "b"):
        joined = joined.join(
            texts.selectExpr(f"node AS {side}", f"text AS text_{side}"), side
        )
    with_shingles = joined.withColumns(
        {f"set_{s}": similarity.shingles(col(f"text_{s}")) for s in "ab"}
    )
    with_overlap = with_shingles.withColumn(
        "shared", size(array_intersect("set_a", "set_b"))
    )
    # Counting duplicate shingles gives an upper bound, so most pairs pass without an exact union.
    max_union_size = size("set_a") + size("set_b") - col("shared")
    union_size = size(array_union("set_a", "set_b"))
    passes_bound, passes_exact = (
        similarity.reached(col("shared"), total)
        for total in (max_union_size, union_size)
    )
    # Materialize before filtering, or predicate pushdown would repeat the shingling in the join.
    checked_pairs = save(
        with_overlap.select("a", "b", (passes_bound | passes_exact).alias("similar"))
    )
    return checked_pairs.filter("similar").drop("similar")


def _find_multi_cluster_buckets(clustered_members: DataFrame) -> DataFrame:
    """Return multi-cluster buckets with their largest cluster (``major``) and tile grid size."""
    cluster_sizes = clustered_members.groupBy("bucket", "class").count()
    tile_grids = cluster_sizes.groupBy("bucket").agg(
        max_by("class", struct("count", "class")).alias("major"),
        ceil((F.sum("count") - F.max("count")) / _TILE_SIDE).alias("rows"),
        ceil(F.sum("count") / _TILE_SIDE).alias("columns"),
    )
    return tile_grids.filter("rows > 0")


def _build_shingle_bitmaps(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each shingle set's ``size`` and parity ``bitmap``, where each shingle flips one bit.

    The Hamming distance between equal-length bitmaps is a lower bound on the size of their sets'
    symmetric difference. The length is a power of two that grows with the set size, which keeps the
    bound tight for long texts.
    """
    shingle_sets = texts.select(
        "node", array_distinct(similarity.shingles(col("text"))).alias("set")
    )
    log2_words = ceil(log2(greatest(size("set") / _SHINGLES_PER_WORD, lit(1))))
    with_sizes = shingle_sets.withColumns(
        {"size": size("set"), "words": F.pow(2, log2_words).cast("int")}
    )
    shingle_bits = with_sizes.select(
        "node", "size", "words", explode("set").alias("shingle")
    )
    shingle_bits = shingle_bits.withColumn(
        "bit", pmod(xxhash64("shingle"), col("words") * 64).cast("int")
    )
    bitmap_words = shingle_bits.groupBy(
        "node", "size", "words", shiftright("bit", 6).alias("word")
    ).agg(bit_xor(expr("shiftleft(1L, bit % 64)")).alias("bits"))
    # Bitmap words that no shingle hashes to have no row, so fill them with zeros.
    present_words = collect_list(struct("word", "bits"))
    missing_indices = array_except(
        sequence(lit(0), first("words") - 1), present_words["word"]
    )
    zero_words = transform(
        missing_indices, lambda w: struct(w.alias("word"), lit(0).alias("bits"))
    )
    bitmap = sort_array(concat(present_words, zero_words))["bits"]
    return bitmap_words.groupBy("node").agg(
        first("size").alias("size"), bitmap.alias("bitmap")
    )


def _find_cross_cluster_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return same-bucket pairs that belong to different clusters and pass the bitmap filter.

    A pair that shares multiple ``buckets`` is emitted only for the one with the lowest key.
    """

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        salted = df.withColumn(hash_axis, pmod(xxhash64("node"), col(f"{hash_axis}s")))
        return salted.withColumn(
            replicate_axis, explode(sequence(lit(0), col(f"{replicate_axis}s") - 1))
        )

    minority_members = assign_tiles(
        members.filter("class <> major"), "row", "column"
    ).alias("b")
    all_members = assign_tiles(members, "column", "row").alias("a")
    # If one bitmap is twice as long, XOR its halves to get the equivalent bitmap of the shorter length.
    fold_template = (
        "transform({0}, (x, i) -> bit_count(x ^ {1}[i] ^ {1}[i + size({0})]))"
    )
    hamming_distance = expr(
        f"""aggregate(CASE size(a.bitmap) / size(b.bitmap)
        WHEN 1 THEN zip_with(a.bitmap, b.bitmap, (x, y) -> bit_count(x ^ y))
        WHEN 2 THEN {fold_template.format("b.bitmap", "a.bitmap")}
        WHEN 0.5 THEN {fold_template.format("a.bitmap", "b.bitmap")} END, 0, (n, m) -> n + m)"""
    )
    min_difference = greatest(hamming_distance, F.abs(col("a.size") - col("b.size")))
    total_size = col("a.size") + col("b.size")
    passes_filter = exists(
        array(min_difference),
        lambda d: similarity.reached(total_size - d, total_size + d),
    )
    return (
        minority_members.join(all_members, ["bucket", "row", "column"])
        .filter(expr("a.class = a.major OR a.class < b.class") & passes_filter)
        .filter("bucket = array_min(array_intersect(a.buckets, b.buckets))")
        .selectExpr("a.node AS a", "b.node AS b")
    )
