"""Mixing sources to target weights by capped water-filling. Built-in functions only.

Sources share a budget of words in proportion to their weights, but none is repeated more than a set
number of epochs; what a capped source cannot take goes to the others. Every document is then taken
once per whole epoch of its source, and a seeded draw decides which make up the fractional epoch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from ringtally.llm.columns import WORD_PATTERN, join_decisions, row_key
from ringtally.llm.staging import broadcast_if_small, materialize
from ringtally.operators.joins import join_null_safe

_ROW_KEY_COLUMNS = ["text", "source"]
# monotonically_increasing_id() keeps a row's place in its partition in this many low bits.
_POSITION_BITS = 33


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Per document, the ``copies`` of it that the mix takes and their words, ``taken``.

    Reads ``doc_id``, ``text`` and ``source``; ``weights`` has one ``weight`` per ``source``. The
    budget is ``budget_share`` times the words of all documents. A source's taken words miss its
    ``target`` by at most half a document, whatever the partitioning.

    Null is a source like any other, and one without a positive weight is not taken. A null text has
    size 0 and follows its source's epochs, which are 0 if the source has no words at all. Repeated
    rows each count, and are drawn together as if they were one document.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sized = materialize(
        docs.select("doc_id", "source", row_key(_ROW_KEY_COLUMNS), size.alias("size")),
        "sizes",
    )
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), ceil(sqrt(count("*"))).alias("slots")
    )
    sources = join_null_safe(
        sources, weights.select("source", "weight"), ["source"], "left"
    )
    targets = allocate_source_targets(
        materialize(sources, "sources"), budget_share, max_epochs
    )
    drawn = _with_shuffled_midpoints(
        join_null_safe(sized, broadcast_if_small(targets), ["source"]), seed
    )

    whole_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - whole_epochs * col("source_size")
    copies = whole_epochs + (col("midpoint") < remainder).cast("long")
    return drawn.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "row_key",
    )


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Each row of ``docs``, unchanged, as many times as `plan_mix` takes it."""
    taken = plan_mix(docs, weights, **options).filter("copies > 0")
    taken = materialize(taken.select("doc_id", "row_key", "copies").distinct(), "mix")
    joined = join_decisions(docs, taken, _ROW_KEY_COLUMNS, "inner")
    return joined.select("doc", explode(sequence(lit(1), "copies"))).select("doc.*")


def allocate_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` in words, given its ``source_size`` and ``weight``.

    The level, in words per unit of weight, rises until it caps no further source. If the caps
    together are below the budget, every weighted source ends at its cap.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level, open_before = 0.0, None
    while True:
        is_open = (weight > 0) & (weight * level < cap)
        open_now, open_weight, spent, words = sources.agg(
            count_if(is_open),
            F.sum(when(is_open, weight)),
            F.sum(when((weight > 0) & ~is_open, cap).otherwise(0.0)),
            F.sum("source_size"),
        ).first()
        if open_now in (0, open_before):
            return sources.withColumn("target", least(weight * level, cap))
        level = max(level, (budget_share * words - spent) / open_weight)
        open_before = open_now


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Weights dealt from ``cycle`` to the sources of ``docs`` in code point order, null last."""
    ordered = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    numbered = materialize(
        ordered.withColumn("number", monotonically_increasing_id()), "source-order"
    )
    numbered = numbered.withColumn("part", shiftright("number", _POSITION_BITS))
    sizes = dict(numbered.groupBy("part").count().collect())
    starts = [0]
    for part in range(max(sizes, default=0)):
        starts.append((starts[-1] + sizes.get(part, 0)) % len(cycle))
    rank = lit(starts)[col("part")] + col("number") % (1 << _POSITION_BITS)
    weight = lit([float(value) for value in cycle])[rank % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def _with_shuffled_midpoints(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``midpoint``: the words of the source up to the document's middle, in a seeded order.

    The order of ``n`` documents is cut into about ``sqrt(n)`` slots, so that no window holds more
    than about ``sqrt(n)`` rows.
    """
    draw = shiftrightunsigned(xxhash64("row_key", lit(seed)), 11) / float(1 << 53)
    slotted = rows.withColumns({"draw": draw, "slot": floor(draw * col("slots"))})
    slots = slotted.groupBy("source", "slot").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slot")) - col(
        "words"
    )
    slots = slots.select("source", "slot", before.alias("before"))
    order = Window.partitionBy("source", "slot").orderBy("draw")
    within = (
        F.sum("size").over(order) - F.sum("size").over(order.rangeBetween(0, 0)) / 2
    )
    placed = join_null_safe(
        slotted.withColumn("within", within), slots, ["source", "slot"]
    )
    return placed.withColumn("midpoint", col("before") + col("within"))
