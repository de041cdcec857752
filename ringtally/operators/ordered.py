"""Skew-resistant window operations: running aggregates and neighbour lookups within a key.

A window partitioned by key sends all rows of a hot key, such as a switchboard number or the
largest client, to a single task. To avoid this, hot keys are range-partitioned into blocks by
position, usually time. Each block is aggregated to one row, and a small window over those rows
computes the carry-in value from the preceding blocks. Each block then runs its own window, seeded
with that value. Every other key is a single block, and with no hot keys the plan is a plain window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dense_rank,
    lit,
    when,
    zeroifnull,
)

from ringtally.functions.numeric import ColumnOrName, as_column
from ringtally.operators.skew import HotKeys, find_hot_keys, spread

Aggregate = Callable[[str], Column]

_COPIES_PER_CHUNK = 10_000
_POSITION = "_position"
_BLOCK = "_block"


class MergeableAggregate(NamedTuple):
    """An aggregate that can merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``."""

    aggregate: Aggregate
    value: ColumnOrName


@dataclass(frozen=True)
class Ordering:
    """An ordering of rows within each key by a non-null integer ``position`` column.

    Null keys are grouped together.
    """

    keys: Sequence[str]
    position: str
    hot: HotKeys | None
    direction: int = 1

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], position: str) -> "Ordering":
        """Build the ordering for ``rows``, scanning them once to detect hot keys."""
        return cls(keys, position, find_hot_keys(rows, keys, position))

    def count_copies(self, rows: DataFrame) -> DataFrame:
        """Add ``copies``, the number of input rows that each output row represents.

        Rows at one position cannot be split across blocks, so hot keys' duplicates are collapsed.
        """
        single_rows = rows.withColumn("copies", lit(1).cast("bigint"))
        if not self.hot:
            return single_rows
        is_hot = self.hot.condition
        collapsed = (
            rows.filter(is_hot).groupBy(*rows.columns).agg(count("*").alias("copies"))
        )
        # This no-op filter stops the count column from being pruned in only one of the two plan
        # branches that read these rows, which would make Spark scan and shuffle them twice.
        return single_rows.filter(~is_hot).unionByName(collapsed.filter("copies > 0"))

    def restore_copies(self, rows: DataFrame) -> DataFrame:
        """Reverse :meth:`count_copies`, distributing heavily duplicated rows across tasks."""
        if not self.hot:
            return rows.drop("copies")
        chunks = rows.selectExpr(
            "*", f"explode(sequence(1, copies, {_COPIES_PER_CHUNK})) AS _from"
        )
        explode_chunk = f"explode(sequence(_from, least(copies, _from + {_COPIES_PER_CHUNK - 1}))) AS _n"
        return (
            spread(chunks).selectExpr("*", explode_chunk).drop("copies", "_from", "_n")
        )

    def with_earlier(
        self, rows: DataFrame, **agg_specs: MergeableAggregate
    ) -> DataFrame:
        """Add each aggregate over the key's rows at smaller positions; null if there are none."""
        frame = self._window().rangeBetween(Window.unboundedPreceding, -1)
        return self._fold(rows, agg_specs, frame)

    def with_later(self, rows: DataFrame, **agg_specs: MergeableAggregate) -> DataFrame:
        """Add each aggregate over the key's rows at greater positions; null if there are none."""
        return replace(self, direction=-1).with_earlier(rows, **agg_specs)

    def with_preceding(
        self, rows: DataFrame, *tie_breakers: str, **agg_specs: MergeableAggregate
    ) -> DataFrame:
        """Like :meth:`with_earlier`, but also include preceding rows at the same position.

        Ties are ordered by ``tie_breakers``; the order of any remaining ties is nondeterministic.
        """
        frame = self._window(*tie_breakers).rowsBetween(Window.unboundedPreceding, -1)
        return self._fold(rows, agg_specs, frame)

    def with_dense_rank(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``: the 1-based dense rank of the row's position within its key."""
        bucketed = self._place(rows)
        rank = dense_rank().over(self._window())
        if self.hot:
            block_totals = self._hot_blocks(bucketed).agg(
                count_distinct(_POSITION).alias(output_col)
            )
            bucketed = self._with_heads(bucketed, block_totals, {output_col: F.sum})
            # The carry-in row supplies the rank offset; subtract 1 because it takes rank 1 itself.
            rank += zeroifnull(F.max(output_col).over(self._window()) - 1)
        return self._unplace(bucketed.withColumn(output_col, rank.cast("int")))

    def _fold(
        self,
        rows: DataFrame,
        agg_specs: Mapping[str, MergeableAggregate],
        frame: WindowSpec,
    ) -> DataFrame:
        aggregates = {name: spec.aggregate for name, spec in agg_specs.items()}
        values = {name: as_column(spec.value) for name, spec in agg_specs.items()}
        bucketed = self._place(rows).withColumns(values)
        if self.hot:
            block_aggs = (
                agg_fn(name).alias(name) for name, agg_fn in aggregates.items()
            )
            bucketed = self._with_heads(
                bucketed, self._hot_blocks(bucketed).agg(*block_aggs), aggregates
            )
        return self._unplace(_with_window_aggregates(bucketed, aggregates, frame))

    def _hot_blocks(self, bucketed: DataFrame) -> GroupedData:
        return bucketed.filter(self.hot.condition).groupBy(*self.keys, _BLOCK)

    def _with_heads(
        self,
        bucketed: DataFrame,
        block_totals: DataFrame,
        aggregates: Mapping[str, Aggregate],
    ) -> DataFrame:
        """Add a carry-in row per block that aggregates prior blocks; null positions sort first."""
        block_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        prior_totals = _with_window_aggregates(
            block_totals,
            aggregates,
            block_window.rowsBetween(Window.unboundedPreceding, -1),
        )
        carry_in_rows = prior_totals.dropna("all", subset=list(aggregates))
        return bucketed.unionByName(carry_in_rows, allowMissingColumns=True)

    def _window(self, *tie_breakers: str) -> WindowSpec:
        block_cols = [_BLOCK] if self.hot else []
        return Window.partitionBy(*self.keys, *block_cols).orderBy(
            _POSITION, *tie_breakers
        )

    def _place(self, rows: DataFrame) -> DataFrame:
        positioned = rows.withColumn(_POSITION, col(self.position) * self.direction)
        if not self.hot:
            return positioned
        splits = [-math.inf, *self.hot.cuts, math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol=self.position, outputCol=_BLOCK
        ).transform(positioned)
        block_id = col(_BLOCK).cast("int") * self.direction
        return bucketed.withColumn(_BLOCK, when(self.hot.condition, block_id))

    def _unplace(self, bucketed: DataFrame) -> DataFrame:
        return bucketed.filter(col(_POSITION).isNotNull()).drop(_POSITION, _BLOCK)


def _with_window_aggregates(
    rows: DataFrame, aggregates: Mapping[str, Aggregate], frame: WindowSpec
) -> DataFrame:
    return rows.withColumns(
        {name: agg_fn(name).over(frame) for name, agg_fn in aggregates.items()}
    )
