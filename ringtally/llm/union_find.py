"""Distributed union-find using connect, shortcut and alter steps (Liu and Tarjan, 2019).

In each iteration, every node takes its smallest neighbour as its parent. The edge to that parent is
redirected to the grandparent, and every other edge to the parents of its endpoints. An iteration is
one aggregation and two joins, so a high-degree node's neighbours are never collected into a list
and the edge count never grows. The number of iterations is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.llm.staging import MaterializeFn, broadcast_hint_for
from ringtally.operators.joins import join_null_safe


def find_roots(pairs_df: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Map each ``node`` in an edge list to ``root``, the smallest node in its connected component.

    Root nodes have no row of their own in the result.
    """
    pairs = pairs_df.toDF("a", "b").filter("a <> b")
    edges = materialize(
        pairs.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low", "true AS moved"
        )
    )
    join_hint = broadcast_hint_for(edges)
    while True:
        parents = edges.groupBy("high").agg(F.min("low"))
        if edges.filter("moved").isEmpty():
            return parents.toDF("node", "root")
        joined = join_null_safe(
            edges, join_hint(parents.toDF("high", "parent")), ["high"]
        )
        joined = join_null_safe(
            joined, join_hint(parents.toDF("low", "above")), ["low"], "left"
        )
        endpoints_sql = "if(low = parent, high, parent), coalesce(above, low)"
        updated_edges = joined.selectExpr(
            f"greatest({endpoints_sql}) AS high",
            f"least({endpoints_sql}) AS low",
            "low <> parent OR above IS NOT NULL AS moved",
        )
        edges = materialize(updated_edges.filter("high <> low"))
