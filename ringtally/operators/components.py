"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter. Each step is a
per-node minimum and a join, so the neighbours of a high-degree node are never collected together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from ringtally.operators.joins import join_null_safe
from ringtally.session import truncate_lineage


def build_star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Build an edge from each node to its group's minimum node, avoiding all-pairs edges."""
    centres = members.groupBy(group_col).agg(F.min(node_col).alias("_centre"))
    return join_null_safe(members, centres, [group_col]).select(node_col, "_centre")


def with_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum node reachable from ``node_col`` via the ``edges`` pairs."""
    roots = _contract_graph(edges).toDF(node_col, "_root")
    return (
        df.join(roots, node_col, "left")
        .withColumn(output_col, coalesce("_root", node_col))
        .drop("_root")
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Iterate until every node points directly to the minimum node of its component."""
    graph = truncate_lineage(
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(graph):
        graph = truncate_lineage(_small_star(_large_star(graph)))
    return graph


def _large_star(graph: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    parents = graph.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    joined = join_null_safe(graph, parents, ["low"], "left")
    return joined.selectExpr("high", "coalesce(parent, low) AS low").distinct()


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    parents = graph.groupBy("high").agg(F.min("low").alias("parent"))
    joined = join_null_safe(graph, parents, ["high"])
    return joined.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    ).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = graph.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    not_converged = expr("bool_or(is_high) AND count(*) > 1").alias("unsettled")
    return endpoints.groupBy("node").agg(not_converged).filter("unsettled").isEmpty()
