"""Audience overlap between a client's campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, size, sort_array

from ringtally.operators.calls import CUSTOMER_KEY, finished_calls, with_known_caller
from ringtally.operators.skew import spread
from ringtally.session import truncate_lineage


def audience_overlap(tickets: DataFrame, tile_size: int = 128) -> DataFrame:
    """Compute audience sizes, overlap and Jaccard similarity for each client's campaign pairs.

    Only pairs that share a customer are returned. To avoid generating customer pairs or
    per-customer campaign pairs, customers with the same campaign set are aggregated into one
    weighted row. A set of k campaigns accounts for k(k-1)/2 output rows, so set size is bounded by
    roughly the square root of the output row count. Large sets, such as a switchboard's, are split
    into tiles and distributed across tasks.
    """
    campaign_sets = truncate_lineage(
        with_known_caller(finished_calls(tickets))
        .dropna(subset=["client_id", "campaign_id"])
        .groupBy(*CUSTOMER_KEY)
        .agg(sort_array(collect_set("campaign_id")).alias("campaigns"))
        .groupBy("client_id", "campaigns")
        .agg(count("*").alias("callers"))
    )
    sizes = (
        campaign_sets.withColumn("campaign_id", explode("campaigns"))
        .groupBy("client_id", "campaign_id")
        .agg(F.sum("callers"))
    )
    return (
        _count_shared_callers(campaign_sets.filter(size("campaigns") > 1), tile_size)
        .join(
            sizes.toDF("client_id", "campaign_a", "callers_a"),
            ["client_id", "campaign_a"],
        )
        .join(
            sizes.toDF("client_id", "campaign_b", "callers_b"),
            ["client_id", "campaign_b"],
        )
        .select(
            "client_id",
            "campaign_a",
            "campaign_b",
            "callers_a",
            "callers_b",
            "shared_callers",
        )
        .selectExpr(
            "*", "shared_callers / (callers_a + callers_b - shared_callers) AS jaccard"
        )
    )


def _count_shared_callers(campaign_sets: DataFrame, tile_size: int) -> DataFrame:
    tiles = (
        campaign_sets.selectExpr(
            "*", f"explode(sequence(1, size(campaigns), {tile_size})) AS a"
        )
        .selectExpr("*", f"explode(sequence(a, size(campaigns), {tile_size})) AS b")
        .selectExpr(
            "client_id",
            "callers",
            f"slice(campaigns, a, {tile_size}) AS tile_a",
            f"slice(campaigns, b, {tile_size}) AS tile_b",
        )
    )
    return (
        spread(tiles)
        .withColumn("campaign_a", explode("tile_a"))
        .withColumn("campaign_b", explode("tile_b"))
        .filter("campaign_a < campaign_b")
        .groupBy("client_id", "campaign_a", "campaign_b")
        .agg(F.sum("callers").alias("shared_callers"))
    )
