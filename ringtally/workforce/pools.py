"""Pools of campaigns that share agents and must therefore be staffed together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from ringtally.operators.calls import answered_calls
from ringtally.operators.components import build_star_edges, with_connected_component
from ringtally.operators.joins import join_null_safe
from ringtally.session import truncate_lineage


def campaign_pools(tickets: DataFrame, min_calls: int = 3) -> DataFrame:
    """Return each served campaign with its agent count and the id and size of its pool.

    An agent serves a campaign after answering at least ``min_calls`` of its calls. A pool is a
    connected component of campaigns linked by shared agents; its id is the smallest campaign id.
    """
    agent_campaigns = truncate_lineage(
        answered_calls(tickets)
        .filter((col("agent_id") != "") & col("campaign_id").isNotNull())
        .groupBy("agent_id", "campaign_id")
        .count()
        .filter(col("count") >= min_calls)
        .drop("count")
    )
    edges = build_star_edges(agent_campaigns, "agent_id", "campaign_id")
    pool_members = with_connected_component(
        agent_campaigns, "campaign_id", edges, "pool_id"
    )
    pool_sizes = pool_members.groupBy("pool_id").agg(
        count_distinct("campaign_id").alias("pool_campaigns"),
        count_distinct("agent_id").alias("pool_agents"),
    )
    campaigns = pool_members.groupBy("campaign_id", "pool_id").agg(
        count("*").alias("agents")
    )
    return join_null_safe(campaigns, pool_sizes, ["pool_id"]).select(
        "campaign_id", "agents", "pool_id", "pool_campaigns", "pool_agents"
    )
