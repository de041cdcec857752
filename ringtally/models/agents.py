"""Estimate agents' relative handle times and cluster agents by talk and after-call time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expr,
    get,
    lit,
    log,
    stddev_pop,
    struct,
)

from ringtally.functions.clock import SECONDS_PER_HOUR
from ringtally.operators.calls import answered_calls, handled_calls
from ringtally.session import cached, truncate_lineage

_SEGMENT_FEATURES = ("avg_talk_sec", "avg_wrap_sec")
_PASSES_PER_CHECKPOINT = 2


def estimate_handle_time_factors(
    tickets: DataFrame, passes: int = 10, prior_calls: int = 10
) -> DataFrame:
    """Estimate each agent's handle time relative to peers on the same campaigns; below 1 is faster.

    Log handle time is decomposed into campaign and agent effects by alternating least squares.
    ``prior_calls`` shrinks the factor toward 1 for agents with few calls. Each pass runs on
    aggregates per agent and campaign, so the tickets are read only once.
    """
    totals = truncate_lineage(
        handled_calls(tickets, min_seconds=1)
        .filter(col("campaign_id").isNotNull())
        .groupBy("agent_id", "campaign_id")
        .agg(
            count("*").alias("calls"),
            F.sum("handle_sec").alias("seconds"),
            F.sum(log("handle_sec")).alias("log_seconds"),
        )
    )
    campaign_effect = expr("sum(log_seconds - calls * agent_effect) / sum(calls)")
    agent_effect = expr("sum(log_seconds - calls * campaign_effect)") / (
        F.sum("calls") + prior_calls
    )
    fitted = totals.withColumn("agent_effect", lit(0.0))
    for iteration in range(1, passes + 1):
        campaigns = fitted.groupBy("campaign_id").agg(
            campaign_effect.alias("campaign_effect")
        )
        agents = (
            totals.join(campaigns, "campaign_id")
            .groupBy("agent_id")
            .agg(agent_effect.alias("agent_effect"))
        )
        if iteration % _PASSES_PER_CHECKPOINT == 0:
            agents = truncate_lineage(agents)
        fitted = totals.join(agents, "agent_id")
    return fitted.groupBy("agent_id").agg(
        F.sum("calls").alias("calls"),
        (F.sum("seconds") / F.sum("calls")).alias("avg_handle_time_sec"),
        exp(F.max("agent_effect")).alias("pace_factor"),
    )


def segment_agents(
    tickets: DataFrame, num_segments: int = 4, min_calls: int = 5, restarts: int = 3
) -> DataFrame:
    """Return each agent's mean talk time, mean after-call time and k-means ``segment``.

    Calls with either duration outside 0 to 3,600 seconds are dropped as invalid. The restart with
    the lowest training cost is kept, and segments are numbered by ascending talk time.
    """
    range_checks = [
        col(n).between(0, SECONDS_PER_HOUR) for n in ("talk_time", "post_call_time")
    ]
    agents = truncate_lineage(
        answered_calls(tickets)
        .filter(range_checks[0] & range_checks[1])
        .groupBy("agent_id")
        .agg(
            count("*").alias("calls"),
            avg("talk_time").alias("avg_talk_sec"),
            avg("post_call_time").alias("avg_wrap_sec"),
        )
        .filter(col("calls") >= min_calls)
    )
    if agents.isEmpty():
        return agents.withColumn("segment", lit(0))
    with cached(_standardise_features(agents)) as features_df:
        kmeans = KMeans(k=num_segments, maxIter=100, tol=1e-3)
        models = [kmeans.setSeed(seed).fit(features_df) for seed in range(restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_by_cluster = lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return best_model.transform(features_df).select(
        *agents.columns, get(segment_by_cluster, "prediction").alias("segment")
    )


def _standardise_features(agents: DataFrame) -> DataFrame:
    stats = agents.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _SEGMENT_FEATURES)
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(_SEGMENT_FEATURES, stats, strict=True)
    ]
    return agents.withColumn("features", array_to_vector(array(*z_scores)))
