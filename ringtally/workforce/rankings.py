"""Weekly supervisor reports: agent leaderboards and call samples for quality review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, unix_date, xxhash64

from ringtally.functions.clock import week_start
from ringtally.operators.calls import answered_calls
from ringtally.operators.joins import join_null_safe


def weekly_leaderboard(tickets: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return the top agents by answered calls per client and week, with the previous week's rank.

    Tied agents share a rank and are all kept. Ranks are computed per distinct call count and
    joined back, which avoids sorting all of a client's agents in a single task.
    """
    week_keys = ("client_id", "week_start")
    counts = (
        _with_week_start(tickets)
        .groupBy(*week_keys, "agent_id")
        .agg(count("*").alias("answered_calls"))
    )
    rank_window = Window.partitionBy(*week_keys).orderBy(desc("answered_calls"))
    week_total = F.sum(col("answered_calls") * col("count")).over(
        Window.partitionBy(*week_keys)
    )
    ranks = (
        counts.groupBy(*week_keys, "answered_calls")
        .count()
        .withColumn(
            "place", (F.sum("count").over(rank_window) - col("count") + 1).cast("int")
        )
        .withColumn("share_of_week", col("answered_calls") / week_total)
        .drop("count")
    )
    previous_week_window = (
        Window.partitionBy("client_id", "agent_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        join_null_safe(counts, ranks, [*week_keys, "answered_calls"])
        .withColumn("previous_place", F.min("place").over(previous_week_window))
        .filter(col("place") <= max_rank)
    )


def draw_review_sample(
    tickets: DataFrame, sample_size: int = 3, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` distinct answered calls per agent and week.

    Selects the calls with the lowest hashes, so the sample is uniform and depends only on ``seed``,
    not on row order or retries. Each task shuffles only its local top ``sample_size`` per group.
    """
    group_keys = ["agent_id", "week_start"]
    call_keys = ["start_time", "client_id", "source_number"]
    calls = _with_week_start(tickets).select(*group_keys, *call_keys).distinct()
    sample_window = Window.partitionBy(*group_keys).orderBy(
        xxhash64(lit(seed), *group_keys, *call_keys), *call_keys
    )
    eligible_counts = calls.groupBy(*group_keys).agg(count("*").alias("eligible_calls"))
    return (
        calls.withColumn("pick", row_number().over(sample_window))
        .filter(col("pick") <= sample_size)
        .join(eligible_counts, group_keys)
        .select(*group_keys, "pick", "eligible_calls", *call_keys)
    )


def _with_week_start(tickets: DataFrame) -> DataFrame:
    calls = answered_calls(tickets).filter(col("start_time").isNotNull())
    return calls.withColumn("week_start", week_start("start_time"))
