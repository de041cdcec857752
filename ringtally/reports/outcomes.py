"""Pareto analysis of call outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number

from ringtally.functions.aggregates import most_frequent
from ringtally.functions.tickets import outcome_code
from ringtally.operators.calls import answered_calls

NO_OUTCOME = "NONE"


def rank_outcomes(tickets: DataFrame) -> DataFrame:
    """Rank each client's outcome codes by answered call count.

    Each code includes its share, cumulative share and most frequent description.
    """
    code = coalesce(outcome_code(), lit(NO_OUTCOME)).alias("code")
    code_counts = (
        answered_calls(tickets)
        .groupBy("client_id", code, "typification_desc")
        .count()
        .groupBy("client_id", "code")
        .agg(
            F.sum("count").alias("calls"),
            most_frequent("typification_desc", "count").alias("usual_description"),
        )
    )
    rank_window = Window.partitionBy("client_id").orderBy(desc("calls"), "code")
    client_total = F.sum("calls").over(Window.partitionBy("client_id"))
    return code_counts.select(
        "client_id",
        "code",
        "calls",
        row_number().over(rank_window).alias("place"),
        (col("calls") / client_total).alias("share"),
        (F.sum("calls").over(rank_window) / client_total).alias("cumulative_share"),
        "usual_description",
    )
