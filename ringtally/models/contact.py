"""Estimate the probability that an outbound call is answered, by campaign and hour of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, lit, sequence

from ringtally.functions.tickets import was_answered
from ringtally.models.evaluation import Evaluation, evaluate, log_loss
from ringtally.models.odds import (
    hourly_fourier_features,
    fit_logistic_regression,
    with_predicted_probability,
    with_regression_inputs,
)
from ringtally.operators.calls import outbound_calls
from ringtally.operators.grid import fill_with_zeros
from ringtally.operators.joins import join_null_safe
from ringtally.session import truncate_lineage

# Pseudo-count: above this many calls, a campaign's observed hourly rate outweighs the regression.
_SMOOTHING_CALLS = 200


def fit_contact_probabilities(tickets: DataFrame) -> DataFrame:
    """Return call counts and ``contact_chance`` for all 24 hours of each outbound campaign.

    Each campaign's ``all_hours_chance`` is adjusted by an hour-of-day effect shared across
    campaigns, then blended with its observed rate for that hour, weighted by call count.
    """
    campaign_window = Window.partitionBy("campaign_id")
    campaign_rate = (F.sum("events").over(campaign_window) + 1) / (
        F.sum("calls").over(campaign_window) + 2
    )
    hours = sequence(lit(0), lit(23))
    grid = fill_with_zeros(_count_dials(tickets), ["campaign_id"], "call_hour", hours)
    hourly_df = truncate_lineage(grid.withColumn("all_hours_chance", campaign_rate))
    if total_calls := hourly_df.agg(F.sum("calls")).first()[0]:
        features_df = with_regression_inputs(
            hourly_df, "all_hours_chance", hourly_fourier_features("call_hour")
        )
        hourly_df = with_predicted_probability(
            fit_logistic_regression(features_df.filter("calls > 0"), total_calls),
            features_df,
            "expected",
        )
    else:
        hourly_df = hourly_df.withColumn("expected", col("all_hours_chance"))
    smoothed_rate = (col("events") + _SMOOTHING_CALLS * col("expected")) / (
        col("calls") + _SMOOTHING_CALLS
    )
    return hourly_df.select(
        "campaign_id",
        "call_hour",
        col("calls").alias("training_calls"),
        col("events").alias("training_contacts"),
        smoothed_rate.alias("contact_chance"),
        "all_hours_chance",
    )


def evaluate_contact_probabilities(
    probabilities: DataFrame, tickets: DataFrame
) -> Evaluation:
    """Compare the model's log loss on these calls with each campaign's all-hours baseline."""
    dials = _count_dials(tickets).withColumn("answered", col("events") / col("calls"))
    losses = (
        log_loss("answered", name) for name in ("contact_chance", "all_hours_chance")
    )
    scored = join_null_safe(dials, probabilities, ["campaign_id", "call_hour"])
    return evaluate(scored, "contact log loss", *losses, weight="calls")


def _count_dials(tickets: DataFrame) -> DataFrame:
    return (
        outbound_calls(tickets)
        .filter(col("start_time").isNotNull())
        .groupBy("campaign_id", hour("start_time").alias("call_hour"))
        .agg(count("*").alias("calls"), count_if(was_answered()).alias("events"))
    )
