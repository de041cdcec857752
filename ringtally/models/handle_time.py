"""Predict call handle time from campaign, agent, direction and hour."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    hour,
    lit,
    log1p,
    rint,
    zeroifnull,
)

from ringtally.functions.numeric import clamp_non_negative
from ringtally.models.evaluation import Evaluation, evaluate
from ringtally.operators.calls import handled_calls
from ringtally.operators.histogram import (
    with_cumulative_counts,
    count_by_value,
    percentile,
)
from ringtally.operators.joins import join_null_safe
from ringtally.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP_NTZ, struct
from ringtally.session import cached
from ringtally.sources.files import Folder

PREDICTED_CALL = struct(
    client_id=BIGINT,
    campaign_id=BIGINT,
    agent_id=TEXT,
    start_time=TIMESTAMP_NTZ,
    actual_sec=BIGINT,
    predicted_sec=DOUBLE,
)


class _Effect(NamedTuple):
    """An additive effect on log handle time, estimated per group of ``keys``."""

    name: str
    keys: tuple[str, ...]
    # Shrinkage strength: the call count at which an observed residual gets a weight of 0.5.
    half_belief: int

    def believed(self, residual: Column) -> Column:
        """Shrink a log-time residual towards zero according to the row's call count."""
        return (residual * col("calls") / (col("calls") + self.half_belief)).alias(
            self.name
        )


_CAMPAIGN = _Effect("campaign_effect", ("campaign_id",), 3)
# Fitted in this order, each on the residuals of the previous effects.
_CORRECTIONS = (
    _Effect("agent_effect", ("agent_id",), 30),
    _Effect("time_effect", ("direction", "call_hour"), 1000),
)


@dataclass(frozen=True)
class HandleTimeModel:
    """A median polish of log handle time: the overall median times one factor per effect.

    Medians minimise absolute error and are robust to outliers such as stuck calls. Each effect
    takes one pass over the calls and is saved as one table. Keys unseen in training have no effect.
    """

    overall_median: float
    effects: dict[_Effect, DataFrame]

    @classmethod
    def train(cls, tickets: DataFrame, path: str) -> "HandleTimeModel | None":
        """Train on answered calls and save to the new folder ``path``; return None if no calls."""
        spark = tickets.sparkSession
        folder = Folder(tickets.sparkSession, path)
        calls, effects = handled_calls(tickets), {}

        def save_effect(effect: _Effect, effect_df: DataFrame) -> None:
            effect_df.write.parquet(folder / effect.name)
            effects[effect] = spark.read.schema(effect_df.schema).parquet(
                folder / effect.name
            )

        with cached(count_by_value(calls, _CAMPAIGN.keys, "handle_sec")) as histograms:
            overall_histogram = histograms.groupBy("value").agg(
                F.sum("calls").alias("calls")
            )
            median = overall_histogram.agg(
                F.percentile("value", 0.5, col("calls"))
            ).first()[0]
            if median is None:
                return None
            campaign_effect = _CAMPAIGN.believed(log1p("median") - math.log1p(median))
            medians = _medians_from_histogram(histograms, _CAMPAIGN.keys)
            save_effect(
                _CAMPAIGN, medians.select(*_CAMPAIGN.keys, "median", campaign_effect)
            )

        residual_pct = rint(100 * (log1p("handle_sec") - col("log_estimate"))).cast(
            "int"
        )
        for correction in _CORRECTIONS:
            keys = correction.keys
            estimated = _with_log_estimate(calls, median, effects)
            medians = _medians_from_histogram(
                count_by_value(estimated, keys, residual_pct), keys
            )
            save_effect(
                correction,
                medians.select(*keys, correction.believed(col("median") / 100)),
            )
        folder.create_json("model.json", {"overall_median": median})
        return cls(median, effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HandleTimeModel":
        """Load a model saved by :meth:`train`."""
        folder = Folder(spark, path)
        return cls(
            folder.read_json("model.json")["overall_median"],
            {
                effect: spark.read.parquet(folder / effect.name)
                for effect in (_CAMPAIGN, *_CORRECTIONS)
            },
        )

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add ``predicted_sec``, using only campaign, agent, direction and start time."""
        estimated = _with_log_estimate(calls, self.overall_median, self.effects)
        return estimated.select(
            *calls.columns,
            clamp_non_negative(expm1("log_estimate")).alias("predicted_sec")
        )

    def score(self, tickets: DataFrame) -> DataFrame:
        """Return the actual and predicted handle time for each answered call."""
        predicted = self.predict(handled_calls(tickets))
        return predicted.withColumnRenamed("handle_sec", "actual_sec").select(
            *PREDICTED_CALL.names
        )

    def evaluate(self, tickets: DataFrame) -> Evaluation:
        """Compare the model's mean absolute error with a per-campaign median baseline."""
        medians = self.effects[_CAMPAIGN]
        scored = join_null_safe(self.score(tickets), medians, _CAMPAIGN.keys, "left")
        estimates = (col("predicted_sec"), coalesce("median", lit(self.overall_median)))
        errors = (F.abs(estimate - col("actual_sec")) for estimate in estimates)
        return evaluate(scored, "handle time mean absolute error", *errors)


def _medians_from_histogram(histogram: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    groups = with_cumulative_counts(histogram, keys).groupBy(*keys)
    return groups.agg(F.sum("calls").alias("calls"), percentile(50).alias("median"))


def _with_log_estimate(
    calls: DataFrame, median: float, effects: dict[_Effect, DataFrame]
) -> DataFrame:
    df = calls.withColumn("call_hour", hour("start_time"))
    estimate = lit(math.log1p(median))
    for effect, effect_df in effects.items():
        df = join_null_safe(df, effect_df, effect.keys, "left")
        estimate += zeroifnull(effect.name)
    return df.withColumn("log_estimate", estimate)
