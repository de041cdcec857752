"""Predict the risk that an inbound call is abandoned, using features known when it starts."""

from dataclasses import dataclass

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, weekday

from ringtally.functions.tickets import was_answered
from ringtally.models.evaluation import Evaluation, evaluate, log_loss
from ringtally.models.odds import (
    hourly_fourier_features,
    fit_logistic_regression,
    with_predicted_probability,
    with_regression_inputs,
)
from ringtally.operators.calls import inbound_calls
from ringtally.operators.joins import join_null_safe
from ringtally.schemas import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP_NTZ, struct
from ringtally.session import cached
from ringtally.sources.files import Folder

SCORED_CALL = struct(
    client_id=BIGINT,
    campaign_id=BIGINT,
    source_number=TEXT,
    start_time=TIMESTAMP_NTZ,
    abandoned=INT,
    baseline_risk=DOUBLE,
    risk=DOUBLE,
)

# Pseudo-count used to smooth each campaign's rate toward the overall rate.
_SMOOTHING_CALLS = 20
_CAMPAIGN_RATES = struct(campaign_id=BIGINT, baseline_risk=DOUBLE)


@dataclass(frozen=True)
class AbandonmentModel:
    """Smoothed abandonment rates per campaign, adjusted for hour and weekday by logistic regression."""

    overall_rate: float
    campaign_rates: DataFrame
    regression: GeneralizedLinearRegressionModel

    @classmethod
    def train(cls, tickets: DataFrame, path: str) -> "AbandonmentModel | None":
        """Fit on inbound calls and save to the new directory ``path``. Return None if no calls."""
        spark = tickets.sparkSession
        folder = Folder(tickets.sparkSession, path)
        counts = (
            _prepare_labelled_calls(tickets)
            .groupBy("campaign_id", "weekday", "hour")
            .agg(count("*").alias("calls"), F.sum("abandoned").alias("events"))
        )
        with cached(counts) as cached_counts:
            total_calls, total_abandoned = cached_counts.agg(
                F.sum("calls"), F.sum("events")
            ).first()
            if not total_calls:
                return None
            overall_rate = total_abandoned / total_calls
            smoothed_rate = (F.sum("events") + _SMOOTHING_CALLS * overall_rate) / (
                F.sum("calls") + _SMOOTHING_CALLS
            )
            per_campaign = cached_counts.groupBy("campaign_id").agg(
                smoothed_rate.alias("baseline_risk")
            )
            per_campaign.write.parquet(folder / "campaign_rates")
            rates = spark.read.schema(_CAMPAIGN_RATES).parquet(
                folder / "campaign_rates"
            )
            with cached(
                _with_features(cached_counts, rates, overall_rate)
            ) as features_df:
                regression = fit_logistic_regression(features_df, total_calls)
        regression.save(folder / "regression")
        folder.create_json("model.json", {"overall_rate": overall_rate})
        return cls(overall_rate, rates, regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AbandonmentModel":
        """Load a model saved by :meth:`train`."""
        folder = Folder(spark, path)
        return cls(
            folder.read_json("model.json")["overall_rate"],
            spark.read.schema(_CAMPAIGN_RATES).parquet(folder / "campaign_rates"),
            GeneralizedLinearRegressionModel.load(folder / "regression"),
        )

    def score(self, tickets: DataFrame) -> DataFrame:
        """Return each timestamped inbound call with its label, campaign rate and predicted risk."""
        features_df = _with_features(
            _prepare_labelled_calls(tickets), self.campaign_rates, self.overall_rate
        )
        return with_predicted_probability(self.regression, features_df, "risk").select(
            *SCORED_CALL.names
        )

    def evaluate(self, tickets: DataFrame) -> Evaluation:
        """Compare the model's log loss on these calls with the campaign rate baseline."""
        losses = (log_loss("abandoned", name) for name in ("risk", "baseline_risk"))
        return evaluate(self.score(tickets), "abandonment log loss", *losses)


def _prepare_labelled_calls(tickets: DataFrame) -> DataFrame:
    timestamped_calls = inbound_calls(tickets).filter(col("start_time").isNotNull())
    return timestamped_calls.withColumns(
        {
            "weekday": weekday("start_time"),
            "hour": hour("start_time"),
            "abandoned": (~was_answered()).cast("int"),
        }
    )


def _with_features(
    df: DataFrame, campaign_rates: DataFrame, overall_rate: float
) -> DataFrame:
    with_rates = join_null_safe(df, campaign_rates, ["campaign_id"], "left")
    weekday_one_hot = [(col("weekday") == day).cast("double") for day in range(7)]
    return with_regression_inputs(
        with_rates.fillna({"baseline_risk": overall_rate}),
        "baseline_risk",
        hourly_fourier_features("hour") + weekday_one_hot,
    )
