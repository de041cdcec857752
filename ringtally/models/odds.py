"""A logistic regression that adjusts a known base rate for the time of the call."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, cos, log, sin

from ringtally.models.evaluation import clip_probability

_HARMONICS = 4
# L2 regularisation strength, roughly equivalent to this many pseudo-calls with no time effect.
_PRIOR_CALLS = 60


def hourly_fourier_features(hour_col: str) -> list[Column]:
    """Encode the hour of day as Fourier terms, which smooth estimates for low-volume hours."""
    angles = [col(hour_col) * (2 * math.pi * k / 24) for k in range(1, _HARMONICS + 1)]
    return [trig_fn(angle) for angle in angles for trig_fn in (sin, cos)]


def with_regression_inputs(
    df: DataFrame, base_rate_col: str, features: list[Column]
) -> DataFrame:
    """Add the regression inputs: the log odds of ``base_rate_col`` and the feature vector."""
    rate = clip_probability(col(base_rate_col))
    return df.withColumns(
        {
            "base_odds": log(rate / (1 - rate)),
            "features": array_to_vector(array(*features)),
        }
    )


def fit_logistic_regression(
    counts: DataFrame, total_calls: int
) -> GeneralizedLinearRegressionModel:
    """Fit on aggregated rows with regression inputs, ``calls`` (trials) and ``events`` counts."""
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="calls",
        offsetCol="base_odds",
        regParam=_PRIOR_CALLS / total_calls,
        tol=1e-4,
    )
    return regression.fit(counts.withColumn("label", col("events") / col("calls")))


def with_predicted_probability(
    model: GeneralizedLinearRegressionModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the predicted probability as ``output_col`` and drop the regression inputs."""
    scored = model.transform(df).withColumn(
        output_col, clip_probability(col("prediction"))
    )
    return scored.drop("base_odds", "features", "prediction")
