"""Evaluate a model on held-out calls against a simple baseline that it should at least match."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log1p, zeroifnull

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """The mean of a metric for the model and the baseline. Both are None if there are no cases."""

    metric: str
    cases: int
    model: float | None
    baseline: float | None


def evaluate(
    scored: DataFrame,
    metric: str,
    model: Column,
    baseline: Column,
    weight: str | None = None,
) -> Evaluation:
    """Compute and log the mean model and baseline scores, counting each row as ``weight`` cases."""
    row_weight = col(weight) if weight else lit(1)
    means = (
        F.sum(score.cast("double") * row_weight) / F.sum(row_weight)
        for score in (model, baseline)
    )
    evaluation = Evaluation(
        metric, *scored.agg(zeroifnull(F.sum(row_weight)), *means).first()
    )
    log.info("%s", evaluation)
    return evaluation


def log_loss(label_col: str, probability_col: str) -> Column:
    """Return the per-row log loss. The label may be 0, 1 or the fraction of positive cases."""
    label = col(label_col)
    clipped = clip_probability(col(probability_col))
    return -(label * F.log(clipped) + (1 - label) * log1p(-clipped))


def clip_probability(probability: Column) -> Column:
    """Clip a probability to the range [1e-6, 1 - 1e-6]."""
    return least(greatest(probability, lit(1e-6)), lit(1 - 1e-6))
