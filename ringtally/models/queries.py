"""Entry points that run the models on a data folder.

Predictive models are trained on calls before ``holdout_start`` and evaluated on the later ones.
Saved models and each ``evaluation.json`` are written to a work folder, whose path is logged.
"""

import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringtally.models import agents, contact, forecast
from ringtally.models.abandonment import SCORED_CALL, AbandonmentModel
from ringtally.models.evaluation import Evaluation
from ringtally.models.handle_time import PREDICTED_CALL, HandleTimeModel
from ringtally.models.outcome_codes import SUGGESTION, OutcomeCodeModel
from ringtally.operators.time_filters import before, filter_since
from ringtally.periods import HOLDOUT_START
from ringtally.session import new_work_path
from ringtally.sources.files import Folder
from ringtally.sources.tables import read_tickets

log = logging.getLogger(__name__)

SavedModel = AbandonmentModel | HandleTimeModel | OutcomeCodeModel


def abandonment_risk_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return the outcome and predicted abandonment risk for each held-out inbound call."""
    tickets = read_tickets(spark, data_dir)
    return _train_and_score(AbandonmentModel, SCORED_CALL, tickets, holdout_start)


def handle_time_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return the actual and predicted handle time for each held-out answered call."""
    tickets = read_tickets(spark, data_dir)
    return _train_and_score(HandleTimeModel, PREDICTED_CALL, tickets, holdout_start)


def typification_code_suggestion(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return a suggested outcome code for each distinct held-out note."""
    tickets = read_tickets(spark, data_dir)
    return _train_and_score(OutcomeCodeModel, SUGGESTION, tickets, holdout_start)


def call_volume_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return forecast and actual inbound call counts per client and hour of the held-out week."""
    tickets = read_tickets(spark, data_dir)
    predicted = forecast.forecast_week(tickets, holdout_start)
    comparison = forecast.with_actual_calls(predicted, tickets, holdout_start)
    _save_model(
        spark, new_work_path(spark, "forecast"), forecast.evaluate_forecast(comparison)
    )
    return comparison


def best_time_to_call(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return the predicted answer probability per outbound campaign and hour of day."""
    tickets = read_tickets(spark, data_dir)
    probabilities = contact.fit_contact_probabilities(
        before(tickets, "start_time", holdout_start)
    )
    holdout = filter_since(tickets, "start_time", holdout_start)
    _save_model(
        spark,
        new_work_path(spark, "contact"),
        contact.evaluate_contact_probabilities(probabilities, holdout),
    )
    return probabilities.drop("all_hours_chance")


def agent_handle_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agent's effect on handle time, controlling for campaign."""
    return agents.estimate_handle_time_factors(read_tickets(spark, data_dir))


def agent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agents into four segments by talk time and after-call work."""
    return agents.segment_agents(read_tickets(spark, data_dir))


def _train_and_score(
    model_cls: type[SavedModel],
    output_schema: StructType,
    tickets: DataFrame,
    holdout_start: date,
) -> DataFrame:
    spark = tickets.sparkSession
    path = new_work_path(spark, "model")
    model = model_cls.train(before(tickets, "start_time", holdout_start), path)
    if model is None:
        return spark.createDataFrame([], output_schema)
    holdout = filter_since(tickets, "start_time", holdout_start)
    _save_model(spark, path, model.evaluate(holdout))
    return model.score(holdout)


def _save_model(spark: SparkSession, path: str, evaluation: Evaluation) -> None:
    Folder(spark, path).create_json("evaluation.json", asdict(evaluation))
    log.info("kept in %s", path)
