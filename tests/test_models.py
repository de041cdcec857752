from datetime import date, timedelta

import numpy as np
import pytest

from ringtally.models import contact, forecast, queries
from ringtally.models.abandonment import AbandonmentModel
from ringtally.models.agents import estimate_handle_time_factors, segment_agents
from ringtally.models.handle_time import HandleTimeModel
from ringtally.models.outcome_codes import OutcomeCodeModel
from ringtally.operators.time_filters import before, filter_since
from ringtally.periods import HOLDOUT_START
from ringtally.sources.tables import read_tickets
from tests.compare import assert_same_rows
from tests.rows import at, call, make_df, missed, values


@pytest.fixture(scope="module")
def training(spark, sample_dir):
    return before(read_tickets(spark, sample_dir), "start_time", HOLDOUT_START)


@pytest.fixture(scope="module")
def held_out(spark, sample_dir):
    return filter_since(read_tickets(spark, sample_dir), "start_time", HOLDOUT_START)


@pytest.mark.parametrize(
    ("kind", "better"),
    [(AbandonmentModel, min), (HandleTimeModel, min), (OutcomeCodeModel, max)],
)
def test_saved_model_meets_or_beats_baseline_on_holdout(
    spark, tmp_path, training, held_out, kind, better
):
    trained = kind.train(training, str(tmp_path))
    loaded = kind.load(spark, str(tmp_path))
    assert_same_rows(loaded.score(held_out), trained.score(held_out))
    result = loaded.evaluate(held_out)
    assert result.cases > 1000
    assert result.model == better(result.model, result.baseline)


def test_risk_uses_smoothed_campaign_baseline_without_label_leakage(spark, tmp_path):
    train_rows = [
        missed("10:00", campaign_id=None),
        call("10:00"),
        call("11:00"),
        call("12:00"),
    ]
    model = AbandonmentModel.train(make_df(spark, train_rows), str(tmp_path))
    test_rows = [
        make("10:00", campaign_id=key)
        for key in (None, 10, 99)
        for make in (call, missed)
    ]
    scores = model.score(make_df(spark, test_rows)).select(
        "campaign_id", "baseline_risk", "risk"
    )
    assert values(scores.distinct(), "campaign_id", "baseline_risk") == [
        (None, 6 / 21),
        (10, 5 / 23),
        (99, 1 / 4),
    ]


@pytest.mark.parametrize("only_call", [call("10:00"), missed("10:00")])
def test_probabilities_stay_between_zero_and_one_with_one_training_call(
    spark, tmp_path, only_call
):
    inbound_df = make_df(spark, [only_call])
    assert (
        0
        < AbandonmentModel.train(inbound_df, str(tmp_path))
        .score(inbound_df)
        .first()
        .risk
        < 1
    )
    probabilities_df = contact.fit_contact_probabilities(
        make_df(spark, [only_call | {"direction": "OUT"}])
    )
    assert [0 < row.contact_chance < 1 for row in probabilities_df.collect()] == [
        True
    ] * 24


def test_handle_time_falls_back_to_global_median_for_unseen_campaign_and_agent(
    spark, tmp_path
):
    train_df = make_df(
        spark, [call("10:00", seconds) for seconds in (0, 90, 100, 110, 90_000)]
    )
    model = HandleTimeModel.train(train_df, str(tmp_path))
    test_df = make_df(
        spark, [call("03:00", campaign_id=None, agent_id="new", end_time=None)]
    )
    assert model.predict(test_df).first().predicted_sec == pytest.approx(100)


def test_note_classification_uses_tokens_at_any_position(spark, tmp_path):
    def make_call(note, code=None):
        return call("10:00", typification_desc=note, typification_code=code)

    train_rows = [make_call(f"invoice wrong {n}", " b1 ") for n in range(40)]
    train_rows += [make_call(f"parcel lost {n}", "P2") for n in range(30)] + [
        make_call("parcel", "X9")
    ]
    model = OutcomeCodeModel.train(make_df(spark, train_rows), str(tmp_path))
    test_df = make_df(
        spark,
        [
            make_call(""),
            make_call("." * 5000 + "PARCEL lost"),
            make_call("parcel", "B1"),
        ],
    )
    scored = values(
        model.score(test_df), "typification_desc", "suggested_code", "uncoded_calls"
    )
    assert [row[1:] for row in scored] == [("B1", 1), ("P2", 1), ("X9", 0)]


def test_note_classification_handles_high_cardinality_codes(spark, tmp_path):
    train_rows = [
        call(
            "10:00",
            typification_desc=f"about topic{code} case {n}",
            typification_code=f"C{code}",
        )
        for code in range(300)
        for n in range(6)
    ]
    test_rows = [
        call("11:00", typification_desc=f"topic{code}, again") for code in range(300)
    ]
    scored = OutcomeCodeModel.train(make_df(spark, train_rows), str(tmp_path)).score(
        make_df(spark, test_rows)
    )
    expected = {(f"topic{code}, again", f"C{code}") for code in range(300)}
    assert set(values(scored, "typification_desc", "suggested_code")) == expected


@pytest.mark.parametrize("note", ["a", "b", "c", "d", "e", ""])
def test_outcome_code_model_trains_on_single_labelled_note(spark, tmp_path, note):
    train_df = make_df(
        spark, [call("10:00", typification_desc=note, typification_code="B1")]
    )
    test_df = make_df(spark, [call("11:00", typification_desc="new")])
    assert (
        OutcomeCodeModel.train(train_df, str(tmp_path))
        .score(test_df)
        .first()
        .suggested_code
        == "B1"
    )


def test_contact_probabilities_beat_all_hours_baseline_on_holdout(training, held_out):
    result = contact.evaluate_contact_probabilities(
        contact.fit_contact_probabilities(training), held_out
    )
    assert result.cases > 500
    assert result.model < result.baseline


def test_forecast_beats_mean_baseline_without_holdout_leakage(
    spark, sample_dir, training
):
    forecast_df = queries.call_volume_forecast(spark, sample_dir)
    hourly = forecast_df.toPandas()
    errors = {
        n: ((hourly[n] - hourly.actual_calls) ** 2).sum() for n in hourly.columns[-2:]
    }
    assert errors["forecast_calls"] < errors["baseline_calls"]
    assert hourly.forecast_calls.sum() == pytest.approx(
        hourly.baseline_calls.sum(), rel=0.05
    )
    assert set(hourly.groupby("client_id", dropna=False).size()) == {168}
    assert_same_rows(
        forecast.forecast_week(training, HOLDOUT_START),
        forecast_df.drop("actual_calls"),
    )


def test_forecast_reproduces_exact_weekly_pattern(spark):
    slots = [
        (1, "2024-02-05 09:00"),
        (1, "2024-02-06 15:00"),
        (None, "2024-02-11 02:00"),
    ]
    history = [
        call(at(t) + timedelta(weeks=n), client_id=key)
        for key, t in slots
        for n in range(5)
    ]
    forecast_rows = forecast.forecast_week(
        make_df(spark, history), date(2024, 3, 11)
    ).collect()
    assert all(
        row.forecast_calls == pytest.approx(row.baseline_calls) for row in forecast_rows
    )
    assert sum(row.baseline_calls for row in forecast_rows) == 3


def test_handle_time_factor_is_relative_to_campaign_peers(spark):
    workloads = [("quick", 1, 400), ("peer", 1, 600), ("peer", 2, 60), ("slow", 2, 90)]
    tickets = [
        call("10:00", s, agent_id=agent, campaign_id=c) for agent, c, s in workloads
    ] * 50
    ranked = values(
        estimate_handle_time_factors(make_df(spark, tickets)), "pace_factor", "agent_id"
    )
    assert [agent for _, agent in ranked] == ["quick", "peer", "slow"]


def test_segments_are_stable_and_tighter_than_talk_time_quartiles(spark, sample_dir):
    agents = (
        queries.agent_segments(spark, sample_dir).orderBy("avg_talk_sec").toPandas()
    )
    means = agents[["avg_talk_sec", "avg_wrap_sec"]].to_numpy()
    points = (means - means.mean(axis=0)) / means.std(axis=0)
    segments = agents.segment.to_numpy()
    centroids = np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    quartile_cost = sum(
        part.var(axis=0).sum() * len(part) for part in np.array_split(points, 4)
    )
    assert ((points - centroids[segments]) ** 2).sum() <= quartile_cost
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_identical_agents_share_a_segment(spark):
    tickets = [
        call("10:00", agent_id=agent, post_call_time=5) for agent in "ab" * 5 + "c" * 4
    ]
    segments_df = segment_agents(make_df(spark, tickets))
    assert values(segments_df, "agent_id", "segment") == [("a", 0), ("b", 0)]


@pytest.mark.parametrize(
    ("query", "sound"),
    [
        (queries.abandonment_risk_model, "risk > 0 AND risk < 1"),
        (queries.handle_time_model, "predicted_sec BETWEEN 0 AND 1e9"),
        (queries.typification_code_suggestion, "suggested_code <> ''"),
        (queries.call_volume_forecast, "forecast_calls BETWEEN 0 AND 1e9"),
        (queries.best_time_to_call, "contact_chance > 0 AND contact_chance < 1"),
        (queries.agent_segments, "segment BETWEEN 0 AND 3"),
    ],
)
def test_predictions_are_valid_on_dirty_data(spark, rough_dir, query, sound):
    assert query(spark, rough_dir).selectExpr(sound).distinct().collect() == [(True,)]
