"""Test the physical plan properties that determine whether a query scales to large data."""

import re

import pytest

from ringtally.catalog import PACKAGES, get_package_queries
from ringtally.operators.skew import HOT_KEY_ROWS
from ringtally.operators.summary import hourly_summary
from ringtally.session import overridden
from ringtally.sources.tables import read_tickets

BATCH_QUERIES = {
    name: query
    for package in PACKAGES
    if package != "streaming"
    for name, query in get_package_queries(package).items()
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_workers_cross_joins_or_single_partitions(
    spark, rough_dir, plan_of, name
):
    plan = plan_of(BATCH_QUERIES[name](spark, rough_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_summary_shuffles_once_and_pushes_down_filters(spark, rough_dir, plan_of):
    plan = plan_of(hourly_summary(read_tickets(spark, rough_dir)))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "Not(EqualTo(status,RECORDING))" in plan
    assert "typification_desc" not in plan


def test_report_prunes_unused_columns(spark, rough_dir, plan_of):
    plan = plan_of(BATCH_QUERIES["hourly_distribution"](spark, rough_dir))
    columns = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    assert columns == [
        "client_id",
        "start_time",
        "answer_time",
        "status",
        "direction",
        "agent_id",
    ]


def test_client_dimension_is_broadcast_only_below_threshold(spark, rough_dir, plan_of):
    base_calls = get_package_queries("plans")["base_calls"]
    assert "BroadcastHashJoin" in plan_of(base_calls(spark, rough_dir))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in plan_of(base_calls(spark, rough_dir))


def test_episodes_shuffle_once_unless_caller_is_hot_key(spark, rough_dir, plan_of):
    assert (
        plan_of(BATCH_QUERIES["caller_episodes"](spark, rough_dir)).count("Exchange")
        == 1
    )
    with overridden(spark, {HOT_KEY_ROWS: "30"}):
        plan = plan_of(BATCH_QUERIES["caller_episodes"](spark, rough_dir))
    assert re.search(r"hashpartitioning\(client_id#\w+, caller#\w+, _block", plan)


def test_review_sample_applies_group_limit_before_shuffle(spark, rough_dir, plan_of):
    plan = plan_of(
        get_package_queries("workforce")["quality_review_sample"](spark, rough_dir)
    )
    assert re.search("WindowGroupLimit .* Partial", plan)
