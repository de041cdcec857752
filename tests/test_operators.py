"""Test the generic operators against brute-force implementations on generated inputs."""

from bisect import bisect
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ringtally.operators.components import with_connected_component
from ringtally.operators.ordered import MergeableAggregate, Ordering
from ringtally.operators.skew import HOT_KEY_ROWS, HotKeys, find_hot_keys
from ringtally.schemas import BIGINT, TEXT, struct
from ringtally.session import overridden
from tests.rows import make_df, values

EVENT_SCHEMA = struct(key=TEXT, position=BIGINT, amount=BIGINT)
events = st.lists(
    st.tuples(
        st.sampled_from(["hot", "cold", None]), st.integers(-12, 12), st.integers(-3, 3)
    ),
    min_size=10,
    max_size=60,
)
hot_key_predicates = st.sampled_from([None, "key <=> 'hot'", "true"])
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def make_df_and_ordering(spark, rows, hot_predicate):
    df = make_df(
        spark,
        [dict(zip(EVENT_SCHEMA.names, row, strict=True)) for row in rows],
        EVENT_SCHEMA,
    )
    return df, Ordering(
        ["key"],
        "position",
        hot_predicate and HotKeys(expr(hot_predicate), [-7, 0, 1, 6]),
    )


@few_examples
@given(events, hot_key_predicates)
def test_running_aggregates_and_ranks_are_independent_of_hot_key_splits(
    spark, rows, hot_predicate
):
    df, ordering = make_df_and_ordering(spark, rows, hot_predicate)
    df = ordering.with_earlier(df, before=MergeableAggregate(F.sum, "amount"))
    df = ordering.with_later(df, next=MergeableAggregate(F.min, "position"))
    actual = ordering.with_dense_rank(df, "rank").collect()

    assert len(actual) == len(rows)
    for row in actual:
        preceding = [
            (p, amount)
            for key, p, amount in rows
            if key == row.key and p < row.position
        ]
        following = [p for key, p, _ in rows if key == row.key and p > row.position]
        assert row.before == (
            sum(amount for _, amount in preceding) if preceding else None
        )
        assert row.next == min(following, default=None)
        assert row.rank == 1 + len({p for p, _ in preceding})


def test_duplicate_hot_key_rows_are_collapsed_and_restored(spark):
    df = spark.range(25_003).selectExpr(
        "if(id < 2, 'cold', 'hot') AS key", "7 AS position"
    )
    with overridden(spark, {HOT_KEY_ROWS: "1000"}):
        ordering = Ordering.of(df, ["key"], "position")
    collapsed_df = ordering.count_copies(df)
    assert values(collapsed_df, "key", "copies") == [
        ("cold", 1),
        ("cold", 1),
        ("hot", 25_001),
    ]
    restored_counts_df = ordering.restore_copies(collapsed_df).groupBy("key").count()
    assert values(restored_counts_df, "key", "count") == [("cold", 2), ("hot", 25_001)]


def test_hot_key_is_detected_and_split_evenly_with_skewed_positions(spark):
    df = spark.range(90_000).selectExpr(
        "if(id < 30000, NULL, id) AS key", "id * id * id AS at"
    )
    assert find_hot_keys(df, ["key"], "at") is None
    with overridden(spark, {HOT_KEY_ROWS: "5000"}):
        hot_keys = find_hot_keys(df, ["key"], "at")
    hot_rows = values(df.filter(hot_keys.condition), "key", "at")
    assert Counter(key for key, _ in hot_rows) == {None: 30_000}
    assert (
        max(
            Counter(
                bisect(hot_keys.cuts, position) for _, position in hot_rows
            ).values()
        )
        < 5000
    )


def test_all_keys_are_flagged_when_too_many_are_hot(spark):
    df = spark.range(1500).selectExpr("id AS key", "id AS at")
    with overridden(spark, {HOT_KEY_ROWS: "1"}):
        assert df.filter(find_hot_keys(df, ["key"], "at").condition).count() == 1500


@few_examples
@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=5, max_size=25)
)
def test_connected_components_match_brute_force(spark, edges):
    components = {node: {node} for node in range(20)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], struct(a=BIGINT, b=BIGINT)
    )
    actual = values(
        with_connected_component(spark.range(20), "id", edges_df, "least"),
        "id",
        "least",
    )
    assert actual == [
        (node, min(members)) for node, members in sorted(components.items())
    ]


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(499).selectExpr("id", "id + 1")
    labelled_df = with_connected_component(spark.range(500), "id", edges_df, "least")
    assert values(labelled_df.select("least").distinct(), "least") == [(0,)]
