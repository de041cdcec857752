from collections import Counter

import pytest

from ringtally.llm.mixing import (
    cyclic_weights,
    allocate_source_targets,
    mix_documents,
    plan_mix,
)
from ringtally.session import overridden
from tests.llm.corpus import TextGenerator, documents, table, split_words


def weights(spark, rows):
    return table(spark, rows, source="string", weight="float64")


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(1)
    sources = ["a"] * 30 + ["b"] * 200 + ["c"] * 400 + [None] * 60
    texts = [generator.text(generator.random.randint(1, 80)) for _ in sources]
    regular_rows = [(i, texts[i], "en", source) for i, source in enumerate(sources)]
    edge_case_rows = [
        (-1, None, None, "b"),
        (-2, " \n", "en", "blank"),
        (None, "a\x0bb\xa0c", "en", "c"),
    ]
    return [*regular_rows, *edge_case_rows, regular_rows[100]]


@pytest.fixture(scope="module")
def plan(spark, rows):
    docs = documents(spark, rows)
    return plan_mix(docs, cyclic_weights(docs)).collect()


@pytest.mark.parametrize(
    ("sources", "targets"),
    [
        ([(100, 1.0), (100, 1.0)], [150, 150]),
        # The first source is capped immediately; the second only after the excess is redistributed.
        ([(10, 5.0), (200, 2.0), (790, 1.0)], [20, 400, 1080]),
        ([(100, 1.0), (100, 0.0), (100, None), (0, 5.0)], [200, 0, 0, 0]),
        ([], []),
    ],
)
def test_allocates_targets_by_water_filling(spark, sources, targets):
    source_rows = [(source_id, *source) for source_id, source in enumerate(sources)]
    sources_df = table(
        spark, source_rows, source="int64", source_size="int64", weight="float64"
    )
    allocations = sorted(
        allocate_source_targets(sources_df, budget_share=1.5, max_epochs=2).collect()
    )
    assert [row.target for row in allocations] == pytest.approx(targets)


def test_weights_cycle_in_code_point_order_across_partitions(spark):
    sources = ["", "B", "a", "a1", "a10", "a2", "é", "\uffff", "😀", None]
    docs = documents(spark, [(1, "", "en", source) for source in sources * 2])
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weight_by_source = dict(cyclic_weights(docs).collect())
    assert [weight_by_source[source] for source in sources] == [
        5,
        2,
        1,
        5,
        2,
        1,
        5,
        2,
        1,
        5,
    ]


def test_each_source_is_within_half_a_document_of_target(rows, plan):
    assert Counter(row[:2] for row in plan) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        max_doc_size = max(row.size * source_rows.count(row) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max_doc_size / 2
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert all(row.taken == row.copies * row.size and row.copies <= 2 for row in plan)


def test_sampling_depends_on_seed_not_partitioning(spark, rows, plan):
    docs = documents(spark, rows[::-1]).repartition(7)
    source_weights = cyclic_weights(docs)
    assert Counter(plan_mix(docs, source_weights).collect()) == Counter(plan)
    assert Counter(plan_mix(docs, source_weights, seed=1).collect()) != Counter(plan)


def test_documents_are_repeated_as_planned(spark, rows, plan):
    docs = documents(spark, rows)
    mixed = mix_documents(docs, cyclic_weights(docs))
    assert mixed.dtypes == docs.dtypes
    expected = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed.collect()) == expected


def test_source_without_weight_is_not_sampled(spark):
    docs = documents(spark, [(1, "word " * 100_000, "en", "a"), (2, "word", "en", "b")])
    plan = plan_mix(docs, weights(spark, [("a", 1.0), ("absent", 9.0)]), budget_share=3)
    assert sorted((row.doc_id, row.taken) for row in plan.collect()) == [
        (1, 200_000),
        (2, 0),
    ]
