import random
from itertools import pairwise

import pytest

from ringtally.llm.staging import BROADCAST_BYTES, workspace
from ringtally.llm.union_find import find_roots
from ringtally.session import overridden
from tests.llm.corpus import brute_force_components, table


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_finds_roots_of_chain_star_and_sparse_graphs(spark, broadcast_bytes):
    rng, checkpoint_calls = random.Random(1), []
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(399, node) for node in range(300, 400)] * 2
    sparse_edges = [
        (rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(170)
    ]
    edge_set = {frozenset(pair) for pair in chain_edges + star_edges + sparse_edges}
    expected = brute_force_components(
        range(700), lambda *pair: frozenset(pair) in edge_set
    )
    edges_df = table(
        spark, chain_edges + star_edges + sparse_edges, a="int64", b="int64"
    ).select("a", "b")

    with overridden(spark, {BROADCAST_BYTES: broadcast_bytes}), workspace(
        spark, "roots"
    ) as checkpoint:
        roots = dict(
            find_roots(
                edges_df, lambda df: checkpoint_calls.append(1) or checkpoint(df)
            ).collect()
        )

    assert roots == {node: root for node, root in enumerate(expected) if node != root}
    assert len(checkpoint_calls) <= 15
