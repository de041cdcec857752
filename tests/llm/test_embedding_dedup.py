import numpy as np
import pyarrow as pa
import pytest

from ringtally.llm import queries
from ringtally.llm.embedding_dedup import PivotIndex, find_similar_vectors
from ringtally.sqltext import load_sql
from tests.compare import assert_same_rows
from tests.llm.corpus import brute_force_components, run_corpus_sql, table

make_rng = np.random.default_rng


def embeddings(spark, rows):
    return table(
        spark, rows, vec_id="int64", embedding=pa.list_(pa.float64()), label="int32"
    )


def random_unit_vectors(rng, count):
    vectors = rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosines):
    """Return unit vectors with the given cosine similarity to ``vectors``, in random directions."""
    orthogonal = random_unit_vectors(rng, len(vectors))
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def expected_links(vectors, labels):
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return adjacency


def run_similarity_search(spark, vectors, labels, index=PivotIndex()):
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return sorted(find_similar_vectors(embeddings(spark, rows), index).collect())


def test_recall_for_pairs_just_above_threshold(spark):
    rng = make_rng(1)
    originals = random_unit_vectors(rng, 2000)
    vectors = np.vstack(
        [originals, rotate_vectors(rng, originals, rng.uniform(0.925, 0.935, 2000))]
    )
    labels = np.zeros(len(vectors), int)
    expected = expected_links(vectors, labels).sum(axis=1)

    actual = np.array(
        [row.n_links for row in run_similarity_search(spark, vectors, labels)]
    )

    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()


def test_large_cluster_links_are_counted_once_across_cores_tiles_and_lists(spark):
    rng = make_rng(2)
    centre = np.repeat(random_unit_vectors(rng, 1), 500, axis=0)
    cosines = np.concatenate([rng.uniform(0.997, 1, 400), rng.uniform(0.9, 0.99, 100)])
    cluster = rotate_vectors(rng, centre, cosines)
    vectors = np.vstack(
        [cluster, cluster[::7], centre[:60], random_unit_vectors(rng, 500)]
    )
    labels = rng.integers(2, size=len(vectors))
    adjacency = expected_links(vectors, labels)
    roots = brute_force_components(range(len(vectors)), lambda a, b: adjacency[a, b])

    actual = run_similarity_search(spark, vectors, labels, PivotIndex(tile_side=32))

    assert actual == [
        (i, adjacency[i].sum(), root, i == root) for i, root in enumerate(roots)
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (10, [1.0, 0.0], None),
        (11, [1.0, 0.0], None),
        (12, [1.0, 0.0], 2),
        (13, [1.0], 1),
    ]
    similar_rows = [
        (1, [1e300, 0.0], 1),
        (2, [1e-300, 0.0], 1),
        *[(3, [1.0, 0.1], 1)] * 2,
    ]

    actual = find_similar_vectors(
        embeddings(spark, [*rows, *similar_rows, (None, [2.0, 0.0], 1)])
    )

    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    expected += [(vec_id, 4, 1, vec_id == 1) for vec_id in (1, 2, 3, 3, None)]
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("rows", [[], [(7, [1.0], 1)]])
def test_handles_empty_and_single_row_input(spark, rows):
    actual = find_similar_vectors(embeddings(spark, rows)).collect()
    assert actual == [(7, 0, 7, True)][: len(rows)]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(load_sql("llm/similar_embeddings"), sample_dir)
    assert_same_rows(queries.similar_embeddings(spark, sample_dir), expected)
