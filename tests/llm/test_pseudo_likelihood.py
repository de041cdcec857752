import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ringtally.llm.pseudo_likelihood import (
    _build_context_windows,
    _average_weight_deltas,
    score_documents,
    train_masked_model,
)
from ringtally.llm.row_updates import apply_rowwise_adagrad
from ringtally.llm.token_tree import TokenTree
from ringtally.llm.window_network import WindowNetwork
from ringtally.llm.word_spans import WordSpans
from tests.llm.corpus import TextGenerator, documents

WORD_CHOICES = (
    ["The", "A"],
    ["cat", "dog", "hen"],
    ["sees", "likes"],
    ["red", "old"],
    ["toys.", "hats."],
)


def generate_sentences(generator, count):
    words = [
        generator.random.choice(choices)
        for _ in range(count)
        for choices in WORD_CHOICES
    ]
    return " ".join([*words, generator.word()])


def compute_pseudo_log_likelihoods(spark, model, texts):
    result = sorted(
        score_documents(documents(spark, list(enumerate(texts))), model).collect()
    )
    return [row.pseudo_log_likelihood for row in result]


@pytest.fixture(scope="module")
def corpus(spark):
    generator = TextGenerator(1)
    return documents(
        spark,
        [(n, generate_sentences(generator, 60)) for n in range(1000)] + [(None, None)],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_masked_model(corpus)


@pytest.mark.parametrize(
    "grouping", [[0, 1, 2, 3, 4], [0, 1, 0, 0, 0]], ids=["flat", "tree"]
)
def test_gradient_matches_finite_differences(grouping):
    rng = np.random.default_rng(0)
    tree = TokenTree.of(np.ones(5), np.array(grouping), vectors=2)
    network = WindowNetwork.initial(6, 2, 3, 4, np.full(5, 0.2), seed=0, tree=tree)
    network = replace(network, weights=rng.normal(0, 0.5, len(network.weights)))
    contexts = rng.integers(6, size=(40, 2))
    classes = rng.integers(5, size=40)

    def compute_loss(delta):
        perturbed = replace(network, weights=network.weights + delta)
        return -perturbed.log_probs(contexts, classes).mean()

    expected = [
        (compute_loss(step) - compute_loss(-step)) / 2e-5
        for step in np.eye(len(network.weights)) * 1e-5
    ]
    layers = network._layers(network.weights)
    actual = np.zeros_like(network.weights)
    *sparse_grads, dense_grad = network._gradient(
        layers, contexts, classes, tree.paths(classes)
    )
    for table, (rows, vectors, factors) in zip(network._layers(actual), sparse_grads):
        np.add.at(table, rows, (vectors.T * factors).T)
    actual[-len(dense_grad) :] = dense_grad
    assert actual / len(classes) == pytest.approx(expected, abs=1e-5)


def test_token_probabilities_sum_to_one_with_distinct_context_effects():
    rng = np.random.default_rng(0)
    tokens = np.arange(3000)
    counts = rng.integers(1, 1000, len(tokens))
    tree = TokenTree.of(counts, tokens % 3, vectors=500)
    untrained = WindowNetwork.initial(
        2, 2, 3, 4, counts / counts.sum(), seed=0, tree=tree
    )
    network = replace(untrained, weights=rng.normal(0, 0.5, len(untrained.weights)))
    contexts = [np.full((len(tokens), 2), context_token) for context_token in (0, 1)]

    log_probs_a, log_probs_b = (
        network.log_probs(context, tokens) for context in contexts
    )

    assert np.exp([log_probs_a, log_probs_b]).sum(axis=1) == pytest.approx([1, 1])
    assert len(np.unique((log_probs_a - log_probs_b).round(11))) == len(tokens)
    assert untrained.log_probs(contexts[0], tokens) == pytest.approx(
        np.log(counts / counts.sum())
    )


@pytest.mark.parametrize("size", [1, 300, 1 << 20])
def test_rowwise_adagrad_matches_per_gradient_reference(size):
    rng = np.random.default_rng(0)
    table = rng.normal(size=(size, 3))
    accumulator = rng.uniform(0.1, 1, size)
    rows = -rng.zipf(1.1, (1000, 9)) % size
    vectors = rng.normal(size=(1000, 1, 3))
    factors = rng.normal(size=rows.shape) * (rng.random(rows.shape) < 0.8)
    active_rows = rows[factors != 0]
    grads = (vectors * factors[:, :, None])[factors != 0]
    squared_grads = np.bincount(active_rows, (grads * grads).mean(axis=1), size)
    bounds = accumulator + squared_grads * np.bincount(active_rows, minlength=size)
    expected_table = table.copy()
    expected_accumulator = accumulator + squared_grads
    np.add.at(
        expected_table, active_rows, -0.5 * grads / np.sqrt(bounds[active_rows, None])
    )

    apply_rowwise_adagrad(table, accumulator, (rows, vectors, factors.T), rate=0.5)

    assert np.abs(table - expected_table).max() < 1e-9
    assert np.abs(accumulator - expected_accumulator).max() < 1e-9


def test_training_step_does_not_materialize_a_vector_per_path_node():
    rng, hidden_size = np.random.default_rng(0), 256
    priors = np.full(1 << 16, 0.5**16)
    tree = TokenTree.of(priors, np.zeros(len(priors), int), vectors=16)
    network = WindowNetwork.initial(2, 2, 2, hidden_size, priors, seed=0, tree=tree)
    contexts = rng.integers(2, size=(1024, 2))
    tokens = rng.integers(len(priors), size=1024)

    tracemalloc.start()
    try:
        network.trained([(contexts, tokens)], rate=0.01, seed=0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    # A balanced binary tree over 65,536 tokens has 16 internal nodes per path.
    assert peak_bytes < len(tokens) * 16 * hidden_size * network.weights.itemsize


def test_training_step_reads_fewer_vectors_than_path_nodes(monkeypatch):
    rng = np.random.default_rng(0)
    priors = np.full(1 << 12, 0.5**12)
    read_counts = []
    tree = TokenTree.of(priors, np.zeros(len(priors), int), vectors=len(priors))
    network = WindowNetwork.initial(2, 2, 2, 8, priors, 0, tree)
    original_layers = WindowNetwork._layers

    class ReadCountingArray(np.ndarray):
        def take(self, rows, axis):
            read_counts.append(rows.size)
            return np.asarray(self).take(rows, axis)

    def patched_layers(self, weights):
        embedding, node_vectors, *dense = original_layers(self, weights)
        return [embedding, node_vectors.view(ReadCountingArray), *dense]

    monkeypatch.setattr(WindowNetwork, "_layers", patched_layers)
    contexts = rng.integers(2, size=(1024, 2))
    tokens = rng.integers(len(priors), size=1024)

    network.trained([(contexts, tokens)], rate=0.01, seed=0)

    # A balanced binary tree over 4,096 tokens has 12 internal nodes per path.
    assert 0 < sum(read_counts) < len(tokens) * 12 / 2


@pytest.mark.parametrize("bundle", [(1, 1), (3, 20), (16, 96), (100, 400)])
@pytest.mark.parametrize("in_order", [False, True])
def test_bundled_paths_match_per_token_tree_traversal(bundle, in_order):
    rng = np.random.default_rng(0)
    classes = np.append(np.arange(5, 50), rng.integers(5, size=955))
    tree = TokenTree.of(rng.zipf(1.5, len(classes)), classes, vectors=300)
    tokens = rng.integers(len(classes), size=700)
    tokens = tokens[tree.places[tokens].argsort()] if in_order else tokens

    def trace_path(token):
        leaf_index, steps = tree.places[token], []
        node = tree.leaves["parent"][leaf_index]
        while node:
            parent, row, log_odds = tree.forks[node]
            steps = [(row, log_odds, 1 if leaf_index < node else -1), *steps]
            node = parent
        return steps

    all_paths = tree.paths(tokens, 256, *bundle)

    for batch_slice in (
        slice(start, start + 256) for start in range(0, len(tokens), 256)
    ):
        paths = all_paths.batch(batch_slice)
        slots = paths.cells // paths.rows.shape[2]
        token_indices = paths.members.take(slots)
        rows = paths.rows.take(paths.cells)
        expected = [
            (n, *step)
            for n, token in enumerate(tokens[batch_slice])
            for step in trace_path(token)
        ]
        assert list(zip(token_indices, rows, paths.log_odds, paths.away)) == expected
        assert paths.seats[token_indices].tolist() == slots.tolist()


@pytest.mark.parametrize("radius", [1, 2, 20])
def test_context_windows_do_not_cross_document_boundaries(radius):
    texts = [[], [1], [2, 3], [], [4, 5, 6, 7, 8, 9], [10]]
    words = WordSpans.of(pa.array([" ".join(map(str, text)) for text in texts]))
    padded = [[0] * radius + text + [0] * radius for text in texts]

    assert _build_context_windows(words, np.arange(1, 11), radius).tolist() == [
        text[n - radius : n] + text[n + 1 : n + 1 + radius]
        for text in padded
        for n in range(radius, len(text) - radius)
    ]


def test_weight_deltas_are_averaged_over_replicas_with_nonzero_updates():
    deltas_by_count = {900: [1, 0, 0], 100: [11, 5, 0]}
    rows = [
        dict(at=0, change=np.float32(delta).tobytes(), seen=n)
        for n, delta in deltas_by_count.items()
    ]

    (mean,) = _average_weight_deltas(pa.RecordBatch.from_pylist([row]) for row in rows)

    assert np.frombuffer(mean["change"][0].as_py(), np.float32).tolist() == [2, 5, 0]


def test_held_out_text_scores_near_entropy_and_shuffled_text_scores_much_lower(
    spark, model
):
    generator = TextGenerator(2)
    text = generate_sentences(generator, 200)
    shuffled = " ".join(generator.random.sample(text.split(), len(text.split())))

    original_score, shuffled_score = compute_pseudo_log_likelihoods(
        spark, model, [text, shuffled]
    )

    assert -original_score == pytest.approx(
        200 * math.log(math.prod(map(len, WORD_CHOICES))), rel=0.1
    )
    assert shuffled_score < 3 * original_score


@pytest.mark.parametrize(
    "options", [{}, {"lexicon_words": 0}], ids=["listed", "hashed"]
)
def test_context_distinguishes_rare_words_with_same_shape(spark, options):
    rng = TextGenerator(6).random
    # Synthetic phrases with 6,000 distinct words. The first third is sampled twice as often as the rest.
    phrases = [(f"left{n:04}", f"middle{n:04}", f"right{n:04}") for n in range(2000)]
    common, rare = phrases[:700], phrases[700:]

    def join_phrases(selected_phrases):
        return " ".join(word for phrase in selected_phrases for word in phrase)

    rows = [
        (n, join_phrases(rng.choices(2 * common + rare, k=100))) for n in range(3000)
    ]
    model = train_masked_model(documents(spark, rows), **options)
    originals = [rng.sample(rare, 30) for _ in range(20)]
    swapped = [
        [(left, doc[n - 1][1], right) for n, (left, _, right) in enumerate(doc)]
        for doc in originals
    ]

    scores = np.reshape(
        compute_pseudo_log_likelihoods(
            spark, model, map(join_phrases, originals + swapped)
        ),
        (2, -1),
    )

    assert (scores[0] - scores[1]).min() > 90 * math.log(2)


def test_prediction_uses_left_and_right_context():
    rng = np.random.default_rng(0)
    contexts = rng.integers(2, size=(200_000, 2))
    classes = 2 * contexts[:, 0] + contexts[:, 1]
    untrained = WindowNetwork.initial(2, 2, 4, 8, np.full(4, 0.25), seed=0)

    network, num_examples = untrained.trained([(contexts, classes)], rate=0.02, seed=0)

    assert num_examples == len(classes)
    assert network.log_probs(contexts, classes).min() > math.log(0.9)


def test_out_of_lexicon_counts_are_joined_exactly(spark, corpus):
    small_lexicon_model = train_masked_model(corpus, epochs=0, lexicon_words=60)
    full_lexicon_model = train_masked_model(corpus, epochs=0)
    texts = [TextGenerator(3).text(300)]

    assert small_lexicon_model.rare_counts.filter("count > 1").count() > 0
    assert full_lexicon_model.rare_counts.count() == 0
    assert compute_pseudo_log_likelihoods(
        spark, small_lexicon_model, texts
    ) == pytest.approx(compute_pseudo_log_likelihoods(spark, full_lexicon_model, texts))


def test_edge_case_rows_are_scored_independently_without_truncation(spark, model):
    text = generate_sentences(TextGenerator(4), 3)
    long_text = generate_sentences(TextGenerator(5), 40_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, text),
        (3, text),
        (None, text),
        (4, long_text),
        (5, "😀"),
    ]

    result = score_documents(documents(spark, rows), model).collect()

    rows_by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows)
    assert rows_by_id[1][1:] == rows_by_id[2][1:] == (0, 0.0, None)
    assert rows_by_id[4].n_words == 200_001
    assert -math.inf < rows_by_id[5].pseudo_log_likelihood < 0
    duplicate_scores = [
        row.pseudo_log_likelihood for row in result if row.doc_id in (3, None)
    ]
    assert duplicate_scores == pytest.approx(
        compute_pseudo_log_likelihoods(spark, model, [text]) * 3
    )


def test_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert score_documents(empty_df, train_masked_model(empty_df)).collect() == []
