"""A small neural network that predicts a masked token from its left and right context."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np

from ringtally.llm.row_updates import RowGradients, apply_rowwise_adagrad
from ringtally.llm.token_tree import Paths, TokenTree

_BATCH_SIZE = 1024
# Number of tokens whose tree paths are looked up at once.
_PATH_TRACE_CHUNK_SIZE = 16 * _BATCH_SIZE
# (tokens, inner nodes) per bundle. Scoring sorts far more tokens, so neighbours share more nodes.
_TRAINING_BUNDLE = (12, 64)
_SCORING_BUNDLE = (48, 40)
# BLAS multiplies a matrix with this many rows directly, but repacks larger ones first.
_MATMUL_BLOCK_ROWS = 256
# Adam's decay rates for the first and second moments.
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99
# Learning rate multipliers, because table rows are updated far less often than the dense layers.
_EMBEDDING_PACE, _FORK_PACE = 20, 5
# Logits are clipped to this magnitude so that their exponentials stay finite in float32.
_MAX_LOGIT = 40
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class WindowNetwork:
    """Concatenates context embeddings, then applies a tanh layer and a hierarchical softmax.

    The hidden layer predicts a class, then a branch at each inner node of ``tree`` down to a token.
    All parameters are stored in the flat ``weights`` vector, so networks can be averaged directly.
    """

    shapes: tuple[tuple[int, ...], ...]
    weights: np.ndarray
    tree: TokenTree

    @classmethod
    def initial(
        cls,
        num_embeddings: int,
        context_size: int,
        width: int,
        hidden_size: int,
        token_priors: np.ndarray,
        seed: int,
        tree: TokenTree | None = None,
    ) -> "WindowNetwork":
        """Create an untrained network that predicts ``token_priors`` regardless of context.

        ``tree`` must be built from the same priors. If omitted, each token gets its own class.
        """
        tree = tree or TokenTree.of(
            token_priors, np.arange(len(token_priors)), vectors=1
        )
        rng = np.random.default_rng(seed)
        input_size = context_size * width
        layers = [
            rng.normal(0, 0.3, (num_embeddings, width)),
            np.zeros((tree.forks["row"].max() + 1, hidden_size)),
            rng.normal(0, input_size**-0.5, (input_size, hidden_size)),
            np.zeros(hidden_size),
            np.zeros((hidden_size, tree.classes.max() + 1)),
            np.log(np.bincount(tree.classes, token_priors)),
        ]
        weights = np.concatenate([layer.ravel() for layer in layers], dtype=np.float32)
        return cls(tuple(layer.shape for layer in layers), weights, tree)

    def log_probs(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token given its row of context tokens."""
        layers = self._layers(self.weights)
        result = np.empty(len(tokens))
        order = _sort_by_tree_position(
            self.tree.places.take(tokens), np.arange(len(tokens))
        )
        for indices, batch_contexts, targets, paths in self._batches(
            contexts, tokens, order, _SCORING_BUNDLE
        ):
            inputs, node_vectors = _lookup_embeddings(layers, batch_contexts, paths)
            hidden, exp_logits, normalisers = _forward(layers, inputs)
            wrong_odds = _compute_wrong_branch_odds(
                hidden.take(paths.members, axis=0), node_vectors, paths
            )
            scores = np.log(
                exp_logits.take(self._own_classes(targets, exp_logits)) / normalisers
            )
            has_path = paths.seats >= 0
            offsets = paths.edges[1]
            scores[has_path] -= np.add.reduceat(
                np.log(1 + wrong_odds), offsets[:-1][has_path] - offsets[0]
            )
            result[indices] = scores
        return result

    def trained(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray]], rate: float, seed: int
    ) -> tuple["WindowNetwork", int]:
        """Train for one epoch and return the updated network and the number of examples seen.

        The dense layers use Adam. The embedding and inner node tables use row-wise AdaGrad, which
        updates only the rows used by each batch.
        """
        weights = _aligned_copy(self.weights)
        rng = np.random.default_rng(seed)
        layers = self._layers(weights)
        embedding, node_table = layers[:2]
        embedding_accum, node_accum = (
            np.full(len(t), 0.1, np.float32) for t in (embedding, node_table)
        )
        dense = weights[embedding.size + node_table.size :]
        exp_avg = np.zeros_like(dense)
        exp_avg_sq = np.zeros_like(dense)
        steps = num_examples = 0
        for contexts, tokens in examples:
            order = rng.permutation(len(tokens))
            positions = self.tree.places.take(tokens).take(order)
            for start in range(0, len(order), _BATCH_SIZE):
                batch = slice(start, start + _BATCH_SIZE)
                order[batch] = _sort_by_tree_position(positions[batch], order[batch])
            for _, batch_contexts, targets, paths in self._batches(
                contexts, tokens, order, _TRAINING_BUNDLE
            ):
                inputs, node_vectors = lookups = _lookup_embeddings(
                    layers, batch_contexts, paths
                )
                grad_embedding, grad_nodes, grad_dense = self._gradient(
                    layers, batch_contexts, targets, paths, lookups
                )
                apply_rowwise_adagrad(
                    embedding,
                    embedding_accum,
                    grad_embedding,
                    rate * _EMBEDDING_PACE,
                    inputs,
                )
                apply_rowwise_adagrad(
                    node_table, node_accum, grad_nodes, rate * _FORK_PACE, node_vectors
                )
                # The epsilon stops unused weights' moments from decaying into slow subnormals.
                gradient = grad_dense / len(targets) + 1e-15
                steps = steps + 1
                num_examples = num_examples + len(targets)
                exp_avg += (1 - _MOMENTUM) * (gradient - exp_avg)
                exp_avg_sq += (1 - _SCALE_MOMENTUM) * (gradient * gradient - exp_avg_sq)
                step_size = (
                    rate * (1 - _SCALE_MOMENTUM**steps) ** 0.5 / (1 - _MOMENTUM**steps)
                )
                dense -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
        return replace(self, weights=weights), num_examples

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split the flat weight vector into one view per layer."""
        ends = np.cumsum([np.prod(shape) for shape in self.shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(weights, ends), self.shapes)
        ]

    def _batches(
        self,
        contexts: np.ndarray,
        tokens: np.ndarray,
        order: np.ndarray,
        bundle_shape: tuple[int, int],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Paths]]:
        """Yield the indices, contexts, target tokens and paths of each batch of ``order``."""
        for chunk_start in range(0, len(order), _PATH_TRACE_CHUNK_SIZE):
            indices = order[chunk_start : chunk_start + _PATH_TRACE_CHUNK_SIZE]
            chunk_contexts = contexts.take(indices, axis=0).astype(np.intp)
            targets = tokens.take(indices)
            paths = self.tree.paths(targets, _BATCH_SIZE, *bundle_shape)
            for start in range(0, len(indices), _BATCH_SIZE):
                batch = slice(start, start + _BATCH_SIZE)
                yield indices[batch], chunk_contexts[batch], targets[
                    batch
                ], paths.batch(batch)

    def _own_classes(self, tokens: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the flat index of each token's class in ``scores``, which has a row per token."""
        return self.tree.classes.take(tokens) + np.arange(
            0, scores.size, scores.shape[1]
        )

    def _gradient(
        self,
        layers: list[np.ndarray],
        contexts: np.ndarray,
        tokens: np.ndarray,
        paths: Paths,
        lookups: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> tuple[RowGradients, RowGradients, np.ndarray]:
        """Return summed cross-entropy gradients for the embedding, inner nodes and dense layers."""
        _, _, hidden_weights, _, class_weights, _ = layers
        inputs, node_vectors = lookups or _lookup_embeddings(layers, contexts, paths)
        hidden, grad_logits, normalisers = _forward(layers, inputs)
        grad_logits *= (1 / normalisers)[:, None]
        grad_logits.ravel()[self._own_classes(tokens, grad_logits)] -= 1
        ones = np.ones(contexts.size, hidden.dtype)
        output_grads = (
            _sum_outer_products(hidden, grad_logits),
            ones[: len(tokens)] @ grad_logits,
        )
        grad_nodes, grad_hidden = _compute_tree_gradients(hidden, node_vectors, paths)
        grad_hidden += _blocked_matmul(grad_logits, class_weights.T.copy())
        grad_hidden *= 1 - np.square(hidden, out=hidden)
        dense_grads = (
            _sum_outer_products(inputs, grad_hidden),
            ones[: len(tokens)] @ grad_hidden,
            *output_grads,
        )
        grad_inputs = _blocked_matmul(grad_hidden, hidden_weights.T.copy()).reshape(
            contexts.size, 1, -1
        )
        grad_embedding = contexts.reshape(-1, 1), grad_inputs, ones[None]
        return grad_embedding, grad_nodes, np.concatenate(dense_grads, axis=None)


def _aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that table rows span as few cache lines as possible."""
    buffer = np.empty(weights.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][: weights.nbytes].view(
        weights.dtype
    )
    aligned[:] = weights
    return aligned


def _sort_by_tree_position(positions: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the example indices sorted by their tokens' leaf positions."""
    # Packing the index into the sort key is several times faster than an argsort.
    return np.sort(positions.astype(np.int64) << 32 | indices) & (1 << 32) - 1


def _lookup_embeddings(
    layers: list[np.ndarray], contexts: np.ndarray, paths: Paths
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated context embeddings and each bundle's inner node vectors."""
    inputs = layers[0].take(contexts, axis=0).reshape(len(contexts), -1)
    return inputs, layers[1].take(paths.rows[:, 0], axis=0)


def _compute_wrong_branch_odds(
    bundled_hidden: np.ndarray, node_vectors: np.ndarray, paths: Paths
) -> np.ndarray:
    """Return the odds of the wrong branch at each path step, given bundled hidden activations."""
    logits = (bundled_hidden @ node_vectors.swapaxes(1, 2)).take(paths.cells)
    logits += paths.log_odds
    logits *= paths.away
    return _clipped_exp_inplace(logits)


def _compute_tree_gradients(
    hidden: np.ndarray, node_vectors: np.ndarray, paths: Paths
) -> tuple[RowGradients, np.ndarray]:
    """Return the branch cross-entropy gradients for the inner nodes and the hidden layer."""
    bundled_hidden = hidden.take(paths.members, axis=0)
    wrong_odds = _compute_wrong_branch_odds(bundled_hidden, node_vectors, paths)
    grad_logits = np.zeros(paths.rows.shape, hidden.dtype)
    grad_logits.ravel()[paths.cells] = paths.away * wrong_odds / (1 + wrong_odds)
    # Tokens with an empty path have index -1, so they read from the trailing zero padding.
    grad_bundled = np.zeros(
        (len(bundled_hidden) + 1, *bundled_hidden.shape[1:]), hidden.dtype
    )
    np.matmul(grad_logits, node_vectors, out=grad_bundled[:-1])
    grad_hidden = grad_bundled.reshape(-1, hidden.shape[1]).take(paths.seats, axis=0)
    return (paths.rows, bundled_hidden[:, :, None], grad_logits.T), grad_hidden


def _forward(layers: list[np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    _, _, hidden_weights, hidden_bias, class_weights, class_bias = layers
    hidden = _blocked_matmul(inputs, hidden_weights)
    hidden += hidden_bias
    np.tanh(hidden, out=hidden)
    logits = _blocked_matmul(hidden, class_weights)
    logits += class_bias
    exp_logits = _clipped_exp_inplace(logits)
    return hidden, exp_logits, exp_logits @ np.ones_like(class_bias)


def _clipped_exp_inplace(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate the logits in place."""
    if max(logits.max(initial=0), -logits.min(initial=0)) > _MAX_LOGIT:
        logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)


def _split_row_blocks(matrix: np.ndarray) -> np.ndarray:
    block_rows = len(matrix) if len(matrix) % _MATMUL_BLOCK_ROWS else _MATMUL_BLOCK_ROWS
    return matrix.reshape(-1, block_rows, matrix.shape[1])


def _blocked_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` in row blocks."""
    return (_split_row_blocks(left) @ right).reshape(len(left), -1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in row blocks."""
    return (_split_row_blocks(left).swapaxes(1, 2) @ _split_row_blocks(right)).sum(
        axis=0
    )
