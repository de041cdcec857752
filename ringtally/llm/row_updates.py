"""Sparse row-wise AdaGrad for large embedding tables, where a batch may update a row many times."""

import numpy as np

# Factored gradients for ``n`` vectors that each update ``k`` table rows: the row indices ``(n, k)``,
# which may repeat, the vectors ``(n, 1, width)`` and their coefficients ``(k, n)``. A coefficient
# of 0 marks an unused entry. For ``n`` groups of ``g < 256`` vectors that update the same rows, the
# shapes are ``(n, g, k)``, ``(n, g, 1, width)`` and ``(k, g, n)``.
RowGradients = tuple[np.ndarray, np.ndarray, np.ndarray]

# Maximum number of weight updates held in memory at once.
_UPDATE_CHUNK_SIZE = 1 << 18


def apply_rowwise_adagrad(
    table: np.ndarray,
    accumulator: np.ndarray,
    gradients: RowGradients,
    rate: float,
    row_values: np.ndarray | None = None,
) -> None:
    """Apply one AdaGrad step in place. ``accumulator`` holds one sum of squared gradients per row.

    A caller that has already gathered the ``(n, k)`` rows can pass them as ``row_values``, which
    may be overwritten.
    """
    row_ids, vectors, coeffs = gradients
    if not row_ids.size:
        return
    n = len(row_ids)
    k = row_ids.shape[-1]
    width = table.shape[1]
    row_ids = row_ids.reshape(n, -1, k)[:, 0].ravel()
    vectors = vectors.reshape(n, -1, width)
    coeffs = coeffs.T.reshape(n, -1, k)
    mean_squares = np.einsum("ngw,ngw->ng", vectors, vectors) / width
    squared_grads = _batched_matmul(mean_squares[:, None], coeffs * coeffs).ravel()
    counts = (
        np.einsum("ngk->nk", (coeffs != 0).view(np.uint8))
        .ravel()
        .astype(accumulator.dtype)
    )
    dup_positions, last_positions = _find_duplicate_rows(
        row_ids, counts > 0, len(table)
    )
    for totals in squared_grads, counts:
        np.add.at(totals, last_positions, totals[dup_positions])
        totals[dup_positions] = totals[last_positions]
    prev_accumulator = accumulator.take(row_ids)
    accumulator[row_ids] = prev_accumulator + squared_grads
    # Updates to a repeated row are summed, so bound the total to avoid saturating the hidden layer.
    coeffs = coeffs * (
        -rate / np.sqrt(prev_accumulator + squared_grads * counts)
    ).reshape(n, 1, k)
    row_values = (
        table.take(row_ids, axis=0)
        if row_values is None
        else row_values.reshape(-1, width)
    )
    chunk_size = max(_UPDATE_CHUNK_SIZE // (k * width), 1)
    for start in range(0, n, chunk_size):
        chunk = slice(start, start + chunk_size)
        flat_start = start * k
        flat_end = (start + chunk_size) * k
        updates = _batched_matmul(coeffs[chunk].swapaxes(1, 2), vectors[chunk]).reshape(
            -1, width
        )
        row_values[flat_start:flat_end] += updates
        chunk_dups = slice(*dup_positions.searchsorted((flat_start, flat_end)))
        _scatter_add(
            row_values,
            last_positions[chunk_dups],
            updates.take(dup_positions[chunk_dups] - flat_start, axis=0),
        )
    # View rows as scalars to copy them whole. For duplicates, the last write wins and has all updates.
    row_view = table.view(f"V{table.strides[0]}")
    row_view.put(row_ids, row_values.view(row_view.dtype))


def _batched_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right``, avoiding a call per matrix when the inner dimension is 1."""
    if left.shape[1:] == right.shape[1:] == (1, 1):
        return left * right
    if left.shape[2] == 1:
        return np.einsum("ni,nj->nij", left[:, :, 0], right[:, 0])
    return left @ right


def _find_duplicate_rows(
    row_ids: np.ndarray, is_used: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the used positions whose row ID recurs later, and the last position of each such ID."""
    positions = np.arange(len(row_ids), dtype=np.min_scalar_type(len(row_ids)))
    last_position_by_row = np.empty(num_rows, positions.dtype)
    last_position_by_row[row_ids] = positions
    last_positions = last_position_by_row.take(row_ids)
    dup_positions = ((last_positions != positions) & is_used).nonzero()[0]
    return dup_positions, last_positions.take(dup_positions).astype(np.intp)


def _scatter_add(table: np.ndarray, row_ids: np.ndarray, updates: np.ndarray) -> None:
    """Add ``updates`` to the given rows of ``table`` in place.

    `np.add.at` is only fast in one dimension, so the arrays are flattened. It is as fast for complex
    numbers as for floats, so pairs of floats are viewed as complex numbers where possible.
    """
    if table.shape[1] % 2 == 0:
        complex_dtype = f"c{2 * table.itemsize}"
        table = table.view(complex_dtype)
        updates = updates.view(complex_dtype)
    flat_indices = np.arange(table.shape[1])[:, None] + row_ids * table.shape[1]
    np.add.at(table.ravel(), flat_indices.ravel(), updates.T.ravel())
