"""Binary trees for hierarchical softmax (Morin and Bengio, 2005), one per token class."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Fields that are read together share a record, sized so that numpy can copy it quickly.
_SPLIT_DTYPE = np.dtype([("row", "i4"), ("log_odds", "f4")])
_INNER_NODE_DTYPE = np.dtype([("parent", "i8"), *_SPLIT_DTYPE.descr])
_LEAF_DTYPE = np.dtype([("turns", "<u8"), ("parent", "i4"), ("depth", "i4")])
_MAX_CODE_LENGTH = 64


class Paths(NamedTuple):
    """Root-to-leaf paths, grouped into bundles of adjacent tokens that store shared nodes once.

    For each bundle, ``members`` holds the positions of its tokens and ``rows`` holds the vector
    table rows of its inner nodes, broadcast across the members. Both are zero-padded. ``seats``
    holds each token's index into the flattened ``members``, or -1 if its path is empty.

    For each path step (one token at one inner node), ``cells`` holds the index into the flattened
    ``rows``, ``log_odds`` the prior log-odds of the right child, and ``away`` the sign of the branch
    not taken: 1 for right and -1 for left. ``edges`` holds the cumulative number of bundles and
    steps that start before each token, followed by the totals.
    """

    members: np.ndarray
    rows: np.ndarray
    seats: np.ndarray
    cells: np.ndarray
    log_odds: np.ndarray
    away: np.ndarray
    edges: np.ndarray

    def batch(self, token_slice: slice) -> "Paths":
        """Return the paths for one batch. The slice must match the original batch boundaries."""
        offsets = self.edges[:, token_slice.start : token_slice.stop + 1]
        bundles, steps = map(slice, offsets[:, 0].tolist(), offsets[:, -1].tolist())
        step_arrays = self.cells[steps], self.log_odds[steps], self.away[steps]
        return Paths(
            self.members[bundles],
            self.rows[bundles],
            self.seats[token_slice],
            *step_arrays,
            offsets,
        )


@dataclass(frozen=True)
class TokenTree:
    """One binary tree per class, where each inner node splits its token counts roughly in half.

    ``places`` maps tokens to leaf positions, ordered by class and descending count. Inner node
    ``n`` separates positions below ``n`` from the rest; node 0 is a sentinel for no node.
    ``forks`` holds each inner node's ``parent``, the ``log_odds`` of its right child and its ``row``
    in the vector table. ``leaves`` holds each position's ``parent``, ``depth`` and binary code
    (``turns``, one bit per branch).
    """

    classes: np.ndarray
    places: np.ndarray
    leaves: np.ndarray
    forks: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, classes: np.ndarray, vectors: int) -> "TokenTree":
        """Build the tree from positive token counts, using at most ``vectors`` node vectors."""
        order = np.lexsort((-counts, classes))
        cum_counts = np.concatenate([[0], np.cumsum(counts[order])])
        node_counts = np.zeros(len(counts))
        leaves = np.zeros(len(counts), _LEAF_DTYPE)
        inner_nodes = np.zeros(len(counts), _INNER_NODE_DTYPE)
        bounds = np.searchsorted(classes[order], np.arange(classes.max() + 2))
        starts = bounds[:-1]
        ends = bounds[1:]
        nodes = np.zeros(len(bounds) - 1, _LEAF_DTYPE)
        for depth in range(_MAX_CODE_LENGTH):
            is_leaf = ends - starts == 1
            is_inner = ends - starts > 1
            leaves[starts[is_leaf]] = nodes[is_leaf]
            starts = starts[is_inner]
            ends = ends[is_inner]
            nodes = nodes[is_inner]
            midpoints = np.searchsorted(
                cum_counts, (cum_counts[starts] + cum_counts[ends]) / 2
            )
            splits = midpoints.clip(starts + 1, ends - 1)
            left = cum_counts[splits] - cum_counts[starts]
            right = cum_counts[ends] - cum_counts[splits]
            inner_nodes["log_odds"][splits], node_counts[splits] = (
                np.log(right / left),
                left + right,
            )
            inner_nodes["parent"][splits] = nodes["parent"]
            nodes["parent"], nodes["depth"] = splits, depth + 1
            starts = np.append(starts, splits)
            ends = np.append(splits, ends)
            nodes = np.tile(nodes, 2)
            nodes["turns"][len(splits) :] |= np.uint64(1 << depth)
        if len(nodes):
            raise ValueError(
                f"counts so uneven need paths of {_MAX_CODE_LENGTH} forks or more"
            )
        inner_nodes["row"] = assign_table_rows(node_counts, vectors)
        return cls(
            classes.astype(np.int32),
            np.argsort(order).astype(np.int32),
            leaves,
            inner_nodes,
        )

    def paths(
        self,
        tokens: np.ndarray,
        batch_size: int | None = None,
        bundle_size: int = 12,
        width: int = 64,
    ) -> Paths:
        """Return each token's path, in bundles of ``bundle_size`` tokens and ``width`` inner nodes.

        Bundles never span batches, and ``members``, ``seats`` and ``cells`` are indexed from 0 in
        each batch. Tokens may be in any order, but sorting by leaf position maximises node sharing.
        """
        leaves = self.leaves.take(self.places.take(tokens))
        batch_size = batch_size or max(len(tokens), 1)
        nonempty = (leaves["depth"] > 0).nonzero()[0]
        leaves = leaves.take(nonempty)
        classes = self.classes.take(tokens[nonempty])
        batch_ids = nonempty // batch_size
        depths = leaves["depth"].astype(np.intp)
        prefix_lengths = _common_prefix_lengths(leaves, classes)
        width = max(width, int(depths.max(initial=0)))
        starts = _find_bundle_starts(
            depths, prefix_lengths, batch_ids, bundle_size, width
        )
        sizes, prefix_lengths[starts] = np.diff(starts, append=len(nonempty)), 0
        bundle_ids = np.arange(len(starts)).repeat(sizes)
        suffix_lengths = depths - prefix_lengths
        member_idx = np.arange(len(nonempty)) - starts.take(bundle_ids)
        # Each token appends to its bundle only the nodes that are not on the previous token's path.
        ends = suffix_lengths.cumsum()
        bundle_offsets = bundle_ids * width
        ends -= (ends - suffix_lengths).take(starts).take(bundle_ids)
        splits = self._listed(
            leaves["parent"], suffix_lengths, bundle_offsets + ends, len(starts) * width
        )
        rows = splits["row"].astype(np.intp).reshape(-1, 1, width)
        node_idx, signs = _trace_leaf_paths(
            leaves, prefix_lengths, ends - depths, bundle_ids, member_idx
        )
        members = np.zeros((len(starts), bundle_size), np.intp)
        token_slots = np.full(len(tokens), -1)
        members.ravel()[bundle_ids * bundle_size + member_idx] = (
            nonempty - batch_ids * batch_size
        )
        batch_offsets = batch_ids.take(starts).searchsorted(
            np.arange(len(tokens) // batch_size + 1)
        )
        token_slots[nonempty] = used_slots = (
            bundle_ids - batch_offsets.take(batch_ids)
        ) * bundle_size + member_idx
        counts = np.zeros((2, len(tokens) + 1), np.intp)
        counts[0, 1:][nonempty.take(starts)], counts[1, 1:][nonempty] = 1, depths
        split_idx = bundle_offsets.repeat(depths)
        logit_idx = (used_slots * width).repeat(depths)
        split_idx += node_idx
        logit_idx += node_idx
        log_odds = splits["log_odds"].take(split_idx)
        rows = np.broadcast_to(rows, (len(starts), bundle_size, width))
        return Paths(
            members,
            rows,
            token_slots,
            logit_idx,
            log_odds,
            signs,
            counts.cumsum(axis=1),
        )

    def _listed(
        self, last_nodes: np.ndarray, lengths: np.ndarray, ends: np.ndarray, size: int
    ) -> np.ndarray:
        """Return ``size`` split records, filled with the path suffixes ending at ``last_nodes``.

        Suffix ``i`` has ``lengths[i]`` nodes and is stored just before index ``ends[i]``.
        """
        splits = np.zeros(size, np.int64)
        order = lengths.astype(np.uint8).argsort(kind="stable")
        records = self.forks.view(np.int64).reshape(-1, 2)
        nodes = last_nodes[order]
        ends = ends[order]
        for num_finished in np.bincount(lengths)[:-1].tolist():
            ends = ends[num_finished:] - 1
            nodes, splits[ends] = records.take(nodes[num_finished:], axis=0).T
        return splits.view(_SPLIT_DTYPE)


def _common_prefix_lengths(leaves: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return the number of inner nodes each leaf's path shares with the previous leaf's."""
    diff_bits = leaves["turns"][1:] ^ leaves["turns"][:-1]
    divergence_depths = np.frexp((diff_bits & -diff_bits).astype(np.float32))[1]
    prefix_lengths = np.zeros(len(leaves), np.intp)
    prefix_lengths[1:] = np.where(diff_bits, divergence_depths, leaves["depth"][1:])
    prefix_lengths[1:] *= classes[1:] == classes[:-1]
    return prefix_lengths


def _find_bundle_starts(
    depths: np.ndarray,
    prefix_lengths: np.ndarray,
    batch_ids: np.ndarray,
    bundle_size: int,
    width: int,
) -> np.ndarray:
    """Return the index of each bundle's first token, packing greedily within each batch."""
    cum_nodes = (depths - prefix_lengths).cumsum()
    ends = cum_nodes.searchsorted(cum_nodes + width - depths, side="right")
    np.minimum(ends, np.arange(bundle_size, bundle_size + len(ends)), out=ends)
    np.minimum(ends, np.bincount(batch_ids).cumsum().take(batch_ids), out=ends)
    starts, start, next_starts = [], 0, ends.data
    while start < len(next_starts):
        starts.append(start)
        start = next_starts[start]
    return np.array(starts, np.intp)


def _trace_leaf_paths(
    leaves: np.ndarray,
    prefix_lengths: np.ndarray,
    offsets: np.ndarray,
    bundle_ids: np.ndarray,
    member_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path step's node index within its bundle and the sign of the branch not taken.

    A node's index is its level plus the offset of the token that added it. Offsets never decrease
    with ``member_idx`` within a bundle, so a shared node's offset is its level's running maximum.
    """
    max_depth = int(leaves["depth"].max(initial=1))
    num_bundles = bundle_ids.max(initial=0) + 1
    dtype = np.min_scalar_type(offsets.max(initial=0) + max_depth)
    depth_masks = np.tri(max_depth + 1, max_depth, -1, dtype=bool)
    slots = member_idx * num_bundles + bundle_ids
    level_offsets = np.zeros((len(leaves) + 1, max_depth), dtype)
    level_offsets[:-1] = offsets.astype(dtype)[:, None]
    level_offsets[:-1] *= (~depth_masks).astype(dtype).take(prefix_lengths, axis=0)
    leaf_by_slot = np.full((member_idx.max(initial=0) + 1, num_bundles), -1)
    leaf_by_slot.ravel()[slots] = np.arange(len(leaves))
    node_idx = level_offsets.take(leaf_by_slot, axis=0)
    for previous, current in pairwise(node_idx):
        np.maximum(previous, current, out=current)
    node_idx += np.tile(np.arange(max_depth, dtype=dtype), (num_bundles, 1))
    code_bytes = (
        leaves["turns"].copy().view(np.uint8).reshape(-1, _MAX_CODE_LENGTH // 8)
    )
    code_bits = np.unpackbits(
        code_bytes, axis=1, count=max_depth, bitorder="little"
    ).view(np.int8)
    step_idx = depth_masks.take(leaves["depth"], axis=0).ravel().nonzero()[0]
    return node_idx.reshape(-1, max_depth).take(slots, axis=0).take(
        step_idx
    ), 1 - 2 * code_bits.take(step_idx)


def assign_table_rows(counts: np.ndarray, num_rows: int) -> np.ndarray:
    """Assign table rows by descending count. On overflow, rare entries share the second half."""
    ranks = np.argsort(np.argsort(-counts, kind="stable")).astype(np.int32)
    num_dedicated = num_rows // 2
    return np.where(
        ranks < num_dedicated,
        ranks,
        num_dedicated + (ranks - num_dedicated) % (num_rows - num_dedicated),
    )
