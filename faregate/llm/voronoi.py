"""Task-local set similarity self-join using Voronoi partitioning under Jaccard distance.

Let ``r`` be the maximum distance between linked sets. If x is in the cell of pivot p and is linked
to y, then by the triangle inequality y is at most ``2 r`` further from p than from its own pivot.
Replicating such boundary sets to the earlier of the two cells co-locates every linked pair.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from faregate.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    lengths_to_segment_ids,
    concat_ranges,
)
from faregate.operators.components import merge_roots

NUM_PIVOTS = 8
# Split a region only if the resulting cells contain at most this fraction of its pairs.
MAX_SPLIT_RATIO = 0.9

_TOLERANCE = 1e-9
_PIVOT_BITS = (np.arange(1 << NUM_PIVOTS)[:, None] >> np.arange(NUM_PIVOTS) & 1).astype(
    float
)


class Region:
    """Sets delta-encoded against the majority tokens, so near-duplicates are stored compactly."""

    def __init__(self, shingles: pa.ChunkedArray, threshold: Fraction) -> None:
        hashes, self.sizes = flatten_lists(shingles)
        self.threshold = threshold
        _, tokens, token_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        set_ids = lengths_to_segment_ids(self.sizes)

        is_common = 2 * token_counts > len(self.sizes)
        common_tokens = np.flatnonzero(is_common)
        is_common_entry = is_common[tokens]
        is_missing = np.ones((len(self.sizes), len(common_tokens)), bool)
        is_missing[
            set_ids[is_common_entry],
            (np.cumsum(is_common) - 1)[tokens[is_common_entry]],
        ] = False
        missing_set_ids, missing_token_idx = np.nonzero(is_missing)

        set_ids = np.concatenate([set_ids[~is_common_entry], missing_set_ids])
        order = np.argsort(set_ids, kind="stable")
        self._tokens = np.concatenate(
            [tokens[~is_common_entry], common_tokens[missing_token_idx]]
        )[order]
        self._counts = np.bincount(set_ids, minlength=len(self.sizes))
        self._bounds = lengths_to_offsets(self._counts)
        self._universe = len(token_counts)

    def compare(
        self, members: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return Jaccard distances and a link mask for members (rows) against pivots (columns)."""
        pivot_masks = np.zeros(self._universe, np.uint8)
        for bit, pivot in enumerate(pivots):
            pivot_masks[
                self._tokens[self._bounds[pivot] : self._bounds[pivot + 1]]
            ] |= (1 << bit)
        counts = self._counts[members]
        token_masks = pivot_masks[
            self._tokens[concat_ranges(self._bounds[members], counts)]
        ]
        mask_counts = np.bincount(
            lengths_to_segment_ids(counts) << NUM_PIVOTS | token_masks,
            minlength=len(members) << NUM_PIVOTS,
        )
        overlap = mask_counts.reshape(len(members), -1) @ _PIVOT_BITS[:, : len(pivots)]

        sym_diff_size = (
            counts[:, None] + self._counts[pivots] - 2 * overlap.astype(np.int64)
        )
        union_size = (
            self.sizes[members, None] + self.sizes[pivots] + sym_diff_size
        ) // 2
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            sym_diff_size / union_size,
            (union_size - sym_diff_size) * denominator >= union_size * numerator,
        )

    def cells(self, distances: np.ndarray) -> np.ndarray:
        """Return a mask assigning sets (rows) to cells (columns), skipping the leading pivot rows.

        A pivot gets no cell if it lies within the replication window of an earlier pivot, since
        that window would cover its entire cell.
        """
        window = 2 * float(1 - self.threshold) + _TOLERANCE
        num_pivots = distances.shape[1]
        selected_pivots = []
        for pivot in range(num_pivots):
            if (distances[pivot, selected_pivots] > window).all():
                selected_pivots.append(pivot)
        member_distances = distances[num_pivots:, selected_pivots]
        in_window = (
            member_distances <= member_distances.min(axis=1, keepdims=True) + window
        )
        return in_window & (
            np.arange(len(selected_pivots)) <= member_distances.argmin(axis=1)[:, None]
        )

    def links(self, component_ids: np.ndarray | None = None) -> np.ndarray:
        """Self-join the region by recursive partitioning and return the endpoints of each link.

        ``component_ids`` labels sets already known to be connected. If given, only the spanning
        edges needed to merge components are found, so a near-duplicate cluster takes linear time.
        """
        set_ids = np.arange(len(self.sizes))
        if component_ids is not None:
            _, first_idx, inverse = np.unique(
                component_ids, return_index=True, return_inverse=True
            )
            roots = initial_roots = first_idx[inverse]
        edge_batches = [np.zeros((2, 0), int)]
        pending = [set_ids]
        while pending:
            members = pending.pop()
            if component_ids is not None:
                members = _order_largest_component_last(members, roots)
            if len(members) < 2:
                continue
            distances, is_linked = self.compare(members, members[:NUM_PIVOTS])
            edges = members[np.stack(np.nonzero(np.tril(is_linked, -1)))]
            if component_ids is None:
                edge_batches.append(edges)
            else:
                roots = merge_roots(roots, edges)
            if len(non_pivots := members[NUM_PIVOTS:]) > 1:
                cells = self.cells(distances)
                should_split = (cells.sum(axis=0) ** 2).sum() <= MAX_SPLIT_RATIO * len(
                    non_pivots
                ) ** 2
                pending += (
                    [non_pivots[cell] for cell in cells.T]
                    if should_split
                    else [non_pivots]
                )
        return (
            np.hstack(edge_batches)
            if component_ids is None
            else np.stack([set_ids, roots])[:, roots != initial_roots]
        )


def _order_largest_component_last(members: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Move the largest component to the end, or return an empty array if it is the only one.

    This avoids choosing its members as pivots and comparing them with each other.
    """
    component_sizes = np.bincount(roots[members], minlength=1)
    if component_sizes.max() < 2:
        return members
    in_largest = roots[members] == component_sizes.argmax()
    return (
        members[:0]
        if in_largest.all()
        else members[np.argsort(in_largest, kind="stable")]
    )
