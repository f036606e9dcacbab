"""Set similarity within a tile: prune pairs with a bitmap filter, then verify by intersection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wardlake.llm.arrays import (
    lengths_to_bounds,
    mix64,
    parent_indices,
    positions_in_list,
    segment_sums,
)

# A bitmap with fewer bits than shingles would saturate, so its width grows with the tile's sets.
MIN_BITMAP_BITS = 4096


class Tile:
    """Shingle sets, each with a ``size`` and shared ``parts`` (``name``, ``weight``) in name order.

    Every shared shingle flips one hashed bit of its set's bitmap. Common shingles cancel out in
    the XOR of two bitmaps, so its popcount is a lower bound on the size of the symmetric
    difference (the bitmap filter; Sandes, Teodoro and Melo, 2020).
    """

    def __init__(self, table: pa.Table, threshold_percent: int):
        self._percent = threshold_percent
        self._sizes = table["size"].to_numpy()
        parts = table["parts"].combine_chunks()
        self._bounds = lengths_to_bounds(parts.value_lengths().to_numpy())
        self._names, self._weights = (
            field.to_numpy() for field in parts.flatten().flatten()
        )
        self._shared = segment_sums(self._weights, self._bounds)

        shingles = np.repeat(self._names, self._weights) + positions_in_list(
            lengths_to_bounds(self._weights)
        )
        num_bits = max(
            MIN_BITMAP_BITS, 2 << int(self._shared.max(initial=0)).bit_length()
        )
        bit_idx = (mix64(shingles) % num_bits).view(np.int64)
        self._bitmaps = np.zeros((len(table), num_bits // 64), np.uint64)
        bit_masks = (1 << bit_idx % 64).view(np.uint64)
        np.bitwise_xor.at(
            self._bitmaps,
            (parent_indices(lengths_to_bounds(self._shared)), bit_idx // 64),
            bit_masks,
        )

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield every pair of rows that meets the threshold, with its Jaccard similarity."""
        for row in range(len(self._sizes) - 1):
            for other in self.candidates(row, np.arange(row + 1, len(self._sizes))):
                overlap = self.overlap(row, other)
                if self._is_enough(overlap, row, other):
                    yield row, other, overlap / (
                        self._sizes[row] + self._sizes[other] - overlap
                    )

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Return, for each row, the first row of its connected component.

        Rows with equal ``labels`` are known to be connected. Connected rows are never compared,
        so a cluster of near-duplicates costs one intersection per row.
        """
        _, first_idx, label_idx = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots = first_idx[label_idx]
        for row in range(len(roots) - 1):
            unconnected = row + 1 + np.flatnonzero(roots[row + 1 :] != roots[row])
            for other in self.candidates(row, unconnected):
                min_root, max_root = sorted((roots[row], roots[other]))
                if min_root != max_root and self._is_enough(
                    self.overlap(row, other), row, other
                ):
                    roots[roots == max_root] = min_root
        return roots

    def candidates(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the rows in ``others`` that pass the bitmap filter against ``row``."""
        hamming_distance = np.bitwise_count(
            self._bitmaps[others] ^ self._bitmaps[row]
        ).sum(1, np.int64)
        max_overlap = (self._shared[row] + self._shared[others] - hamming_distance) // 2
        max_overlap = np.minimum(
            max_overlap, np.minimum(self._shared[row], self._shared[others])
        )
        return others[self._is_enough(max_overlap, row, others)]

    def overlap(self, row: int, other: int) -> int:
        """Return the exact size of the intersection of two rows' sets."""
        left, right = (slice(*self._bounds[i : i + 2]) for i in (row, other))
        match_idx = np.searchsorted(self._names[right], self._names[left], "right") - 1
        return self._weights[left][
            self._names[right][match_idx] == self._names[left]
        ].sum()

    def _is_enough(self, overlap, row: int, others):
        return 100 * overlap >= self._percent * (
            self._sizes[row] + self._sizes[others] - overlap
        )
