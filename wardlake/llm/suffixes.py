"""Compact suffix encoding, and the multikey quicksort used to order suffixes.

Only a suffix's first ``length`` bytes, its *window*, are compared. A window's *minimizer*
(``token`` in the code) is its eight-byte substring with the lowest hash. Windows are ordered by
their bytes from the minimizer onwards, then by the bytes before it. Equal windows have the same
minimizer at the same offset, so they still sort next to each other. Unlike in lexicographic order,
about twenty consecutive windows of a text share a minimizer and sort close together. They are
shuffled as one *snippet*, which stores their bytes only once.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    sliding_uint64,
    parent_indices,
    positions_in_list,
    find_run_bounds,
    segment_sums,
)

TOKEN_BYTES = 8
MAX_LENGTH = 255

_POSITION_MASK = np.uint64((1 << 24) - 1)


def multikey_ranks(rows: np.ndarray) -> np.ndarray:
    """Rank each row of a byte matrix by how many rows sort before it; equal rows share a rank.

    Uses multikey quicksort (Bentley and Sedgewick, 1997) with eight-byte keys: each segment is
    partitioned three ways around a pivot, and only the equal partition advances to the next key.
    Each iteration is vectorised over all segments.
    """
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    words = padded.view(">u8")
    ranks = np.zeros(len(rows), np.int64)

    # Shuffle the rows so that each segment's last row is a random pivot.
    active = np.random.default_rng(0).permutation(len(rows))
    keys = words[active, 0].astype(np.uint64)
    segment = np.zeros(len(rows), np.int64)
    starts, depths = np.zeros((2, 1), np.int64)
    while len(active):
        pivots = np.empty(len(starts), np.uint64)
        pivots[segment] = keys
        pivot = pivots[segment]
        is_equal = keys == pivot
        child = 3 * segment + (2 * (keys > pivot).view(np.uint8) + is_equal)
        sizes = np.bincount(child, minlength=3 * len(starts))
        offsets = lengths_to_bounds(sizes)[:-1]
        starts = offsets + np.repeat(starts - offsets[::3], 3)
        depths = (depths[:, None] + (0, 1, 0)).ravel()
        is_unsorted = (sizes > 1) & (depths < words.shape[1])
        if sizes[~is_unsorted].any():
            is_pending = is_unsorted[child]
            done = np.flatnonzero(~is_pending)
            pending = np.flatnonzero(is_pending)
            ranks[active[done]] = starts[child[done]]
            active = active[pending]
            keys = keys[pending]
            child = child[pending]
            is_equal = is_equal[pending]
        equal_idx = np.flatnonzero(is_equal)
        keys[equal_idx] = words[active[equal_idx], depths[child[equal_idx]]]
        segment = (np.cumsum(is_unsorted) - 1)[child]
        starts = starts[is_unsorted]
        depths = depths[is_unsorted]
    return ranks


class SnippetCodec:
    """Encodes and decodes snippets for windows of a fixed ``length``.

    A snippet's ``text`` holds the minimizer at column ``reach`` and is zero outside its windows.
    The windows start at ``count`` consecutive columns, beginning at ``first``. Column 0 maps to
    byte ``origin`` of the document. In periodic text, the same snippet repeats consecutively for
    ``stretch`` more bytes.
    """

    def __init__(self, length: int):
        if not TOKEN_BYTES < length <= MAX_LENGTH:
            raise ValueError(
                f"length must be between {TOKEN_BYTES + 1} and {MAX_LENGTH}"
            )
        self.length = length
        self.reach = length - TOKEN_BYTES
        self.width = self.reach + length
        self.dtype = np.dtype(
            [
                ("text", "u1", self.width),
                ("first", "u1"),
                ("count", "u1"),
                ("origin", "<i4"),
                ("stretch", "<i4"),
                ("doc_id", "<i8"),
            ]
        )
        columns = np.arange(self.width)
        window_starts = np.arange(self.reach + 1)[:, None]
        self._from = np.where(columns >= window_starts, 255, 0).astype(np.uint8)
        self._until = np.where(columns < window_starts + length, 255, 0).astype(
            np.uint8
        )

    def cut(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        doc_ids: np.ndarray,
        start: int,
        stop: int,
    ) -> np.ndarray:
        """Encode the windows that start in ``data[start:stop]`` and lie within a single text."""
        data = data[start : stop + self.length - 1]
        token_offsets = self._leading_tokens(data)
        doc_breaks = np.concatenate([bounds, bounds - self.length + 1]) - start
        run_bounds = np.union1d(
            find_run_bounds(token_offsets),
            doc_breaks[(doc_breaks > 0) & (doc_breaks < len(token_offsets))],
        )
        run_starts = run_bounds[:-1]
        counts = np.diff(run_bounds)
        doc_idx = np.searchsorted(bounds, run_starts + start, "right") - 1
        in_bounds = run_starts + start + self.length <= bounds[doc_idx + 1]
        run_starts = run_starts[in_bounds]
        counts = counts[in_bounds]
        doc_idx = doc_idx[in_bounds]
        token_offsets = token_offsets[run_starts]

        snippets = np.zeros(len(run_starts), self.dtype)
        padded = np.pad(data, (self.reach, self.width))
        snippets["text"] = sliding_window_view(padded, self.width)[token_offsets]
        snippets["origin"] = token_offsets - self.reach + start - bounds[doc_idx]
        snippets["doc_id"] = doc_ids[doc_idx]
        return self._folded(
            self.narrow(snippets, run_starts - token_offsets + self.reach, counts)
        )

    def narrow(
        self, snippets: np.ndarray, first: np.ndarray, count: np.ndarray | int
    ) -> np.ndarray:
        """Restrict snippets in place to ``count`` windows, starting at column ``first``."""
        snippets["first"], snippets["count"] = first, count
        snippets["text"] &= self._from.take(first, 0) & self._until.take(
            first + count - 1, 0
        )
        return snippets

    def windows(self, snippets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode snippets into single-window snippets, returned with their parent indices."""
        bounds = lengths_to_bounds(snippets["count"])
        parent_idx = parent_indices(bounds)
        exploded = snippets.take(parent_idx)
        return (
            self.narrow(exploded, exploded["first"] + positions_in_list(bounds), 1),
            parent_idx,
        )

    def content(self, snippets: np.ndarray) -> np.ndarray:
        """Return byte rows, minimizer first, that are equal if and only if all windows match."""
        text = snippets["text"]
        layout = [snippets["first"][:, None], snippets["count"][:, None]]
        return np.hstack([text[:, self.reach :], text[:, : self.reach], *layout])

    def tokens(self, snippets: np.ndarray) -> np.ndarray:
        """Return the minimizers as integers that preserve their byte-wise sort order."""
        token_bytes = snippets["text"][:, self.reach : self.length]
        return np.ascontiguousarray(token_bytes).view(">u8").ravel().astype(np.uint64)

    def sort_keys(self, windows: np.ndarray) -> np.ndarray:
        """Return byte strings that order single windows by content, then by document id."""
        doc_ids = (windows["doc_id"].view(np.uint64) ^ np.uint64(1 << 63)).astype(">u8")
        keys = np.hstack([self.content(windows), doc_ids.view(np.uint8).reshape(-1, 8)])
        return keys.view(f"S{keys.shape[1]}").ravel()

    def joined(self, parts: list[np.ndarray]) -> np.ndarray:
        """Concatenate snippet arrays as raw bytes, which is much faster than field by field."""
        return np.concatenate([part.view(np.uint8) for part in parts]).view(self.dtype)

    def _leading_tokens(self, data: np.ndarray) -> np.ndarray:
        """Find each window's minimizer offset, using a sliding minimum computed by doubling."""
        tokens = sliding_uint64(data)[: 1 - TOKEN_BYTES]
        min_hashes = tokens * GOLDEN_GAMMA & ~_POSITION_MASK | np.arange(
            len(tokens), dtype=np.uint64
        )
        covered = 0
        while covered < self.reach:
            step = min(covered + 1, self.reach - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        return (min_hashes & _POSITION_MASK).view(np.int64)

    def _folded(self, snippets: np.ndarray) -> np.ndarray:
        """Run-length encode consecutive equal snippets within a document."""
        tokens = self.tokens(snippets)
        doc_ids = snippets["doc_id"]
        candidates = np.flatnonzero(
            (tokens[1:] == tokens[:-1]) & (doc_ids[1:] == doc_ids[:-1])
        )
        byte_matches = self.content(snippets.take(candidates)) == self.content(
            snippets.take(candidates + 1)
        )
        run_bounds = np.delete(
            np.arange(len(snippets) + 1), candidates[byte_matches.all(axis=1)] + 1
        )
        deduped = snippets.take(run_bounds[:-1])
        deduped["stretch"] = (
            segment_sums(snippets["count"].astype(np.int64), run_bounds)
            - deduped["count"]
        )
        return deduped
