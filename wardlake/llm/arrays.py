"""Small NumPy and Arrow helpers for code that runs inside tasks.

Ragged arrays are stored as one flat array plus offsets (``bounds``): list ``i`` is
``values[bounds[i] : bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_list(bounds: np.ndarray) -> np.ndarray:
    """Return the position of each value within its list."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs over which all columns are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros(len(non_empty), values.dtype)
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return totals


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and bounds of string or binary values. Nulls count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, which Spark transfers far more cheaply than an array."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def slice_by_bytes(texts: pa.Array, target_bytes: int = 1 << 18) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``target_bytes`` each, to limit memory use."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    for start, end in pairwise(
        find_run_bounds(lengths_to_bounds(lengths + 1)[:-1] // target_bytes)
    ):
        yield slice(start, end)


class HashIndex:
    """Lookup index for a fixed set of hashes. A prefilter on leading bits rejects most misses."""

    BITS = 22

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._maybe = np.zeros(1 << self.BITS, bool)
        self._maybe[self._slots(keys)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in the set, and those of their matching keys."""
        candidates = np.flatnonzero(self._maybe[self._slots(hashes)])
        key_positions = np.searchsorted(self._keys, hashes[candidates], "right") - 1
        is_match = self._keys[key_positions] == hashes[candidates]
        return candidates[is_match], self._order[key_positions[is_match]]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.BITS)).view(np.int64)
