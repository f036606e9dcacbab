"""Vectorized tokenization of text batches into 64-bit hashes, with no Python object per token."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    sliding_uint64,
    flatten_bytes,
    mix64,
    parent_indices,
    positions_in_list,
    segment_sums,
)

# Byte-to-class lookup tables. A token is a run of bytes of the same class; class 0 is a delimiter.
SPLIT_ON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ISOLATE_PUNCTUATION = bytes(
    2 if chr(byte) in string.punctuation else byte_class
    for byte, byte_class in enumerate(SPLIT_ON_WHITESPACE)
)
DROP_PUNCTUATION = ISOLATE_PUNCTUATION.replace(b"\2", b"\0")

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Each token's hash, first eight bytes and byte length, plus each text's token offsets."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes = SPLIT_ON_WHITESPACE) -> Words:
        data, text_bounds = flatten_bytes(texts)
        byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(byte_classes[run_bounds[:-1]])
        starts = run_bounds[token_runs]
        lengths = run_bounds[token_runs + 1] - starts

        chunks = sliding_uint64(data)
        heads = chunks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads) + lengths.view(np.uint64)
        long_tokens = np.flatnonzero(lengths > 8)
        tail_bounds = lengths_to_bounds((lengths[long_tokens] - 1) // 8)
        token_idx = long_tokens[parent_indices(tail_bounds)]
        offsets = 8 * (positions_in_list(tail_bounds) + 1)
        tail_chunks = (
            chunks[starts[token_idx] + offsets]
            & _PREFIX_MASKS[np.minimum(lengths[token_idx] - offsets, 8)]
        )
        hashes[long_tokens] += segment_sums(
            mix64(mix64(tail_chunks) + offsets.view(np.uint64)), tail_bounds
        )
        return cls(mix64(hashes), heads, lengths, np.searchsorted(starts, text_bounds))

    def prefixes(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes (at most eight) of each token."""
        return mix64(self.heads & _PREFIX_MASKS[size])

    def ngrams(self, size: int, values: np.ndarray | None = None) -> np.ndarray:
        """Hash the n-gram of ``size`` tokens starting at each token, truncated at the end of its text.

        Pass ``values`` to hash other per-token features instead, such as word classes.
        """
        values = self.hashes if values is None else mix64(values)
        remaining = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(values)
        )
        combined = values.copy()
        for offset in range(1, size):
            combined *= GOLDEN_GAMMA
            combined[:-offset] += values[offset:] * (remaining[:-offset] > offset)
        return mix64(combined)
