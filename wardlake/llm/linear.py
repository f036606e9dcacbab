"""A sparse feature matrix and the logistic function, shared by the text classifiers."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.arrays import lengths_to_bounds, find_run_bounds, segment_sums


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: non-zero ``values``, their indices in ``columns`` and row offsets in ``bounds``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counting(
        cls, row_indices: np.ndarray, column_indices: np.ndarray, n_rows: int
    ) -> SparseRows:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        cell_keys = np.sort(row_indices << 32 | column_indices)
        run_bounds = find_run_bounds(cell_keys)
        cell_keys = cell_keys[run_bounds[:-1]]
        bounds = np.searchsorted(cell_keys, np.arange(n_rows + 1) << 32)
        return cls(cell_keys & 0xFFFFFFFF, np.diff(run_bounds).astype(float), bounds)

    @classmethod
    def from_lists(cls, columns: pa.ChunkedArray) -> SparseRows:
        """Build a binary matrix from one list of column indices per row."""
        indices = pc.list_flatten(columns).to_numpy().astype(np.int64)
        return cls(
            indices,
            np.ones(len(indices)),
            lengths_to_bounds(pc.list_value_length(columns).to_numpy()),
        )

    def as_presence(self) -> SparseRows:
        return replace(self, values=np.ones(len(self.columns)))

    def column_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.columns.astype(np.int32)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a dense vector."""
        return segment_sums(weights[self.columns] * self.values, self.bounds)

    def weighted_sum(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        weighted_values = np.repeat(row_weights, np.diff(self.bounds)) * self.values
        return np.bincount(self.columns, weighted_values, n_columns)
