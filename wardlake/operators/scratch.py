"""Scratch storage for materializing intermediate results, to reuse them or truncate lineage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from wardlake.sources.folder import ScratchFolder

# Codec for full-table copies, where disk and network I/O outweigh the small extra CPU cost.
COMPACT_CODEC = "zstd"

_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()
_scopes: ContextVar[tuple[list[ScratchFolder], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to the cluster's shared scratch storage as Parquet and read it back.

    The copy survives executor loss. Unlike a checkpoint, it supports column pruning and gives
    Spark accurate size statistics for choosing a join strategy. It is kept until it is released,
    its ``scratch_scope`` exits, or the application ends.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark)
    for current_scope in _scopes.get()[-1:]:
        current_scope.append(folder)
    rows.write.parquet(f"{folder.location}/rows", compression=compression)
    stored_df = spark.read.schema(rows.schema).parquet(f"{folder.location}/rows")
    _folders[stored_df] = folder
    return stored_df


def materialize_lookup(rows: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Materialize a narrow lookup table, adding a broadcast hint if it is small enough."""
    stored_df = materialize(rows)
    return (
        stored_df.hint("broadcast")
        if stored_df.count() <= max_broadcast_rows
        else stored_df
    )


def release(*stored_dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``materialize``. They must not be read again."""
    for stored_df in stored_dfs:
        _folders.pop(stored_df).remove()


def promote_to_outer_scope(stored_df: DataFrame) -> DataFrame:
    """Move a materialized DataFrame out of the current ``scratch_scope``, into its parent if any."""
    *outer_scopes, current_scope = _scopes.get()
    current_scope.remove(_folders[stored_df])
    for parent_scope in outer_scopes[-1:]:
        parent_scope.append(_folders[stored_df])
    return stored_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch copies created in the block on exit.

    DataFrames that read from those copies must not be used afterwards.
    """
    scope_folders: list[ScratchFolder] = []
    token = _scopes.set((*_scopes.get(), scope_folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in scope_folders:
            folder.remove()
