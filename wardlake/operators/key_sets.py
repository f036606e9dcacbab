"""Bitmaps of integer keys, for checking a large table without shuffling its rows.

A bitmap has one row per non-empty ``word`` of 64 consecutive keys, with one bit per key in
``bits``. Generated IDs are dense, so a few million words, small enough to broadcast, can hold
hundreds of millions of them. Sparse keys take one word each, and a bitmap that is too large to
broadcast falls back to a shuffle join. Results are exact in both cases.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from itertools import accumulate
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import skew_aware_join
from wardlake.operators.scratch import COMPACT_CODEC, materialize_lookup, materialize
from wardlake.sources.folder import Folder

# Below this total input file size, the jobs that build a bitmap cost more than they save.
SMALL_INPUT_BYTES = 256 << 10

MAX_BROADCAST_WORDS = 4_000_000


class KeySet:
    """A set of keys from a single-column DataFrame, for membership tests. Null is never a member.

    Large sets are eagerly packed into a bitmap with the same lifetime as any other scratch copy.
    """

    def __init__(self, keys: DataFrame):
        self._keys, self._words = keys.toDF("_key"), None
        if _is_large(keys):
            self._words = materialize_lookup(
                packed(self._keys, "_key"), MAX_BROADCAST_WORDS
            )

    def mark(self, rows: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``: true if ``column`` is in the set, else null. Set keys must be unique."""
        joined = self._join(rows, column, "left")
        return joined.withColumn(
            flag_col, F.expr("IF(_found IS NULL, NULL, true)")
        ).drop("_found")

    def inside(self, rows: DataFrame, column: str) -> DataFrame:
        return self._join(rows, column, "left_semi")

    def outside(self, rows: DataFrame, column: str) -> DataFrame:
        return self._join(rows, column, "left_anti")

    def _join(self, rows: DataFrame, column: str, how: str) -> DataFrame:
        if self._words is None:
            return skew_aware_join(
                rows,
                self._keys.selectExpr("*", "true AS _found"),
                {column: "_key"},
                how,
            )
        return _join_bitmap(rows, column, self._words, how)


def make_key_set_cache(
    load_keys: Callable[[str], DataFrame],
) -> Callable[[str], KeySet]:
    """Return a thread-safe lookup of key sets by table name. Each is built once, on first use.

    A table's keys must not change after its key set is cached.
    """
    build_cached = cache(lambda table_name: KeySet(load_keys(table_name)))
    locks: dict[str, Lock] = {}

    def get_key_set(table_name: str) -> KeySet:
        with locks.setdefault(table_name, Lock()):
            return build_cached(table_name)

    return get_key_set


def bitmap_word_sql(key: str) -> str:
    """Return SQL for a key's word index. The index preserves key order, even for negative keys."""
    return f"shiftright({key}, 6)"


def bitmap_bit_sql(key: str) -> str:
    """Return SQL for a key's bit mask within its word."""
    return f"shiftleft(1L, int({key} & 63))"


def packed(rows: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of a column's non-null values."""
    return build_key_bitmaps(rows.filter(F.isnotnull(key)), key).select("word", "bits")


def build_key_bitmaps(rows: DataFrame, key: str, *group_cols: str) -> DataFrame:
    """Compute ``bits``, ``size`` (row count), ``highest`` key and ``repeats`` per group and ``word``.

    ``repeats`` has a bit set for each key that occurs twice, and equals ``bits`` if any key occurs
    more than twice. Null keys are counted under a null word.
    """
    words = rows.groupBy(*group_cols, F.expr(f"{bitmap_word_sql(key)} AS word")).agg(
        F.expr(f"bit_or({bitmap_bit_sql(key)}) AS bits"),
        F.expr(
            f"bit_or({bitmap_bit_sql(key)}) & ~bit_xor({bitmap_bit_sql(key)}) AS even"
        ),
        F.expr("count(*) AS size"),
        F.expr(f"max({key}) AS highest"),
    )
    duplicate_bits = F.expr("IF(size = bit_count(bits) + bit_count(even), even, bits)")
    return words.withColumn("repeats", duplicate_bits).drop("even")


def split_by_key_uniqueness(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique, non-null key and possible duplicates."""
    if not _is_large(rows):
        return rows.limit(0), rows
    duplicate_bitmap = build_key_bitmaps(rows, key).filter(
        "repeats <> 0 OR word IS NULL"
    )
    duplicate_bitmap = materialize_lookup(
        duplicate_bitmap.selectExpr("word", "repeats AS bits"), MAX_BROADCAST_WORDS
    )
    if duplicate_bitmap.isEmpty():
        return rows, rows.limit(0)
    joined = _join_bitmap(rows, key, duplicate_bitmap, "left")
    is_unique = F.isnotnull(key) & F.isnull("_found")
    return joined.filter(is_unique).drop("_found"), joined.filter(~is_unique).drop(
        "_found"
    )


def deduplicate_rows(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``distinct``, but shuffle only the rows that may have a duplicate key.

    For a large table, those rows are deduplicated eagerly, so that each use of the result scans
    the table only once.
    """
    unique_rows, possible_duplicates = split_by_key_uniqueness(rows, key)
    if unique_rows is rows:
        return rows
    deduplicated = possible_duplicates.distinct()
    return unique_rows.union(
        materialize(deduplicated, COMPACT_CODEC) if _is_large(rows) else deduplicated
    )


def _join_bitmap(rows: DataFrame, column: str, words: DataFrame, how: str) -> DataFrame:
    words = words.selectExpr("word", "bits AS _found")
    is_bit_set = f"(_found & {bitmap_bit_sql(column)}) <> 0"
    return skew_aware_join(
        rows, words, {bitmap_word_sql(column): "word"}, how, where=is_bit_set
    )


def _is_large(rows: DataFrame) -> bool:
    file_sizes = (
        Folder(rows.sparkSession, unquote(uri)).size_in_bytes()
        for uri in rows.inputFiles()
    )
    return any(
        total_bytes > SMALL_INPUT_BYTES for total_bytes in accumulate(file_sizes)
    )
