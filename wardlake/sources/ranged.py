"""Range-partitioned tables for state that grows without bound.

A batch reads and rewrites only the partitions that cover its keys, so a very late row costs one
extra partition rather than all history since then. Oversized partitions are split at quantiles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import increment_totals, null_safe_anti_join
from wardlake.sources.store import Change, Part, TableStore

RANGE_BYTES = 32 << 20


@dataclass(frozen=True)
class RangedTable:
    """A table that is range-partitioned on ``position``.

    ``position`` is a numeric SQL expression over ``keys`` and defaults to the first key.
    """

    name: str
    schema: str
    keys: Sequence[str]
    position: str | None = None

    def read(self, store: TableStore) -> DataFrame:
        return store.read(self.name, self.schema)

    def near(
        self, store: TableStore, df: DataFrame, staged: Sequence[Change] = ()
    ) -> DataFrame:
        """Read all stored rows from the partitions that cover the keys in ``df``.

        Upserts in ``staged`` are treated as already published.
        """
        return store.scan(self.schema, self._touched(store, df, staged))

    def unseen(self, store: TableStore, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` whose keys are not in the table."""
        return df.distinct().join(self.near(store, df), list(self.keys), "left_anti")

    def stage_upsert(self, store: TableStore, df: DataFrame) -> Change:
        """Stage an upsert that replaces all stored rows whose keys appear in ``df``."""
        return self._stage(store, self._touched(store, df), df)

    def stage_increments(self, store: TableStore, increments: DataFrame) -> Change:
        """Stage additions to running totals. Expects one row per key; other columns are summed."""
        affected_parts = self._touched(store, increments)
        totals = increment_totals(
            store.scan(self.schema, affected_parts), increments, self.keys
        )
        return self._stage(store, affected_parts, totals)

    def _touched(
        self, store: TableStore, df: DataFrame, staged: Sequence[Change] = ()
    ) -> list[Part]:
        parts = store.parts(self.name)
        for change in staged:
            replaced_paths = {part.path for part in change.replaces_parts}
            parts = [
                *(part for part in parts if part.path not in replaced_paths),
                *change.parts,
            ]
        parts.sort(key=lambda part: part.range_start)
        if len(parts) < 2:
            return parts
        range_ids = self._with_range(df, [part.range_start for part in parts]).select(
            "range"
        )
        return [parts[range_id] for (range_id,) in range_ids.distinct().collect()]

    def _stage(
        self, store: TableStore, affected_parts: list[Part], df: DataFrame
    ) -> Change:
        retained_df = null_safe_anti_join(
            store.scan(self.schema, affected_parts), df, self.keys
        )
        starts = {part.range_start for part in affected_parts} or {0.0}
        parts = self._write(
            store, retained_df.unionByName(df.select(retained_df.columns)), starts
        )
        sizes = {part: store.size_of(part) for part in parts}
        if large := [part for part in parts if sizes[part] > RANGE_BYTES]:
            large_df = store.scan(self.schema, large)
            n_ranges = math.ceil(2 * sum(sizes[part] for part in large) / RANGE_BYTES)
            probs = [i / n_ranges for i in range(1, n_ranges)]
            splits = self._with_position(large_df).approxQuantile(
                "position", probs, 0.1 / n_ranges
            )
            parts = [part for part in parts if sizes[part] <= RANGE_BYTES]
            parts += self._write(
                store, large_df, {*splits, *(part.range_start for part in large)}
            )
        return Change(self.name, self.schema, parts, replaces_parts=affected_parts)

    def _write(
        self, store: TableStore, df: DataFrame, starts: set[float]
    ) -> list[Part]:
        sorted_starts = sorted(starts)
        rebalance_cols = ["range"] if len(starts) > 1 else []
        rebalanced_df = self._with_range(df, sorted_starts).hint(
            "rebalance", *rebalance_cols
        )
        written = store.write_split(self.name, rebalanced_df, "range")
        return [
            part._replace(range_start=sorted_starts[int(n)])
            for n, part in written.items()
        ]

    def _with_position(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"nvl(double({self.position or self.keys[0]}), 0) AS position"
        )

    def _with_range(self, df: DataFrame, starts: list[float]) -> DataFrame:
        """Add a ``range`` index. Each range ends at the next start; the first is open below."""
        if len(starts) == 1:
            return df.withColumn("range", F.lit(0))
        splits = [-math.inf, *starts[1:], math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="position", outputCol="range")
        bucketed_df = bucketizer.transform(self._with_position(df))
        return bucketed_df.select(*df.columns, F.expr("int(range) AS range"))
