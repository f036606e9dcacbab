"""A versioned store of Parquet tables with atomic multi-table commits.

A job first *stages* rows with an ordinary Spark write to a new subfolder that readers cannot see.
It then *publishes* a small, numbered JSON manifest that lists the subfolders of each table. A job
that fails before publishing leaves the tables unchanged. Nothing is ever overwritten or deleted.
Only one job may write at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import groupby
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from wardlake.operators.frames import empty, union_all
from wardlake.operators.joins import increment_totals, null_safe_anti_join
from wardlake.session import run_concurrently, split_write_settings
from wardlake.sources.folder import Folder

log = logging.getLogger(__name__)

VERSIONS_DIR = "_versions"

# Each part adds a file listing or a join to every read, so above this limit the newest are merged.
MAX_PARTS = 9

_watchers: dict[SparkSession, Callable[[TableStore], None]] = {}


def set_publish_listener(
    spark: SparkSession, listener: Callable[[TableStore], None]
) -> None:
    """Set or replace the session's listener, which runs after each publish in this application."""
    _watchers[spark] = listener


class Part(NamedTuple):
    """A subfolder of rows. If ``keys`` is set, it supersedes earlier rows with matching keys."""

    path: str
    keys: Sequence[str] = ()
    has_rows: bool = True
    range_start: float | None = None


@dataclass(frozen=True)
class Change:
    """Staged parts, and how to apply them to their table on publish."""

    table: str
    schema: str
    parts: Sequence[Part]
    replaces_table: bool = False
    replaces_parts: Sequence[Part] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def only_appends(self) -> bool:
        return not (
            self.replaces_table
            or self.replaces_parts
            or any(p.keys for p in self.parts)
        )


class TableStore:
    """A snapshot of a folder's tables, as of when it was opened or this instance last published.

    An earlier ``version`` stays readable until the owner deletes the unused folders it references.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._versions = Folder(spark, f"{self.folder}/{VERSIONS_DIR}")
        self._lock = Lock()
        self.is_pinned = version is not None
        if self.is_pinned and not self._versions.has(_version_file(version)):
            raise FileNotFoundError(f"{self.folder} has no version {version}")
        self.version = version or self._latest_version()
        self._manifest = self._manifest_of(self.version)

    @cached_property
    def uri(self) -> str:
        return Folder(self.spark, self.folder).uri()

    @property
    def notes(self) -> Mapping[str, Any]:
        """Progress metadata that jobs published atomically with their data."""
        return self._manifest["notes"]

    def has(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def parts(self, table: str) -> list[Part]:
        return [Part(**part) for part in self._entry(table)["parts"]]

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table. If ``schema`` is given, a table that was never written reads as empty."""
        entry = self._entry(table)
        base_df = None if entry["replaced"] else self._initial_rows(table)
        schema = entry.get("schema", schema)
        if base_df is None and schema is None:
            raise KeyError(f"{self.folder} has no table {table}")
        return self._layered(base_df, self.parts(table), schema)

    def read_with(self, change: Change) -> DataFrame:
        """Read a table with a staged append, upsert or delete applied."""
        return self._layered(self.read(change.table), change.parts, change.schema)

    def read_where(self, table: str, schema: str, key_predicate: Column) -> DataFrame:
        """Read a job-owned table, filtered by a predicate on its upsert keys.

        The predicate is pushed down to every part, so Parquet statistics can skip most history.
        """
        return self.read_narrowed(table, schema, lambda df: df.filter(key_predicate))

    def read_narrowed(
        self, table: str, schema: str, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like ``read_where``, but with a function that filters each part on upsert keys only."""
        return self._layered(None, self.parts(table), schema, key_filter)

    def scan(self, schema: str, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{p.path}" for p in parts)
        )

    def size_of(self, part: Part) -> int:
        return Folder(self.spark, f"{self.folder}/{part.path}").size_in_bytes()

    def appended_since(self, table: str, version: int) -> list[Part] | None:
        """Return the parts appended after ``version``.

        Return None if any change was not an append, or if any of those parts no longer exists.
        """
        manifests = map(self._manifest_of, range(version + 1, self.version + 1))
        added = [manifest["appended"].get(table, []) for manifest in manifests]
        if None in added:
            return None
        parts = [Part(p) for paths in added for p in paths]
        root = Folder(self.spark, self.folder)
        return parts if all(root.has(part.path) for part in parts) else None

    def row_counts(
        self, tables: Mapping[str, str], label_col: str, count_col: str
    ) -> DataFrame:
        """Count the rows of several tables in one job; ``tables`` maps labels to table names."""
        return union_all(
            self.read(table).selectExpr(
                f"'{label}' AS {label_col}", f"count(*) AS {count_col}"
            )
            for label, table in tables.items()
        )

    def stage_append(
        self, table: str, df: DataFrame, compression: str | None = None
    ) -> Change:
        return Change(
            table,
            _schema_ddl(df),
            [Part(self._write(table, df, compression=compression))],
        )

    def stage_replace(self, table: str, df: DataFrame) -> Change:
        return replace(self.stage_append(table, df), replaces_table=True)

    def stage_upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> Change:
        """Stage an upsert that replaces all stored rows matching ``df`` on ``keys``.

        Only the new rows are written. All upserts and deletes on a table must use the same keys.
        """
        return Change(table, _schema_ddl(df), [Part(self._write(table, df), keys)])

    def stage_delete(self, table: str, keys: DataFrame) -> Change:
        part = Part(self._write(table, keys), keys.columns, has_rows=False)
        return Change(table, _schema_ddl(self.read(table)), [part])

    def stage_increments(
        self, table: str, increments: DataFrame, keys: Sequence[str]
    ) -> Change:
        """Stage additions to running totals. Expects one row per key; other columns are summed."""
        if not self.has(table):
            return self.stage_replace(table, increments)
        return self.stage_upsert(
            table, increment_totals(self.read(table), increments, keys), keys
        )

    def write_split(self, table: str, df: DataFrame, column: str) -> dict[str, Part]:
        """Write ``df`` partitioned by ``column`` in a single pass, returning one part per value."""
        with split_write_settings(self.spark):
            path = self._write(table, df, column)
        names = Folder(self.spark, f"{self.folder}/{path}").names()
        return {
            name.split("=")[1]: Part(f"{path}/{name}") for name in names if "=" in name
        }

    def staged_rows(self, change: Change) -> DataFrame:
        """Read staged rows back from storage, so downstream queries do not recompute them."""
        return self.scan(change.schema, change.parts)

    def publish(
        self, changes: Sequence[Change], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit staged changes and progress metadata."""
        appended = {}
        for table in sorted({change.table for change in changes}):
            table_changes = [change for change in changes if change.table == table]
            paths = [part.path for change in table_changes for part in change.parts]
            appended[table] = (
                paths if all(c.only_appends for c in table_changes) else None
            )
        self._commit(changes, notes or {}, appended)
        log.info(
            "Published version %d of %s, changing %s",
            self.version,
            self.folder,
            [*appended],
        )
        if fragmented := [
            table for table in appended if len(self._layers(table)) > MAX_PARTS
        ]:
            self._commit(
                run_concurrently(self.spark, self._stage_merge, fragmented), {}, {}
            )
        for session, listener in list(_watchers.items()):
            if session.sparkContext is self.spark.sparkContext:
                listener(self)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage replacements for several tables concurrently and publish them in one commit."""
        staged = run_concurrently(
            self.spark, lambda t: self.stage_replace(t, tables[t]), tables
        )
        self.publish(staged)

    def compact(self) -> None:
        """Rewrite the tables that appends or upserts have fragmented into multiple parts."""
        fragmented = [
            table for table in self._manifest["tables"] if len(self._layers(table)) > 1
        ]
        self.replace_tables({table: self.read(table) for table in fragmented})

    def unused_folders(self) -> list[str]:
        """List subfolders left by older versions or failed jobs, which the owner may delete."""
        tables = self._manifest["tables"]
        used_paths = {part.path for table in tables for part in self.parts(table)}
        parent_paths = {*tables, *(path.rpartition("/")[0] for path in used_paths)}

        def find_unused(path: str) -> Iterator[str]:
            if path in parent_paths:
                for name in Folder(self.spark, f"{self.folder}/{path}").names():
                    yield from find_unused(f"{path}/{name}")
            elif path not in used_paths:
                yield f"{self.folder}/{path}"

        return [folder for table in tables for folder in find_unused(table)]

    def _initial_rows(self, table: str) -> DataFrame | None:
        """Return the base rows of a table before any writes, or None if it has none."""
        return None

    def _entry(self, table: str) -> dict:
        return self._manifest["tables"].get(table, {"replaced": False, "parts": []})

    def _layers(self, table: str) -> list[Part]:
        return [part for part in self.parts(table) if part.range_start is None]

    def _layered(
        self,
        df: DataFrame | None,
        parts: Sequence[Part],
        schema: str,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        for _, group in groupby(
            parts, key=lambda part: part.path if part.keys else None
        ):
            layer = list(group)
            layer_df = self.scan(schema, layer)
            if key_filter is not None:
                layer_df = key_filter(layer_df)
            if df is not None and layer[0].keys:
                df = null_safe_anti_join(df, layer_df, layer[0].keys)
            if layer[0].has_rows:
                df = layer_df if df is None else df.unionByName(layer_df)
        return empty(self.spark, schema) if df is None else df

    def _stage_merge(self, table: str) -> Change:
        """Merge the newest parts, skipping larger, older ones to limit write amplification."""
        entry = self._entry(table)
        parts = self.parts(table)
        sizes = [self.size_of(part) for part in parts]
        start = len(parts) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        recent_parts = parts[start:]
        schema = entry["schema"]
        merged = [Part(self._write(table, self._layered(None, recent_parts, schema)))]
        keyed_parts = [part for part in recent_parts if part.keys]
        if keyed_parts and (start or not entry["replaced"]):
            tombstones = (
                self.scan(schema, keyed_parts).select(*keyed_parts[0].keys).distinct()
            )
            merged = [*self.stage_delete(table, tombstones).parts, *merged]
        return Change(table, schema, merged, replaces_parts=recent_parts)

    def _commit(
        self, changes: Sequence[Change], notes: Mapping, appended: Mapping
    ) -> None:
        with self._lock:
            tables, notes = dict(self._manifest["tables"]), {**self.notes, **notes}
            for change in changes:
                entry = tables.get(change.table)
                if entry is None or change.replaces_table:
                    entry = dict(
                        schema=change.schema, replaced=change.replaces_table, parts=[]
                    )
                replaced_paths = {part.path for part in change.replaces_parts}
                parts = [
                    part
                    for part in entry["parts"]
                    if part["path"] not in replaced_paths
                ]
                parts += [part._asdict() for part in change.parts]
                tables[change.table] = {**entry, "parts": parts}
                notes.update(change.notes)
            manifest = {"tables": tables, "notes": notes, "appended": appended}
            self._versions.create_text(
                _version_file(self.version + 1), json.dumps(manifest)
            )
            self.version += 1
            self._manifest = manifest

    def _manifest_of(self, version: int) -> dict:
        if not version:
            return {"tables": {}, "notes": {}}
        return json.loads(self._versions.read_text(_version_file(version)))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; with no gaps, no listing is needed."""
        step = 1
        while self._versions.has(_version_file(step)):
            step *= 2
        version = 0
        while step := step // 2:
            if self._versions.has(_version_file(version + step)):
                version += step
        return version

    def _write(self, table: str, df: DataFrame, *partition_by: str, **options) -> str:
        path = f"{table}/{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self.folder}/{path}", partitionBy=list(partition_by) or None, **options
        )
        return path


def _version_file(version: int) -> str:
    return f"{version:010d}.json"


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {type_}" for name, type_ in df.dtypes)
