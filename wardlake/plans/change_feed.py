"""Change data capture: compute the net diff between two database versions and apply it to replicas.

A feed is the folder ``changes``, with one Parquet folder per table. Each row has the ``row_key``,
the ``change`` type, the ``changed_columns`` of an update, and the ``old`` and ``new`` row images.
``_span.json`` records the two versions, so that a replica can check it applies feeds in order.

Two versions of one database share most of their files. Only the keys in the files that they do not
share are compared, so the shuffle scales with the size of the change rather than the table size.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.frames import empty, union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.key_sets import KeySet
from wardlake.operators.scratch import scratch_scope
from wardlake.plans.load import get_loaded_snapshot, load_valid_rows
from wardlake.plans.rebuild import build_replay_stages
from wardlake.plans.retention import apply_retention
from wardlake.quality.rules import REPEATED, UNKNOWN
from wardlake.schema import TABLES, Kind, Table
from wardlake.session import new_shared_folder, run_concurrently
from wardlake.sources import Change, Database, Extract, Source, Tables, open_tables
from wardlake.sources.folder import Folder
from wardlake.sources.store import Part
from wardlake.writes.deletes import DELETED
from wardlake.writes.keys import build_updated_max_key_metadata
from wardlake.writes.merges import UPDATED
from wardlake.writes.row_checks import INSERTED

FEED_FOLDER = "changes"
VERSION_RANGE_FILE = "_span.json"

# Metadata key under which a replica stores the end version of the last feed it applied.
FEED_POSITION_NOTE = "feed.followed"

DIVERGED = "diverged"
CONFLICTS_SCHEMA = "table_name string, row_key bigint, reason string"


def database_change_feed(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Load the valid rows, replay logged writes, apply retention, and write the change feed.

    Returns each row that was inserted, updated or deleted since the initial load.
    """
    extract = Extract(spark, extract_dir)
    db = load_valid_rows(spark, extract, database_dir)
    for apply_stage in build_replay_stages(extract):
        apply_stage(db)
    apply_retention(db, now=now)
    return write_change_feed(
        spark,
        get_loaded_snapshot(db),
        db,
        output_dir or new_shared_folder(spark, FEED_FOLDER),
    )


def write_change_feed(
    spark: SparkSession, old: Source, new: Source, output_dir: str
) -> DataFrame:
    """Write the change feed between two versions, and return the changes without row images.

    A version is a database folder with an optional ``@<number>`` suffix; neither is modified. The
    feed is published atomically for all tables, and any previous one is kept under ``_previous``.
    """
    old, new = open_tables(spark, old), open_tables(spark, new)
    with Folder(spark, output_dir).replacing(FEED_FOLDER) as staging_dir:

        @scratch_scope()
        def write_table_changes(table: Table) -> None:
            table_changes(old, new, table).write.parquet(f"{staging_dir}/{table.name}")

        run_concurrently(spark, write_table_changes, TABLES.values())
        version_range = {"old": old.origin, "new": new.origin or staging_dir}
        Folder(spark, staging_dir).create_text(
            VERSION_RANGE_FILE, json.dumps(version_range)
        )
    return _summarise_feed(read_change_feed(spark, output_dir))


def read_change_feed(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """Read the change feed in ``feed_dir`` as one DataFrame per table."""
    return {
        name: spark.read.schema(_feed_schema(table)).parquet(
            f"{feed_dir}/{FEED_FOLDER}/{name}"
        )
        for name, table in TABLES.items()
    }


def apply_change_feed(
    spark: SparkSession, feed_dir: str, database_dir: str
) -> DataFrame:
    """Advance a loaded replica from a feed's old version to its new one, and return change counts.

    All tables are committed atomically, and reapplying the same feed is a no-op. The whole feed is
    rejected if it does not start where the replica's last feed ended, or has ``feed_conflicts``.
    A feed generated from the replica itself to the target version always applies cleanly.
    """
    db = Database(spark, database_dir)
    feed = read_change_feed(spark, feed_dir)
    db.require_loaded()
    counts = _summarise_feed(feed).groupBy("table_name", "change").count()
    version_range = json.loads(
        Folder(spark, f"{feed_dir}/{FEED_FOLDER}").read_text(VERSION_RANGE_FILE)
    )
    if (last_applied := db.notes.get(FEED_POSITION_NOTE)) and version_range[
        "old"
    ] != db.origin:
        if last_applied == version_range["new"]:
            return counts
        if version_range["old"] not in (last_applied, None):
            raise ValueError(
                f"{db.folder} has followed {last_applied}, and not {version_range['old']}"
            )

    max_keys = _max_changed_keys(feed)
    if conflicts := _find_conflicts(db, {name: feed[name] for name in max_keys}).take(
        5
    ):
        raise ValueError(
            f"The feed does not fit {db.folder}, as at {list(map(tuple, conflicts))}"
        )

    def stage_changes(name: str) -> list[Change]:
        keys = feed[name].select(F.col("row_key").alias(TABLES[name].key))
        return [
            db.stage_delete(name, keys),
            db.stage_append(name, _new_rows(feed[name])),
        ]

    metadata = {
        FEED_POSITION_NOTE: version_range["new"],
        **build_updated_max_key_metadata(db, max_keys),
    }
    db.publish(sum(run_concurrently(spark, stage_changes, max_keys), []), metadata)
    return counts


def feed_conflicts(spark: SparkSession, feed_dir: str, database_dir: str) -> DataFrame:
    """Return the rows that prevent a feed from being applied to a replica, with the ``reason``.

    A row has 'diverged' if the replica's row differs from the feed's old version. Local inserts or
    deletes on the replica may also cause foreign key ('unknown') or unique ('repeated') violations.
    """
    db = Database(spark, database_dir)
    feed = read_change_feed(spark, feed_dir)
    db.require_loaded()
    return _find_conflicts(db, {name: feed[name] for name in _max_changed_keys(feed)})


def table_changes(old: Tables, new: Tables, table: Table) -> DataFrame:
    """Diff two versions of a table by primary key. Comparison is null-safe and exact for text."""
    old_df, new_df = _drop_unchanged_rows(old, new, table)
    old_df, new_df = (
        df.select(
            F.col(table.key).alias("row_key"), F.struct(*table.columns).alias(name)
        )
        for df, name in ((old_df, "old"), (new_df, "new"))
    )
    changed_columns_sql = ", ".join(
        f"IF(old.{c} <=> new.{c}, NULL, '{c}')" for c in sorted(table.columns)
    )
    change_type_sql = f"""CASE WHEN old IS NULL THEN '{INSERTED}' WHEN new IS NULL THEN '{DELETED}'
        ELSE '{UPDATED}' END"""
    return (
        old_df.join(new_df, "row_key", "full")
        .filter("NOT old <=> new")
        .withColumn("change", F.expr(change_type_sql))
        .selectExpr(
            "row_key",
            "change",
            f"IF(change = '{UPDATED}', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
            "old",
            "new",
        )
    )


def _drop_unchanged_rows(
    old: Tables, new: Tables, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return both versions of a table, excluding rows that are known to be unchanged."""
    old_df, new_df = old[table.name], new[table.name]
    if old.has_copies or new.has_copies:
        return old_df.subtract(new_df), new_df.subtract(old_df)
    if not (
        isinstance(old, Database) and isinstance(new, Database) and old.uri == new.uri
    ):
        return old_df, new_df
    old_paths, new_paths = (
        {part.path for part in db.parts(table.name)} for db in (old, new)
    )
    candidate_keys = new.scan(
        f"{table.key} bigint", [Part(path) for path in sorted(old_paths ^ new_paths)]
    )
    key_filter = partial(KeySet(candidate_keys).inside, column=table.key)
    return tuple(
        db.read_narrowed(table.name, table.ddl, key_filter) for db in (old, new)
    )


def _find_conflicts(db: Database, feed: Mapping[str, DataFrame]) -> DataFrame:
    def preview_table(name: str) -> DataFrame:
        if name not in feed:
            return db[name]
        key = TABLES[name].key
        unchanged_df = db[name].join(
            feed[name].selectExpr(f"row_key AS {key}"), key, "left_anti"
        )
        return unchanged_df.unionByName(_new_rows(feed[name]))

    conflict_dfs = [
        df.selectExpr(
            f"'{name}' AS table_name",
            f"{table.key} AS row_key",
            f"'{reason}' AS reason",
        )
        for name, table in TABLES.items()
        for reason, df in _find_table_conflicts(db, table, feed, preview_table)
    ]
    return union_all([empty(db.spark, CONFLICTS_SCHEMA), *conflict_dfs]).distinct()


def _find_table_conflicts(
    db: Database,
    table: Table,
    feed: Mapping[str, DataFrame],
    preview_table: Callable[[str], DataFrame],
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (reason, conflicting rows) pairs, checking only keys and values the feed affects."""
    for foreign_key in table.foreign_keys:
        reason = f"{UNKNOWN} {foreign_key.name}"
        if foreign_key.parent in feed:
            deleted_keys = (
                feed[foreign_key.parent].filter("new IS NULL").select("row_key")
            )
            yield reason, skew_aware_join(
                preview_table(table.name),
                deleted_keys,
                {foreign_key.name: "row_key"},
                "left_semi",
            )
        if table.name in feed:
            parent_key = TABLES[foreign_key.parent].key
            upserts_df = _new_rows(feed[table.name]).filter(
                F.isnotnull(foreign_key.name)
            )
            referenced_keys = upserts_df.selectExpr(
                f"{foreign_key.name} AS {parent_key}"
            ).distinct()
            existing_keys = (
                preview_table(foreign_key.parent)
                .select(parent_key)
                .join(referenced_keys, parent_key, "left_semi")
            )
            yield reason, skew_aware_join(
                upserts_df, existing_keys, {foreign_key.name: parent_key}, "left_anti"
            )
    if table.name not in feed:
        return

    changes_df = feed[table.name].withColumnRenamed("row_key", table.key)
    stored_df = db[table.name].join(changes_df, table.key, "left_semi")
    stored_df = stored_df.select(table.key, F.struct(*table.columns).alias("stored"))
    has_diverged = f"NOT {_truncate_to_seconds(table, 'stored')} <=> {_truncate_to_seconds(table, 'old')}"
    yield DIVERGED, changes_df.join(stored_df, table.key, "left").filter(has_diverged)

    for column in table.unique_columns:
        upserts_df = _new_rows(changes_df)
        matching_df = preview_table(table.name).join(
            upserts_df.select(column), column, "left_semi"
        )
        duplicate_values = matching_df.groupBy(column).count().filter("count > 1")
        yield f"{REPEATED} {column}", upserts_df.join(
            duplicate_values, column, "left_semi"
        )


def _truncate_to_seconds(table: Table, row: str) -> str:
    """Build SQL for a row struct without fractional seconds, which text-loaded replicas lack."""
    field_exprs = (
        (
            f"substring_index(string({row}.{field.name}), '.', 1)"
            if field.kind is Kind.TIMESTAMP
            else f"{row}.{field.name}"
        )
        for field in table.all_fields
    )
    return f"struct({', '.join(field_exprs)})"


def _new_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter("new IS NOT NULL").select("new.*")


def _max_changed_keys(feed: dict[str, DataFrame]) -> dict[str, int]:
    """Return the maximum changed key per table, omitting tables with no changes."""
    return dict(_summarise_feed(feed).groupBy("table_name").max("row_key").collect())


def _feed_schema(table: Table) -> str:
    row_type = f"struct<{table.ddl}>"
    return f"row_key bigint, change string, changed_columns string, old {row_type}, new {row_type}"


def _summarise_feed(feed: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "row_key", "change", "changed_columns")
        for name, df in feed.items()
    )
