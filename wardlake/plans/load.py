"""Load a raw extract into a database of 22 typed tables that satisfy all declared constraints.

A single job first scans the key columns of all tables. Parent tables are then loaded before their
children, and independent tables concurrently. Each table is validated and split into valid and
invalid rows in one pass. It is committed on its own, together with ``<table>_rejected``, which
holds the invalid rows and their ``reason``. A rerun into the same folder skips loaded tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.frames import create_local_df, union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.key_sets import (
    KeySet,
    make_key_set_cache,
    split_by_key_uniqueness,
    build_key_bitmaps,
)
from wardlake.operators.scratch import materialize, scratch_scope
from wardlake.quality.rules import (
    MISSING,
    REPEATED,
    Rule,
    to_storage_format,
    with_rejection_reason,
)
from wardlake.schema import (
    TABLES,
    Table,
    group_by_dependency_level,
    rejected_table_name,
)
from wardlake.session import new_shared_folder, run_concurrently
from wardlake.sources import Change, Database, Source, Tables, open_tables
from wardlake.writes.keys import build_max_key_metadata

LOADED = "loaded"
FAILED = "failed"
BLOCKED = "blocked"

LOADED_VERSION = "loaded_version"

_ParentKeys = Callable[[str], KeySet]


class _DeduplicatedInput(NamedTuple):
    """A table's rows with exact duplicates removed and primary key conflicts flagged."""

    rows: DataFrame
    highest_key: int


def load_tables(
    spark: SparkSession, source: Source, database_dir: str | None = None
) -> DataFrame:
    """Load each table all-or-nothing, and return its load status and row counts.

    A table with any invalid row is 'failed', and one that references an unloaded table is
    'blocked'. Both are created empty and retried on the next run.
    """
    db = _load(spark, source, database_dir, "strict", _load_all_or_nothing)
    results_df = create_local_df(
        spark,
        [
            (name, result["rows_read"], result["bad_rows"], result["status"])
            for name, result in _get_load_results(db).items()
        ],
        "table_name string, rows_read bigint, bad_rows bigint, status string",
    )
    written_counts = db.row_counts(
        {name: name for name in TABLES}, "table_name", "rows_written"
    )
    return results_df.join(written_counts, "table_name")


def load_tables_with_quarantine(
    spark: SparkSession, source: Source, database_dir: str | None = None
) -> DataFrame:
    """Load valid rows, quarantine invalid rows and their dependents, and return both counts.

    When otherwise valid rows share a value in a unique column, the lowest key is loaded.
    """
    db = load_valid_rows(spark, source, database_dir)
    loaded_counts = db.row_counts(
        {name: name for name in TABLES}, "table_name", "rows_loaded"
    )
    rejected_counts = db.row_counts(
        {n: rejected_table_name(n) for n in TABLES}, "table_name", "rows_rejected"
    )
    return loaded_counts.join(rejected_counts, "table_name").selectExpr(
        "table_name",
        "rows_loaded + rows_rejected AS rows_read",
        "rows_loaded",
        "rows_rejected",
    )


def load_valid_rows(
    spark: SparkSession, source: Source, database_dir: str | None
) -> Database:
    """Load with quarantine and return the database. New ids start after the maximum raw key."""
    return _load(spark, source, database_dir, "quarantine", _load_with_quarantine)


def get_loaded_snapshot(db: Database) -> Database:
    """Return the database as of the version at which its initial load completed."""
    return Database(db.spark, db.folder, db.notes[LOADED_VERSION])


def _load(
    spark: SparkSession,
    source: Source,
    database_dir: str | None,
    mode: str,
    load_table: Callable[[Database, Table, _DeduplicatedInput, _ParentKeys], None],
) -> Database:
    raw = open_tables(spark, source)
    db = Database(spark, database_dir or new_shared_folder(spark, "database"))
    load_config = {"input": raw.origin, "mode": mode}
    if not db.version:
        db.publish([], {"load": load_config})
    elif db.notes.get("load") != load_config:
        raise ValueError(
            f"{db.folder} holds a database that does not come from {load_config}"
        )

    if pending := [name for name in TABLES if not _is_loaded(db, name)]:
        with scratch_scope():
            inputs = _deduplicate_inputs(spark, raw, pending)
            parent_keys = make_key_set_cache(partial(_parent_keys, raw, db))
            for level in group_by_dependency_level(pending):
                run_concurrently(
                    spark,
                    lambda t: load_table(db, t, inputs[t.name], parent_keys),
                    level,
                )
    if LOADED_VERSION not in db.notes and all(_is_loaded(db, name) for name in TABLES):
        db.publish([], {LOADED_VERSION: db.version})
    return db


def _load_all_or_nothing(
    db: Database, table: Table, given: _DeduplicatedInput, parents: _ParentKeys
) -> None:
    df, max_key = given
    for name in table.unique_columns:
        df = _with_value_counts(df, name)
    uniqueness_rules = map(_uniqueness_rule, table.unique_columns)
    validated_df = _validate_rows(df, table, parents, uniqueness_rules)
    valid_change, rejected_change = _stage_with_quarantine(db, table, validated_df)

    unloaded_fk_columns = [
        field.name for field in table.foreign_keys if not _is_loaded(db, field.parent)
    ]
    rows_read, invalid_count, orphan_count = (
        union_all([db.staged_rows(valid_change), db.staged_rows(rejected_change)])
        .agg(
            F.count("*"),
            F.count("reason"),
            F.count(F.coalesce(*unloaded_fk_columns, F.lit(None))),
        )
        .first()
    )
    status = FAILED if invalid_count else BLOCKED if orphan_count else LOADED
    result = {"status": status, "rows_read": rows_read, "bad_rows": invalid_count}
    table_change = valid_change if status == LOADED else replace(valid_change, parts=[])
    db.publish(
        [table_change, rejected_change],
        {
            _load_note_key(table.name): result,
            **build_max_key_metadata({table.name: max_key}),
        },
    )


def _load_with_quarantine(
    db: Database, table: Table, given: _DeduplicatedInput, parents: _ParentKeys
) -> None:
    df, max_key = given
    validated_df = _validate_rows(df, table, parents)
    for name in table.unique_columns:
        validated_df = _reject_unique_violations(validated_df, table, name)
    metadata = {
        _load_note_key(table.name): {"status": LOADED},
        **build_max_key_metadata({table.name: max_key}),
    }
    db.publish(_stage_with_quarantine(db, table, validated_df), metadata)


def _deduplicate_inputs(
    spark: SparkSession, raw: Tables, table_names: Sequence[str]
) -> dict[str, _DeduplicatedInput]:
    """Deduplicate each table, scanning keys first to shuffle only rows whose key may repeat."""
    raw_dfs = run_concurrently(spark, raw.records, table_names)
    keys_df = union_all(
        df.selectExpr(f"{index} AS number", f"{TABLES[name].key} AS key")
        for index, (name, df) in enumerate(zip(table_names, raw_dfs))
    )
    has_duplicates_expr = F.expr("any(size > nvl(bit_count(bits), 1))")
    key_stats_df = (
        build_key_bitmaps(keys_df, "key", "number")
        .groupBy("number")
        .agg(has_duplicates_expr, F.max("highest"))
    )
    key_stats = {
        index: (has_duplicates, max_key)
        for index, has_duplicates, max_key in key_stats_df.collect()
    }

    def deduplicate_table(index: int) -> _DeduplicatedInput:
        df, (has_duplicates, max_key) = raw_dfs[index], key_stats.get(index, (False, 0))
        key = TABLES[table_names[index]].key
        deduplicated_dfs = []
        if has_duplicates:
            df, candidates_df = split_by_key_uniqueness(df, key)
            deduplicated_dfs.append(
                _with_value_counts(materialize(candidates_df.distinct()), key)
            )
        unique_df = df.withColumn(_value_count_column(key), F.lit(1))
        return _DeduplicatedInput(
            union_all([unique_df, *deduplicated_dfs]), max_key or 0
        )

    return dict(
        zip(
            table_names,
            run_concurrently(spark, deduplicate_table, range(len(table_names))),
        )
    )


def _validate_rows(
    df: DataFrame,
    table: Table,
    parent_keys: _ParentKeys,
    extra_rules: Iterable[Rule] = (),
) -> DataFrame:
    rules = [
        Rule(MISSING, table.key, f"{table.key} IS NULL"),
        _uniqueness_rule(table.key),
        *extra_rules,
    ]
    validated_df = with_rejection_reason(df, table.fields, parent_keys, rules)
    if "damage" in df.columns:
        return validated_df.withColumn("reason", F.coalesce("damage", "reason"))
    return validated_df


def _reject_unique_violations(
    validated_df: DataFrame, table: Table, column: str
) -> DataFrame:
    """Reject valid rows that duplicate the unique value of a valid row with a lower key."""
    duplicates_df = (
        validated_df.filter("reason IS NULL")
        .groupBy(column)
        .agg(F.min(table.key).alias("owner"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    reason = F.expr(
        f"nvl(reason, IF({table.key} > owner, '{REPEATED} {column}', NULL))"
    )
    return (
        skew_aware_join(validated_df, duplicates_df, [column])
        .withColumn("reason", reason)
        .drop("owner", "n")
    )


def _stage_with_quarantine(
    db: Database, table: Table, validated_df: DataFrame
) -> list[Change]:
    """Stage valid rows for the table and invalid rows for its quarantine table, in one write."""
    error_columns = [
        name for name in ("reason", "record") if name in validated_df.columns
    ]
    rejected_schema = ", ".join(
        [table.ddl, *(f"{name} string" for name in error_columns)]
    )
    df = to_storage_format(validated_df, table, *error_columns).withColumn(
        "good", F.isnull("reason")
    )
    parts = db.write_split(table.name, df, "good")

    def build_change(name: str, schema: str, partition_value: str) -> Change:
        return Change(
            name,
            schema,
            [parts[partition_value]] if partition_value in parts else [],
            replaces_table=True,
        )

    return [
        build_change(table.name, table.ddl, "true"),
        build_change(rejected_table_name(table.name), rejected_schema, "false"),
    ]


def _parent_keys(raw: Tables, db: Database, name: str) -> DataFrame:
    """Return a parent's stored keys, or its raw keys if unloaded, to avoid rejecting child rows."""
    return db.keys(name) if _is_loaded(db, name) else raw.keys(name).distinct()


def _value_count_column(column: str) -> str:
    return f"holders_of_{column}"


def _with_value_counts(df: DataFrame, column: str) -> DataFrame:
    value_counts = df.groupBy(column).agg(
        F.count("*").alias(_value_count_column(column))
    )
    return df.join(
        materialize(value_counts.filter(_uniqueness_rule(column).broken)),
        column,
        "left",
    )


def _uniqueness_rule(column: str) -> Rule:
    return Rule(REPEATED, column, f"{_value_count_column(column)} > 1")


def _load_note_key(name: str) -> str:
    return f"load.{name}"


def _get_load_results(db: Database) -> dict[str, dict]:
    return {name: db.notes[_load_note_key(name)] for name in TABLES}


def _is_loaded(db: Database, name: str) -> bool:
    return db.notes.get(_load_note_key(name), {}).get("status") == LOADED
