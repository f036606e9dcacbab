"""Delete rows from any of the 22 tables while preserving referential integrity.

Declared foreign keys are traversed from parent to child, either to reject deletes of referenced
rows (RESTRICT) or to delete all dependents (CASCADE). The graph is acyclic, so each table is read
once, and only its key columns. Only the deleted keys are written; ``compact`` rewrites the tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import union_all
from wardlake.operators.key_sets import KeySet
from wardlake.operators.scratch import (
    promote_to_outer_scope,
    materialize,
    scratch_scope,
)
from wardlake.quality.conversion import cast_to_exact_bigint
from wardlake.schema import TABLES, Table, group_by_dependency_level, table_named
from wardlake.session import run_concurrently
from wardlake.sources import Change, Database
from wardlake.writes.keys import get_max_keys, build_max_key_metadata

DELETE_OUTCOMES_TABLE = "delete_outcomes"

DELETED = "deleted"
CASCADED = "cascaded"
REFUSED = "refused"

# Callback that persists the keys to delete from a table and reads them back.
StoreKeys = Callable[[str, DataFrame], DataFrame]


@scratch_scope()
def delete_rows(
    db: Database,
    table: str,
    which: DataFrame | Column | str,
    cascade: bool = False,
    statement: str | None = None,
) -> DataFrame:
    """Delete rows from a loaded database, commit all changes atomically and return the outcomes.

    ``which`` is a filter condition or a DataFrame containing the table's key column; malformed or
    unknown keys are ignored. A row that is still referenced is kept and marked 'refused'. With
    ``cascade`` it is deleted, and its direct and transitive dependents are deleted as 'cascaded'.

    Returns ``table_name``, ``row_key`` and ``status`` for each such row, plus a ``reason`` if it was
    refused. Deleted keys are never reused. ``statement`` is an optional idempotency key: the delete
    is applied only once, and later calls return the stored outcomes.
    """
    db.require_loaded()
    root = table_named(table)
    statement = statement or uuid.uuid4().hex
    metadata_key = f"delete.{statement}"
    request = {"table": table, "cascade": cascade}
    if db.notes.get(metadata_key, request) != request:
        raise ValueError(
            f"The name {statement!r} was already used for {db.notes[metadata_key]}"
        )
    if metadata_key not in db.notes:
        staged: dict[str, Change] = {}

        def stage_keys(name: str, keys: DataFrame) -> DataFrame:
            staged[name] = db.stage_delete(name, keys)
            return db.staged_rows(staged[name])

        outcomes, affected_tables = _plan_delete(db, root, which, cascade, stage_keys)
        outcomes_change = db.stage_append(
            DELETE_OUTCOMES_TABLE, outcomes.withColumn("statement", F.lit(statement))
        )
        metadata = {
            metadata_key: request,
            **build_max_key_metadata(get_max_keys(db, affected_tables)),
        }
        db.publish(
            [outcomes_change, *(staged[name] for name in affected_tables)], metadata
        )
    return (
        db.read(DELETE_OUTCOMES_TABLE)
        .filter(F.col("statement") == statement)
        .drop("statement")
    )


@scratch_scope()
def preview_delete(
    db: Database, table: str, which: DataFrame | Column | str, cascade: bool = False
) -> DataFrame:
    """Dry-run ``delete_rows`` and return its outcomes without writing to the database directory."""
    db.require_loaded()
    outcomes, _ = _plan_delete(
        db, table_named(table), which, cascade, lambda _, keys: materialize(keys)
    )
    return promote_to_outer_scope(materialize(outcomes))


def _plan_delete(
    db: Database,
    root: Table,
    which: DataFrame | Column | str,
    cascade: bool,
    store_keys: StoreKeys,
) -> tuple[DataFrame, list[str]]:
    """Return the per-row outcomes of a delete and the names of the tables with rows to delete."""
    validated = materialize(
        _validate_deletes(db, root, _select_target_keys(db, root, which), cascade)
    )
    keys_by_table = _collect_keys_to_delete(
        db, root, validated.filter("reason IS NULL"), cascade, store_keys
    )
    cascaded_outcomes = [
        keys.selectExpr(*_row_identifier_exprs(TABLES[name]), f"'{CASCADED}' AS status")
        for name, keys in keys_by_table.items()
        if name != root.name
    ]
    root_outcomes = validated.selectExpr(
        *_row_identifier_exprs(root), "status", "reason"
    )
    return union_all([root_outcomes, *cascaded_outcomes]), list(keys_by_table)


def _select_target_keys(
    db: Database, table: Table, which: DataFrame | Column | str
) -> DataFrame:
    if not isinstance(which, DataFrame):
        return db[table.name].filter(which).select(table.key)
    requested_keys = which.select(cast_to_exact_bigint(which, table.key)).distinct()
    return db.keys(table.name).join(requested_keys, table.key, "left_semi")


def _validate_deletes(
    db: Database, table: Table, target_keys: DataFrame, cascade: bool
) -> DataFrame:
    """Add ``status`` and ``reason``. Child rows are aggregated per parent key before the join."""
    references = [
        db[child.name].selectExpr(
            f"{column} AS {table.key}", f"'{child.name}' AS child"
        )
        for child in TABLES.values()
        for column in child.references_to(table.name)
    ]
    if cascade or not references:
        return target_keys.selectExpr(
            "*", f"'{DELETED}' AS status", "string(NULL) AS reason"
        )
    child_tables = F.array_join(F.sort_array(F.collect_set("child")), ", ")
    reasons = (
        KeySet(target_keys)
        .inside(union_all(references), table.key)
        .distinct()
        .groupBy(table.key)
        .agg(F.concat(F.lit("referred to by "), child_tables).alias("reason"))
    )
    status = F.expr(f"IF(reason IS NULL, '{DELETED}', '{REFUSED}')")
    return target_keys.join(reasons, table.key, "left").withColumn("status", status)


def _collect_keys_to_delete(
    db: Database,
    root: Table,
    root_rows: DataFrame,
    cascade: bool,
    store_keys: StoreKeys,
) -> dict[str, DataFrame]:
    """Return the keys to delete by table. Tables with no deletes are omitted and stop the cascade."""
    keys_by_table: dict[str, DataFrame] = {}

    def record_deletes(table: Table, rows_to_delete: DataFrame) -> None:
        keys = store_keys(table.name, rows_to_delete.select(table.key))
        if not keys.isEmpty():
            keys_by_table[table.name] = keys

    def cascade_deletes(table: Table) -> None:
        affected_fks = [fk for fk in table.foreign_keys if fk.parent in keys_by_table]
        if not affected_fks:
            return
        flagged = db[table.name]
        for fk in affected_fks:
            deleted_parent_keys = KeySet(
                keys_by_table[fk.parent].select(TABLES[fk.parent].key)
            )
            flagged = deleted_parent_keys.mark(flagged, fk.name, f"lost_{fk.name}")
        record_deletes(
            table, flagged.filter(" OR ".join(f"lost_{fk.name}" for fk in affected_fks))
        )

    record_deletes(root, root_rows)
    for tables in group_by_dependency_level(TABLES) if cascade else ():
        run_concurrently(db.spark, cascade_deletes, tables)
    return keys_by_table


def _row_identifier_exprs(table: Table) -> list[str]:
    return [f"'{table.name}' AS table_name", f"{table.key} AS row_key"]
