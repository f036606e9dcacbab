"""Upsert changes into any of the 22 tables: update existing keys and insert new ones.

The result is equivalent to applying the changes sequentially, parent tables first and each table in
``seq`` order, with every change succeeding or failing independently. Only rows whose final state
differs from the stored row are written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import empty, union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.key_sets import KeySet, make_key_set_cache, build_key_bitmaps
from wardlake.operators.ordered import running_max_before, with_running
from wardlake.operators.scratch import COMPACT_CODEC, materialize, scratch_scope
from wardlake.quality.conversion import conform_to_schema, cast_to_exact_bigint
from wardlake.quality.rules import REPEATED, to_storage_format
from wardlake.schema import TABLES, Table, group_by_dependency_level
from wardlake.session import run_concurrently
from wardlake.sources import Change, Database
from wardlake.writes.keys import build_updated_max_key_metadata
from wardlake.writes.masters import resolve_master_ids
from wardlake.writes.outcomes import override_status
from wardlake.writes.rooms import stage_occupied_rooms
from wardlake.writes.row_checks import (
    DUPLICATE_VALUE,
    INSERTED,
    refused_row,
    with_validation_status,
)
from wardlake.writes.unique_values import find_rejected_claims

MERGE_OUTCOMES_TABLE = "merge_outcomes"
MERGE_OUTCOMES_SCHEMA = """sender string, table_name string, seq bigint, row_key bigint, status string,
    reason string, refused_row string"""

UPDATED = "updated"
UNCHANGED = "unchanged"


@scratch_scope()
def merge_rows(
    db: Database,
    changes: Mapping[str, DataFrame],
    sender: str = "",
    notes: Mapping | None = None,
) -> DataFrame:
    """Merge changes by table name into a loaded database, and return the sender's outcomes.

    Each change has its table's primary key and the new values, typed or as strings. Columns missing
    from the DataFrame keep their stored values. ``seq`` is unique per ``sender`` and table and
    orders the changes; a key may have several. Changes processed by an earlier call are skipped.

    A unique value released by an earlier change can be reused, and a merged person's id resolves to
    the master record. Rooms of inserted stays become unavailable, and future generated ids continue
    after the inserted keys. All tables are published atomically with the caller's progress
    metadata in ``notes``.

    An outcome's ``status`` is 'inserted', 'updated' or 'unchanged', unless the change is rejected,
    in which case the outcome includes the ``reason`` and the ``refused_row`` as JSON.
    """
    db.require_loaded()
    if not changes:
        return empty(db.spark, MERGE_OUTCOMES_SCHEMA)
    sender_filter = F.col("sender") == sender
    previous_outcomes = db.read(MERGE_OUTCOMES_TABLE, MERGE_OUTCOMES_SCHEMA).filter(
        sender_filter
    )
    validated_dfs: dict[str, DataFrame] = {}
    staged_upserts: dict[str, Change] = {}

    def read_with_staged(name: str) -> DataFrame:
        return (
            db.read_with(staged_upserts[name]) if name in staged_upserts else db[name]
        )

    def get_merged_keys(name: str) -> DataFrame:
        """Union stored and inserted keys; a merge never deletes a key and inserts each only once."""
        if name not in validated_dfs:
            return db.keys(name)
        inserted_df = validated_dfs[name].filter(F.col("status") == INSERTED)
        return db.keys(name).union(inserted_df.select(TABLES[name].key))

    get_parent_keys = make_key_set_cache(get_merged_keys)

    def merge_table(table: Table) -> None:
        processed_seqs = KeySet(
            previous_outcomes.filter(F.col("table_name") == table.name).select("seq")
        )
        df = processed_seqs.outside(
            _conform_and_join_existing(db, table, changes[table.name]), "seq"
        )
        df = _validate_changes(db, table, df, get_parent_keys)
        upsert_df = df.filter("is_last AND NOT equals_stored").select(*table.columns)
        validated_dfs[table.name] = df
        staged_upserts[table.name] = db.stage_upsert(table.name, upsert_df, [table.key])

    for tables in group_by_dependency_level(changes):
        run_concurrently(db.spark, merge_table, tables)
    outcomes_df = union_all(
        _build_outcomes(TABLES[name], df, sender) for name, df in validated_dfs.items()
    )
    staged_outcomes = db.stage_append(MERGE_OUTCOMES_TABLE, outcomes_df, COMPACT_CODEC)
    if notes or not db.staged_rows(staged_outcomes).isEmpty():
        max_keys = _get_max_upserted_keys(db, staged_upserts)
        table_changes = [staged_upserts[name] for name in max_keys]
        if "hospitalizacion" in max_keys:
            new_stays = validated_dfs["hospitalizacion"].filter(
                F.col("status") == INSERTED
            )
            table_changes.append(
                stage_occupied_rooms(db, new_stays, read_with_staged("habitacion"))
            )
        db.publish(
            [staged_outcomes, *table_changes],
            {**(notes or {}), **build_updated_max_key_metadata(db, max_keys)},
        )
    return db.read(MERGE_OUTCOMES_TABLE, MERGE_OUTCOMES_SCHEMA).filter(sender_filter)


def _conform_and_join_existing(
    db: Database, table: Table, changes: DataFrame
) -> DataFrame:
    """Cast changes to the table schema and join each key's existing row, if any, as ``old``."""
    input_columns = {column.lower() for column in changes.columns}
    if missing := {"seq", table.key} - input_columns:
        raise ValueError(f"The changes to {table.name} lack {sorted(missing)}")
    typed_df = conform_to_schema(
        changes, table.all_fields, cast_to_exact_bigint(changes, "seq")
    )
    person_id_columns = (
        [table.key] if table.name == "persona" else table.references_to("persona")
    )
    typed_df = resolve_master_ids(db, typed_df, person_id_columns)
    existing_df = db[table.name].selectExpr(
        table.key, f"{_values_struct_expr(table)} AS old"
    )
    preserved_columns = {
        name: F.col(f"old.{name}")
        for name in table.columns
        if name not in input_columns
    }
    return skew_aware_join(typed_df, existing_df, [table.key]).withColumns(
        preserved_columns
    )


def _validate_changes(
    db: Database,
    table: Table,
    changes: DataFrame,
    get_parent_keys: Callable[[str], KeySet],
) -> DataFrame:
    """Add ``status``, ``reason`` and ``is_last``, which flags each key's latest accepted change.

    The ``old`` row is reduced to two flags: ``is_known`` (the key exists) and ``equals_stored``.
    """
    key = table.key
    validated_df = with_validation_status(changes, table.all_fields, get_parent_keys)
    df = to_storage_format(
        validated_df, table, "seq", "old", "unconverted", "status", "reason"
    ).selectExpr(
        "*",
        "old IS NOT NULL AS is_known",
        f"old <=> {_values_struct_expr(table)} AS equals_stored",
    )
    df = materialize(df.drop("old"), COMPACT_CODEC)
    seqs_and_keys = df.selectExpr(
        f"stack(2, true, seq, false, {key}) AS (is_seq, number)"
    )
    bitmap_df = build_key_bitmaps(seqs_and_keys, "number", "is_seq")
    has_unique_seqs, has_duplicate_keys = bitmap_df.selectExpr(
        "count_if(is_seq AND (word IS NULL OR repeats <> 0)) = 0",
        "count_if(NOT is_seq AND repeats <> 0) > 0",
    ).first()
    if not has_unique_seqs:
        raise ValueError(f"Every change to {table.name} needs a seq of its own")

    for column in table.unique_columns:
        key_value_exprs = [f"{key} AS key", f"{column} AS value"]
        candidates = df.filter("reason IS NULL").selectExpr("seq", *key_value_exprs)
        rejected_df = find_rejected_claims(
            db[table.name].selectExpr(*key_value_exprs), candidates
        )
        df = df.join(rejected_df.withColumn("taken", F.lit(True)), "seq", "left")
        df = materialize(
            override_status(df, "taken", DUPLICATE_VALUE, f"'{REPEATED} {column}'")
        )

    df = df.withColumns(
        {"is_same": F.col("equals_stored"), "is_last": F.isnull("reason")}
    )
    if has_duplicate_keys:
        df = _compare_with_previous(table, df)
    status_expr = f"""CASE WHEN reason IS NOT NULL OR NOT is_known THEN status
        WHEN is_same THEN '{UNCHANGED}' ELSE '{UPDATED}' END"""
    return df.withColumn("status", F.expr(status_expr))


def _compare_with_previous(table: Table, changes: DataFrame) -> DataFrame:
    """Compare each accepted change with the previous accepted change for the same key."""
    accepted_df = changes.filter("reason IS NULL")
    latest_seqs = accepted_df.groupBy(table.key).agg(
        F.max("seq").alias("seq"), F.lit(True).alias("is_last")
    )
    ordered_df = with_running(
        accepted_df.drop("is_last").join(latest_seqs.drop(table.key), "seq", "left"),
        [table.key],
        ["seq"],
        previous=running_max_before(
            F.expr(f"struct(seq, {_values_struct_expr(table)} AS row)")
        ),
    )
    ordered_df = ordered_df.withColumns(
        {
            "is_known": F.expr("is_known OR previous IS NOT NULL"),
            "is_same": F.expr(
                f"IF(previous IS NULL, is_same, previous.row <=> {_values_struct_expr(table)})"
            ),
        }
    )
    return ordered_df.drop("previous").unionByName(changes.filter("reason IS NOT NULL"))


def _get_max_upserted_keys(
    db: Database, staged_upserts: Mapping[str, Change]
) -> dict[str, int]:
    """Return the max key in each table's staged upsert, omitting empty upserts."""
    keys_df = union_all(
        db.staged_rows(change).selectExpr(
            f"'{name}' AS name", f"{TABLES[name].key} AS key"
        )
        for name, change in staged_upserts.items()
    )
    return dict(keys_df.groupBy("name").max("key").collect())


def _build_outcomes(table: Table, validated_df: DataFrame, sender: str) -> DataFrame:
    return validated_df.select(
        F.lit(sender).alias("sender"),
        F.lit(table.name).alias("table_name"),
        "seq",
        F.col(table.key).alias("row_key"),
        "status",
        "reason",
        refused_row(table.all_fields).alias("refused_row"),
    )


def _values_struct_expr(table: Table) -> str:
    return f"struct({', '.join(field.name for field in table.fields)})"
