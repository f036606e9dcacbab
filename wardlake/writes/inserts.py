"""Insert rows into any of the 22 tables, generating ids and enforcing all declared constraints.

The result is equivalent to inserting the rows sequentially, parent tables first and each table in
``source_key`` order, with every row succeeding or failing independently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import empty, union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.key_sets import KeySet, build_key_bitmaps
from wardlake.operators.scratch import COMPACT_CODEC, scratch_scope
from wardlake.quality.conversion import conform_to_schema, cast_to_exact_bigint
from wardlake.quality.rules import REPEATED, to_storage_format
from wardlake.schema import TABLES, Table, group_by_dependency_level
from wardlake.session import run_concurrently
from wardlake.sources import Change, Database
from wardlake.sources.store import Part
from wardlake.writes.keys import (
    get_max_keys,
    build_max_key_metadata,
    with_ids_by_key_rank,
)
from wardlake.writes.masters import resolve_master_ids
from wardlake.writes.outcomes import CONSTRAINT_VIOLATION, override_status
from wardlake.writes.rooms import stage_occupied_rooms
from wardlake.writes.row_checks import (
    DUPLICATE_VALUE,
    INSERTED,
    refused_row,
    with_validation_status,
)

INSERT_OUTCOMES_TABLE = "insert_outcomes"
INSERT_OUTCOMES_SCHEMA = """sender string, table_name string, source_key bigint, status string,
    reason string, new_id bigint, refused_row string"""


@scratch_scope()
def insert_rows(
    db: Database, new_rows: Mapping[str, DataFrame], sender: str = ""
) -> DataFrame:
    """Insert rows by table name, publish all tables atomically, and return the sender's outcomes.

    Each row has its table's columns except the primary key; missing columns default to null. It
    also has a ``source_key`` that is unique per ``sender`` and table. This key orders the rows and
    makes the insert idempotent: keys processed by an earlier call are skipped. Foreign keys refer
    to stored ids, including those generated by this call. Rooms of new stays become unavailable.

    Values may be typed or strings. A malformed or oversized value causes its row to be rejected.
    Each outcome has the row's ``status`` and either its ``new_id``, or the rejection ``reason``
    and the ``refused_row`` as JSON.
    """
    dependency_levels = group_by_dependency_level(new_rows)
    if not dependency_levels:
        return empty(db.spark, INSERT_OUTCOMES_SCHEMA)
    sender_filter = F.col("sender") == sender
    previous_outcomes = db.read(INSERT_OUTCOMES_TABLE, INSERT_OUTCOMES_SCHEMA).filter(
        sender_filter
    )
    max_keys = get_max_keys(db, new_rows)
    changes: dict[str, Change] = {}

    def read_with_staged(name: str) -> DataFrame:
        return db.read_with(changes[name]) if name in changes else db[name]

    def insert_table(table: Table) -> list[Part]:
        """Write the rows together with their outcomes, so a single pass assigns ids for both."""
        df = new_rows[table.name]
        df = conform_to_schema(df, table.fields, cast_to_exact_bigint(df, "source_key"))
        df = resolve_master_ids(db, df, table.references_to("persona"))
        processed_df = previous_outcomes.filter(F.col("table_name") == table.name)
        df = KeySet(processed_df.select("source_key")).outside(df, "source_key")
        validated_df = _validate_inserts(db, df, table, read_with_staged)
        validated_df, new_max_key = with_ids_by_key_rank(
            validated_df, max_keys[table.name], "source_key", "reason IS NULL"
        )
        output_df = validated_df.withColumns(
            {
                table.key: F.col("new_id"),
                "sender": F.lit(sender),
                "table_name": F.lit(table.name),
                "refused_row": refused_row(table.fields),
                "good": F.isnull("reason"),
            }
        )
        output_df = to_storage_format(
            output_df, table, *previous_outcomes.columns, "good"
        )
        parts_by_validity = db.write_split(table.name, output_df, "good")
        valid_parts = [parts_by_validity["true"]] if "true" in parts_by_validity else []
        metadata = build_max_key_metadata({table.name: new_max_key})
        changes[table.name] = Change(table.name, table.ddl, valid_parts, notes=metadata)
        return list(parts_by_validity.values())

    outcome_parts = []
    for tables in dependency_levels:
        outcome_parts += sum(run_concurrently(db.spark, insert_table, tables), [])
    if not outcome_parts:
        return previous_outcomes
    staged_outcomes = db.stage_append(
        INSERT_OUTCOMES_TABLE,
        db.scan(INSERT_OUTCOMES_SCHEMA, outcome_parts),
        COMPACT_CODEC,
    )
    _require_unique_source_keys(db.staged_rows(staged_outcomes))
    table_changes = list(changes.values())
    if staged_stays := changes.get("hospitalizacion"):
        table_changes.append(
            stage_occupied_rooms(
                db, db.staged_rows(staged_stays), read_with_staged("habitacion")
            )
        )
    db.publish([staged_outcomes, *table_changes])
    return db.read(INSERT_OUTCOMES_TABLE).filter(sender_filter)


def _validate_inserts(
    db: Database, df: DataFrame, table: Table, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Add ``status`` and ``reason``. Row-level violations rank first, foreign key violations last."""

    def get_parent_keys(parent: str) -> KeySet:
        return KeySet(db.without_copies(read_table(parent).select(TABLES[parent].key)))

    validated_df = with_validation_status(df, table.fields, get_parent_keys)
    for column in table.unique_columns:
        candidates = validated_df.filter(f"status = '{INSERTED}'").select(
            column, "source_key"
        )
        value_owners = (
            union_all(
                [candidates, read_table(table.name).selectExpr(column, "true AS held")]
            )
            .groupBy(column)
            .agg(F.max("held").alias("held"), F.min("source_key").alias("first_claim"))
        )
        validated_df = override_status(
            skew_aware_join(validated_df, value_owners, [column]),
            f"status <> '{CONSTRAINT_VIOLATION}' AND (held OR source_key > first_claim)",
            DUPLICATE_VALUE,
            f"'{REPEATED} {column}'",
        ).drop("held", "first_claim")
    return validated_df


def _require_unique_source_keys(outcomes_df: DataFrame) -> None:
    if (
        build_key_bitmaps(outcomes_df, "source_key", "table_name")
        .filter("word IS NULL OR repeats <> 0")
        .isEmpty()
    ):
        return
    key_counts = outcomes_df.groupBy("table_name", "source_key").count()
    if violation := key_counts.filter("count > 1 OR source_key IS NULL").first():
        raise ValueError(
            f"{violation['count']} new {violation.table_name} rows have source_key {violation[1]}"
        )
