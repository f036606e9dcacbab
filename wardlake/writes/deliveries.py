"""Incrementally ingest the part files added to an extract since the database was created on it.

The source system is unaware of ids the database has generated in the meantime, so an incoming key
may collide with one. Such a row gets a new id, which is recorded in ``renumbered_keys`` and
propagated to incoming child rows. Otherwise rows are ingested as is, like the initial extract,
except that rows with a null or duplicate key go to ``<table>_rejected``. Exact duplicates are
deduplicated. References to a person who has since been merged resolve to the master record.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.scratch import materialize, scratch_scope
from wardlake.quality.rules import MISSING, REPEATED, Rule, describe_violations
from wardlake.schema import TABLES, Table, rejected_table_name
from wardlake.sources import Database, Extract
from wardlake.sources.database import KNOWN_PARTS
from wardlake.sources.extract import TABLE_FILES, file_of
from wardlake.writes.keys import (
    get_max_keys,
    build_max_key_metadata,
    with_sequential_ids,
)
from wardlake.writes.masters import resolve_master_ids

RENUMBERED_KEYS_TABLE = "renumbered_keys"
RENUMBERED_KEYS_SCHEMA = "table_name string, delivered_key bigint, new_id bigint"


def open_synced_database(
    extract: Extract, folder: str | None = None, files: Iterable[str] = TABLE_FILES
) -> Database:
    """Open or create a database on an extract and ingest any new parts of the given ``files``."""
    db = Database.over(extract, folder)
    if folder and KNOWN_PARTS in db.notes:
        known = db.listing(KNOWN_PARTS)
        new = {file: sorted({*extract.parts(file)} - {*known[file]}) for file in files}
        if any(new.values()):
            _ingest_delivery(db, extract.folder, known, new)
    return db


@scratch_scope()
def _ingest_delivery(db: Database, folder: str, known: dict, new: dict) -> None:
    previous = Extract(db.spark, folder, known)
    delivery = Extract(db.spark, folder, new)
    tables = [table for table in TABLES.values() if new.get(file_of(table.name))]
    table_names = [table.name for table in tables]
    stored_max_keys = get_max_keys(db, table_names)
    delivered_max_keys = get_max_keys(delivery, table_names)
    key_mappings = [db.read(RENUMBERED_KEYS_TABLE, RENUMBERED_KEYS_SCHEMA)]
    changes = []
    for table in sorted(tables, key=attrgetter("depth")):
        name, key = table.name, table.key
        df = _remap_foreign_keys(
            _get_new_rows(previous, delivery, table), table, union_all(key_mappings)
        )
        df = resolve_master_ids(db, df, table.references_to("persona"))
        colliding_keys = (
            db[name]
            .join(df, key, "left_semi")
            .selectExpr(key, "true AS taken")
            .distinct()
        )
        max_key = max(stored_max_keys[name], delivered_max_keys[name])
        df = skew_aware_join(df, colliding_keys, [key])
        df, max_key = with_sequential_ids(df, max_key, key, "taken AND reason IS NULL")

        valid_df = df.filter("reason IS NULL").withColumn(
            key, F.coalesce("new_id", key)
        )
        rejected_df = df.filter("reason IS NOT NULL").select(*table.columns, "reason")
        append_change = db.stage_append(name, valid_df.select(*table.columns))
        changes.append(
            replace(append_change, notes=build_max_key_metadata({name: max_key}))
        )
        changes.append(db.stage_append(rejected_table_name(name), rejected_df))
        key_mapping = df.selectExpr(
            f"'{name}' AS table_name", f"{key} AS delivered_key", "new_id"
        )
        key_mappings.append(key_mapping.filter("new_id IS NOT NULL"))

    changes.append(db.stage_append(RENUMBERED_KEYS_TABLE, union_all(key_mappings[1:])))
    listing = {file: [*parts, *new.get(file, [])] for file, parts in known.items()}
    db.publish(changes, {KNOWN_PARTS: db.stage_listing(listing)})


def _get_new_rows(previous: Extract, delivery: Extract, table: Table) -> DataFrame:
    """Return rows not delivered before, with a ``reason`` if their key is null or duplicated."""
    key, incoming_df = table.key, delivery[table.name]
    existing_df = (
        previous[table.name]
        .join(incoming_df, key, "left_semi")
        .withColumn("old", F.lit(True))
    )
    distinct_df = materialize(
        union_all([incoming_df, existing_df])
        .groupBy(*table.columns)
        .agg(F.max("old").alias("old"))
    )
    key_counts = distinct_df.groupBy(key).agg(F.count("*").alias("holders"))
    reason = describe_violations(
        [Rule(MISSING, key, f"{key} IS NULL"), Rule(REPEATED, key, "holders > 1")]
    )
    return skew_aware_join(
        distinct_df.filter("old IS NULL"), key_counts, [key]
    ).withColumn("reason", reason)


def _remap_foreign_keys(
    df: DataFrame, table: Table, key_mapping: DataFrame
) -> DataFrame:
    for field in table.foreign_keys:
        parent_mapping = key_mapping.filter(F.col("table_name") == field.parent).drop(
            "table_name"
        )
        df = skew_aware_join(df, parent_mapping, {field.name: "delivered_key"})
        df = df.withColumn(field.name, F.coalesce("new_id", field.name)).drop("new_id")
    return df
