"""The table that records the outcome of every write request.

It is published atomically with the rows the requests wrote, so it serves as both the audit trail
and the quarantine for rejected requests. An index of its ``seq`` values prevents a request from
being applied twice.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.scratch import materialize
from wardlake.schema import TABLES
from wardlake.sources import Change, Database, RangedTable
from wardlake.sources.extract import conform_to_request_schema
from wardlake.writes.keys import build_max_key_metadata, with_new_ids
from wardlake.writes.masters import resolve_master_ids
from wardlake.writes.requests import WriteTarget

REQUEST_OUTCOMES_TABLE = "request_outcomes"
PROCESSED_REQUESTS = RangedTable("decided_requests", "seq bigint", ["seq"])

ACCEPTED = "accepted"
CONSTRAINT_VIOLATION = "constraint_violation"
ROOM_UNAVAILABLE = "room_unavailable"
NO_OP = "no_op"
BATCH_FAILED = "batch_failed"
ARRIVED_LATE = "arrived_late"

IS_ACCEPTED = f"status = '{ACCEPTED}'"


def read_outcomes(db: Database, operations: Collection[str]) -> DataFrame:
    """Return processed requests for ``operations``, with ``status``, ``reason`` and ``new_id``."""
    return db.read(REQUEST_OUTCOMES_TABLE).filter(F.col("operacion").isin(*operations))


def get_pending_requests(
    db: Database, requests: DataFrame, operations: Collection[str]
) -> DataFrame | None:
    """Return the deduplicated requests for ``operations`` that have no outcome yet.

    Returns None if earlier runs have already processed all of them. References to a person who
    has since been merged resolve to the master record.
    """
    requests = conform_to_request_schema(requests).filter(
        F.col("operacion").isin(*operations)
    )
    requests = resolve_master_ids(db, requests, ["id_persona"])
    if not db.has(REQUEST_OUTCOMES_TABLE):
        return requests.distinct()
    pending_df = materialize(PROCESSED_REQUESTS.unseen(db, requests))
    return None if pending_df.isEmpty() else pending_df


def with_status(validated_df: DataFrame) -> DataFrame:
    """Add ``status``: accepted if ``reason`` is null, otherwise a constraint violation."""
    status_expr = f"IF(reason IS NULL, '{ACCEPTED}', '{CONSTRAINT_VIOLATION}')"
    return validated_df.withColumn("status", F.expr(status_expr))


def override_status(
    df: DataFrame, condition: str, status: str, reason: str
) -> DataFrame:
    """Override the status of matching rows. ``condition`` and ``reason`` are SQL expressions."""
    return df.withColumns(
        {
            "status": F.expr(f"IF({condition}, '{status}', status)"),
            "reason": F.expr(f"IF({condition}, {reason}, reason)"),
        }
    )


def stage_outcomes(
    db: Database, validated_df: DataFrame, targets: Sequence[WriteTarget]
) -> Change:
    """Assign ids to accepted inserts and stage all outcomes with the database version they read."""
    numbered_df = with_new_ids(db, validated_df, targets, IS_ACCEPTED)
    return db.stage_append(
        REQUEST_OUTCOMES_TABLE,
        numbered_df.selectExpr("*", f"{db.version}L AS decided_on"),
    )


def stage_progress(db: Database, outcomes: DataFrame) -> Change:
    """Stage a change that marks these requests as processed and advances their tables' max keys."""
    inserts_by_table = outcomes.filter("new_id IS NOT NULL").groupBy("table_name")
    metadata = build_max_key_metadata(
        dict(inserts_by_table.agg(F.max("new_id")).collect())
    )
    return replace(PROCESSED_REQUESTS.stage_upsert(db, outcomes), notes=metadata)


def build_insert_rows(outcomes: DataFrame, target: WriteTarget) -> DataFrame:
    """Build the rows to insert for a target's accepted requests, using its table's schema."""
    table = TABLES[target.table]
    null_exprs = [
        f"CAST(NULL AS {field.kind.spark_type}) AS {field.name}"
        for field in table.fields
        if field.name not in target.arguments
    ]
    accepted_df = outcomes.filter(target.is_addressed).filter(IS_ACCEPTED)
    insert_df = accepted_df.select(
        F.expr(f"new_id AS {table.key}"), *target.values(), *map(F.expr, null_exprs)
    )
    return insert_df.select(*table.columns)
