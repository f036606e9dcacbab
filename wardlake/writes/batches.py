"""Multi-row inserts. Rows with the same operation and ``lote`` are committed atomically."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.frames import union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.scratch import materialize, scratch_scope
from wardlake.session import run_concurrently
from wardlake.sources import Database, Extract
from wardlake.writes import outcomes
from wardlake.writes.deliveries import open_synced_database
from wardlake.writes.requests import BATCH_INSERTS, get_targets, validate

BATCH_KEY = ["operacion", "lote"]


def append_insert_batches(
    spark: SparkSession, extract_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Append the logged batches of appointments, charges, contracts and shifts.

    Returns a summary per batch: row count, invalid row count and, if committed, the range of new
    IDs. Rows that arrive after their batch was processed are rejected as 'arrived_late' and do not
    affect the summary. Rows without a ``lote`` form one batch per run.
    """
    extract = Extract(spark, extract_dir)
    db = open_synced_database(extract, database_dir)
    append_batches(db, extract.requests())
    return (
        outcomes.read_outcomes(db, BATCH_INSERTS)
        .filter(f"status <> '{outcomes.ARRIVED_LATE}'")
        .groupBy(*BATCH_KEY, "decided_on")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if(status = '{outcomes.CONSTRAINT_VIOLATION}') AS bad_rows"),
            F.expr(f"every({outcomes.IS_ACCEPTED}) AS committed"),
            F.expr("min(new_id) AS first_id"),
            F.expr("max(new_id) AS last_id"),
        )
        .drop("decided_on")
    )


@scratch_scope()
def append_batches(
    db: Database, log: DataFrame, inserts: Collection[str] = BATCH_INSERTS
) -> None:
    """Commit pending batches whose rows are all valid, and record the rest with a rejection reason.

    Foreign keys must reference rows committed before this run.
    """
    pending = outcomes.get_pending_requests(db, log, inserts)
    if pending is None:
        return
    targets = get_targets(inserts)
    validated = outcomes.with_status(
        union_all(validate(db, pending, target) for target in targets)
    )
    outcomes_df = _propagate_batch_failures(
        materialize(_reject_late_rows(db, validated, inserts))
    )
    outcomes_change = outcomes.stage_outcomes(db, outcomes_df, targets)
    staged_df = db.staged_rows(outcomes_change)
    tasks = [partial(outcomes.stage_progress, db, staged_df)]
    tasks += [
        partial(db.stage_append, t.table, outcomes.build_insert_rows(staged_df, t))
        for t in targets
    ]
    db.publish(
        [outcomes_change, *run_concurrently(db.spark, lambda task: task(), tasks)]
    )


def _reject_late_rows(
    db: Database, df: DataFrame, inserts: Collection[str]
) -> DataFrame:
    """Reject rows whose ``lote`` was already processed, since storing them would break atomicity."""
    if not db.has(outcomes.REQUEST_OUTCOMES_TABLE):
        return df
    closed_batches = (
        outcomes.read_outcomes(db, inserts)
        .selectExpr(*BATCH_KEY, "true AS closed")
        .distinct()
    )
    return outcomes.override_status(
        skew_aware_join(df, closed_batches, BATCH_KEY),
        "closed",
        outcomes.ARRIVED_LATE,
        "'arrived after its batch was decided'",
    ).drop("closed")


def _propagate_batch_failures(df: DataFrame) -> DataFrame:
    rejected_rows = df.filter(f"NOT {outcomes.IS_ACCEPTED}")
    failed_batches = rejected_rows.groupBy(*BATCH_KEY).agg(
        F.min("seq").alias("first_bad_row")
    )
    return outcomes.override_status(
        skew_aware_join(df, failed_batches, BATCH_KEY, match_nulls=True),
        f"{outcomes.IS_ACCEPTED} AND first_bad_row IS NOT NULL",
        outcomes.BATCH_FAILED,
        "format_string('row %s of the same batch is bad', first_bad_row)",
    ).drop("first_bad_row")
