"""Data retention: delete cancelled appointments and inactive people."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import resolve_now, timestamp_literal
from wardlake.operators.frames import union_all
from wardlake.plans.load import load_valid_rows
from wardlake.schema import CANCELLED
from wardlake.sources import Database, Source
from wardlake.writes.deletes import delete_rows

INACTIVE_DAYS = 365


def delete_from_any_table(
    spark: SparkSession,
    source: Source,
    database_dir: str | None = None,
    inactive_days: int = INACTIVE_DAYS,
    now: datetime | None = None,
) -> DataFrame:
    """Load the valid rows, then delete cancelled appointments and inactive people.

    Statement 1 deletes cancelled appointments, but rejects the delete for those with charges.
    Statement 2 deletes everyone who is not a doctor and has had no appointment for
    ``inactive_days``, cascading to dependent rows. Returns every rejected or deleted row.
    Rerunning on the same day is a no-op.
    """
    return apply_retention(
        load_valid_rows(spark, source, database_dir), inactive_days, now
    )


def apply_retention(
    db: Database, inactive_days: int = INACTIVE_DAYS, now: datetime | None = None
) -> DataFrame:
    """Run both retention deletes on a loaded database, and return outcomes by ``statement``."""
    today = resolve_now(now).date()
    cutoff = datetime.combine(today - timedelta(days=inactive_days), time())
    is_cancelled = F.col("estado") == CANCELLED
    cancelled_outcomes = delete_rows(
        db, "cita", is_cancelled, statement=f"cancelled by {today}"
    )

    recent_appointments = db["cita"].filter(
        F.col("fechahora") >= timestamp_literal(cutoff)
    )
    retained_keys = union_all(
        df.select("id_persona") for df in (recent_appointments, db["personalmedico"])
    )
    inactive_keys = db.keys("persona").join(
        retained_keys.distinct(), "id_persona", "left_anti"
    )
    inactive_outcomes = delete_rows(
        db, "persona", inactive_keys, cascade=True, statement=f"inactive since {cutoff}"
    )
    return union_all(
        outcomes.selectExpr(f"{number} AS statement", "table_name", "row_key", "status")
        for number, outcomes in enumerate([cancelled_outcomes, inactive_outcomes], 1)
    )
