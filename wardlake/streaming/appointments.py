"""Incrementally maintain latest appointments and revenue from booking and charge streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.money import TOTAL_TYPE
from wardlake.operators.joins import skew_aware_join, rows_at_maximum
from wardlake.operators.scratch import materialize
from wardlake.schema import TABLES
from wardlake.sources import Change, Database
from wardlake.streaming.job import AVAILABLE_NOW, Pace, StreamJob

LATEST_TABLE = "latest_appointments"
LATEST_SCHEMA = TABLES["cita"].ddl

REVENUE_TABLE = "revenue_by_method"
REVENUE_SCHEMA = f"metodopago string, charges bigint, totalrecaudado {TOTAL_TYPE}"


def stream_latest_appointments(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each patient's latest appointments, including ties, regardless of arrival order."""
    job = StreamJob(spark, LATEST_TABLE, extract_dir, database_dir, pace)
    db = job.run(
        job.follow("cita").dropna(subset=["id_persona", "fechahora"]), _stage_latest
    )
    return db.read(LATEST_TABLE, LATEST_SCHEMA)


def stream_revenue_by_method(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the count and sum of charges per payment method name.

    With one row per method, the totals fit in Spark's state store. Each micro-batch joins all totals
    to the method names and overwrites the table, so a late-registered method gets its earlier charges.
    """
    job = StreamJob(spark, REVENUE_TABLE, extract_dir, database_dir, pace)
    by_method = job.follow("detallecita").groupBy("id_metodopago")
    totals = by_method.agg(F.count("*").alias("charges"), F.sum("pago").alias("paid"))
    db = job.run(totals, _stage_revenue, ["metodopago"], "complete")
    return db.read(REVENUE_TABLE, REVENUE_SCHEMA)


def _stage_latest(db: Database, bookings: DataFrame) -> list[Change]:
    """Merge the micro-batch with its patients' stored rows and upsert the latest appointments.

    Bookings are spread across all patients, so the upsert is written as a delta on top of the table
    and compacted periodically. This avoids rewriting rows for other patients.
    """
    batch_latest = materialize(rows_at_maximum(bookings, "id_persona", "fechahora"))
    if not db.has(LATEST_TABLE):
        return [db.stage_replace(LATEST_TABLE, batch_latest)]
    patient_ids = batch_latest.select("id_persona").distinct()
    existing = materialize(
        skew_aware_join(db.read(LATEST_TABLE), patient_ids, ["id_persona"], "left_semi")
    )
    candidates = batch_latest.unionByName(
        existing.join(batch_latest, "id_cita", "left_anti")
    )
    latest = rows_at_maximum(candidates, "id_persona", "fechahora")
    return [db.stage_upsert(LATEST_TABLE, latest, ["id_persona"])]


def _stage_revenue(db: Database, totals: DataFrame) -> list[Change]:
    by_method_name = totals.join(db.names("metodopago"), "id_metodopago").groupBy(
        "metodopago"
    )
    revenue = by_method_name.agg(
        F.sum("charges").alias("charges"),
        F.sum("paid").cast(TOTAL_TYPE).alias("totalrecaudado"),
    )
    return [db.stage_replace(REVENUE_TABLE, revenue)]
