"""An incrementally maintained table of payment totals per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.money import TOTAL_TYPE
from wardlake.metrics.rollups import payments_by_person
from wardlake.schema import TABLES
from wardlake.sources import Database, Extract
from wardlake.sources.store import Part
from wardlake.writes.batches import append_batches
from wardlake.writes.deliveries import open_synced_database
from wardlake.writes.requests import INSERT_CHARGES

PERSON_TOTALS_TABLE = "person_totals"
PROCESSED_VERSION_KEY = "person_totals.version"


def refresh_person_totals(
    spark: SparkSession, extract_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Store each person's payment total, append the logged charges, and merge them into the totals.

    ``change`` indicates how each person's row differs from the initial full aggregation.
    """
    extract = Extract(spark, extract_dir)
    db = open_synced_database(extract, database_dir)
    update_person_totals(db)
    append_batches(db, extract.requests(), [INSERT_CHARGES])
    update_person_totals(db)
    change_expr = """CASE first_charges
        WHEN 0 THEN 'inserted' WHEN charges THEN 'unchanged' ELSE 'updated'
    END AS change"""
    return db.read(PERSON_TOTALS_TABLE).selectExpr(
        "id_persona", "charges", "total", change_expr
    )


def update_person_totals(db: Database) -> None:
    """Aggregate all charges on the first run, and only newly appended charges on later runs.

    The last processed version is published atomically with the totals, so each charge is merged
    exactly once, regardless of its id. Any change other than an append, such as a patient merge,
    triggers a full recompute.
    """
    processed_version = db.notes.get(PROCESSED_VERSION_KEY)
    appended_parts = [
        processed_version and db.appended_since(table, processed_version)
        for table in ("detallecita", "cita")
    ]
    if None in appended_parts:
        change = db.stage_replace(PERSON_TOTALS_TABLE, _recompute_totals(db))
    elif any(appended_parts):
        increments = _aggregate_charges(
            db, _get_incremental_charges(db, *appended_parts)
        ).selectExpr("*", "0L AS first_charges")
        change = db.stage_increments(PERSON_TOTALS_TABLE, increments, ["id_persona"])
    else:
        return
    db.publish([change], {PROCESSED_VERSION_KEY: db.version})


def _get_incremental_charges(
    db: Database, charge_parts: list[Part], appointment_parts: list[Part]
) -> DataFrame:
    """Return newly appended charges, plus existing charges whose appointment arrived late."""
    new_charges = db.scan(TABLES["detallecita"].ddl, charge_parts)
    new_appointments = db.scan("id_cita bigint", appointment_parts)
    new_appointment_charges = db["detallecita"].join(
        new_appointments, "id_cita", "left_semi"
    )
    return new_charges.join(new_appointments, "id_cita", "left_anti").unionByName(
        new_appointment_charges
    )


def _recompute_totals(db: Database) -> DataFrame:
    totals = _aggregate_charges(db, db["detallecita"])
    if not db.has(PERSON_TOTALS_TABLE):
        return totals.withColumn("first_charges", F.col("charges"))
    initial_counts = db.read(PERSON_TOTALS_TABLE).select("id_persona", "first_charges")
    return totals.join(initial_counts, "id_persona", "left").fillna(
        {"first_charges": 0}
    )


def _aggregate_charges(db: Database, charges: DataFrame) -> DataFrame:
    return payments_by_person(db, charges).selectExpr(
        "id_persona", "payments AS charges", f"CAST(paid AS {TOTAL_TYPE}) AS total"
    )
