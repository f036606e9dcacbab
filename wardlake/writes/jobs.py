"""Write jobs: one per procedure, plus one that applies the whole request log.

All jobs publish to ``database_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Returned DataFrames are read from the published database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.quality import reconcile_room_flags
from wardlake.reports import specialty_by_name
from wardlake.schema import TABLES
from wardlake.sources import Database, Extract
from wardlake.writes import requests
from wardlake.writes.deliveries import open_synced_database
from wardlake.writes.outcomes import CONSTRAINT_VIOLATION, IS_ACCEPTED, read_outcomes
from wardlake.writes.procedures import apply_calls
from wardlake.writes.rooms import stage_occupied_rooms


def apply_procedure_calls(
    spark: SparkSession, extract_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Apply all logged procedure calls in order; return each call's status and new id."""
    db = _apply_procedures(spark, extract_dir, database_dir, *requests.PROCEDURES)
    return read_outcomes(db, requests.PROCEDURES).select(
        "seq", "operacion", "status", "new_id"
    )


def register_specialties(
    spark: SparkSession, extract_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Insert the requested specialties, allowing duplicate names; return the updated table.

    ``seq`` identifies the call that inserted a row and is null for pre-existing rows.
    """
    db = _apply_procedures(
        spark, extract_dir, database_dir, requests.REGISTER_SPECIALTY
    )
    return _with_insert_seq(db, db["especialidad"], requests.REGISTER_SPECIALTY)


def insert_specialties(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    name: str = "Neurología",
) -> DataFrame:
    """Insert the requested specialties, then look up ``name`` across existing and new rows."""
    db = _apply_procedures(spark, extract_dir, database_dir, requests.INSERT_SPECIALTY)
    return _with_insert_seq(
        db, specialty_by_name(spark, db, name), requests.INSERT_SPECIALTY
    )


def add_payment_methods(
    spark: SparkSession, extract_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Insert the requested payment methods, allowing duplicate names; return the updated table."""
    db = _apply_procedures(
        spark, extract_dir, database_dir, requests.ADD_PAYMENT_METHOD
    )
    return _with_insert_seq(db, db["metodopago"], requests.ADD_PAYMENT_METHOD)


def assign_contacts(
    spark: SparkSession, extract_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Link people to contacts for a date range; return each call with the link it inserted."""
    db = _apply_procedures(spark, extract_dir, database_dir, requests.ASSIGN_CONTACT)
    return _join_calls_to_stored_rows(db, requests.ASSIGN_CONTACT)


def record_exam_results(
    spark: SparkSession, extract_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Insert results for existing people and exam types; return each call with its inserted row."""
    db = _apply_procedures(spark, extract_dir, database_dir, requests.RECORD_EXAM)
    return _join_calls_to_stored_rows(db, requests.RECORD_EXAM)


def admit_patients(
    spark: SparkSession, extract_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Open stays without checking room availability, and mark the rooms as occupied.

    Returns each call with the stay it inserted. Rooms and patients can be double-booked.
    """
    db = _apply_procedures(spark, extract_dir, database_dir, requests.ADMIT)
    return _join_calls_to_stored_rows(db, requests.ADMIT)


def admit_if_room_available(
    spark: SparkSession, extract_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Assign each available room to its first valid call; return every call's room and outcome.

    A call with an invalid patient, doctor or date leaves the room available for the next call.
    """
    db = _apply_procedures(
        spark, extract_dir, database_dir, requests.ADMIT_IF_AVAILABLE
    )
    calls = _join_calls_to_stored_rows(
        db, requests.ADMIT_IF_AVAILABLE, always=["id_habitacion"]
    )
    return calls.select(
        "seq", "id_habitacion", "status", "id_hospitalizacion", "fechaingreso"
    )


def reassign_shifts(
    spark: SparkSession, extract_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Set each doctor's shift from their latest valid call; return all doctors with call counts."""
    db = _apply_procedures(spark, extract_dir, database_dir, requests.ASSIGN_SHIFT)
    call_counts = (
        read_outcomes(db, [requests.ASSIGN_SHIFT])
        .groupBy(F.expr("id_medico AS id_personalmedico"))
        .agg(
            F.expr(f"count_if({IS_ACCEPTED}) AS accepted_calls"),
            F.expr(f"count_if(status = '{CONSTRAINT_VIOLATION}') AS rejected_calls"),
        )
    )
    doctors = db["personalmedico"].join(call_counts, "id_personalmedico", "left")
    return doctors.fillna(0, ["accepted_calls", "rejected_calls"])


def mark_rooms_occupied(
    spark: SparkSession, extract_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Mark the rooms of valid unconditional admissions as occupied, without inserting the stays.

    Returns all rooms; ``changed`` flags those whose availability now differs from the extract.
    """
    extract = Extract(spark, extract_dir)
    db = open_synced_database(extract, database_dir)
    admissions = requests.validate(
        db, extract.requests(), requests.get_target(requests.ADMIT)
    )
    db.publish([stage_occupied_rooms(db, admissions.filter("reason IS NULL"))])

    original_flags = extract["habitacion"].selectExpr(
        "id_habitacion", "disponible AS before"
    )
    rooms = db["habitacion"].join(original_flags, "id_habitacion", "left")
    return rooms.withColumn(
        "changed", F.expr("disponible IS DISTINCT FROM before")
    ).drop("before")


def repair_room_flags(
    spark: SparkSession, extract_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Mark each room as available if and only if it has no open stay; return the room table.

    A discharge only releases the room it empties; this job fixes flags that were already wrong.
    """
    db = open_synced_database(Extract(spark, extract_dir), database_dir)
    mismatched_df = reconcile_room_flags(spark, db)
    repaired_df = mismatched_df.selectExpr(
        "id_habitacion", "numero", "open_stays = 0 AS disponible"
    )
    db.publish([db.stage_upsert("habitacion", repaired_df, ["id_habitacion"])])
    return db["habitacion"]


def _apply_procedures(
    spark: SparkSession, extract_dir: str, database_dir: str | None, *procedures: str
) -> Database:
    extract = Extract(spark, extract_dir)
    db = open_synced_database(extract, database_dir)
    apply_calls(db, extract.requests(), procedures)
    return db


def _with_insert_seq(db: Database, df: DataFrame, procedure: str) -> DataFrame:
    key = TABLES[requests.get_target(procedure).table].key
    accepted_calls = read_outcomes(db, [procedure]).filter(IS_ACCEPTED)
    return df.join(accepted_calls.selectExpr(f"new_id AS {key}", "seq"), key, "left")


def _join_calls_to_stored_rows(
    db: Database, procedure: str, always: Sequence[str] = ()
) -> DataFrame:
    """Return a procedure's calls with the values written; rejected calls keep only ``always`` fields."""
    target = requests.get_target(procedure)
    value_columns = [
        F.when(
            F.expr("true" if f.name in always else IS_ACCEPTED), target.value(f)
        ).alias(f.name)
        for f in target.fields
    ]
    new_id = F.expr(f"new_id AS {TABLES[target.table].key}")
    return read_outcomes(db, [procedure]).select(
        "seq", "status", new_id, *value_columns
    )
