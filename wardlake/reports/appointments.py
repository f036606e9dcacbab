"""Reports on appointments and their charges.

Sorted reports use id as a secondary sort key, so Spark can split a skewed timestamp across tasks.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import resolve_now, timestamp_literal
from wardlake.functions.money import TOTAL_TYPE
from wardlake.operators.joins import rows_at_maximum
from wardlake.reports.people import FULL_NAME, doctor_names, patient_names
from wardlake.reports.views import sql_view
from wardlake.sources import Source, Tables, open_tables


def latest_appointment_per_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's latest appointment with its doctor and status, newest first.

    Ties are all kept, and future and cancelled appointments are included. If the latest appointment
    has no matching doctor, it is dropped with no fallback to an earlier one.
    """
    db = open_tables(spark, source)
    return (
        rows_at_maximum(db["cita"], "id_persona", "fechahora")
        .join(doctor_names(db), "id_medico")
        .join(db["persona"], "id_persona")
        .orderBy(F.desc("fechahora"), "id_cita")
        .selectExpr(
            "nombre AS paciente",
            "apellidopaterno",
            "fechahora AS fechacita",
            "medico",
            "estado",
        )
    )


def most_recent_patients(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the ``top`` most recent of patients' latest visits, with patient and doctor full names.

    ``totalcitas`` counts the appointments with that doctor at that time, not the patient's lifetime
    total. Ties are broken by lowest patient id, then lowest doctor id.
    """
    db = open_tables(spark, source)
    return (
        rows_at_maximum(db["cita"], "id_persona", "fechahora")
        .groupBy("id_persona", "id_medico")
        .agg(
            F.max("fechahora").alias("fechaultimacita"),
            F.count("*").alias("totalcitas"),
        )
        .join(doctor_names(db, FULL_NAME), "id_medico")
        .join(patient_names(db, FULL_NAME), "id_persona")
        .orderBy(F.desc("fechaultimacita"), "id_persona", "id_medico")
        .limit(top)
        .select("paciente", "fechaultimacita", "medico", "totalcitas")
    )


def upcoming_appointments(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return appointments of any status after ``now`` with the patient's name, earliest first."""
    now = resolve_now(now)
    db = open_tables(spark, source)
    upcoming_df = db["cita"].filter(F.col("fechahora") > timestamp_literal(now))
    with_patient_df = upcoming_df.join(db["persona"], "id_persona")
    return with_patient_df.orderBy("fechahora", "id_cita").select("nombre", "fechahora")


@sql_view("VistaResumenCitas")
def appointment_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments with patient and doctor names, and register ``VistaResumenCitas``."""
    return _appointments_with_names(open_tables(spark, source)).selectExpr(
        "id_cita",
        "paciente",
        "id_medico AS id_personalmedico",
        "medico",
        "fechahora",
        "estado",
    )


def appointment_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return each charge with its patient, doctor, visit reason and payment."""
    db = open_tables(spark, source)
    # Join charges last so that their long reason strings are shuffled only once.
    charges_df = db["detallecita"].join(_appointments_with_names(db), "id_cita")
    return charges_df.select("paciente", "medico", "motivo", "pago")


def revenue_by_payment_method(spark: SparkSession, source: Source) -> DataFrame:
    """Sum revenue by payment method name, including cancelled appointments."""
    db = open_tables(spark, source)
    return (
        db["detallecita"]
        .join(db.names("metodopago"), "id_metodopago")
        .groupBy("metodopago")
        .agg(F.sum("pago").cast(TOTAL_TYPE).alias("totalrecaudado"))
    )


def _appointments_with_names(db: Tables) -> DataFrame:
    return (
        db["cita"]
        .join(doctor_names(db), "id_medico")
        .join(patient_names(db), "id_persona")
    )
