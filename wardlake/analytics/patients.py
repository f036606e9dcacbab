"""Patient-level views: profile, medical history and appointment reminders."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import (
    resolve_now,
    date_literal,
    is_unexpired,
    timestamp_literal,
)
from wardlake.functions.money import cast_total
from wardlake.metrics.rollups import charges_with_prescriptions
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.ordered import running_sum_before, with_running
from wardlake.schema import BOOKED
from wardlake.sources import Source, Tables, open_tables


def patient_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each person's appointments, payments, prescriptions, stays, exams and contacts.

    Each source is pre-aggregated to one row per person, so the joins share the same partitioning
    and do not fan out.
    """
    db = open_tables(spark, source)
    stays_by_person = db["hospitalizacion"].groupBy(F.expr("id_paciente AS id_persona"))
    summaries = [
        _aggregate_appointments(db),
        stays_by_person.agg(
            F.expr("count(*) AS stays"),
            F.expr("bool_or(fechaalta IS NULL) AS admitted"),
        ),
        db.exam_results().groupBy("id_persona").agg(F.expr("count(*) AS exams")),
        db["personacontacto"].groupBy("id_persona").agg(F.expr("true AS has_contact")),
    ]
    people = db["persona"].select("id_persona")
    return (
        reduce(lambda acc, df: acc.join(df, "id_persona", "left"), summaries, people)
        .fillna(0, ["appointments", "prescriptions", "stays", "exams"])
        .fillna(False, ["admitted", "has_contact"])
        .withColumn("total_paid", cast_total("total_paid"))
    )


def patient_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's filed charges, numbered chronologically, with a running payment total.

    Entries with a null timestamp are numbered last. ``misfiled`` flags entries whose appointment
    belongs to a different person, and is null if the appointment's patient is unknown.
    """
    db = open_tables(spark, source)
    appointments = db["cita"].selectExpr(
        "id_cita", "fechahora", "id_persona AS patient"
    )
    entries = (
        db.filed_charges()
        .join(appointments, "id_cita", "left")
        .selectExpr(
            "id_detallecita",
            "id_persona",
            "fechahora",
            "motivo",
            "pago",
            "patient <> id_persona AS misfiled",
            "fechahora IS NULL AS undated",
        )
    )
    history = with_running(
        entries,
        keys=["id_persona"],
        order=["undated", "fechahora", "id_detallecita"],
        earlier=running_sum_before(F.lit(1)),
        paid_before=running_sum_before("pago"),
    )
    return history.select(
        "id_detallecita",
        "id_persona",
        F.expr("earlier + 1 AS entry_number"),
        "fechahora",
        "motivo",
        "pago",
        cast_total(F.expr("paid_before + nvl(pago, 0)")).alias("running_paid"),
        "misfiled",
    )


def appointment_reminders(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return upcoming booked appointments with each patient's latest currently valid contact.

    Patients without a valid contact are included, with null contact columns.
    """
    now = resolve_now(now)
    db = open_tables(spark, source)
    latest_contact_expr = (
        "max(struct(fechainicio, id_personacontacto, id_contacto, numero)) AS link"
    )
    contacts = (
        db.contact_links()
        .filter("numero IS NOT NULL")
        .filter(
            (F.col("fechainicio") <= date_literal(now))
            & is_unexpired(F.col("fechafin"), now)
        )
        .groupBy("id_persona")
        .agg(F.expr(latest_contact_expr))
    )
    appointments = get_upcoming_appointments(db, now).filter("id_persona IS NOT NULL")
    reminders = skew_aware_join(appointments, contacts, ["id_persona"])
    return reminders.select(
        "id_cita", "id_persona", "fechahora", "link.id_contacto", "link.numero"
    )


def get_upcoming_appointments(db: Tables, now: datetime) -> DataFrame:
    """Return appointments with booked status that are scheduled after ``now``."""
    return db["cita"].filter(
        (F.col("estado") == BOOKED) & (F.col("fechahora") > timestamp_literal(now))
    )


def _aggregate_appointments(db: Tables) -> DataFrame:
    appointment_totals = (
        charges_with_prescriptions(db)
        .groupBy("id_cita")
        .agg(F.expr("sum(pago) AS paid"), F.expr("sum(prescriptions) AS prescriptions"))
    )
    return (
        db["cita"]
        .join(appointment_totals, "id_cita", "left")
        .groupBy("id_persona")
        .agg(
            F.expr("count(*) AS appointments"),
            F.expr("max(fechahora) AS latest_appointment"),
            F.expr("sum(paid) AS total_paid"),
            F.expr("sum(prescriptions) AS prescriptions"),
        )
    )
