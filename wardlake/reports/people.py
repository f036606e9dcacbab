"""Reports on people, their contacts and the medical staff."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import resolve_now, is_unexpired
from wardlake.reports.views import sql_view
from wardlake.sources import Source, Tables, open_tables

GIVEN_NAME = "nombre"
FULL_NAME = "concat(nombre, ' ', apellidopaterno)"


def patient_names(db: Tables, name: str = GIVEN_NAME) -> DataFrame:
    """Return a lookup from ``id_persona`` to the person's name, aliased as ``paciente``."""
    return db["persona"].selectExpr("id_persona", f"{name} AS paciente")


def doctor_names(db: Tables, name: str = GIVEN_NAME) -> DataFrame:
    """Return a lookup from ``id_medico`` to the doctor's name, aliased as ``medico``."""
    doctors_df = db.doctors("id_persona").join(db["persona"], "id_persona")
    return doctors_df.selectExpr("id_medico", f"{name} AS medico")


def specialty_by_name(
    spark: SparkSession, source: Source, name: str = "Neurología"
) -> DataFrame:
    """Return the specialties that exactly match ``name``; there may be several."""
    return open_tables(spark, source)["especialidad"].filter(F.col("nombre") == name)


def active_contracts(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return unexpired contracts with the doctor's name, specialty and salary.

    Future-dated contracts are included, and a doctor with two contracts is listed twice.
    """
    now = resolve_now(now)
    db = open_tables(spark, source)
    return (
        db.doctor_contracts()
        .filter(is_unexpired(F.col("fechafin"), now))
        .join(db.names("especialidad"), "id_especialidad")
        .join(db["persona"], "id_persona")
        .select("nombre", "apellidopaterno", "especialidad", "salario")
    )


def people_without_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return people with no contact links, either active or expired."""
    db = open_tables(spark, source)
    linked_ids_df = db["personacontacto"].select("id_persona").distinct()
    unlinked_df = db["persona"].join(linked_ids_df, "id_persona", "left_anti")
    return unlinked_df.select("id_persona", "nombre", "apellidopaterno")


@sql_view("VistaContactosPersona")
def person_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's contacts, including expired, and register ``VistaContactosPersona``."""
    db = open_tables(spark, source)
    person_cols = ["id_persona", "nombre", "apellidopaterno"]
    return (
        db.contact_links()
        .join(db["persona"], "id_persona")
        .join(db.names("tipocontacto"), "id_tipocontacto")
        .select(*person_cols, "numero", "tipocontacto", "fechainicio", "fechafin")
    )
