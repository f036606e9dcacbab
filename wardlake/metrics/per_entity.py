"""DataFrame API that computes each metric for all entities or for caller-supplied ``keys``.

``keys`` is a DataFrame or Parquet path containing the entity's id column. Each input row produces
one output row. Entities with no data, unknown ids and null ids default to zero or false.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.dates import resolve_now
from wardlake.metrics import definitions
from wardlake.schema import COMPLETED
from wardlake.sources import Extract, Source, Tables, open_tables

Keys = DataFrame | str | None


def total_paid_by_person(
    spark: SparkSession, source: Source, keys: Keys = None
) -> DataFrame:
    """Return each registered person's total payments across appointments of any status."""
    db = open_tables(spark, source)
    return definitions.total_paid(db).for_keys(
        _resolve_keys(spark, keys, db, "persona"), "total"
    )


def total_paid_by_patient(
    spark: SparkSession, source: Source, keys: Keys = None
) -> DataFrame:
    """Return total payments per patient id; for an extract, default to the ids in its request log."""
    db = open_tables(spark, source)
    if keys is None and isinstance(db, Extract):
        keys = db.requests().select("id_persona").distinct()
    return total_paid_by_person(spark, db, keys)


def average_payment_by_patient(
    spark: SparkSession, source: Source, keys: Keys = None
) -> DataFrame:
    """Return each person's mean payment per charge."""
    db = open_tables(spark, source)
    return definitions.average_payment(db).for_keys(
        _resolve_keys(spark, keys, db, "persona"), "promedio"
    )


def patient_is_admitted(
    spark: SparkSession, source: Source, keys: Keys = None
) -> DataFrame:
    """Return whether each person is admitted. Any discharge date, even a future one, closes a stay."""
    db = open_tables(spark, source)
    return definitions.is_admitted(db).for_keys(
        _resolve_keys(spark, keys, db, "persona"), "hospitalizado"
    )


def doctor_is_employed(
    spark: SparkSession, source: Source, now: datetime | None = None, keys: Keys = None
) -> DataFrame:
    """Return whether each doctor has a contract that is open-ended or ends today or later."""
    db = open_tables(spark, source)
    metric = definitions.is_employed(db, resolve_now(now))
    if keys is None:
        return metric.values.withColumnRenamed("value", "contratado")
    return metric.for_keys(
        _resolve_keys(spark, keys, db, "personalmedico"), "contratado"
    )


def completed_appointments_by_doctor(
    spark: SparkSession, source: Source, status: str = COMPLETED, keys: Keys = None
) -> DataFrame:
    """Count each doctor's appointments that match ``status`` exactly."""
    db = open_tables(spark, source)
    metric = definitions.completed_appointments(db, status)
    return metric.for_keys(_resolve_keys(spark, keys, db, "personalmedico"), "total")


def unit_stock_total(
    spark: SparkSession, source: Source, keys: Keys = None
) -> DataFrame:
    """Return each unit's total stock across all drugs."""
    db = open_tables(spark, source)
    return definitions.unit_stock(db).for_keys(
        _resolve_keys(spark, keys, db, "unidad"), "total"
    )


def drug_stock_total(
    spark: SparkSession, source: Source, keys: Keys = None
) -> DataFrame:
    """Return each drug's total stock across all units."""
    db = open_tables(spark, source)
    return definitions.drug_stock(db).for_keys(
        _resolve_keys(spark, keys, db, "medicamento"), "total"
    )


def prescriptions_per_appointment(
    spark: SparkSession, source: Source, keys: Keys = None
) -> DataFrame:
    """Count the prescriptions written in each appointment."""
    db = open_tables(spark, source)
    return definitions.prescription_count(db).for_keys(
        _resolve_keys(spark, keys, db, "cita"), "total"
    )


def _resolve_keys(
    spark: SparkSession, keys: Keys, db: Tables, entity_table: str
) -> DataFrame:
    if keys is None:
        return db[entity_table]
    return spark.read.parquet(keys) if isinstance(keys, str) else keys
