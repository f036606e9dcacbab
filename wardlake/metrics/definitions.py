"""Metric definitions shared by the DataFrame and SQL APIs.

Each metric is computed for all keys at once rather than with per-key lookups.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import is_unexpired
from wardlake.functions.money import TOTAL_TYPE
from wardlake.metrics.rollups import charges_with_prescriptions, payments_by_person
from wardlake.schema import COMPLETED
from wardlake.sources import Tables


@dataclass(frozen=True)
class Metric:
    """A keyed metric. ``values`` has a key column and ``value``, with one row per key that has data."""

    values: DataFrame

    @property
    def key(self) -> str:
        return self.values.columns[0]

    @property
    def type(self) -> str:
        return self.values.schema["value"].dataType.simpleString()

    @property
    def default(self) -> str:
        """SQL expression for the default value (zero or false) of null and unmatched keys."""
        return f"CAST(0 AS {self.type})"

    def for_keys(self, keys: DataFrame, output_col: str) -> DataFrame:
        """Return the key of each row in ``keys``, with its metric value in ``output_col``."""
        joined = keys.select(self.key).join(self.values, self.key, "left")
        return joined.selectExpr(
            self.key, f"coalesce(value, {self.default}) AS {output_col}"
        )


def total_paid(db: Tables) -> Metric:
    """Sum each person's payments across all their appointments."""
    payments = _all_payments(db)
    return Metric(
        payments.selectExpr("id_persona", f"CAST(paid AS {TOTAL_TYPE}) AS value")
    )


def average_payment(db: Tables) -> Metric:
    """Compute each person's mean payment per charge (not per appointment)."""
    payments = _all_payments(db)
    return Metric(
        payments.selectExpr("id_persona", "CAST(paid AS double) / payments AS value")
    )


def is_admitted(db: Tables) -> Metric:
    """Flag people who have a hospital stay with no discharge date."""
    open_stays = db["hospitalizacion"].filter("fechaalta IS NULL")
    patients = open_stays.selectExpr("id_paciente AS id_persona").distinct()
    return Metric(patients.withColumn("value", F.lit(True)))


def doctors_with_employment(db: Tables, now: datetime, output_col: str) -> DataFrame:
    """Return all doctors, flagging those with an unexpired contract, even a future-dated one."""
    return db.doctors_with_any_contract(
        output_col, lambda c: is_unexpired(c["fechafin"], now)
    )


def is_employed(db: Tables, now: datetime) -> Metric:
    """Flag doctors who have an unexpired contract."""
    return Metric(
        doctors_with_employment(db, now, "value").select("id_personalmedico", "value")
    )


def completed_appointments(db: Tables, status: str = COMPLETED) -> Metric:
    """Count each doctor's appointments that match ``status`` exactly."""
    completed = db["cita"].filter(F.col("estado") == status)
    by_doctor = completed.groupBy(F.expr("id_medico AS id_personalmedico"))
    return Metric(by_doctor.agg(F.expr("count(*) AS value")))


def unit_stock(db: Tables) -> Metric:
    """Sum each unit's stock across all drugs."""
    return Metric(db["almacen"].groupBy("id_unidad").agg(F.expr("sum(stock) AS value")))


def drug_stock(db: Tables) -> Metric:
    """Sum each drug's stock across all units."""
    return Metric(
        db["almacen"].groupBy("id_medicamento").agg(F.expr("sum(stock) AS value"))
    )


def prescription_count(db: Tables) -> Metric:
    """Count each appointment's prescriptions across all its charges."""
    charges = charges_with_prescriptions(db).filter("prescriptions IS NOT NULL")
    return Metric(charges.groupBy("id_cita").agg(F.expr("sum(prescriptions) AS value")))


def _all_payments(db: Tables) -> DataFrame:
    # The filter is always true, but it makes the total and the average share a plan that Spark reuses.
    return payments_by_person(db, db["detallecita"]).filter("payments > 0")
