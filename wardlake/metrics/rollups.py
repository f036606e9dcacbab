"""Rollups of charges and prescriptions by foreign key.

Child rows are pre-aggregated before joining to the parent table. Both sides then have one row per
join key, so an appointment or charge with many child rows cannot skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.sources import Tables


def charges_by_appointment(charges: DataFrame) -> DataFrame:
    """Aggregate by ``id_cita`` into ``charges``, ``payments`` (non-null amounts) and total ``paid``."""
    return charges.groupBy("id_cita").agg(
        F.expr("count(*) AS charges"),
        F.expr("count(pago) AS payments"),
        F.expr("sum(pago) AS paid"),
    )


def payments_by_person(db: Tables, charges: DataFrame) -> DataFrame:
    """Return the ``payments`` count and total ``paid`` per ``id_persona`` with a payment in ``charges``.

    Amounts are summed as integer cents, which is as exact as wide decimals and much cheaper.
    """
    charges_in_cents = charges.filter("pago IS NOT NULL").withColumn(
        "pago", F.expr("bigint(pago * 100)")
    )
    return (
        charges_by_appointment(charges_in_cents)
        .join(db["cita"].filter("id_persona IS NOT NULL"), "id_cita")
        .groupBy("id_persona")
        .agg(F.expr("sum(payments) AS payments"), F.expr("sum(paid) AS cents"))
        .selectExpr(
            "id_persona", "payments", "CAST(cents * 0.01 AS decimal(30,2)) AS paid"
        )
    )


def appointments_with_charges(db: Tables) -> DataFrame:
    """Return all appointments with their charge totals (null if there are no charges)."""
    return db["cita"].join(charges_by_appointment(db["detallecita"]), "id_cita", "left")


def charges_with_prescriptions(db: Tables) -> DataFrame:
    """Return all charges with their ``prescriptions`` count (null if there are none)."""
    by_charge = db.prescriptions("id_detallecita").groupBy("id_detallecita")
    counts = by_charge.agg(F.expr("count(*) AS prescriptions"))
    return db["detallecita"].join(counts, "id_detallecita", "left")


def charges_with_drug_costs(db: Tables) -> DataFrame:
    """Return all charges with their ``prescriptions`` and ``unpriced`` counts and total ``drug_cost``."""
    costs = (
        db.prescriptions("id_detallecita", "id_medicamento", "cantidad")
        .join(db.dimension("medicamento"), "id_medicamento", "left")
        .selectExpr("id_detallecita", "cantidad * preciounitario AS cost")
        .groupBy("id_detallecita")
        .agg(
            F.expr("count(*) AS prescriptions"),
            F.expr("count_if(cost IS NULL) AS unpriced"),
            F.expr("sum(cost) AS drug_cost"),
        )
    )
    return db["detallecita"].join(costs, "id_detallecita", "left")
