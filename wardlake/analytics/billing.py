"""Appointment invoices and revenue breakdowns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.functions.money import cast_total
from wardlake.metrics.rollups import charges_with_drug_costs
from wardlake.sources import Source, open_tables


def appointment_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total cost (fees plus prescribed drugs) of each appointment that has charges.

    ``unpriced`` counts the prescriptions that lack a known drug, a quantity or a price.
    """
    db = open_tables(spark, source)
    invoices_df = (
        charges_with_drug_costs(db)
        .groupBy("id_cita")
        .agg(
            F.count("*").alias("charges"),
            cast_total(F.sum("pago")).alias("fees"),
            F.expr("nvl(sum(prescriptions), 0) AS prescriptions"),
            F.expr("nvl(sum(unpriced), 0) AS unpriced"),
            cast_total(F.sum("drug_cost"), "decimal(31,2)").alias("drug_cost"),
        )
        .withColumn("total", F.expr("fees + drug_cost"))
    )
    return db["cita"].select("id_cita", "id_persona").join(invoices_df, "id_cita")


def monthly_revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue by month, specialty and payment method, with subtotals and a grand total.

    ``level`` is the number of these columns that a row is grouped by. Every charge is included;
    unknown dimension values are null and form their own group.
    """
    db = open_tables(spark, source)
    appointments_df = (
        db["cita"]
        .join(db.doctors("id_especialidad"), "id_medico", "left")
        .select("id_cita", month_start("fechahora").alias("month"), "id_especialidad")
    )
    # Pre-aggregate so the rollup does not duplicate every charge once per grouping level.
    totals_df = (
        db["detallecita"]
        .join(appointments_df, "id_cita", "left")
        .groupBy("month", "id_especialidad", "id_metodopago")
        .agg(F.count("*").alias("charges"), F.sum("pago").alias("revenue"))
    )
    group_cols = ["month", "especialidad", "metodopago"]
    return (
        totals_df.join(db.names("especialidad"), "id_especialidad", "left")
        .join(db.names("metodopago"), "id_metodopago", "left")
        .rollup(*group_cols)
        .agg(
            F.expr(f"{len(group_cols)} - bit_count(grouping_id()) AS level"),
            F.sum("charges").alias("charges"),
            cast_total(F.sum("revenue")).alias("revenue"),
        )
        .select("level", *group_cols, "charges", "revenue")
    )
