"""Reports on prescriptions, drug stock and equipment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.reports.people import patient_names
from wardlake.reports.views import sql_view
from wardlake.sources import Source, open_tables


def top_prescribed_drugs(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the ``top`` most prescribed drug names, each with its most common dose.

    Ties are broken in ascending string order. Counts are pre-aggregated by drug and dose so that no
    task has to hold all the distinct doses of a popular drug in memory, as ``mode`` would.
    """
    db = open_tables(spark, source)
    return (
        db.prescriptions("id_medicamento", "dosis")
        .join(db.names("medicamento"), "id_medicamento")
        .groupBy("medicamento", "dosis")
        .count()
        .groupBy("medicamento")
        .agg(
            F.expr("sum(count) AS vecesrecetado"),
            F.expr(
                "min(struct(-count, dosis)) FILTER (WHERE dosis IS NOT NULL) AS usual"
            ),
        )
        .selectExpr("medicamento", "vecesrecetado", "usual.dosis AS dosismascomun")
        .orderBy(F.desc("vecesrecetado"), F.asc_nulls_last("medicamento"))
        .limit(top)
    )


def prescription_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each prescription that has a matching drug, priced at quantity times unit price."""
    db = open_tables(spark, source)
    return (
        db.prescriptions("id_medicamento", "cantidad")
        .join(db.dimension("medicamento"), "id_medicamento")
        .withColumn("total", F.expr("cantidad * preciounitario"))
        .select("id_receta", "nombre", "cantidad", "preciounitario", "total")
    )


@sql_view("VistaRecetasDetalladas")
def prescription_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return prescriptions with drug and patient names, and register ``VistaRecetasDetalladas``."""
    db = open_tables(spark, source)
    # Join the smaller tables first so that the largest one goes through this join chain only once.
    appointments_df = db["cita"].join(patient_names(db), "id_persona")
    charges_df = db["detallecita"].join(appointments_df, "id_cita")
    return (
        db.prescriptions("id_detallecita", "id_medicamento", "cantidad", "dosis")
        .join(charges_df, "id_detallecita")
        .join(db.names("medicamento"), "id_medicamento")
        .select("id_receta", "medicamento", "cantidad", "dosis", "paciente")
    )


def stock_by_unit(spark: SparkSession, source: Source) -> DataFrame:
    """Sum drug stock by unit name; units with the same name are combined."""
    db = open_tables(spark, source)
    stock_df = db["almacen"].join(db.names("unidad"), "id_unidad")
    return stock_df.groupBy("unidad").agg(F.sum("stock").alias("totalstock"))


def well_equipped_units(
    spark: SparkSession, source: Source, more_than: int = 5
) -> DataFrame:
    """Return unit names whose equipment record count exceeds ``more_than``, ignoring quantities."""
    db = open_tables(spark, source)
    return (
        db["equipamiento"]
        .join(db.names("unidad"), "id_unidad")
        .groupBy("unidad")
        .agg(F.count("*").alias("totalequipos"))
        .filter(F.col("totalequipos") > more_than)
    )


@sql_view("VistaEquiposUnidad")
def unit_equipment(spark: SparkSession, source: Source) -> DataFrame:
    """Return inventory counts with equipment and unit names, and register ``VistaEquiposUnidad``."""
    db = open_tables(spark, source)
    inventory_df = db.equipment_counts().join(db.names("unidad"), "id_unidad")
    return inventory_df.selectExpr("unidad", "nombre AS equipamiento", "cantidad")
