"""Reports on hospital stays, rooms and exams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.reports.people import doctor_names
from wardlake.sources import Source, open_tables


def stays_per_patient(
    spark: SparkSession, source: Source, at_least: int = 1
) -> DataFrame:
    """Count stays per patient id (not name), keeping patients with ``at_least`` stays or more."""
    db = open_tables(spark, source)
    stay_counts_df = (
        db["hospitalizacion"].groupBy(F.expr("id_paciente AS id_persona")).count()
    )
    return (
        stay_counts_df.filter(F.col("count") >= at_least)
        .join(db["persona"], "id_persona")
        .selectExpr("nombre", "apellidopaterno", "count AS veceshospitalizado")
    )


def stays_per_doctor(spark: SparkSession, source: Source) -> DataFrame:
    """Count stays per doctor, including doctors with none."""
    db = open_tables(spark, source)
    return (
        doctor_names(db)
        .join(db["hospitalizacion"].groupBy("id_medico").count(), "id_medico", "left")
        .selectExpr(
            "id_medico AS id_personalmedico",
            "medico AS nombre",
            "nvl(count, 0) AS total",
        )
    )


def stays_per_room(spark: SparkSession, source: Source) -> DataFrame:
    """Count all-time stays per room, including rooms with none, highest count first."""
    db = open_tables(spark, source)
    return (
        db["habitacion"]
        .join(
            db["hospitalizacion"].groupBy("id_habitacion").count(),
            "id_habitacion",
            "left",
        )
        .selectExpr("id_habitacion", "nvl(count, 0) AS cantidadpacientes")
        .orderBy(F.desc("cantidadpacientes"), "id_habitacion")
    )


def occupied_rooms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the room numbers of rooms whose stored ``disponible`` flag is false."""
    return (
        open_tables(spark, source)["habitacion"]
        .filter("NOT disponible")
        .select("numero")
    )


def exams_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count exam results by exam type name, excluding types with no results."""
    db = open_tables(spark, source)
    results_df = db.exam_results().join(db.names("tipoexamen"), "id_tipoexamen")
    return results_df.groupBy("tipoexamen").agg(F.count("*").alias("total"))
