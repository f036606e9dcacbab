"""Normalise appointment statuses, since reports and metrics match them exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.plans.load import load_valid_rows
from wardlake.schema import BOOKED, CANCELLED, COMPLETED, MISSED
from wardlake.sources import Source
from wardlake.writes.updates import update_rows

# Maps the lowercased values entered at the front desk to canonical statuses.
STATUS_MAPPING = {
    "completada": COMPLETED,
    "atendida": COMPLETED,
    "ausente": MISSED,
    "anulada": CANCELLED,
    "programada": BOOKED,
}


def tidy_appointment_statuses(
    spark: SparkSession, source: Source, database_dir: str | None = None
) -> DataFrame:
    """Load the valid rows, then normalise status casing, surrounding spaces and synonyms.

    An appointment marked 'COMPLETADA' or 'Atendida' took place, but only 'Completada' counts in its
    doctor's metrics. Unmapped statuses are left unchanged. Returns each appointment updated by this
    run, with its old (``was``) and new (``estado``) status; a rerun returns no rows.
    """
    db = load_valid_rows(spark, source, database_dir)
    status_map = F.map_from_arrays(
        F.lit(list(STATUS_MAPPING)), F.lit(list(STATUS_MAPPING.values()))
    )
    canonical_status = status_map[F.lower(F.trim("estado"))]
    previous_df = db["cita"].selectExpr("id_cita", "estado AS was")
    outcomes = update_rows(
        db, "cita", {"estado": canonical_status}, F.col("estado") != canonical_status
    )
    updated_keys = outcomes.selectExpr("row_key AS id_cita")
    return updated_keys.join(previous_df, "id_cita").join(
        db["cita"].select("id_cita", "estado"), "id_cita"
    )
