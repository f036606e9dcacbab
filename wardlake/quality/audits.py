"""Audits for data quality issues that accumulate without violating any declared constraint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.text import fingerprint
from wardlake.operators.frames import union_all
from wardlake.schema import TABLES
from wardlake.sources import Source, Tables, open_tables

# The columns that must match for two rows to count as duplicate entries of the same event.
DUPLICATE_MATCH_COLUMNS = {
    "cita": ["id_persona", "id_medico", "estado", "fechahora"],
    "detallecita": ["id_cita", "motivo", "id_metodopago", "pago"],
    "receta": ["id_detallecita", "id_medicamento", "cantidad", "dosis"],
    "hospitalizacion": ["id_paciente", "id_habitacion", "id_medico", "fechaingreso"],
    "personacontacto": ["id_persona", "id_contacto", "fechainicio", "fechafin"],
}


def find_double_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of duplicate records with different ids, since inserts never deduplicate."""
    db = open_tables(spark, source)
    return union_all(
        _find_duplicate_entries(db, name, match_columns)
        for name, match_columns in DUPLICATE_MATCH_COLUMNS.items()
    )


def reconcile_room_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Find rooms whose availability flag is missing or inconsistent with their open stays.

    The source system marks rooms as occupied but never releases them, so its flags become stale.
    """
    db = open_tables(spark, source)
    stay_stats_df = (
        db["hospitalizacion"]
        .groupBy("id_habitacion")
        .agg(
            F.expr("count_if(fechaalta IS NULL) AS open_stays"),
            F.expr("max(fechaalta) AS last_discharge"),
        )
    )
    finding_sql = """CASE
        WHEN disponible IS NULL THEN 'flag_missing'
        WHEN disponible AND open_stays > 0 THEN 'free_but_occupied'
        WHEN NOT disponible AND open_stays = 0 THEN 'blocked_but_empty'
    END AS finding"""
    return (
        db["habitacion"]
        .join(stay_stats_df, "id_habitacion", "left")
        .fillna({"open_stays": 0})
        .selectExpr(
            "id_habitacion", "numero", finding_sql, "open_stays", "last_discharge"
        )
        .filter("finding IS NOT NULL")
    )


def _find_duplicate_entries(
    db: Tables, table_name: str, match_columns: list[str]
) -> DataFrame:
    key = TABLES[table_name].key
    df = db.prescriptions(*match_columns) if table_name == "receta" else db[table_name]
    column_types = dict(df.dtypes)
    grouped = df.groupBy(
        *(fingerprint(c) if column_types[c] == "string" else c for c in match_columns)
    )
    return (
        grouped.agg(
            F.expr(f"min({key}) AS first_id"),
            F.expr(f"max({key}) AS last_id"),
            F.expr("count(*) AS entries"),
        )
        .filter("entries > 1")
        .selectExpr(f"'{table_name}' AS table_name", "first_id", "last_id", "entries")
    )
