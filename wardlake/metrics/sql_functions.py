"""Metrics exposed as SQL UDFs, such as ``SELECT TotalPagadoPersona(id_persona) FROM persona``.

Spark inlines these functions: a call on a column becomes a single join, and a call on a literal
becomes a filter that is pushed down to the file scan.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.dates import resolve_now
from wardlake.metrics import definitions
from wardlake.metrics.definitions import Metric
from wardlake.operators.frames import union_all
from wardlake.sources import Extract, Source, Tables, open_tables


def register_functions(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> None:
    """Register the nine SQL functions for this session. Each takes an id and never returns null.

    Each is also available as a single-row table-valued function: ``SELECT * FROM EstaContratado(7)``.
    """
    metrics = function_metrics(open_tables(spark, source), now)
    for view_name, df in function_views(metrics).items():
        df.createOrReplaceTempView(view_name)
    define_functions(spark, metrics)


def function_metrics(db: Tables, now: datetime | None) -> dict[str, Metric]:
    """Map each SQL function name to the metric it computes."""
    total_paid = definitions.total_paid(db)
    return {
        "TotalPagadoPersona": total_paid,
        "TotalPagadoPaciente": total_paid,
        "PromedioPagoPaciente": definitions.average_payment(db),
        "EstaHospitalizado": definitions.is_admitted(db),
        "EstaContratado": definitions.is_employed(db, resolve_now(now)),
        "CitasCompletadasMedico": definitions.completed_appointments(db),
        "NumeroRecetasCita": definitions.prescription_count(db),
        "CantidadMedicamentosUnidad": definitions.unit_stock(db),
        "StockTotalPorMedicamento": definitions.drug_stock(db),
    }


def function_views(metrics: Mapping[str, Metric]) -> dict[str, DataFrame]:
    """Return each function's backing view. Views are resolved on every call, so they can be replaced."""
    return {f"wardlake_{name}": metric.values for name, metric in metrics.items()}


def define_functions(spark: SparkSession, metrics: Mapping[str, Metric]) -> None:
    """Create the SQL functions. Their backing views must already be registered."""
    for (name, metric), view_name in zip(metrics.items(), function_views(metrics)):
        create_clause = f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(entity bigint)"
        lookup_clause = f"FROM {view_name} WHERE {metric.key} = entity"
        table_body = f"SELECT coalesce(max(value), {metric.default}) {lookup_clause}"
        scalar_body = f"coalesce((SELECT max(value) {lookup_clause}), {metric.default})"
        spark.sql(
            f"{create_clause} RETURNS TABLE ({name} {metric.type}) RETURN {table_body}"
        )
        spark.sql(f"{create_clause} RETURNS {metric.type} RETURN {scalar_body}")


def sql_function_calls(
    spark: SparkSession, extract_dir: str, now: datetime | None = None
) -> DataFrame:
    """Register the SQL functions and call each on every distinct referenced id, including null.

    Person, doctor and appointment ids come from the request log, unit ids from the inventory and
    drug ids from the prescriptions. Results are cast to double, so true becomes 1.
    """
    extract = Extract(spark, extract_dir)
    register_functions(spark, extract, now)
    functions_by_input = {
        ("solicitud", "id_persona"): [
            "TotalPagadoPersona",
            "TotalPagadoPaciente",
            "PromedioPagoPaciente",
            "EstaHospitalizado",
        ],
        ("solicitud", "id_medico"): ["EstaContratado", "CitasCompletadasMedico"],
        ("solicitud", "id_cita"): ["NumeroRecetasCita"],
        ("inventario", "id_unidad"): ["CantidadMedicamentosUnidad"],
        ("receta", "id_medicamento"): ["StockTotalPorMedicamento"],
    }
    return union_all(
        _call_functions(function_names, extract.file(file_name), column)
        for (file_name, column), function_names in functions_by_input.items()
    )


def _call_functions(function_names: list[str], df: DataFrame, column: str) -> DataFrame:
    arguments = df.selectExpr(f"{column} AS argument").distinct()
    call_exprs = [
        f"CAST({name}(argument) AS double) AS {name}" for name in function_names
    ]
    return (
        arguments.selectExpr("argument", *call_exprs)
        .unpivot("argument", function_names, "function_name", "result")
        .select("function_name", "argument", "result")
    )
