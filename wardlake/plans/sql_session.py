"""Query the database through the SQL catalog before and after each log replay stage."""

from __future__ import annotations

from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession

from wardlake.operators.frames import create_local_df
from wardlake.plans.load import load_valid_rows
from wardlake.plans.rebuild import build_replay_stages
from wardlake.reports.views import VIEWS
from wardlake.schema import TABLES
from wardlake.session import run_concurrently
from wardlake.sources import Extract
from wardlake.sql_catalog import register_hospital

# One query per entry. Stays and payments are queried separately, so that a write to one does not
# invalidate the other's cached result.
FUNCTIONS_BY_TABLE = [
    ("persona", ["TotalPagadoPersona", "TotalPagadoPaciente", "PromedioPagoPaciente"]),
    ("persona", ["EstaHospitalizado"]),
    ("personalmedico", ["EstaContratado", "CitasCompletadasMedico"]),
    ("cita", ["NumeroRecetasCita"]),
    ("unidad", ["CantidadMedicamentosUnidad"]),
    ("medicamento", ["StockTotalPorMedicamento"]),
]


class _CachedQuery:
    """A SQL statement with a cached result, resolved against the current catalog on every read.

    Stored parts are immutable, so the result is valid until the statement resolves to another plan.
    """

    def __init__(self, spark: SparkSession, statement: str):
        self._spark, self._statement = spark, statement
        self._query: DataFrame | None = None
        self._answer: list[Row] = []

    def read(self) -> list[Row]:
        query = self._spark.sql(self._statement)
        if self._query is None or not query.sameSemantics(self._query):
            # Collect a copy, because an executed DataFrame retains its shuffles and broadcasts.
            self._query, self._answer = query, query.select("*").collect()
        return self._answer


def sql_reads_after_writes(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Load the valid rows, register the SQL catalog once, and query every object after each stage.

    Stage 0 is the initial state, and stages 1 to 3 follow the procedure calls, insert batches and
    discharges. Tables and views report their ``row_count``. Each function is called on every key of
    its table, and reports the count and ``total`` of its non-zero results.
    """
    extract = Extract(spark, extract_dir)
    db = load_valid_rows(spark, extract, database_dir)
    register_hospital(spark, db, now)
    statements = [
        *(_function_totals_sql(table, names) for table, names in FUNCTIONS_BY_TABLE),
        *(f"SELECT '{name}', count(*), NULL FROM {name}" for name in (*VIEWS, *TABLES)),
    ]
    queries = [_CachedQuery(spark, statement) for statement in statements]

    def run_queries(stage: int) -> list[tuple]:
        query_results = run_concurrently(spark, _CachedQuery.read, queries)
        return [(stage, *row) for row in chain.from_iterable(query_results)]

    result_rows = run_queries(0)
    for stage, apply_stage in enumerate(build_replay_stages(extract), 1):
        apply_stage(db)
        result_rows += run_queries(stage)
    return create_local_df(
        spark, result_rows, "stage int, name string, row_count bigint, total double"
    )


def _function_totals_sql(table: str, functions: list[str]) -> str:
    """Build a query with one row per function. Decimal sums make totals independent of row order."""
    calls = [
        f"CAST({f}({TABLES[table].key}) AS decimal(34, 14)) AS {f}" for f in functions
    ]
    totals = [f"'{f}', count_if({f} <> 0), double(nvl(sum({f}), 0))" for f in functions]
    return f"""SELECT stack({len(functions)}, {", ".join(totals)})
        FROM (SELECT {", ".join(calls)} FROM {table})"""
