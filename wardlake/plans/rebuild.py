"""End-to-end pipeline: load the extract, replay all logged writes, and generate the reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.frames import union_all
from wardlake.plans.load import load_valid_rows
from wardlake.plans.report_suite import write_reports
from wardlake.schema import TABLES
from wardlake.sources import Database, Extract
from wardlake.writes.batches import append_batches
from wardlake.writes.discharges import apply_discharges
from wardlake.writes.procedures import apply_calls

# The column summed as each report's control total, for reconciliation with other systems.
CONTROL_COLUMNS = {
    "revenue_by_payment_method": "totalrecaudado",
    "active_contracts": "salario",
    "exams_by_type": "total",
    "prescription_costs": "total",
    "stays_per_room": "cantidadpacientes",
}


def rebuild_and_report(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Load the valid rows, replay procedure calls, insert batches and discharges, and write reports.

    Returns the ``row_count`` of every table and report, with a ``control_value``: a table's maximum
    key, or a report's control total if it has one. Ids of quarantined rows are never reused. Each
    stage commits its tables atomically, and a rerun resumes any unfinished work.
    """
    extract = Extract(spark, extract_dir)
    db = load_valid_rows(spark, extract, database_dir)
    for apply_stage in build_replay_stages(extract):
        apply_stage(db)

    summaries = [
        _control_totals("table", name, db[name], f"max({t.key})")
        for name, t in TABLES.items()
    ]
    for name, report_df in write_reports(spark, db, output_dir, now).items():
        total_sql = f"sum({CONTROL_COLUMNS.get(name, 'NULL')})"
        summaries.append(_control_totals("report", name, report_df, total_sql))
    return union_all(summaries)


def build_replay_stages(extract: Extract) -> list[Callable[[Database], None]]:
    """Return the log replay stages in order: procedure calls, insert batches and discharges."""
    return [
        partial(apply_calls, log=extract.requests()),
        partial(append_batches, log=extract.requests()),
        partial(apply_discharges, log=extract.file("solicitudalta")),
    ]


def _control_totals(kind: str, name: str, df: DataFrame, control_sql: str) -> DataFrame:
    return df.selectExpr(
        f"'{kind}' AS kind",
        f"'{name}' AS name",
        "count(*) AS row_count",
        f"CAST({control_sql} AS decimal(38,2)) AS control_value",
    )
