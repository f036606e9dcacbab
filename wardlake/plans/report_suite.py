"""All standing reports for one point in time, as plain Parquet folders."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlake import reports
from wardlake.functions.dates import resolve_now
from wardlake.operators.frames import union_all
from wardlake.session import new_shared_folder, run_concurrently
from wardlake.sources import Source, TableStore, open_tables
from wardlake.sources.folder import Folder

TIME_INDEPENDENT_REPORTS = (
    reports.appointment_charges,
    reports.prescription_costs,
    reports.top_prescribed_drugs,
    reports.latest_appointment_per_patient,
    reports.most_recent_patients,
    reports.exams_by_type,
    reports.revenue_by_payment_method,
    reports.people_without_contacts,
    reports.stays_per_patient,
    reports.stays_per_doctor,
    reports.stays_per_room,
    reports.stock_by_unit,
    reports.well_equipped_units,
    reports.occupied_rooms,
    reports.specialty_by_name,
)
TIME_DEPENDENT_REPORTS = (reports.active_contracts, reports.upcoming_appointments)


def run_report_suite(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Write all 17 reports, each to ``output_dir/<report>``, and return their row counts.

    A finished report is moved into place, and the one that it replaces is kept below
    ``_previous``. If a run for the same input and time was cut short, only its unfinished reports
    are written.
    """
    return union_all(
        rows.selectExpr(f"'{name}' AS report", "count(*) AS row_count")
        for name, rows in write_reports(spark, source, output_dir, now).items()
    )


def write_reports(
    spark: SparkSession, source: Source, output_dir: str | None, now: datetime | None
) -> dict[str, DataFrame]:
    """Write the reports and read them back. Without ``now``, a resumed run keeps its time."""
    db = open_tables(spark, source)
    progress = TableStore(spark, output_dir or new_shared_folder(spark, "reports"))
    output = Folder(spark, progress.folder)
    names = [
        report.__name__
        for report in (*TIME_INDEPENDENT_REPORTS, *TIME_DEPENDENT_REPORTS)
    ]

    last_run = progress.notes.get("run", {})
    this_run = {"input": db.origin, "now": resolve_now(now).isoformat()}
    unfinished = [
        name for name in names if not progress.notes.get(_finished_note_key(name))
    ]
    same_input = db.origin is not None and last_run.get("input") == db.origin
    if not (unfinished and same_input and (now is None or last_run == this_run)):
        unfinished = names
        progress.publish(
            [], {"run": this_run, **{_finished_note_key(name): False for name in names}}
        )
    now = datetime.fromisoformat(progress.notes["run"]["now"])
    suite = dict(
        zip(
            names,
            (
                *TIME_INDEPENDENT_REPORTS,
                *(partial(r, now=now) for r in TIME_DEPENDENT_REPORTS),
            ),
        )
    )

    def write(name: str) -> DataFrame:
        rows = suite[name](spark, db)
        if name in unfinished:
            with output.replacing(name) as draft:
                rows.write.parquet(draft)
            progress.publish([], {_finished_note_key(name): True})
        return spark.read.schema(rows.schema).parquet(f"{progress.folder}/{name}")

    return dict(zip(names, run_concurrently(spark, write, names)))


def _finished_note_key(report: str) -> str:
    return f"finished.{report}"
