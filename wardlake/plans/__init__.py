"""Multi-step jobs over the whole database that can resume after an interrupted run."""

from wardlake.plans.change_feed import database_change_feed
from wardlake.plans.load import load_tables, load_tables_with_quarantine
from wardlake.plans.rebuild import rebuild_and_report
from wardlake.plans.report_suite import run_report_suite
from wardlake.plans.retention import delete_from_any_table
from wardlake.plans.sql_session import sql_reads_after_writes
from wardlake.plans.statuses import tidy_appointment_statuses

__all__ = [
    "database_change_feed",
    "delete_from_any_table",
    "load_tables",
    "load_tables_with_quarantine",
    "rebuild_and_report",
    "run_report_suite",
    "sql_reads_after_writes",
    "tidy_appointment_statuses",
]
