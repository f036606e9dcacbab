"""Command-line interface. Each query and job is a subcommand with its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.frames import create_local_df
from wardlake.plans.change_feed import (
    apply_change_feed,
    feed_conflicts,
    write_change_feed,
)
from wardlake.plans.text_exchange import export_tables, load_text_files
from wardlake.registry import QUERIES
from wardlake.session import build_session
from wardlake.sources import Database, Source, read_requests
from wardlake.sources.folder import Folder
from wardlake.sql_catalog import register_hospital
from wardlake.streaming.job import Pace
from wardlake.writes.batches import append_batches
from wardlake.writes.deletes import delete_rows, preview_delete
from wardlake.writes.inserts import insert_rows
from wardlake.writes.merges import merge_rows
from wardlake.writes.outcomes import REQUEST_OUTCOMES_TABLE
from wardlake.writes.procedures import apply_calls
from wardlake.writes.updates import update_rows


def apply_log(spark: SparkSession, log: str, database_dir: str) -> DataFrame:
    """Apply a request log to an existing database: insert batches first, then procedure calls."""
    db = _open_existing_database(spark, database_dir)
    requests = read_requests(spark, log)
    append_batches(db, requests)
    apply_calls(db, requests)
    return (
        db.read(REQUEST_OUTCOMES_TABLE)
        .groupBy("operacion", "status")
        .count()
        .orderBy("operacion", "status")
    )


def insert_files(spark: SparkSession, rows_dir: str, database_dir: str) -> DataFrame:
    """Validate and insert the rows of each <table>.parquet in a folder, and count the outcomes.

    Each row needs a unique source_key, which orders the rows and makes reruns idempotent.
    """
    db = _open_existing_database(spark, database_dir)
    source_uri = Folder(spark, rows_dir).uri()
    return _count_outcomes(
        insert_rows(db, _read_parquet_tables(spark, rows_dir), source_uri)
    )


def merge_files(spark: SparkSession, changes_dir: str, database_dir: str) -> DataFrame:
    """Merge the rows of each <table>.parquet in a folder by key, and count the outcomes.

    Each row needs a unique seq, which orders the rows and makes reruns idempotent.
    """
    db = _open_existing_database(spark, database_dir)
    source_uri = Folder(spark, changes_dir).uri()
    return _count_outcomes(
        merge_rows(db, _read_parquet_tables(spark, changes_dir), source_uri)
    )


def update_where(
    spark: SparkSession,
    database_dir: str,
    table: str,
    column: str,
    value: str,
    condition: str,
    statement: str | None = None,
) -> DataFrame:
    """Set a column to a SQL expression in the rows matching a condition, and count the outcomes.

    Rows that would violate a constraint are rejected. A named statement is applied only once.
    """
    db = _open_existing_database(spark, database_dir)
    return _count_outcomes(
        update_rows(db, table, {column: value}, condition, statement)
    )


def delete_where(
    spark: SparkSession,
    database_dir: str,
    table: str,
    condition: str,
    cascade: bool = False,
    statement: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Delete the rows of a table matching a SQL condition, and count the outcomes.

    Deletes of referenced rows are rejected unless --cascade is set, which also deletes their
    dependents. A named statement is applied only once. --dry-run counts without deleting.
    """
    db = _open_existing_database(spark, database_dir)
    if dry_run:
        return _count_outcomes(preview_delete(db, table, condition, cascade))
    return _count_outcomes(delete_rows(db, table, condition, cascade, statement))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table published by a job, such as a load's rejected rows."""
    return _open_existing_database(spark, folder).read(table)


def version(spark: SparkSession, folder: str) -> DataFrame:
    """Return a database's latest version number. Any source can pin a version, as in FOLDER@7."""
    return create_local_df(
        spark, [(_open_existing_database(spark, folder).version,)], "version bigint"
    )


def compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact fragmented tables and list the subfolders that are no longer needed."""
    db = _open_existing_database(spark, folder)
    db.compact()
    return create_local_df(
        spark, [(subfolder,) for subfolder in db.unused_folders()], "unused string"
    )


def sql(
    spark: SparkSession, source: Source, statement: str, now: datetime | None = None
) -> DataFrame:
    """Run a SQL statement against the hospital's tables, views and functions."""
    register_hospital(spark, source, now)
    return spark.sql(statement)


TOOLS = (
    apply_log,
    insert_files,
    merge_files,
    update_where,
    delete_where,
    export_tables,
    load_text_files,
    write_change_feed,
    apply_change_feed,
    feed_conflicts,
    read_table,
    version,
    compact,
    sql,
)
COMMANDS = {tool.__name__: tool for tool in TOOLS} | QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    name, output_dir, file_format, num_rows = (
        options.pop(key) for key in ("command", "save", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)

    result = COMMANDS[name](build_session(f"wardlake {name}"), **options)
    if output_dir:
        result.write.format(file_format).option("header", True).save(output_dir)
    else:
        result.show(num_rows, truncate=120)


def _open_existing_database(spark: SparkSession, folder: str) -> Database:
    db = Database(spark, folder)
    if not db.version:
        raise FileNotFoundError(f"No job has published anything to {folder}.")
    return db


def _read_parquet_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = Folder(spark, folder).names()
    return {
        name.removesuffix(".parquet"): spark.read.parquet(f"{folder}/{name}")
        for name in names
    }


def _count_outcomes(outcomes: DataFrame) -> DataFrame:
    return (
        outcomes.groupBy("table_name", "status").count().orderBy("table_name", "status")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlake", description="Hospital data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_parameters(subparser, function)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--format", default="parquet", help="parquet, csv, json or orc"
        )
        subparser.add_argument(
            "--show", type=int, default=30, metavar="ROWS", help="rows to print"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    _session, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.name == "now":
            parser.add_argument(
                option, type=datetime.fromisoformat, help="default: the clock"
            )
        elif default is False:
            parser.add_argument(option, action="store_true")
        elif isinstance(default, Pace):
            parser.add_argument(
                "--every",
                dest=parameter.name,
                type=lambda interval: Pace(interval=interval),
                default=default,
                metavar="INTERVAL",
                help="keep running and look for new files this often, such as '1 minute'",
            )
        else:
            parser.add_argument(
                option,
                type=_infer_argument_type(default),
                default=default,
                help="default: %(default)s",
            )


def _infer_argument_type(default: object) -> Callable[[str], object]:
    if isinstance(default, datetime):
        return datetime.fromisoformat
    return str if default is None else type(default)
