"""Export and import the whole database as CSV or JSON Lines."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.frames import create_local_df, union_all
from wardlake.operators.key_sets import deduplicate_rows
from wardlake.operators.scratch import COMPACT_CODEC, materialize, scratch_scope
from wardlake.plans.load import load_valid_rows
from wardlake.quality.conversion import conform_to_schema, conversion_rules
from wardlake.quality.rules import MALFORMED, describe_violations
from wardlake.schema import TABLES, Kind, Table, rejected_table_name
from wardlake.session import run_concurrently
from wardlake.sources import Database, Source, Tables, open_tables, text_files
from wardlake.sources.folder import Folder

ORIGIN_COLUMN = "_origin"


class TextTables(Tables):
    """A folder of text files, seen as the 22 typed tables. Only loads see malformed records."""

    def __init__(self, spark: SparkSession, folder: str, file_format: str):
        text_files.validate_format(file_format)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format
        if not any(
            text_files.table_paths(spark, self.folder, t, file_format) for t in TABLES
        ):
            raise FileNotFoundError(
                f"{folder} has no table such as persona.{file_format}"
            )

    @cached_property
    def origin(self) -> str:
        return f"{Folder(self.spark, self.folder).uri()} as {self.file_format}"

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._typed(TABLES[name]).filter("damage IS NULL").drop("damage", "record")
        )

    def records(self, name: str) -> DataFrame:
        return materialize(self._typed(TABLES[name]), COMPACT_CODEC)

    def _typed(self, table: Table) -> DataFrame:
        records_df = text_files.read_records(
            self.spark, self.folder, table, self.file_format
        )
        records_df = records_df.select(
            "record", F.isnull("fields").alias("broken"), "fields.*"
        )
        cast_errors = describe_violations(conversion_rules(table.all_fields))
        parse_error = F.when(F.col("broken"), f"{MALFORMED} record").otherwise(
            cast_errors
        )
        return (
            conform_to_schema(records_df, table.all_fields, "record", "broken")
            .withColumn("damage", parse_error)
            .selectExpr(
                *table.columns, "damage", "IF(damage IS NULL, NULL, record) AS record"
            )
        )


def export_tables(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    file_format: str = "csv",
    gzip: bool = False,
) -> DataFrame:
    """Write each table's distinct rows as 'csv' or 'json', and return the output folders.

    Each table's folder is published only once complete. A rerun writes only the missing tables, and
    fails if ``output_dir`` holds an export of another source or version. Set ``gzip`` to compress
    the part files.
    """
    text_files.validate_format(file_format)
    db = open_tables(spark, source)
    output = Folder(spark, output_dir)
    if not output.has(ORIGIN_COLUMN):
        output.create_text(ORIGIN_COLUMN, db.origin or "")
    elif output.read_text(ORIGIN_COLUMN) != db.origin:
        raise ValueError(
            f"{output_dir} holds an export that does not come from {db.origin}"
        )

    @scratch_scope()
    def export_table(table: Table) -> tuple[str, str]:
        folder_name = f"{table.name}.{file_format}"
        if not output.has(folder_name):
            df = (
                deduplicate_rows(db[table.name], table.key)
                if db.has_copies
                else db[table.name]
            )
            df = text_files.format_temporal_columns(df, table)
            with output.replacing(folder_name) as staging_dir:
                text_files.write_records(df, staging_dir, file_format, gzip)
        return table.name, f"{output.uri()}/{folder_name}"

    exported_folders = run_concurrently(spark, export_table, TABLES.values())
    return create_local_df(spark, exported_folders, "table_name string, folder string")


def load_text_files(
    spark: SparkSession,
    files_dir: str,
    file_format: str = "csv",
    database_dir: str | None = None,
) -> DataFrame:
    """Load a folder of 'csv' or 'json' tables with quarantine, and return row counts per table.

    In addition to rule violations, a record is rejected as malformed if it is truncated or a value
    cannot be cast to its column's type. Its raw text is then kept in the ``record`` column of
    ``<table>_rejected``. ``text_length`` totals the loaded text, for reconciliation with the source.
    """
    db = load_valid_rows(spark, TextTables(spark, files_dir, file_format), database_dir)
    table_names_df = create_local_df(
        spark, [(name,) for name in TABLES], "table_name string"
    )
    return (
        union_all(
            [table_names_df, *(_load_outcomes(db, table) for table in TABLES.values())]
        )
        .groupBy("table_name")
        .agg(
            F.expr("count(loaded) AS rows_read"),
            F.expr("count_if(loaded) AS rows_loaded"),
            F.expr("count_if(NOT loaded) AS rows_rejected"),
            F.expr("count(record) AS rows_malformed"),
            F.expr("nvl(sum(text_length), 0) AS text_length"),
        )
    )


def _load_outcomes(db: Database, table: Table) -> DataFrame:
    length_exprs = [
        f"nvl(length({field.name}), 0)"
        for field in table.fields
        if field.kind is Kind.TEXT
    ]
    text_length_sql = f"{' + '.join(['0L', *length_exprs])} AS text_length"
    loaded_df = db[table.name].selectExpr("true AS loaded", text_length_sql)
    rejected_df = db.read(rejected_table_name(table.name)).selectExpr(
        "false AS loaded", "record"
    )
    return union_all([loaded_df, rejected_df]).withColumn(
        "table_name", F.lit(table.name)
    )
