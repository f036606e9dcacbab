"""Read and write the 22 tables as UTF-8 CSV with headers or as JSON Lines.

A table is ``<table>.csv`` or ``<table>.json``: a single file or a folder of part files. Dates are
written as 2025-07-01, timestamps as 2025-07-01 12:00:00, and amounts as 12.50. Strings round-trip
exactly, and null is distinguished from the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.frames import empty
from wardlake.schema import Kind, Table
from wardlake.sources.csv_records import read_csv
from wardlake.sources.folder import Folder

SUFFIXES = {"csv": ("csv", "csv.gz"), "json": ("json", "json.gz", "jsonl", "jsonl.gz")}

WRITER_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}

# Gzip is not splittable, so each file is read by a single task. Keep part files small.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}


def validate_format(file_format: str) -> None:
    if file_format not in SUFFIXES:
        raise ValueError(
            f"The format must be one of {list(SUFFIXES)}, not {file_format!r}"
        )


def format_temporal_columns(df: DataFrame, table: Table) -> DataFrame:
    """Format a table's date and timestamp columns as strings, truncating fractional seconds."""
    time_cols = [
        field.name
        for field in table.fields
        if field.kind in (Kind.DATE, Kind.TIMESTAMP)
    ]
    formatted = {
        name: F.expr(f"substring_index(string({name}), '.', 1)") for name in time_cols
    }
    return df.withColumns(formatted).select(*table.columns)


def write_records(
    df: DataFrame, path: str, file_format: str, gzip: bool = False
) -> None:
    """Append rows to a folder of CSV or JSON files."""
    options = {**WRITER_OPTIONS[file_format], **(GZIP_OPTIONS if gzip else {})}
    df.write.options(**options).save(path, file_format, mode="append")


def table_paths(
    spark: SparkSession, folder: str, table: str, file_format: str
) -> list[str]:
    names = (f"{table}.{suffix}" for suffix in SUFFIXES[file_format])
    return [f"{folder}/{name}" for name in filter(Folder(spark, folder).has, names)]


def read_records(
    spark: SparkSession, folder: str, table: Table, file_format: str
) -> DataFrame:
    """Read a table as raw ``record`` text plus a ``fields`` struct of parsed string values.

    The struct is null for records that are truncated or otherwise not valid CSV, JSON or UTF-8. A
    table with no files reads as empty.
    """
    paths = table_paths(spark, folder, table.name, file_format)
    if not paths:
        fields_ddl = ", ".join(f"{name} string" for name in table.columns)
        return empty(spark, f"record string, fields struct<{fields_ddl}>")
    parse = read_csv if file_format == "csv" else _read_json
    return parse(spark.read.text(paths, lineSep="\n"), table.columns).select(
        F.make_valid_utf8("record").alias("record"),
        F.when(F.is_valid_utf8("record"), F.col("fields")).alias("fields"),
    )


def _read_json(text: DataFrame, columns: list[str]) -> DataFrame:
    """Parse JSON Lines through the variant type, which keeps decimal amounts exact.

    Each line is wrapped in brackets to detect trailing content after the object.
    """
    parse_expr = (
        "try_cast(try_parse_json('[' || record || ']') AS array<map<string, string>>)"
    )
    field_exprs = ", ".join(f"objects[0]['{name}'] AS {name}" for name in columns)
    is_single_object = "size(objects) = 1 AND objects[0] IS NOT NULL"
    return (
        text.toDF("record")
        .filter(F.col("record").rlike(r"\S"))
        .withColumn("objects", F.expr(parse_expr))
        .selectExpr(
            "record", f"IF({is_single_object}, struct({field_exprs}), NULL) AS fields"
        )
    )
