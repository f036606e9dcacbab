"""Parse RFC 4180 CSV into records and fields in parallel, including multiline values.

Spark's multiline CSV reader needs one task per file, and a record truncated inside quotes consumes
the records after it. This module reads files as plain lines, in input splits. Only lines with an
odd number of quotes can start or end a multiline record, so only those are paired, and never across
a line that is invalid inside a quoted value. An unpaired line becomes its own malformed record.
"""

from __future__ import annotations

import csv
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.joins import skew_aware_join
from wardlake.operators.ordered import (
    running_max_before,
    running_min_before,
    running_sum_before,
    with_running,
)
from wardlake.operators.scratch import COMPACT_CODEC, materialize_lookup, materialize

MAX_BROADCAST_LINES = 1_000_000

_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_RECORD_START_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT}\z'
_RECORD_CONTINUATION_PATTERN = (
    rf'\A{_QUOTED_CONTENT}(?:",(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT})?\z'
)
_RECORD_END_PATTERN = rf'\A{_QUOTED_CONTENT}"(?:,{_FIELD_PATTERN})*+\r?\z'

_HAS_ODD_QUOTES = """(octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1"""


def read_csv(text: DataFrame, columns: list[str]) -> DataFrame:
    """Parse CSV files with headers into the raw ``record`` and its ``fields`` (null if malformed).

    The header may list ``columns`` in any order and case, but must include the first one. Other
    missing columns and unquoted empty fields are null. Blank lines and repeated headers are skipped.
    """
    lines_df = text.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    header, is_multiline = _inspect_files(lines_df, default=",".join(columns))
    header_names = [name.strip().lower() for name in next(csv.reader([header]))]
    if columns[0] not in header_names:
        raise ValueError(f"The header {header[:200]!r} does not name {columns[0]}")

    records_df = (
        _merge_multiline_records(lines_df) if is_multiline else text.toDF("line")
    )
    has_quotes = F.col("record").contains('"')
    is_well_formed = F.col("record").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(header_names) - 1}}}\z"
    )
    is_well_formed = F.when(has_quotes, is_well_formed).otherwise(
        F.size("cells") == len(header_names)
    )
    cells = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    cells = F.when(has_quotes, cells).otherwise(F.split("record", ","))
    fields = [
        (
            _unquote(F.col("cells")[header_names.index(c)])
            if c in header_names
            else F.lit(None).cast("string")
        )
        for c in columns
    ]
    fields = F.struct(*(field.alias(column) for field, column in zip(fields, columns)))
    return (
        records_df.select(_strip_carriage_return("line").alias("record"))
        .filter(~F.col("record").isin("", header))
        .withColumn("cells", cells)
        .select("record", F.when(is_well_formed, fields).alias("fields"))
    )


def _inspect_files(lines_df: DataFrame, default: str) -> tuple[str, bool]:
    """Return the header shared by all files, and whether any record may span multiple lines.

    Each file is compared with one reference header, because aggregating strings would force a
    sort-based aggregation over all lines.
    """
    line = _strip_carriage_return("line")
    header_row = (
        lines_df.filter("block = 0").select("file", line, line.cast("binary")).first()
    )
    if header_row is None:
        return default, False
    reference_file, header, header_bytes = header_row
    mismatched_file, is_multiline = (
        lines_df.withColumn("is_header", line == F.lit(header_bytes).cast("string"))
        .groupBy("file")
        .agg(
            F.expr("min_by(is_header, place) FILTER (WHERE block = 0) AS agrees"),
            F.expr(f"any({_HAS_ODD_QUOTES}) AS spans_lines"),
        )
        .selectExpr("min(IF(agrees, NULL, file))", "any(spans_lines)")
        .first()
    )
    if mismatched_file:
        raise ValueError(
            f"{reference_file} and {mismatched_file} have different headers"
        )
    return header, is_multiline


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return one row per record, concatenating the lines of each multiline record."""
    lines_df = materialize(lines_df, COMPACT_CODEC)
    running_line_count = F.sum("size").over(Window.partitionBy("file").orderBy("block"))
    file_id = F.min("last").over(Window.partitionBy("file")).alias("file_id")
    block_offsets_df = materialize_lookup(
        lines_df.groupBy("file", "block")
        .agg(F.count("*").alias("size"), F.max("place").alias("last"))
        .select(
            "file",
            "block",
            file_id,
            (running_line_count - F.col("last")).alias("shift"),
        ),
        MAX_BROADCAST_LINES,
    )
    numbered_df = skew_aware_join(
        lines_df, block_offsets_df, ["file", "block"], "inner"
    ).selectExpr("file_id AS file", "place + shift AS number", "line")
    record_starts_df = materialize_lookup(_members(numbered_df), MAX_BROADCAST_LINES)
    tagged_df = numbered_df.join(record_starts_df, ["file", "number"], "left")
    sorted_lines = F.sort_array(F.collect_list(F.struct("number", "line")))["line"]
    multiline_records = tagged_df.filter("first IS NOT NULL").groupBy("file", "first")
    multiline_records = multiline_records.agg(
        F.array_join(sorted_lines, "\n").alias("line")
    )
    return (
        tagged_df.filter("first IS NULL")
        .select("line")
        .union(multiline_records.select("line"))
    )


def _members(numbered_df: DataFrame) -> DataFrame:
    """Map each line ``number`` in a multiline record to the number of the record's ``first`` line.

    A line such as ``7,"`` could open or close a quoted value. Consecutive candidate pairs are
    matched from the end, because a truncated record leaves only an opening quote.
    Large files are processed in slices, like any other large group.
    """
    line = F.col("line")
    boundaries_df = numbered_df.filter(
        line.contains('"') & ~line.rlike(_RECORD_CONTINUATION_PATTERN)
    ).select(
        "file",
        "number",
        (-F.col("number")).alias("backwards"),
        line.rlike(_RECORD_START_PATTERN).alias("opens"),
        line.rlike(_RECORD_END_PATTERN).alias("closes"),
    )
    with_reverse_running = partial(with_running, keys=["file"], order=["backwards"])
    next_boundary = running_min_before(F.struct("number", "closes"))
    boundaries_df = with_reverse_running(
        boundaries_df, following=next_boundary, index=running_sum_before(F.lit(1))
    ).selectExpr(
        *("file", "number", "backwards", "index"),
        "following.number AS last",
        "opens AND following.closes AS pairs",
    )
    return (
        with_reverse_running(
            boundaries_df, unpaired=running_max_before(F.expr("IF(pairs, NULL, index)"))
        )
        .filter("pairs AND (index - unpaired) % 2 = 1")
        .selectExpr(
            "file", "number AS first", "explode(sequence(number, last)) AS number"
        )
    )


def _strip_carriage_return(column: str) -> Column:
    return F.expr(
        rf"IF(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unescaped).when(cell != "", cell)
