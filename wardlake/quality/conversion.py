"""Cast input columns to their declared types without failing the job on an invalid value.

A value that cannot be cast becomes null, and its text is preserved in the ``unconverted`` struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DateType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from wardlake.functions.literals import parse_literal
from wardlake.quality.rules import MALFORMED, Rule
from wardlake.schema import Field, Kind

_CALENDAR_TYPES = (DateType, TimestampNTZType, TimestampType)

# Input types accepted for each column kind, in addition to strings.
_ACCEPTED_TYPES = {
    Kind.ID: NumericType,
    Kind.QUANTITY: NumericType,
    Kind.MONEY: NumericType,
    Kind.FLAG: BooleanType,
    Kind.DATE: _CALENDAR_TYPES,
    Kind.TIMESTAMP: _CALENDAR_TYPES,
    Kind.TEXT: AtomicType,
    Kind.TIME: AtomicType,
}


def conform_to_schema(
    df: DataFrame, fields: Sequence[Field], *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols``, ``fields`` cast to their declared types, and ``unconverted``.

    Column names match case-insensitively, and missing fields are null. Strings are parsed as strict
    literals. Money is rounded to two decimal places and must not overflow, ids and quantities must
    be whole numbers, dates are cast to timestamps at midnight, and timestamps to dates by truncation.
    """
    input_columns = {column.name.lower(): column for column in df.schema}
    missing_names = [field.name for field in fields if field.name not in input_columns]
    df = df.withColumns(dict.fromkeys(missing_names, F.lit(None)))
    converted_cols, unconverted_cols = [], []
    for field in fields:
        column = input_columns.get(field.name, StructField(field.name, NullType()))
        value = _convert_column(column, field.kind)
        converted_cols.append(value.alias(field.name))
        unconverted_cols.append(
            F.when(value.isNull(), F.col(column.name).cast("string")).alias(field.name)
        )
    return df.select(
        *passthrough_cols,
        *converted_cols,
        F.struct(*unconverted_cols).alias("unconverted"),
    )


def cast_to_exact_bigint(df: DataFrame, column_name: str) -> Column:
    """Cast a key or position to bigint. Fractional values become null, so 17.6 never matches 17."""
    (column,) = df.select(column_name).schema
    return _convert_column(column, Kind.ID).alias(column_name)


def conversion_rules(fields: Sequence[Field]) -> list[Rule]:
    """Return rules that flag the values ``conform_to_schema`` failed to cast."""
    return [
        Rule(MALFORMED, f.name, f"unconverted.{f.name} IS NOT NULL") for f in fields
    ]


def _convert_column(column: StructField, kind: Kind) -> Column:
    name, data_type = column.name, column.dataType
    if data_type.simpleString() == kind.spark_type:
        return F.col(name)
    if isinstance(data_type, StringType) and kind.spark_type != "string":
        return parse_literal(name, kind)
    if not isinstance(data_type, _ACCEPTED_TYPES[kind]):
        return F.lit(None).cast(kind.spark_type)
    value = F.col(name).try_cast(kind.spark_type)
    return (
        F.when(value == F.col(name), value)
        if kind in (Kind.ID, Kind.QUANTITY)
        else value
    )
