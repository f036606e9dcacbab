"""Validation shared by inserts and merges, which accept or reject each row independently."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.key_sets import KeySet
from wardlake.quality.conversion import conversion_rules
from wardlake.quality.rules import describe_violations, row_rules, with_rejection_reason
from wardlake.schema import Field
from wardlake.writes.outcomes import CONSTRAINT_VIOLATION

INSERTED = "inserted"
DUPLICATE_VALUE = "duplicate_value"
UNKNOWN_REFERENCE = "unknown_reference"


def with_validation_status(
    df: DataFrame, fields: Sequence[Field], parent_keys: Callable[[str], KeySet]
) -> DataFrame:
    """Add ``status`` and ``reason`` to conformed rows, checking all constraints except uniqueness.

    Row-level violations take precedence over foreign key violations. Valid rows get the status
    'inserted'.
    """
    cast_rules = conversion_rules(fields)
    status = (
        F.when(F.isnull("reason"), INSERTED)
        .when(
            describe_violations([*cast_rules, *row_rules(fields)]).isNull(),
            UNKNOWN_REFERENCE,
        )
        .otherwise(CONSTRAINT_VIOLATION)
    )
    return with_rejection_reason(df, fields, parent_keys, cast_rules).withColumn(
        "status", status
    )


def refused_row(fields: Sequence[Field]) -> Column:
    """Serialize a rejected row to JSON, including values that failed to cast; null if accepted."""
    string_exprs = [
        f"nvl(unconverted.{f.name}, string({f.name})) AS {f.name}" for f in fields
    ]
    return F.expr(
        f"IF(reason IS NULL, NULL, to_json(struct({', '.join(string_exprs)})))"
    )
