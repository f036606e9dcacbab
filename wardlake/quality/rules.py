"""Schema constraints expressed as SQL predicates, shared by quality checks, loads and writes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.literals import matches_literal_pattern
from wardlake.operators.key_sets import KeySet
from wardlake.schema import Field, Kind, Table

MISSING = "missing"
TOO_LONG = "too_long"
MALFORMED = "malformed"
NOT_ALLOWED = "not_allowed"
BEFORE_START = "before_start"
UNKNOWN = "unknown"
REPEATED = "repeated"


class Rule(NamedTuple):
    """A validation rule. The ``broken`` predicate detects ``fault`` in ``column``; null passes."""

    fault: str
    column: str
    broken: str


def row_rules(fields: Iterable[Field]) -> Iterator[Rule]:
    """Yield the row-level rules, which can be evaluated without a join or aggregation."""
    for field in fields:
        name = field.name
        if field.required:
            yield Rule(MISSING, name, f"{name} IS NULL")
        if field.max_length:
            yield Rule(TOO_LONG, name, f"length({name}) > {field.max_length}")
        if field.kind is Kind.TIME:
            yield Rule(
                MALFORMED, name, f"NOT {matches_literal_pattern(name, Kind.TIME)}"
            )
        if field.allowed:
            allowed_values = ", ".join(f"'{value}'" for value in field.allowed)
            yield Rule(NOT_ALLOWED, name, f"{name} NOT IN ({allowed_values})")
        if field.not_before:
            yield Rule(BEFORE_START, name, f"{name} < {field.not_before}")


def describe_violations(rules: Iterable[Rule]) -> Column:
    """Each column's first fault, as in 'missing nombre, unknown id_turno'; or null."""
    when_clauses = defaultdict(str)
    for rule in rules:
        when_clauses[
            rule.column
        ] += f" WHEN {rule.broken} THEN '{rule.fault} {rule.column}'"
    case_exprs = ", ".join(f"CASE{clauses} END" for clauses in when_clauses.values())
    return F.expr(f"nullif(concat_ws(', ', {case_exprs}), '')")


def with_rejection_reason(
    df: DataFrame,
    fields: Sequence[Field],
    get_parent_keys: Callable[[str], KeySet],
    extra_rules: Iterable[Rule] = (),
) -> DataFrame:
    """Add a ``reason`` column that explains why a row is rejected, or is null for a valid row.

    ``get_parent_keys`` returns the distinct keys of a parent table.
    """
    columns = df.columns
    rules = [*extra_rules, *row_rules(fields)]
    for field in fields:
        if field.parent:
            match_col = f"known_{field.name}"
            df = get_parent_keys(field.parent).mark(df, field.name, match_col)
            rules.append(
                Rule(
                    UNKNOWN,
                    field.name,
                    f"{field.name} IS NOT NULL AND {match_col} IS NULL",
                )
            )
    return df.withColumn("reason", describe_violations(rules)).selectExpr(
        *columns, "reason"
    )


def to_storage_format(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select the table's columns and ``extra_columns`` for storage, trimming time-of-day values."""
    trimmed_times = {
        field.name: F.trim(field.name)
        for field in table.fields
        if field.kind is Kind.TIME
    }
    return df.withColumns(trimmed_times).selectExpr(*table.columns, *extra_columns)
