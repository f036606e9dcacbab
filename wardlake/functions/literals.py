"""Strict parsers for string values. Malformed input returns null.

Spark's built-in casts are lenient (they accept '2025-7' and '1e3'), so the format is validated
with a regex first. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.schema import Kind

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

LITERAL_PATTERNS = {
    Kind.DATE: _DATE_PATTERN,
    Kind.TIME: _TIME_PATTERN,
    Kind.TIMESTAMP: f"{_DATE_PATTERN} {_TIME_PATTERN}",
    Kind.MONEY: "[+-]?[0-9]+([.][0-9]+)?",
}
_ALL_PATTERNS = {
    **LITERAL_PATTERNS,
    Kind.ID: "[+-]?[0-9]+",
    Kind.QUANTITY: "[+-]?[0-9]+",
    Kind.FLAG: "(?i:true|false|t|f|1|0)",
}


def matches_literal_pattern(column: str, kind: Kind) -> str:
    """Build a SQL predicate that checks the column against the literal pattern for ``kind``."""
    return rf"(trim({column}) RLIKE r'\A{_ALL_PATTERNS[kind]}\z')"


def parse_literal(column: str, kind: Kind) -> Column:
    """Parse a string column as ``kind``.

    Money is rounded to two decimal places, half away from zero, and is null on overflow.
    """
    cast_expr = f"try_cast(trim({column}) AS {kind.spark_type})"
    return F.expr(
        f"CASE WHEN {matches_literal_pattern(column, kind)} THEN {cast_expr} END"
    )
