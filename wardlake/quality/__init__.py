"""Table-level data quality: constraint checks, and audits for issues no constraint covers."""

from wardlake.quality.audits import find_double_entries, reconcile_room_flags
from wardlake.quality.checks import (
    check_allowed_values,
    check_date_ranges,
    check_foreign_keys,
    check_primary_keys,
    check_required_columns,
    check_text_formats,
    check_unique_columns,
)

__all__ = [
    "check_allowed_values",
    "check_date_ranges",
    "check_foreign_keys",
    "check_primary_keys",
    "check_required_columns",
    "check_text_formats",
    "check_unique_columns",
    "find_double_entries",
    "reconcile_room_flags",
]
