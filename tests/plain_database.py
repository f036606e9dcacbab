"""In-memory reference model for bulk writes, applying changes row by row to dictionaries."""

import re
from decimal import Decimal

from wardlake.schema import TABLES, Kind
from wardlake.session import run_concurrently
from wardlake.sources import Database

Snapshot = dict[str, dict[int, dict]]


def take_snapshot(db: Database) -> Snapshot:
    """Return each table's rows indexed by primary key, asserting that the keys are unique."""

    def collect_rows_by_key(table_name: str) -> dict[int, dict]:
        table_rows = db[table_name].collect()
        assert len({row[0] for row in table_rows}) == len(table_rows)
        return {row[0]: row.asDict() for row in table_rows}

    return dict(zip(TABLES, run_concurrently(db.spark, collect_rows_by_key, TABLES)))


def violates_field_constraint(field, row) -> bool:
    value = row[field.name]
    if value is None:
        return field.required
    return bool(
        field.max_length
        and len(value) > field.max_length
        or field.allowed
        and value not in field.allowed
        or field.not_before
        and row[field.not_before]
        and value < row[field.not_before]
        or field.kind is Kind.TIME
        and not re.fullmatch(r" *([01]\d|2[0-3])(:[0-5]\d){2} *", value)
        or field.kind is Kind.MONEY
        and abs(value) >= Decimal(10**8)
    )


def merge_one(tables: Snapshot, table_name: str, change: dict) -> str:
    table = TABLES[table_name]
    rows_by_key = tables[table_name]
    key, row = change[table.key], {column: change[column] for column in table.columns}
    if any(violates_field_constraint(field, row) for field in table.all_fields):
        return "constraint_violation"
    for column in table.unique_columns:
        if row[column] in {
            other[column] for k, other in rows_by_key.items() if k != key
        } - {None}:
            return "duplicate_value"
    for field in table.foreign_keys:
        if row[field.name] is not None and row[field.name] not in tables[field.parent]:
            return "unknown_reference"
    row |= {f.name: row[f.name].strip() for f in table.fields if f.kind is Kind.TIME}
    old_row, rows_by_key[key] = rows_by_key.get(key), row
    return (
        "inserted" if old_row is None else "unchanged" if old_row == row else "updated"
    )


def delete_one(
    tables: Snapshot, table_name: str, key: int, cascade: bool
) -> list[tuple]:
    referencing_rows = [
        (child.name, child_key)
        for child in TABLES.values()
        for column in child.references_to(table_name)
        for child_key, row in tables[child.name].items()
        if row[column] == key
    ]
    if referencing_rows and not cascade:
        return [(table_name, key, "refused")]
    del tables[table_name][key]
    outcomes = [(table_name, key, "deleted")]
    for child, child_key in referencing_rows:
        if child_key in tables[child]:
            child_outcomes = delete_one(tables, child, child_key, cascade)
            outcomes += [(*row, "cascaded") for *row, _ in child_outcomes]
    return outcomes


def diff_snapshots(old: Snapshot, new: Snapshot) -> list[tuple]:
    changes = []
    for table_name in TABLES:
        for key in old[table_name].keys() | new[table_name].keys():
            before, after = old[table_name].get(key), new[table_name].get(key)
            if not before or not after:
                changes.append(
                    (table_name, key, "inserted" if after else "deleted", None)
                )
            elif changed_columns := sorted(c for c in before if before[c] != after[c]):
                changes.append((table_name, key, "updated", ",".join(changed_columns)))
    return sorted(changes)
