"""Update the rows matching a condition in any of the 22 tables, enforcing all constraints.

An update runs as a merge whose source is derived from the existing rows, so it applies the same
validation and writes only the rows that change.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.schema import table_named
from wardlake.sources import Database
from wardlake.writes.merges import (
    MERGE_OUTCOMES_TABLE,
    MERGE_OUTCOMES_SCHEMA,
    merge_rows,
)


def update_rows(
    db: Database,
    table: str,
    values: Mapping[str, Column | str],
    where: Column | str = "true",
    statement: str | None = None,
) -> DataFrame:
    """Set ``values`` on the rows matching ``where`` in a loaded database and return the outcomes.

    Conditions and values are Columns or SQL expressions, evaluated against the pre-update rows.
    Rows are updated in primary key order and succeed or fail independently. The primary key cannot
    be updated. Returns each matched row's ``row_key`` and ``status``: 'updated', 'unchanged', or a
    rejection status with its ``reason`` and ``refused_row``.

    ``statement`` is an optional idempotency key: a named update is applied only once, so a rerun
    cannot, for example, raise a price twice. Later calls return the stored outcomes.
    """
    db.require_loaded()
    target = table_named(table)
    statement = statement or uuid.uuid4().hex
    values = {name.lower(): value for name, value in values.items()}
    updatable_columns = [field.name for field in target.fields]
    if not values or not values.keys() <= set(updatable_columns):
        raise ValueError(
            f"An update of {table} sets some of {updatable_columns}, not {list(values)}"
        )

    update_id = f"update.{statement}"
    request = {"table": table, "columns": sorted(values)}
    if db.notes.get(update_id, request) != request:
        raise ValueError(
            f"The name {statement!r} was already used for {db.notes[update_id]}"
        )
    if update_id not in db.notes:
        columns = [_to_column(value).alias(name) for name, value in values.items()]
        key = F.col(target.key)
        changes = db[table].filter(where).select(key.alias("seq"), key, *columns)
        merge_rows(db, {table: changes}, sender=update_id, notes={update_id: request})
    return (
        db.read(MERGE_OUTCOMES_TABLE, MERGE_OUTCOMES_SCHEMA)
        .filter(F.col("sender") == update_id)
        .drop("sender", "seq")
    )


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else F.lit(value)
