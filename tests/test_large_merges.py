"""Tests that merges limit disk usage when there are as many changes as stored rows."""

from decimal import Decimal
from unittest.mock import patch

from tests.compare import rows
from tests.plans import parquet_writes
from wardlake.operators import key_sets
from wardlake.operators.frames import create_local_df
from wardlake.schema import TABLES
from wardlake.sources import Database
from wardlake.writes.merges import merge_rows


def test_stored_rows_are_compared_without_being_materialized(spark, with_bitmaps, out):
    db = Database(spark, out)
    stored_rows = {"unidad": [(1, "former")], "equipamiento": [(1, 1, "a")]}
    db.replace_tables(
        {
            name: create_local_df(spark, stored_rows[name], TABLES[name].ddl)
            for name in stored_rows
        }
    )
    change_rows = {
        "unidad": [(1, 1, "b"), (2, 2, "c"), (3, 2, "c")],
        "equipamiento": [(4, 1, 1, "a"), (5, 2, 2, "a"), (6, 3, 3, "a")],
    }
    changes = {
        name: create_local_df(
            spark, change_rows[name], f"seq bigint, {TABLES[name].ddl}"
        )
        for name in change_rows
    }
    with parquet_writes() as writes:
        outcomes_df = merge_rows(db, changes)
    expected_statuses = [
        "updated",
        "inserted",
        "unchanged",
        "unchanged",
        "inserted",
        "unknown_reference",
    ]
    assert rows(outcomes_df, "seq", "status") == list(enumerate(expected_statuses, 1))
    assert not any("old" in df.columns for df in writes.values())
    assert rows(merge_rows(db, changes)) == rows(outcomes_df)
    assert rows(db["unidad"]) == [(1, "b"), (2, "c")]


def test_parent_key_bitmap_is_built_once_for_all_child_tables(spark, with_bitmaps, out):
    db = Database(spark, out)
    stored_rows = {
        "unidad": [(1, "a")],
        "medicamento": [(1, "a", "a", "a", Decimal(1))],
    }
    stored_rows |= {"almacen": [], "equipamiento": []}
    db.replace_tables(
        {
            name: create_local_df(spark, stored_rows[name], TABLES[name].ddl)
            for name in stored_rows
        }
    )
    change_rows = {
        "unidad": [(1, 2, "b"), (2, 2, "c"), (3, 3, None), (4, None, "d")],
        "equipamiento": [
            (5, 1, 1, "a"),
            (6, 2, 2, "a"),
            (7, 3, 3, "a"),
            (8, 4, None, "a"),
        ],
        "almacen": [(9, 1, 1, 2, 5), (10, 2, 1, 3, 5)],
    }
    changes = {
        name: create_local_df(
            spark, change_rows[name], f"seq bigint, {TABLES[name].ddl}"
        )
        for name in change_rows
    }
    with patch.object(key_sets, "packed", wraps=key_sets.packed) as packed_spy:
        outcomes_df = merge_rows(db, changes)
    assert packed_spy.call_count == len(["unidad", "medicamento"])
    expected_statuses = [
        *("inserted", "updated", "constraint_violation", "constraint_violation"),
        *("inserted", "inserted", "unknown_reference", "constraint_violation"),
        *("inserted", "unknown_reference"),
    ]
    assert rows(outcomes_df, "seq", "status") == list(enumerate(expected_statuses, 1))
