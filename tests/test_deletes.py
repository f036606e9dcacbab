"""Check bulk deletes against a row-by-row reference model that enforces foreign keys."""

from pathlib import Path

import pytest

from tests.compare import rows
from tests.crashes import crash
from tests.plain_database import delete_one, take_snapshot
from wardlake import plans, quality
from wardlake.operators.frames import create_local_df
from wardlake.sources import Database, Extract
from wardlake.writes.deletes import delete_rows, preview_delete
from wardlake.writes.inserts import insert_rows

OUTCOME_COLUMNS = ("table_name", "row_key", "status")


def test_bulk_deletes_match_row_by_row_deletes(spark, loaded, as_if_large):
    model = take_snapshot(loaded)
    seen_statuses = set()
    statements = [
        ("receta", False),
        ("persona", False),
        ("medicamento", False),
        ("unidad", True),
        ("persona", True),
        ("tipocontacto", True),
    ]
    for table_name, cascade in statements:
        keys = sorted(model[table_name])[::3]
        keys_df = create_local_df(
            spark, [(key,) for key in [*keys, *keys, -1, None]], f"id_{table_name} long"
        )
        expected = [
            outcome
            for key in keys
            for outcome in delete_one(model, table_name, key, cascade)
        ]
        assert rows(
            delete_rows(loaded, table_name, keys_df, cascade), *OUTCOME_COLUMNS
        ) == sorted(expected)
        seen_statuses.update(status for *_, status in expected)
    assert seen_statuses == {"deleted", "refused", "cascaded"}
    assert take_snapshot(Database(spark, loaded.folder)) == model
    assert rows(quality.check_foreign_keys(spark, loaded.folder)) == []


@pytest.mark.parametrize("cascade", [False, True])
def test_preview_returns_outcomes_without_writing(loaded, cascade):
    model = take_snapshot(loaded)
    files_before = set(Path(loaded.folder).rglob("*"))
    keys = [key for key in model["habitacion"] if key % 2]
    expected = [
        row for key in keys for row in delete_one(model, "habitacion", key, cascade)
    ]
    preview_df = preview_delete(loaded, "habitacion", "id_habitacion % 2 = 1", cascade)
    assert rows(preview_df, *OUTCOME_COLUMNS) == sorted(expected)
    assert set(Path(loaded.folder).rglob("*")) == files_before


def test_rejected_delete_lists_referencing_tables(loaded):
    charge_id = (
        loaded["historialpersona"].join(loaded["receta"], "id_detallecita").first()[0]
    )
    assert rows(
        delete_rows(loaded, "detallecita", f"id_detallecita = {charge_id}")
    ) == [
        ("detallecita", charge_id, "refused", "referred to by historialpersona, receta")
    ]


@pytest.mark.parametrize(
    "almost", ["id_receta + 0.6", "id_receta + 0.6D", "id_receta || '.6'"]
)
def test_non_integer_key_matches_no_rows(loaded, almost):
    keys_df = loaded["receta"].selectExpr(f"{almost} AS id_receta")
    assert rows(delete_rows(loaded, "receta", keys_df)) == []


def test_named_statement_is_atomic_and_idempotent_and_keys_are_not_reused(
    spark, loaded
):
    rooms = rows(loaded["habitacion"])
    stays = rows(loaded["hospitalizacion"])

    def delete_all_rooms():
        db = Database(spark, loaded.folder)
        return rows(
            delete_rows(db, "habitacion", "true", cascade=True, statement="close")
        )

    with crash():
        delete_all_rooms()
    assert rows(Database(spark, loaded.folder)["hospitalizacion"]) == stays
    with crash(after_publishing=True):
        delete_all_rooms()

    db = Database(spark, loaded.folder)
    room_df = spark.sql("SELECT 1 AS source_key, 'B' AS numero, true AS disponible")
    insert_rows(db, {"habitacion": room_df})
    assert len(delete_all_rooms()) == len(rooms) + len(stays)
    ((new_id, _, _),) = rows(Database(spark, loaded.folder)["habitacion"])
    assert new_id > rooms[-1][0]
    with pytest.raises(ValueError, match="already used"):
        delete_rows(db, "cita", "true", statement="close")


def test_retention_is_idempotent(spark, small_dir, loaded):
    first_result = rows(plans.delete_from_any_table(spark, small_dir, loaded.folder))
    version = Database(spark, loaded.folder).version
    assert (
        rows(plans.delete_from_any_table(spark, small_dir, loaded.folder))
        == first_result
        != []
    )
    assert Database(spark, loaded.folder).version == version


def test_rejects_unknown_tables_and_unvalidated_databases(
    spark, loaded, empty_dir, out
):
    with pytest.raises(ValueError, match="no tables named"):
        delete_rows(loaded, "rooms", "true")
    with pytest.raises(ValueError, match="a load has filled"):
        delete_rows(Database.over(Extract(spark, empty_dir), out), "cita", "true")
