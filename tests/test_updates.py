"""A bulk update is equivalent to updating the matching rows one at a time, in key order."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.compare import rows
from tests.crashes import crash
from tests.plain_database import merge_one, take_snapshot
from wardlake import metrics, plans
from wardlake.sources import Database
from wardlake.writes.inserts import insert_rows
from wardlake.writes.updates import update_rows

CENT = Decimal("0.01")


def test_bulk_updates_match_row_by_row_updates(spark, loaded):
    model = take_snapshot(loaded)
    seen_statuses = set()
    statements = [
        (
            "contratacion",
            "salario",
            "salario * 1.035",
            lambda row: row["salario"] * 1035 / 1000,
        ),
        ("detallecita", "pago", "pago * 500000", lambda row: row["pago"] * 500000),
        ("medicamento", "atc", "left(atc, 1)", lambda row: row["atc"][:1]),
        ("personalmedico", "id_turno", "-id_turno", lambda row: -row["id_turno"]),
        ("habitacion", "disponible", "'true'", lambda row: True),
    ]
    for name, column, sql_expr, reference_fn in statements:
        expected = []
        for key in sorted(key for key in model[name] if key % 3):
            value = reference_fn(model[name][key])
            value = (
                value.quantize(CENT, ROUND_HALF_UP)
                if isinstance(value, Decimal)
                else value
            )
            expected.append(
                (key, merge_one(model, name, model[name][key] | {column: value}))
            )
        outcomes_df = update_rows(
            loaded, name, {column: sql_expr}, f"id_{name} % 3 <> 0"
        )
        assert rows(outcomes_df, "row_key", "status") == expected
        seen_statuses.update(status for _, status in expected)
    rejection_statuses = {
        "constraint_violation",
        "duplicate_value",
        "unknown_reference",
    }
    assert seen_statuses == {"updated", "unchanged", *rejection_statuses}
    assert take_snapshot(Database(spark, loaded.folder)) == model


def test_assignments_are_evaluated_against_pre_update_row(loaded):
    before = rows(loaded["turno"], "id_turno", "horainicio", "horafin")
    update_rows(loaded, "turno", {"HoraInicio": "horafin", "horafin": "horainicio"})
    assert rows(loaded["turno"], "id_turno", "horafin", "horainicio") == before


def test_named_statement_is_idempotent_across_crashes(spark, loaded):
    before = rows(loaded["almacen"], "id_almacen", "stock")

    def restock():
        db = Database(spark, loaded.folder)
        return update_rows(db, "almacen", {"stock": "stock + 1"}, statement="restock")

    with crash():
        restock()
    with crash(after_publishing=True):
        restock()
    assert rows(restock(), "row_key", "status") == [
        (key, "updated") for key, _ in before
    ]
    db = Database(spark, loaded.folder)
    assert rows(db["almacen"], "id_almacen", "stock") == [
        (key, n + 1) for key, n in before
    ]
    with pytest.raises(ValueError, match="already used"):
        update_rows(db, "unidad", {"nombre": "'x'"}, statement="restock")


def test_named_statement_with_no_matches_is_not_reapplied_to_new_rows(spark, loaded):
    def rename_unit():
        return rows(
            update_rows(
                loaded, "unidad", {"nombre": "'Sur'"}, "nombre = 'Anexo'", "move"
            )
        )

    assert rename_unit() == []
    insert_rows(
        loaded, {"unidad": spark.sql("SELECT 1 AS source_key, 'Anexo' AS nombre")}
    )
    assert rename_unit() == []


@pytest.mark.parametrize("values", [{}, {"id_unidad": "1"}, {"name": "'Sur'"}])
def test_keys_and_unknown_columns_cannot_be_set(loaded, values):
    with pytest.raises(ValueError, match="sets some of"):
        update_rows(loaded, "unidad", values)


def test_normalized_statuses_count_toward_completed_appointments(
    spark, small_dir, loaded
):
    raw_statuses = ["Completada", " completada ", "ATENDIDA", "Completa", "anulada"]
    keys = [key for (key,) in rows(loaded["cita"], "id_cita")]
    cases = " ".join(
        f"WHEN {key} THEN '{status}'" for key, status in zip(keys, raw_statuses)
    )
    update_rows(loaded, "cita", {"estado": f"CASE id_cita {cases} ELSE 'Ausente' END"})

    assert rows(plans.tidy_appointment_statuses(spark, small_dir, loaded.folder)) == [
        (keys[1], " completada ", "Completada"),
        (keys[2], "ATENDIDA", "Completada"),
        (keys[4], "anulada", "Anulada"),
    ]
    completed = rows(metrics.completed_appointments_by_doctor(spark, loaded.folder))
    assert sum(count for _, count in completed) == 3
    assert rows(plans.tidy_appointment_statuses(spark, small_dir, loaded.folder)) == []
