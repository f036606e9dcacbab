"""Tests for batch inserts and the totals incrementally maintained from them."""

from decimal import Decimal

from tests.compare import rows
from tests.extracts import append_part_file, make_request
from tests.crashes import crash
from wardlake import writes
from wardlake.sources import Database
from wardlake.writes.outcomes import REQUEST_OUTCOMES_TABLE
from wardlake.writes.requests import INSERT_CHARGES, INSERT_SHIFTS

CLINIC_DATA = dict(
    cita=[(1, 10), (2, 20), (3, 30)],
    detallecita=[(50, 1, "Tos", 1, "5.00"), (51, 3, "Tos", 1, "7.00")],
    catalogo=[(1, "metodopago", "Caja")],
)


def charge_request(seq, batch_id, appointment=1, amount="1.005"):
    arguments = dict(id_cita=appointment, id_catalogo=1, texto="", importe=amount)
    return make_request(seq, INSERT_CHARGES, lote=batch_id, **arguments)


def test_invalid_row_quarantines_entire_batch(spark, extract, out):
    shift_request = make_request(
        5, INSERT_SHIFTS, lote=2, texto="Noche", desde=" 22:00:00", hasta="06:00:00"
    )
    log = [
        charge_request(1, None),
        charge_request(2, 2),
        charge_request(3, 2, amount="1,5"),
        charge_request(4, None),
        shift_request,
    ]
    writes.append_insert_batches(
        spark, extract(solicitud=log + log, **CLINIC_DATA), out
    )

    db = Database(spark, out)
    assert rows(
        db.read(REQUEST_OUTCOMES_TABLE), "seq", "status", "reason", "new_id"
    ) == [
        (1, "accepted", None, 52),
        (2, "batch_failed", "row 3 of the same batch is bad", None),
        (3, "constraint_violation", "malformed pago", None),
        (4, "accepted", None, 53),
        (5, "accepted", None, 1),
    ]
    assert rows(db["detallecita"])[2:] == [
        (key, 1, "", 1, Decimal("1.01")) for key in (52, 53)
    ]
    assert rows(db["turno"]) == [(1, "Noche", "22:00:00", "06:00:00")]


def test_rerun_appends_new_batches_without_extending_processed_ones(
    spark, extract, out
):
    folder = extract(
        solicitud=[charge_request(1, 1), charge_request(2, 2, appointment=99)],
        **CLINIC_DATA
    )
    writes.append_insert_batches(spark, folder, out)
    append_part_file(
        folder,
        "solicitud",
        [charge_request(1, 1), charge_request(3, 2), charge_request(4, 3)],
    )
    batches_df = writes.append_insert_batches(spark, folder, out)
    assert rows(batches_df, "lote", "committed", "last_id") == [
        (1, True, 52),
        (2, False, None),
        (3, True, 53),
    ]
    assert Database(spark, out)["detallecita"].count() == 4


def test_late_arriving_rows_do_not_modify_committed_batch(spark, extract, out):
    folder = extract(
        solicitud=[charge_request(1, 1), charge_request(2, None)], **CLINIC_DATA
    )
    writes.append_insert_batches(spark, folder, out)
    append_part_file(
        folder,
        "solicitud",
        [
            charge_request(3, 1),
            charge_request(4, 1, appointment=99),
            charge_request(5, None),
        ],
    )
    assert rows(writes.append_insert_batches(spark, folder, out).drop("operacion")) == [
        (None, 1, 0, True, 53, 53),
        (None, 1, 0, True, 54, 54),
        (1, 1, 0, True, 52, 52),
    ]
    late_df = (
        Database(spark, out)
        .read(REQUEST_OUTCOMES_TABLE)
        .filter("status = 'arrived_late'")
    )
    assert rows(late_df, "seq") == [(3,), (4,)]


def test_totals_count_each_charge_exactly_once_across_crash_and_reruns(
    spark, extract, out
):
    folder = extract(
        solicitud=[charge_request(1, 1, 1, "1"), charge_request(2, 1, 2, "2")],
        **CLINIC_DATA
    )
    with crash(lambda tables: "detallecita" in tables, after_publishing=True):
        writes.refresh_person_totals(spark, folder, out)
    expected = [(10, 2, 6, "updated"), (20, 1, 2, "inserted"), (30, 1, 7, "unchanged")]
    assert rows(writes.refresh_person_totals(spark, folder, out)) == expected
    assert rows(writes.refresh_person_totals(spark, folder, out)) == expected

    append_part_file(folder, "solicitud", [charge_request(3, 2, 2, "-0.5")])
    assert rows(writes.refresh_person_totals(spark, folder, out))[1] == (
        20,
        2,
        1.5,
        "inserted",
    )
