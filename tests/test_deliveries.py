"""Tests for a database backed by an extract with late-arriving or conflicting rows."""

import pytest

from tests.compare import assert_same_rows, rows
from tests.extracts import append_part_file, make_request
from wardlake import identity, metrics, quality, reports, writes
from wardlake.registry import QUERIES
from wardlake.schema import rejected_table_name
from wardlake.sources import Database, Extract
from wardlake.writes.deliveries import RENUMBERED_KEYS_TABLE, open_synced_database
from wardlake.writes.inserts import insert_rows
from wardlake.writes.requests import ASSIGN_CONTACT, INSERT_CHARGES

NEW_CHARGE = make_request(
    1, INSERT_CHARGES, id_cita=1, id_catalogo=1, texto="", importe="10"
)


def test_late_and_colliding_charges_are_counted_without_duplicate_keys(
    spark, extract, out
):
    folder = extract(
        cita=[(1, 1)],
        detallecita=[(9, 2, "", 1, "0.5"), (10, 1, "", 1, "5")],
        catalogo=[(1, "metodopago")],
        solicitud=[NEW_CHARGE],
    )
    assert rows(writes.refresh_person_totals(spark, folder, out)) == [
        (1, 2, 15, "updated")
    ]

    late_row = (7, 1, "", 1, "100")
    colliding_row = (11, 1, "", 1, "1000")
    duplicate_row = (10, 1, "", 1, "5")
    conflicting_row = (9, 1, "", 1, "77")
    append_part_file(
        folder, "detallecita", [late_row, colliding_row, duplicate_row, conflicting_row]
    )
    assert rows(Database(spark, out)["detallecita"], "id_detallecita") == [
        (9,),
        (10,),
        (11,),
    ]
    assert rows(writes.refresh_person_totals(spark, folder, out)) == [
        (1, 4, 1115, "updated")
    ]

    # Append a prescription that references the renumbered charge, a duplicate of that charge,
    # and the missing appointment for charge 9.
    append_part_file(folder, "receta", [(1, 11), (2, 7)])
    append_part_file(folder, "detallecita", [colliding_row])
    append_part_file(folder, "cita", [(2, 1)])
    assert rows(writes.refresh_person_totals(spark, folder, out)) == [
        (1, 5, 1115.5, "updated")
    ]
    db = Database(spark, out)
    stored_charges = rows(db["detallecita"], "id_detallecita", "pago")
    assert stored_charges == [(7, 100), (9, 0.5), (10, 5), (11, 10), (12, 1000)]
    assert rows(db.read(RENUMBERED_KEYS_TABLE)) == [("detallecita", 11, 12)]
    assert rows(db["receta"], "id_receta", "id_detallecita") == [(1, 12), (2, 7)]
    rejected_charges = rows(
        db.read(rejected_table_name("detallecita")), "pago", "reason"
    )
    assert rejected_charges == [(77, "repeated id_detallecita")]
    assert rows(quality.check_primary_keys(spark, db)) == []
    assert open_synced_database(Extract(spark, folder), out).version == db.version


def test_totals_reflect_merged_patients(spark, extract, out):
    folder = extract(
        persona=[(1, "5", "Ana", "Soto"), (2, "5", "Ana", "Soto")],
        cita=[(1, 1), (2, 2)],
        detallecita=[(1, 1, "", 1, "3"), (2, 2, "", 1, "4")],
    )
    writes.refresh_person_totals(spark, folder, out)
    identity.merge_duplicate_people(spark, folder, out)
    totals = rows(
        writes.refresh_person_totals(spark, folder, out), "id_persona", "total"
    )
    assert totals == rows(metrics.total_paid_by_person(spark, out)) == [(1, 7)]


@pytest.mark.parametrize("name", [*reports.__all__, "appointment_reminders"])
def test_query_on_unchanged_database_matches_messy_extract(spark, messy_dir, name):
    db = Database.over(Extract(spark, messy_dir))
    query = QUERIES[name]
    assert_same_rows(rows(query(spark, db)), rows(query(spark, messy_dir)))


def test_contact_with_conflicting_numbers_does_not_duplicate_links(spark, extract, out):
    folder = extract(
        persona=[(1,), (2,), (3,)],
        catalogo=[(1, "tipocontacto")],
        personacontacto=[(n, n, 5, "2025-01-01", None, f"+999 {n}", 1) for n in (1, 2)],
        solicitud=[
            make_request(
                1, ASSIGN_CONTACT, id_persona=3, id_contacto=5, desde="2025-07-01"
            )
        ],
    )
    writes.assign_contacts(spark, folder, out)
    contacts = rows(reports.person_contacts(spark, out), "id_persona", "numero")
    assert contacts == [(1, "+999 1"), (2, "+999 2"), (3, "+999 2")]


def test_references_to_merged_person_are_remapped_to_master_record(spark, extract, out):
    folder = extract(
        persona=[(1, "77", "Ana", "Paz"), (2, "77", "Ana", "Paz")], cita=[(1, 2)]
    )
    identity.merge_duplicate_people(spark, folder, out)
    append_part_file(folder, "cita", [(2, 2)])
    append_part_file(
        folder,
        "solicitud",
        [make_request(1, ASSIGN_CONTACT, id_persona=2, desde="2025-07-01")],
    )
    identity.merge_duplicate_people(spark, folder, out)
    writes.assign_contacts(spark, folder, out)
    db = Database(spark, out)
    link_df = spark.sql(
        "SELECT 1 AS source_key, 2 AS id_persona, '2025-07-02' AS fechainicio"
    )
    insert_rows(db, {"personacontacto": link_df})
    assert rows(db["cita"], "id_cita", "id_persona") == [(1, 1), (2, 1)]
    assert rows(db["personacontacto"], "id_persona") == [(1,), (1,)]
