"""Tests for validated inserts into any table. All names and numbers are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import rows
from tests.crashes import crash
from wardlake.operators.frames import create_local_df
from wardlake.quality.conversion import conform_to_schema
from wardlake.schema import Field, Kind
from wardlake.sources import Database, Extract
from wardlake.writes.inserts import insert_rows

PEOPLE_SCHEMA = (
    "source_key int, ci string, nombre string, apellidopaterno string, genero string"
)
ROOMS_SCHEMA = "source_key int, numero string, disponible boolean"
STAYS_SCHEMA = "source_key int, id_paciente int, id_habitacion int, id_medico int, fechaingreso date"


@pytest.fixture
def db(spark, extract, out):
    folder = extract(
        persona=[(5, "100")], personalmedico=[(7,)], habitacion=[(1, "A", True)]
    )
    return Database.over(Extract(spark, folder), out)


def test_rows_are_validated_in_order_and_can_reference_new_parents(
    spark, db, as_if_large
):
    people = [
        (1, "100", "Ana", "Soto", None),
        (2, "200", "Eva", "Paz", "F"),
        (3, "200", "Eva", "Paz", "Femenino"),
        (4, "200", "Eva", "Paz", "Femenino"),
        (5, "200", None, "Paz", None),
        (6, None, "Luis", "Rey", None),
        (7, None, "Luis", "Rey", None),
    ]
    admission_date = date(2025, 7, 1)
    new_rows = {
        "hospitalizacion": create_local_df(
            spark,
            [
                (1, 6, 2, 7, admission_date),
                (2, 9, 1, 7, admission_date),
                (3, 9, 1, 7, None),
            ],
            STAYS_SCHEMA,
        ),
        "habitacion": create_local_df(
            spark, [(1, "B", True), (2, "x" * 11, True)], ROOMS_SCHEMA
        ),
        "persona": create_local_df(spark, people, PEOPLE_SCHEMA),
    }
    both_violations = "unknown id_paciente, missing fechaingreso"
    outcomes_df = insert_rows(db, new_rows)
    assert rows(
        outcomes_df, "table_name", "source_key", "status", "reason", "new_id"
    ) == [
        ("habitacion", 1, "inserted", None, 2),
        ("habitacion", 2, "constraint_violation", "too_long numero", None),
        ("hospitalizacion", 1, "inserted", None, 1),
        ("hospitalizacion", 2, "unknown_reference", "unknown id_paciente", None),
        ("hospitalizacion", 3, "constraint_violation", both_violations, None),
        ("persona", 1, "duplicate_value", "repeated ci", None),
        ("persona", 2, "constraint_violation", "not_allowed genero", None),
        ("persona", 3, "inserted", None, 6),
        ("persona", 4, "duplicate_value", "repeated ci", None),
        ("persona", 5, "constraint_violation", "missing nombre", None),
        ("persona", 6, "inserted", None, 7),
        ("persona", 7, "inserted", None, 8),
    ]
    assert rows(db["persona"], "id_persona", "ci") == [
        (5, "100"),
        (6, "200"),
        (7, None),
        (8, None),
    ]
    assert rows(db["hospitalizacion"]) == [(1, 6, 2, 7, admission_date, None)]
    assert rows(db["habitacion"]) == [(1, "A", True), (2, "B", False)]


def test_row_is_inserted_once_per_sender_across_crashes_and_reruns(spark, db):
    new_rows = {"habitacion": create_local_df(spark, [(1, "B", True)], ROOMS_SCHEMA)}
    with crash():
        insert_rows(db, new_rows)
    for sender in ("", "", "annex"):
        insert_rows(Database(spark, db.folder), new_rows, sender)
    stored_rows = rows(
        Database(spark, db.folder)["habitacion"], "id_habitacion", "numero"
    )
    assert stored_rows == [(1, "A"), (2, "B"), (3, "B")]


def test_duplicate_source_key_or_unknown_table_commits_nothing(spark, db):
    duplicate_keys_df = create_local_df(
        spark, [(1, "B", True), (1, "C", True)], ROOMS_SCHEMA
    )
    with pytest.raises(ValueError, match="2 new habitacion rows have source_key 1"):
        insert_rows(db, {"habitacion": duplicate_keys_df})
    with pytest.raises(ValueError, match="no tables"):
        insert_rows(db, {"rooms": duplicate_keys_df})
    assert not Database(spark, db.folder).has("habitacion")


def test_rerun_commits_nothing_and_fractional_source_key_is_rejected(spark, db):
    room_df = spark.sql("SELECT '1' AS Source_Key, 'B' AS numero, true AS disponible")
    first_outcomes = rows(insert_rows(db, {"habitacion": room_df}))
    version = db.version
    assert rows(insert_rows(db, {"habitacion": room_df})) == first_outcomes != []
    fractional_key_df = room_df.selectExpr("1.5 AS source_key", "numero", "disponible")
    with pytest.raises(ValueError, match="source_key"):
        insert_rows(db, {"habitacion": fractional_key_df})
    assert db.version == version


def test_strings_are_cast_and_only_malformed_rows_are_rejected(spark, db):
    prices = [" 12.345", "99999999.995", "1e3", "", None]
    drugs = [(n, f"A{n}", "Agua", "", price) for n, price in enumerate(prices)]
    appointments = [
        (1, "5", 7, "", "2025-03-09 02:30:00"),
        (2, "5", 7, "", "2025-02-30 08:00:00"),
    ]
    contracts = [
        (1, 7, "2025-01-01", 10.0, None),
        (2, 7, "2025-01-01", 1e8, None),
        (3, 7, "2025-01-01", 10.0, "never"),
    ]
    schemas = {
        "medicamento": "atc string, nombre string, descripcion string, PrecioUnitario string",
        "cita": "id_persona string, id_medico int, estado string, fechahora string",
        "contratacion": "id_personalmedico int, fechainicio string, salario double,"
        " fechafin string",
    }
    new_rows = {
        name: create_local_df(spark, records, f"source_key int, {schemas[name]}")
        for name, records in zip(schemas, (drugs, appointments, contracts))
    }
    rejected_df = insert_rows(db, new_rows).filter("status = 'constraint_violation'")
    assert rows(rejected_df, "table_name", "source_key", "reason") == [
        ("cita", 2, "malformed fechahora"),
        ("contratacion", 2, "malformed salario"),
        ("contratacion", 3, "malformed fechafin"),
        *[("medicamento", n, "malformed preciounitario") for n in (1, 2, 3)],
        ("medicamento", 4, "missing preciounitario"),
    ]
    rejected_row = json.loads(
        rejected_df.filter("table_name = 'cita'").first().refused_row
    )
    assert rejected_row["fechahora"] == "2025-02-30 08:00:00"
    assert rows(db["medicamento"], "preciounitario") == [(Decimal("12.35"),)]
    assert rows(db["cita"]) == [(1, 5, 7, "", datetime(2025, 3, 9, 2, 30))]
    assert rows(db["contratacion"]) == [(1, 7, date(2025, 1, 1), 10, None)]


@pytest.mark.parametrize(
    ("given", "kind", "expected"),
    [
        ("' -7 '", Kind.QUANTITY, -7),
        ("3.0", Kind.QUANTITY, 3),
        ("3.5", Kind.QUANTITY, None),
        ("2147483648", Kind.QUANTITY, None),
        ("'9007199254740993'", Kind.ID, 9007199254740993),
        ("'9223372036854775808'", Kind.ID, None),
        ("-0.005", Kind.MONEY, Decimal("-0.01")),
        ("double('NaN')", Kind.MONEY, None),
        ("true", Kind.MONEY, None),
        ("'TRUE'", Kind.FLAG, True),
        ("'perhaps'", Kind.FLAG, None),
        ("'2025-7-1'", Kind.DATE, None),
        ("20250701", Kind.DATE, None),
        ("TIMESTAMP_NTZ '2025-07-01 23:59:59'", Kind.DATE, date(2025, 7, 1)),
        ("DATE '2025-07-01'", Kind.TIMESTAMP, datetime(2025, 7, 1)),
        ("12", Kind.TEXT, "12"),
        ("array('a')", Kind.TEXT, None),
    ],
)
def test_conform_to_schema_casts_or_flags_values(spark, given, kind, expected):
    (row,) = conform_to_schema(
        spark.sql(f"SELECT {given} AS X"), [Field("x", kind)]
    ).collect()
    assert row.x == expected
    assert (row.unconverted.x is not None) == (expected is None)
