"""Test what unordered row comparisons miss: sort order, parameters, views and SQL functions."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.compare import rows
from wardlake import metrics, reports
from wardlake.operators.frames import create_local_df
from wardlake.schema import TABLES
from wardlake.sources import FrameTables
from wardlake.sql_catalog import register_hospital

PAYMENTS = [(1, "10"), (1, "20"), (2, "60"), (3, "1000")]

# Synthetic people. Doctor 1 is person 3, so using the wrong join key changes the results.
STAFF_DATA = dict(
    persona=[
        (1, None, "Ana", "Soto"),
        (2, None, "Luis", None),
        (3, None, "Eva", "Paz"),
    ],
    personalmedico=[(1, 3), (2, 2)],
)


@pytest.mark.parametrize(
    "report, column, descending",
    [
        (reports.latest_appointment_per_patient, "fechacita", True),
        (reports.most_recent_patients, "fechaultimacita", True),
        (reports.top_prescribed_drugs, "vecesrecetado", True),
        (reports.stays_per_room, "cantidadpacientes", True),
        (reports.upcoming_appointments, "fechahora", False),
    ],
)
def test_report_rows_are_sorted(spark, sample_dir, report, column, descending):
    values = [row[column] for row in report(spark, sample_dir).collect()]
    assert len(set(values)) > 1 and values == sorted(values, reverse=descending)


def test_latest_appointments_keep_ties_and_exclude_older_rows_from_counts(
    spark, extract
):
    latest_ts = datetime(2025, 8, 1, 9)
    appointments = [
        (1, 1, 1, "x", "2025-01-01"),
        *((n, 1, n % 2 + 1, "x", latest_ts) for n in (2, 3, 4)),
    ]
    folder = extract(cita=appointments, **STAFF_DATA)
    doctors = rows(reports.latest_appointment_per_patient(spark, folder), "medico")
    assert doctors == [("Eva",), ("Eva",), ("Luis",)]
    assert rows(reports.most_recent_patients(spark, folder)) == [
        ("Ana Soto", latest_ts, None, 1),
        ("Ana Soto", latest_ts, "Eva Paz", 2),
    ]
    assert rows(reports.most_recent_patients(spark, folder, top=1), "medico") == [
        ("Eva Paz",)
    ]


def test_drug_and_dose_ties_are_broken_lexicographically(spark, extract):
    folder = extract(
        catalogo=[
            (1, "medicamento", "B"),
            (2, "medicamento", None),
            (3, "medicamento", "A"),
        ],
        receta=[(n, 1, n % 3 + 1, 1, dose) for n, dose in enumerate("bbbaaa")],
    )
    top_drugs_df = reports.top_prescribed_drugs(spark, folder, top=2)
    assert top_drugs_df.collect() == [("A", 2, "a"), ("B", 2, "a")]


def test_contract_end_date_is_inclusive(spark, extract):
    folder = extract(
        personalmedico=[(1, 1, 1, 1, [(1, "2030-01-01", "1", "2030-06-30")])]
    )
    timestamps = [
        datetime(2025, 1, 1),
        datetime(2030, 6, 30, 23, 59),
        datetime(2030, 7, 1),
    ]
    employed = [
        metrics.doctor_is_employed(spark, folder, now).first()[1] for now in timestamps
    ]
    assert employed == [True, True, False]


def test_null_contract_is_ignored_but_contract_with_all_null_fields_counts(
    spark, extract
):
    contract_arrays = [None, [], [None], [None, ()]]
    folder = extract(
        personalmedico=[
            (n, 1, 1, 1, contracts) for n, contracts in enumerate(contract_arrays)
        ]
    )
    employed = rows(metrics.doctor_is_employed(spark, folder))
    assert employed == [(0, False), (1, False), (2, False), (3, True)]


def test_reports_run_on_plain_dataframes(spark):
    rooms_df = create_local_df(
        spark, [(1, "A", False), (2, "B", None)], TABLES["habitacion"].ddl
    )
    assert rows(
        reports.occupied_rooms(spark, FrameTables({"habitacion": rooms_df}))
    ) == [("A",)]


def test_register_hospital_exposes_tables_views_and_functions_to_sql(spark, extract):
    folder = extract(
        cita=[(1, 1, 1, "Completada"), (2, 1, 1, "Anulada"), (3, None, 1)],
        detallecita=[
            (n, appointment_id, "", 1, amount)
            for n, (appointment_id, amount) in enumerate(PAYMENTS)
        ],
        **STAFF_DATA,
    )
    register_hospital(spark, folder)
    functions_query = """SELECT TotalPagadoPaciente(1), PromedioPagoPaciente(1), CitasCompletadasMedico(1),
        TotalPagadoPersona(NULL), EstaContratado(99), NumeroRecetasCita(1)"""
    assert rows(spark.sql(functions_query)) == [
        (Decimal(90), 30.0, 1, Decimal(0), False, 0)
    ]
    assert rows(spark.sql("SELECT * FROM PromedioPagoPaciente(1)")) == [(30.0,)]
    payers_query = "SELECT nombre FROM persona WHERE TotalPagadoPersona(id_persona) > 0"
    assert rows(spark.sql(payers_query)) == [("Ana",)]
    assert rows(spark.sql("SELECT DISTINCT medico FROM VistaResumenCitas")) == [
        ("Eva",)
    ]
    for view in (
        "VistaContactosPersona",
        "VistaEquiposUnidad",
        "VistaRecetasDetalladas",
    ):
        assert rows(spark.table(view)) == []
