"""Check queries against hand-computed results on a small synthetic hospital dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import rows
from tests.extracts import make_request, write_extract
from wardlake.registry import QUERIES

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
EVE = datetime(2025, 5, 31, 23, 59, 59)
NOON = datetime(2025, 6, 1, 12)
YESTERDAY = date(2025, 6, 30)
TODAY = date(2025, 7, 1)
MAX_INT32 = 2**31 - 1

HOSPITAL_DATA = dict(
    catalogo=[
        (1, "especialidad", "Neurología"),
        (2, "especialidad", "Neurología"),
        (3, "especialidad", "neurología"),
        (1, "metodopago", "Neurología"),
        (1, "unidad", "Norte"),
        (2, "unidad", "Norte"),
        (3, "unidad", "Sur"),
        (1, "medicamento", "Agua", None, None, "A1", "", "2.50"),
        (2, "medicamento", "Sal", None, None, "A1", "", None),
    ],
    persona=[
        (1, "01", "Ana", "Paz", None, "Femenino"),
        (2, "1", "Ana", "Paz", None, "femenino"),
        (3, "1", "Luis", "Rey"),
    ],
    personacontacto=[(1, 1, None, TODAY, YESTERDAY), (2, None, None, TODAY, TODAY)],
    # Doctor 1 references person 3; doctor 2 references a nonexistent person.
    personalmedico=[
        (
            1,
            3,
            1,
            1,
            [
                (1, MAY, "10", TODAY),
                (2, TODAY, "20", YESTERDAY),
                (3, "2030-01-01", "30"),
            ],
        ),
        (2, 99, 1, 1, [(4, MAY, "40")]),
        (3, 2, 1, 1, [None]),
    ],
    cita=[
        (1, 1, 1, "Completada", EVE),
        (2, 1, 1, "Anulada", NOON),
        (3, 1, 1, "Completada", EVE),
        (4, 2, 2, "Atendida", NOON),
    ],
    detallecita=[
        (1, 1, "", 1, "10"),
        (2, 1, "", 1, "20"),
        (3, 2, "", 9, "60"),
        (4, 2, "", 9),
    ],
    receta=[
        *[(1, 1, 1, 4, "a")] * 2,
        (2, 2, 1, -1, "b"),
        (3, 3, 2, 1, "c"),
        (4, 9, 9, 1, ""),
    ],
    inventario=[
        (1, "almacen", 1, 1, MAX_INT32),
        (2, "almacen", 2, 1, MAX_INT32),
        (3, "almacen", 2, 9, -5),
        (4, "equipamiento", 3, 1, 7, "Cama", [(1, 0), (2, 0), None]),
        (5, "equipamiento", 3, None, None, "Silla", []),
    ],
    habitacion=[(1, "A", True), (2, "B", False), (3, "C", None), (4, "D", True)],
    hospitalizacion=[
        (7, 1, 1, 1, MAY),
        (8, 1, 1, 1, MAY, JUNE),
        (9, 2, 2, 1, JUNE, "2030-01-01"),
    ],
    resultadoexamen=[
        (n, 1, 1, text)
        for n, text in enumerate(["X: 1,5 u", "X: 2.5", "X:-1", "X: 9", "X: <0.5"])
    ],
    solicitud=[
        make_request(9, "HospitalizarPaciente", desde=" 2025-07-01 "),
        *[make_request(4, "RegistrarHospitalizacion", desde="2025-02-30")] * 2,
        make_request(5, "insert_detallecita", texto="", importe="1.005"),
        make_request(6, "insert_contratacion", hasta="", importe="99999999.995"),
        make_request(7, "AsignarTurnoPersonal", importe="x"),
    ],
)

EXPECTED_RESULTS = {
    "specialty_by_name": [(1, "Neurología"), (2, "Neurología")],
    "stays_per_patient": [("Ana", "Paz", 1), ("Ana", "Paz", 2)],
    "active_contracts": [
        ("Luis", "Rey", "Neurología", 10),
        ("Luis", "Rey", "Neurología", 30),
    ],
    "stock_by_unit": [("Norte", 4_294_967_289)],
    "people_without_contacts": [(2, "Ana", "Paz"), (3, "Luis", "Rey")],
    "stays_per_doctor": [(1, "Luis", 3), (3, "Ana", 0)],
    "prescription_costs": [
        (1, "Agua", 4, 2.5, 10),
        (2, "Agua", -1, 2.5, -2.5),
        (3, "Sal", 1, None, None),
    ],
    "appointment_summary": [
        (1, "Ana", 1, "Luis", EVE, "Completada"),
        (2, "Ana", 1, "Luis", NOON, "Anulada"),
        (3, "Ana", 1, "Luis", EVE, "Completada"),
    ],
    "unit_equipment": [("Sur", "Cama", 0), ("Sur", "Cama", 0)],
    "prescription_details": [
        (1, "Agua", 4, "a", "Ana"),
        (2, "Agua", -1, "b", "Ana"),
        (3, "Sal", 1, "c", "Ana"),
    ],
    "unit_stock_total": [(1, MAX_INT32), (2, MAX_INT32 - 5), (3, 0)],
    "drug_stock_total": [(1, 4_294_967_294), (2, 0)],
    "completed_appointments_by_doctor": [(1, 2), (2, 0), (3, 0)],
    "average_payment_by_patient": [(1, 30), (2, 0), (3, 0)],
    "patient_is_admitted": [(1, True), (2, False), (3, False)],
    "prescriptions_per_appointment": [(1, 2), (2, 1), (3, 0), (4, 0)],
    "assign_surrogate_keys": [
        (4, "hospitalizacion", 10),
        (5, "detallecita", 5),
        (6, "contratacion", 5),
        (9, "hospitalizacion", 11),
    ],
    "check_unique_columns": [
        ("medicamento", "atc", 1, "A1"),
        ("medicamento", "atc", 2, "A1"),
        ("persona", "ci", 2, "1"),
        ("persona", "ci", 3, "1"),
    ],
    "check_required_columns": [
        ("detallecita", "pago", 4),
        ("habitacion", "disponible", 3),
        ("medicamento", "preciounitario", 2),
    ],
    "check_allowed_values": [("persona", "genero", 2, "femenino")],
    "check_date_ranges": [
        ("contratacion", "fechafin", 2, TODAY, YESTERDAY),
        ("personacontacto", "fechafin", 1, TODAY, YESTERDAY),
    ],
    "conform_types": [
        (4, *[None] * 7, "desde"),
        (5, "", *[None] * 5, Decimal("1.01"), ""),
        (6, *[None] * 7, "hasta,importe"),
        (7, *[None] * 7, ""),
        (9, None, TODAY, *[None] * 5, ""),
    ],
    "appointment_invoices": [
        (1, 1, 2, 30, 2, 0, 7.5, 37.5),
        (2, 1, 2, 60, 1, 1, 0, 60),
    ],
    "doctor_scorecard": [
        (1, 1, True, 3, 2, 1, 90, 3, 1),
        (2, 1, True, 1, 0, 1, 0, 0, 2),
        (3, 1, False, 0, 0, 0, 0, 0, 2),
    ],
    "exam_value_statistics": [(1, 5, 4, -1, 2, 3, 9)],
    "monthly_revenue_rollup": [
        (0, None, None, None, 4, 90),
        (1, MAY, None, None, 2, 30),
        (1, JUNE, None, None, 2, 60),
        (2, MAY, "Neurología", None, 2, 30),
        (2, JUNE, "Neurología", None, 2, 60),
        (3, MAY, "Neurología", "Neurología", 2, 30),
        (3, JUNE, "Neurología", None, 2, 60),
    ],
    "top_drugs_per_specialty": [(1, 1, 1, 2, 1, 2 / 3), (1, 2, 2, 1, 1, 1 / 3)],
    "find_double_entries": [("cita", 1, 3, 2), ("hospitalizacion", 7, 8, 2)],
    "reconcile_room_flags": [
        (1, "A", "free_but_occupied", 1, JUNE),
        (2, "B", "blocked_but_empty", 0, date(2030, 1, 1)),
        (3, "C", "flag_missing", 0, None),
    ],
}


@pytest.fixture(scope="module")
def hospital_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("by_hand"), **HOSPITAL_DATA)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(spark, hospital_dir, name):
    assert rows(QUERIES[name](spark, hospital_dir)) == EXPECTED_RESULTS[name]
