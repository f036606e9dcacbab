"""Test that bulk procedure calls match sequential execution and are idempotent and crash-safe."""

import re
from datetime import date

import pytest

from tests.compare import rows
from tests.extracts import append_part_file, make_request
from tests.crashes import crash
from wardlake import writes
from wardlake.sources import Database, Extract
from wardlake.writes import requests
from wardlake.writes.outcomes import REQUEST_OUTCOMES_TABLE

CHANGED_TABLES = (
    """especialidad metodopago personacontacto hospitalizacion resultadoexamen
    personalmedico habitacion""".split()
)

WARD_DATA = dict(
    persona=[(1,), (2,)],
    personalmedico=[(7, 2, 1, 1)],
    habitacion=[(1, "A", True), (2, "B", False), (3, "C", None), (4, "D", True)],
    catalogo=[(1, "turno"), (2, "turno"), (3, "turno")],
)


class RequestRejected(Exception):
    pass


class ReferenceProcedures:
    """Pure-Python reference implementation of the procedures, using lists of rows as tables."""

    def __init__(self, extract: Extract):
        names = [*CHANGED_TABLES, "persona", "contacto", "tipoexamen", "turno"]
        self.tables = {
            name: [list(row) for row in extract[name].collect()] for name in names
        }

    def call(self, request) -> tuple:
        try:
            return "accepted", self._run(request)
        except RequestRejected as exc:
            return str(exc), None

    def _run(self, request):
        if request.operacion == requests.ASSIGN_SHIFT:
            doctor = self._row("personalmedico", request.id_medico, "no_op")
            doctor[3] = self._row("turno", request.id_catalogo)[0]
            return None
        if request.operacion in (requests.ADMIT, requests.ADMIT_IF_AVAILABLE):
            return self._admit(request)
        if request.operacion == requests.RECORD_EXAM:
            person = self._row("persona", request.id_persona)
            exam_type = self._row("tipoexamen", request.id_catalogo)
            self._require(request.texto is not None)
            return self._insert(
                "resultadoexamen", person[0], exam_type[0], request.texto
            )
        if request.operacion == requests.ASSIGN_CONTACT:
            for table, key in (
                ("persona", request.id_persona),
                ("contacto", request.id_contacto),
            ):
                if key is not None:
                    self._row(table, key)
            start = self._date(request.desde)
            end = None if request.hasta is None else self._date(request.hasta)
            self._require(end is None or end >= start)
            return self._insert(
                "personacontacto", request.id_persona, request.id_contacto, start, end
            )
        self._require(request.texto is not None and len(request.texto) <= 50)
        is_payment_method = request.operacion == requests.ADD_PAYMENT_METHOD
        return self._insert(
            "metodopago" if is_payment_method else "especialidad", request.texto
        )

    def _admit(self, request):
        if request.operacion == requests.ADMIT_IF_AVAILABLE:
            room = self._row("habitacion", request.id_habitacion, "room_unavailable")
            self._require(room[2], "room_unavailable")
        patient = self._row("persona", request.id_persona)
        room = self._row("habitacion", request.id_habitacion)
        doctor = self._row("personalmedico", request.id_medico)
        admission_date = self._date(request.desde)
        room[2] = False
        return self._insert(
            "hospitalizacion", patient[0], room[0], doctor[0], admission_date, None
        )

    def _insert(self, table, *values):
        key = max(row[0] for row in self.tables[table] if row[0] is not None) + 1
        self.tables[table].append([key, *values])
        return key

    def _row(self, table, key, error_status="constraint_violation"):
        matches = [row for row in self.tables[table] if row[0] == key]
        self._require(matches, error_status)
        return matches[0]

    def _date(self, text):
        self._require(re.fullmatch(r" *\d{4}-\d\d-\d\d *", text or ""))
        try:
            return date.fromisoformat(text.strip())
        except ValueError:
            raise RequestRejected("constraint_violation") from None

    @staticmethod
    def _require(condition, error_status="constraint_violation"):
        if not condition:
            raise RequestRejected(error_status)


def admission_request(seq, room, patient=1, operation=requests.ADMIT_IF_AVAILABLE):
    return make_request(
        seq,
        operation,
        id_persona=patient,
        id_habitacion=room,
        id_medico=7,
        desde="2025-07-02",
    )


def shift_change_request(seq, shift, doctor=7):
    return make_request(seq, requests.ASSIGN_SHIFT, id_medico=doctor, id_catalogo=shift)


def test_first_valid_request_books_room_and_rejections_include_reason(
    spark, extract, out
):
    request_log = [
        admission_request(1, 1, patient=99),
        admission_request(2, 1),
        admission_request(3, 1),
    ]
    request_log += [
        admission_request(4, 1, patient=99),
        admission_request(5, 2),
        admission_request(6, 3),
        admission_request(7, 99),
    ]
    writes.admit_if_room_available(
        spark, extract(solicitud=request_log, **WARD_DATA), out
    )
    db = Database(spark, out)
    assert rows(db.read(REQUEST_OUTCOMES_TABLE), "seq", "status", "reason") == [
        (1, "constraint_violation", "unknown id_paciente"),
        (2, "accepted", None),
        (3, "room_unavailable", "room 1 is not available"),
        (4, "room_unavailable", "room 1 is not available"),
        (5, "room_unavailable", "room 2 is not available"),
        (6, "room_unavailable", "room 3 is not available"),
        (7, "room_unavailable", "room 99 is not available"),
    ]
    assert rows(db["hospitalizacion"]) == [(1, 1, 1, 7, date(2025, 7, 2), None)]
    assert [room[2] for room in rows(db["habitacion"])] == [False, False, None, True]


def test_admissions_without_availability_check_allow_double_booking(
    spark, extract, out
):
    request_log = [
        admission_request(seq, 2, operation=requests.ADMIT) for seq in (1, 2)
    ]
    outcomes_df = writes.admit_patients(
        spark, extract(solicitud=request_log, **WARD_DATA), out
    )
    assert rows(outcomes_df, "status", "id_hospitalizacion") == [
        ("accepted", 1),
        ("accepted", 2),
    ]


def test_crash_leaves_tables_unchanged_and_retry_applies_calls_exactly_once(
    spark, extract, out
):
    folder = extract(
        solicitud=[admission_request(1, 1), shift_change_request(2, 3)], **WARD_DATA
    )
    with crash():
        writes.apply_procedure_calls(spark, folder, out)
    for name in CHANGED_TABLES:
        assert rows(Database(spark, out)[name]) == rows(Extract(spark, folder)[name])

    first_result = rows(writes.apply_procedure_calls(spark, folder, out))
    version = Database(spark, out).version
    assert rows(writes.apply_procedure_calls(spark, folder, out)) == first_result
    assert Database(spark, out).version == version
    assert Database(spark, out)["hospitalizacion"].count() == 1


def test_late_arriving_shift_change_does_not_overwrite_newer_one(spark, extract, out):
    request_log = [
        shift_change_request(5, 3),
        shift_change_request(6, 99),
        shift_change_request(7, 99, doctor=None),
    ]
    folder = extract(solicitud=request_log, **WARD_DATA)
    assert rows(writes.reassign_shifts(spark, folder, out)) == [(7, 2, 1, 3, 1, 1)]
    append_part_file(folder, "solicitud", [shift_change_request(4, 2)])
    assert rows(writes.reassign_shifts(spark, folder, out)) == [(7, 2, 1, 3, 2, 1)]
    append_part_file(folder, "solicitud", [shift_change_request(8, None)])
    assert rows(writes.reassign_shifts(spark, folder, out)) == [(7, 2, 1, 3, 2, 2)]


def test_jobs_on_same_database_share_id_sequence(spark, extract, out):
    request_log = [
        make_request(1, requests.INSERT_SPECIALTY, texto="Neurología"),
        make_request(2, requests.REGISTER_SPECIALTY, texto="Urología"),
    ]
    folder = extract(
        solicitud=request_log, catalogo=[(2**40, "especialidad", "Neurología")]
    )
    writes.register_specialties(spark, folder, out)
    result_df = writes.insert_specialties(spark, folder, out)
    assert rows(result_df) == [
        (2**40, "Neurología", None),
        (2**40 + 2, "Neurología", 1),
    ]


@pytest.mark.parametrize(
    "job",
    [
        writes.add_payment_methods,
        writes.admit_patients,
        writes.assign_contacts,
        writes.mark_rooms_occupied,
        writes.record_exam_results,
    ],
)
def test_job_is_idempotent(spark, messy_dir, out, job):
    def run_job():
        result = rows(job(spark, messy_dir, out))
        return result, [rows(Database(spark, out)[name]) for name in CHANGED_TABLES]

    assert run_job() == run_job()
