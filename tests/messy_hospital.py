"""Generate a small, random hospital dataset with many data quality issues. All values are synthetic.

Values are sampled from short lists, so ties, duplicate names, overlaps and boundary dates are
frequent. Foreign keys are skewed: about a third of all rows reference the first ID of each entity.
"""

import random
from datetime import date, datetime, timedelta

from tests.extracts import make_request
from wardlake.writes.requests import BATCH_INSERTS, PROCEDURES

TODAY = date(2025, 7, 1)
LARGE_ID = 9_000_000_001

NAMES = [
    "Neurología",
    "Neurología",
    "neurología",
    "Neurología",
    "Caja",
    "Caja ",
    "Sala",
    "",
]
EDGE_CASE_NAMES = [None, "x" * 50, "𝔵" * 50, "x" * 50 + " ", "y" * 101, "z" * 256]
GIVEN_NAMES = [
    "Ana",
    "ANA ",
    "Aña",
    "Anna",
    "Annna",
    "An",
    "Ena",
    "Naa",
    "A",
    "E",
    "Luis",
    "Luís",
]
TIMES = ["00:00:00", "07:00:00", "12:00:00", " 12:00:00 ", "22:30:00", "23:59:59"]
BAD_TIMES = [None, "", "24:00:00", "7:00:00", "12:00", "12:00:00\n", "12:60:00"]
DATES = [
    "2025-07-01",
    "2025-07-09",
    " 2025-08-01 ",
    "2024-02-29",
    "0001-01-01",
    "9999-12-31",
]
BAD_DATES = [
    None,
    "",
    "2025-02-29",
    "2025-7-1",
    "0000-01-01",
    "2025-07-01\n",
    "\t2025-07-01",
]
AMOUNTS = [
    "10",
    "1.005",
    "-1.005",
    "+007.5",
    " 99999999.994 ",
    "0.00499999999999999999999999",
]
BAD_AMOUNTS = [None, "", "1e3", "1,5", ".5", "5.", "99999999.995", "NaN", "١٢"]
EXAM_RESULTS = [
    "Hierro: 12.5 u/L",
    "Hierro:12,5; nota: 7",
    "Hierro:   -3. mg",
    "Hierro: 7,25.5",
    "línea\nHierro: 100",
    "Hierro: <0.5",
    "Hierro:\t4",
    "a: b: 5",
    "sin valor 8",
    "",
    "Cultivo: 1 " + "largo " * 40,
    "Cultivo: 1 " + "largo " * 40 + "fin",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, values, edge_cases=(None,), rate=0.06):
        return self.choice(edge_cases if self.random() < rate else values)

    def link(self, ids, rate=0.06):
        return self.mostly(
            [ids[0], self.choice(ids), self.choice(ids)], [None, -7], rate
        )

    def day(self):
        offset = self.choice(
            [self.randint(-150, 20), self.randint(-150, 20), self.randint(-2, 2)]
        )
        return TODAY + timedelta(self.mostly([offset], [-91, -90, -400]))

    def period(self, durations):
        start = self.day()
        end = start + timedelta(self.mostly(durations, [-1, -20]))
        return self.mostly([start]), self.mostly([end], rate=0.12)

    def money(self):
        return self.mostly(
            ["10.00", "10.00", "0.01", "0", "-5.50", "33.33", "99999999.99"]
        )

    def elements(self, make_element):
        return self.mostly(
            [[self.mostly([make_element()]) for _ in range(self.randint(0, 4))]]
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_messy_hospital(seed: int) -> dict[str, list]:
    """Generate the rows for all thirteen source files, keyed by file name."""
    rng = _RandomDataGenerator(seed)
    ids = {
        "list": list(range(1, 9)),
        "person": [*range(1, 120), LARGE_ID],
        "doctor": list(range(3, 23)),
        "contact": list(range(1, 70)),
        "appointment": [*range(1, 400), LARGE_ID],
        "charge": list(range(1, 450)),
        "room": list(range(1, 30)),
    }
    return {
        **_generate_catalog_and_inventory(rng, ids),
        **_generate_people(rng, ids),
        **_generate_events(rng, ids),
        "solicitud": rng.with_copies(
            [_generate_request(rng, ids, n * n + 5) for n in range(700)]
        ),
        "solicitudalta": rng.with_copies(
            [_generate_discharge(rng, 3 * n) for n in range(600)]
        ),
    }


def _generate_discharge(rng, seq):
    discharge_date = rng.mostly([*DATES, str(rng.day())], BAD_DATES, 0.2)
    return seq, "2025-07-02 09:30", rng.link(range(220)), discharge_date


def _generate_catalog_and_inventory(rng, ids):
    lookup_tables = "especialidad metodopago tipoexamen tipocontacto unidad turno medicamento cita".split()
    catalog_ids = ids["list"]
    return {
        "catalogo": [
            (
                key,
                table,
                rng.mostly(NAMES, EDGE_CASE_NAMES, 0.15 * (key > 1)),
                *(rng.mostly(TIMES, BAD_TIMES, 0.15 * (key > 1)) for _ in range(2)),
                rng.mostly([f"A{key}"], [None, "A1", "a1", "A" * 151], 0.3),
                rng.mostly(["jarabe"]),
                rng.money(),
            )
            for table in lookup_tables
            for key in catalog_ids
        ],
        "inventario": [
            (
                key,
                rng.mostly(["almacen", "equipamiento"], ["Almacen"]),
                rng.link(catalog_ids),
                rng.link(catalog_ids),
                rng.mostly([0, 5, -3, 2**31 - 1]),
                rng.mostly(NAMES, EDGE_CASE_NAMES),
                rng.elements(lambda: (rng.mostly(range(300)), rng.mostly([0, 1, 2]))),
            )
            for key in range(90)
        ],
        "habitacion": [
            (
                key,
                rng.mostly(["A1", "B2"], [None, "1" * 11]),
                rng.mostly([True, True, False]),
            )
            for key in ids["room"]
        ],
    }


def _generate_people(rng, ids):
    def make_contract():
        start, end = rng.period([0, 1, 20, 90, 400])
        return rng.mostly(range(150)), start, rng.money(), end

    def make_doctor(key):
        foreign_keys = [rng.link(ids[entity]) for entity in ("person", "list", "list")]
        return key, *foreign_keys, rng.elements(make_contract)

    def make_person_contact(key):
        contact_id = rng.mostly(ids["contact"], [None, 1, 1], 0.15)
        phone_number = rng.mostly([f"+999 {contact_id}"], [None, "9" * 256])
        contact_type_id = rng.mostly([(contact_id or 0) % 8 + 1], [None, -7])
        return (
            key,
            rng.link(ids["person"]),
            contact_id,
            *rng.period([0, 1, 200]),
            phone_number,
            contact_type_id,
        )

    return {
        "persona": [
            (
                key,
                rng.mostly(
                    [f"5{key}"],
                    [None, None, "", "s/d", "01", "1", "1-", "7" * 51],
                    0.55,
                ),
                rng.mostly(
                    GIVEN_NAMES, [None, " ", "n" * 100, "n" * 101], 0.08 * (key > 1)
                ),
                rng.mostly(
                    ["Pérez", "PEREZ", "Pérez ", "Soto"], [None, ""], 0.06 * (key > 1)
                ),
                rng.choice([None, "", "Muñoz", "munoz"]),
                rng.mostly(
                    ["Masculino", "Femenino", "Otro", None], ["femenino", "Otro ", ""]
                ),
            )
            for key in ids["person"]
        ],
        "personacontacto": [make_person_contact(key) for key in range(170)],
        "personalmedico": [make_doctor(key) for key in ids["doctor"]],
    }


def _generate_events(rng, ids):
    def make_timestamp():
        time_of_day = rng.choice([*TIMES, "06:59:59.500000", "12:00:00.000001"]).strip()
        return rng.mostly([f"{rng.day()} {time_of_day}"])

    statuses = [
        "Completada",
        "Completada",
        "Ausente",
        "Programada",
        "Atendida",
        "completada",
    ]
    reasons = ["Tos", "Tos ", "dolor\n" * 30, "dolor\n" * 30 + "."]
    person_ids = ids["person"]
    doctor_ids = ids["doctor"]
    catalog_ids = ids["list"]
    prescriptions = [
        (
            key,
            rng.link(ids["charge"][:150]),
            rng.link(catalog_ids),
            rng.mostly([1, 2, 0, -1, 2**31 - 1]),
            rng.mostly(
                ["1 c/8 h", "1 C/8 h", "½: noche", "Ａ", "\U0001d400"],
                [None, "d" * 256],
            ),
        )
        for key in range(700)
    ]
    exam_results = [
        (
            rng.mostly(range(900)),
            rng.link(person_ids),
            rng.link(catalog_ids),
            rng.mostly(
                EXAM_RESULTS,
                [None, None, None, "hay GERMEN Resistente", "germen  resistente"],
            ),
        )
        for _ in range(200)
    ]
    return {
        "cita": [
            (
                key,
                rng.link(person_ids),
                rng.link(doctor_ids),
                rng.mostly(statuses),
                make_timestamp(),
            )
            for key in ids["appointment"]
        ],
        "detallecita": [
            (
                key,
                rng.link(ids["appointment"]),
                rng.mostly(reasons),
                rng.link(catalog_ids),
                rng.money(),
                rng.link(person_ids, rate=0.3),
            )
            for key in ids["charge"]
        ],
        "receta": rng.with_copies(prescriptions),
        "hospitalizacion": [
            (
                key,
                *map(rng.link, (person_ids, ids["room"], doctor_ids)),
                *rng.period([0, 1, 2, 9, 30]),
            )
            for key in range(220)
        ],
        "resultadoexamen": rng.with_copies(exam_results),
    }


def _generate_request(rng, ids, seq):
    operation = rng.mostly(
        [*PROCEDURES, *BATCH_INSERTS], ["registrarespecialidad", "Borrar"]
    )
    valid_values, invalid_values = (
        (TIMES, BAD_TIMES) if operation == "insert_turno" else (DATES, BAD_DATES)
    )
    if operation == "insert_cita":
        valid_values = [
            "2025-07-05 07:15:00",
            " 2025-03-09 02:30:00 ",
            "0001-01-01 00:00:00",
        ]
        invalid_values = [
            None,
            "2025-07-05",
            "2025-07-05T07:15:00",
            "2025-07-05  07:15:00",
        ]
        invalid_values.append("2025-06-31 07:15:00")
    return make_request(
        seq,
        operation,
        emitida=str(datetime(2025, 3, 9) + timedelta(minutes=rng.randint(0, 300))),
        lote=rng.mostly(range(25), rate=0.04),
        id_persona=rng.link(ids["person"]),
        id_medico=rng.link(ids["doctor"]),
        id_habitacion=rng.link(ids["room"]),
        id_contacto=rng.link(ids["contact"]),
        id_cita=rng.link(ids["appointment"]),
        id_catalogo=rng.link(ids["list"]),
        texto=rng.mostly(NAMES, EDGE_CASE_NAMES, 0.15),
        desde=rng.mostly(valid_values, invalid_values, 0.1),
        hasta=rng.mostly(valid_values, invalid_values, 0.1),
        importe=rng.mostly(AMOUNTS, BAD_AMOUNTS, 0.15),
    )
