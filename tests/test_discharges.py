from datetime import date

from tests.compare import rows
from tests.crashes import crash
from tests.extracts import append_part_file
from wardlake import writes
from wardlake.sources import Database
from wardlake.writes.discharges import DISCHARGE_OUTCOMES_TABLE


def test_first_valid_request_closes_stay_and_last_discharge_frees_room(
    spark, extract, out
):
    requests = [
        (1, "2025-05-31"),
        (1, "1 July"),
        (1, None),
        (1, "2025-06-01"),
        (1, None),
        (9, None),
    ]
    folder = extract(
        habitacion=[(1, "A", False), (2, "B", False)],
        hospitalizacion=[
            (1, 1, 1, 1, "2025-06-01"),
            (2, 2, 1),
            (3, 3, 2, 1, None, "2030-01-01"),
        ],
        solicitudalta=[(seq, None, *request) for seq, request in enumerate(requests)]
        * 2,
    )
    with crash():
        writes.discharge_patients(spark, folder, out)
    writes.discharge_patients(spark, folder, out)
    assert rows(Database(spark, out)["habitacion"], "disponible") == [
        (False,),
        (False,),
    ]

    append_part_file(
        folder,
        "solicitudalta",
        [(6 + stay_id, None, stay_id, "2025-07-04") for stay_id in (1, 2, 3)],
    )
    writes.discharge_patients(spark, folder, out)
    db = Database(spark, out)
    assert rows(
        db.read(DISCHARGE_OUTCOMES_TABLE), "seq", "status", "reason", "room_freed"
    ) == [
        (0, "constraint_violation", "before_start fecha", False),
        (1, "constraint_violation", "malformed fecha", False),
        (2, "constraint_violation", "missing fecha", False),
        (3, "accepted", None, False),
        (4, "already_discharged", "the stay is closed", False),
        (5, "unknown_stay", "unknown id_hospitalizacion", False),
        (7, "already_discharged", "the stay is closed", False),
        (8, "accepted", None, True),
        (9, "already_discharged", "the stay is closed", False),
    ]
    discharge_dates = [
        day for _, day in rows(db["hospitalizacion"], "id_hospitalizacion", "fechaalta")
    ]
    assert discharge_dates == [date(2025, 6, 1), date(2025, 7, 4), date(2030, 1, 1)]
    assert rows(db["habitacion"]) == [(1, "A", True), (2, "B", False)]
    writes.discharge_patients(spark, folder, out)
    assert Database(spark, out).version == db.version
