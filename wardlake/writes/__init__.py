"""Jobs that apply logged write requests to a stored database.

Each job reads the tables and request log from an extract directory and writes its changes to a
database directory. Jobs are idempotent when rerun against the same database.
"""

from wardlake.writes.batches import append_insert_batches
from wardlake.writes.discharges import discharge_patients
from wardlake.writes.jobs import (
    add_payment_methods,
    admit_if_room_available,
    admit_patients,
    apply_procedure_calls,
    assign_contacts,
    insert_specialties,
    mark_rooms_occupied,
    reassign_shifts,
    record_exam_results,
    register_specialties,
    repair_room_flags,
)
from wardlake.writes.keys import assign_surrogate_keys
from wardlake.writes.person_totals import refresh_person_totals
from wardlake.writes.requests import conform_types

__all__ = [
    "add_payment_methods",
    "admit_if_room_available",
    "admit_patients",
    "append_insert_batches",
    "apply_procedure_calls",
    "assign_contacts",
    "assign_surrogate_keys",
    "conform_types",
    "discharge_patients",
    "insert_specialties",
    "mark_rooms_occupied",
    "reassign_shifts",
    "record_exam_results",
    "refresh_person_totals",
    "register_specialties",
    "repair_room_flags",
]
