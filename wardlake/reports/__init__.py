"""The hospital's standing reports and views. Each takes a session and a source of tables."""

from wardlake.reports.appointments import (
    appointment_charges,
    appointment_summary,
    latest_appointment_per_patient,
    most_recent_patients,
    revenue_by_payment_method,
    upcoming_appointments,
)
from wardlake.reports.inpatients import (
    exams_by_type,
    occupied_rooms,
    stays_per_doctor,
    stays_per_patient,
    stays_per_room,
)
from wardlake.reports.people import (
    active_contracts,
    people_without_contacts,
    person_contacts,
    specialty_by_name,
)
from wardlake.reports.supplies import (
    prescription_costs,
    prescription_details,
    stock_by_unit,
    top_prescribed_drugs,
    unit_equipment,
    well_equipped_units,
)

__all__ = [
    "active_contracts",
    "appointment_charges",
    "appointment_summary",
    "exams_by_type",
    "latest_appointment_per_patient",
    "most_recent_patients",
    "occupied_rooms",
    "people_without_contacts",
    "person_contacts",
    "prescription_costs",
    "prescription_details",
    "revenue_by_payment_method",
    "specialty_by_name",
    "stays_per_doctor",
    "stays_per_patient",
    "stays_per_room",
    "stock_by_unit",
    "top_prescribed_drugs",
    "unit_equipment",
    "upcoming_appointments",
    "well_equipped_units",
]
