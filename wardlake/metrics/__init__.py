"""Metrics per person, doctor, unit, drug or appointment, with DataFrame and SQL APIs."""

from wardlake.metrics.per_entity import (
    average_payment_by_patient,
    completed_appointments_by_doctor,
    doctor_is_employed,
    drug_stock_total,
    patient_is_admitted,
    prescriptions_per_appointment,
    total_paid_by_patient,
    total_paid_by_person,
    unit_stock_total,
)
from wardlake.metrics.sql_functions import sql_function_calls

__all__ = [
    "average_payment_by_patient",
    "completed_appointments_by_doctor",
    "doctor_is_employed",
    "drug_stock_total",
    "patient_is_admitted",
    "prescriptions_per_appointment",
    "sql_function_calls",
    "total_paid_by_patient",
    "total_paid_by_person",
    "unit_stock_total",
]
