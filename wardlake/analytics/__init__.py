"""Patient, staff, billing, pharmacy and ward analytics beyond the standard reports."""

from wardlake.analytics.billing import appointment_invoices, monthly_revenue_rollup
from wardlake.analytics.estimates import (
    approx_distinct_patients,
    approx_frequent_doses,
    approx_payment_quantiles,
)
from wardlake.analytics.laboratory import exam_value_statistics, sql_exam_measurements
from wardlake.analytics.networks import (
    doctor_referral_rank,
    room_exposure_distance,
    shared_contact_groups,
)
from wardlake.analytics.patients import (
    appointment_reminders,
    patient_history,
    patient_profile,
)
from wardlake.analytics.pharmacy import (
    drug_stock_coverage,
    frequent_drug_sets,
    top_drugs_per_specialty,
)
from wardlake.analytics.staff import (
    appointments_off_duty,
    doctor_scorecard,
    monthly_payroll,
    shift_coverage,
)
from wardlake.analytics.stays import (
    charges_during_stays,
    daily_inpatient_census,
    readmissions,
    room_double_bookings,
    room_occupancy_rates,
)

__all__ = [
    "appointment_invoices",
    "appointment_reminders",
    "appointments_off_duty",
    "approx_distinct_patients",
    "approx_frequent_doses",
    "approx_payment_quantiles",
    "charges_during_stays",
    "daily_inpatient_census",
    "doctor_referral_rank",
    "doctor_scorecard",
    "drug_stock_coverage",
    "exam_value_statistics",
    "frequent_drug_sets",
    "monthly_payroll",
    "monthly_revenue_rollup",
    "patient_history",
    "patient_profile",
    "readmissions",
    "room_double_bookings",
    "room_exposure_distance",
    "room_occupancy_rates",
    "shared_contact_groups",
    "shift_coverage",
    "sql_exam_measurements",
    "top_drugs_per_specialty",
]
