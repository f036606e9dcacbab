SELECT 'active_contracts' AS report, count(*) AS row_count FROM (
-- include reports/active_contracts
) UNION ALL SELECT 'appointment_charges' AS report, count(*) AS row_count FROM (
-- include reports/appointment_charges
) UNION ALL SELECT 'exams_by_type' AS report, count(*) AS row_count FROM (
-- include reports/exams_by_type
) UNION ALL SELECT 'latest_appointment_per_patient' AS report, count(*) AS row_count FROM (
-- include reports/latest_appointment_per_patient
) UNION ALL SELECT 'most_recent_patients' AS report, count(*) AS row_count FROM (
-- include reports/most_recent_patients
) UNION ALL SELECT 'occupied_rooms' AS report, count(*) AS row_count FROM (
-- include reports/occupied_rooms
) UNION ALL SELECT 'people_without_contacts' AS report, count(*) AS row_count FROM (
-- include reports/people_without_contacts
) UNION ALL SELECT 'prescription_costs' AS report, count(*) AS row_count FROM (
-- include reports/prescription_costs
) UNION ALL SELECT 'revenue_by_payment_method' AS report, count(*) AS row_count FROM (
-- include reports/revenue_by_payment_method
) UNION ALL SELECT 'specialty_by_name' AS report, count(*) AS row_count FROM (
-- include reports/specialty_by_name
) UNION ALL SELECT 'stays_per_doctor' AS report, count(*) AS row_count FROM (
-- include reports/stays_per_doctor
) UNION ALL SELECT 'stays_per_patient' AS report, count(*) AS row_count FROM (
-- include reports/stays_per_patient
) UNION ALL SELECT 'stays_per_room' AS report, count(*) AS row_count FROM (
-- include reports/stays_per_room
) UNION ALL SELECT 'stock_by_unit' AS report, count(*) AS row_count FROM (
-- include reports/stock_by_unit
) UNION ALL SELECT 'top_prescribed_drugs' AS report, count(*) AS row_count FROM (
-- include reports/top_prescribed_drugs
) UNION ALL SELECT 'upcoming_appointments' AS report, count(*) AS row_count FROM (
-- include reports/upcoming_appointments
) UNION ALL SELECT 'well_equipped_units' AS report, count(*) AS row_count FROM (
-- include reports/well_equipped_units
)
