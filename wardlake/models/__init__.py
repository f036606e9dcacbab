"""Models for prediction, forecasting, segmentation and audit scoring.

Every model is fitted on aggregates, so its training iterations do not scale with the row count.
"""

from wardlake.models.billing_audit import flag_unusual_billing
from wardlake.models.drug_demand import forecast_drug_demand
from wardlake.models.length_of_stay import predict_length_of_stay
from wardlake.models.no_shows import predict_missed_appointments
from wardlake.models.segments import segment_patients

__all__ = [
    "flag_unusual_billing",
    "forecast_drug_demand",
    "predict_length_of_stay",
    "predict_missed_appointments",
    "segment_patients",
]
