"""Structured Streaming jobs that incrementally update stored tables as new files arrive.

Late and duplicate rows are handled regardless of delay; watermarks only close session windows and
fire timers. History is kept in stored tables, and each micro-batch rewrites only the affected data.
"""

from wardlake.streaming.admission_exams import stream_admission_exams
from wardlake.streaming.appointments import (
    stream_latest_appointments,
    stream_revenue_by_method,
)
from wardlake.streaming.bursts import stream_call_bursts
from wardlake.streaming.exams import stream_exam_results
from wardlake.streaming.overdue import stream_overdue_stays
from wardlake.streaming.prescriptions import stream_monthly_drug_demand
from wardlake.streaming.rooms import stream_guarded_admissions, stream_room_occupancy

__all__ = [
    "stream_admission_exams",
    "stream_call_bursts",
    "stream_exam_results",
    "stream_guarded_admissions",
    "stream_latest_appointments",
    "stream_monthly_drug_demand",
    "stream_overdue_stays",
    "stream_revenue_by_method",
    "stream_room_occupancy",
]
