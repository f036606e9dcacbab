"""Incrementally match admission calls with subsequent exam results.

A native stream-stream join would emit every matching pair, which is quadratic for a hot patient
key, and must either drop late rows or keep unbounded state. Instead, both sides are stored by day,
and each micro-batch recomputes the counts in a single pass for the affected admissions only.
"""

from __future__ import annotations

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.frames import union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.moments import count_events_after
from wardlake.operators.scratch import materialize
from wardlake.sources import Change, Database
from wardlake.streaming.job import AVAILABLE_NOW, Pace, StreamJob
from wardlake.writes.requests import ADMIT, ADMIT_IF_AVAILABLE, RECORD_EXAM

MATCHES_TABLE = "admission_exams"
MATCHES_SCHEMA = """seq bigint, id_persona bigint, admitted_at timestamp_ntz, exams bigint,
    first_exam_seq bigint, first_exam_at timestamp_ntz, day int"""

EXAMS_TABLE = "exam_call_times"
EXAMS_SCHEMA = "seq bigint, id_persona bigint, emitida timestamp_ntz, day int"


def stream_admission_exams(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    within_hours: int = 48,
) -> DataFrame:
    """Maintain the count of subsequent ``exams`` and the first such exam for each admission call.

    An exam matches every admission of the same patient in the preceding ``within_hours``, bounds
    inclusive. Either stream may run ahead, and calls are deduplicated regardless of delay.
    """
    job = StreamJob(spark, MATCHES_TABLE, extract_dir, database_dir, pace)
    job.keep_constant(within_hours=within_hours)

    def read_calls(alias: str, *operations: str) -> DataFrame:
        struct_expr = f"struct(seq, id_persona, emitida, unix_date(date(emitida)) AS day) AS {alias}"
        return (
            job.follow("solicitud")
            .filter(F.col("operacion").isin(*operations))
            .selectExpr(struct_expr)
        )

    streams = [
        read_calls("admission", ADMIT, ADMIT_IF_AVAILABLE),
        read_calls("exam", RECORD_EXAM),
    ]
    db = job.run(
        union_all(streams),
        partial(_stage_matches, within=timedelta(hours=within_hours)),
    )
    return db.read(MATCHES_TABLE, MATCHES_SCHEMA).drop("day")


def _stage_matches(db: Database, batch: DataFrame, within: timedelta) -> list[Change]:
    batch = materialize(batch.distinct())
    days = [
        day
        for (day,) in batch.selectExpr("nvl(admission.day, exam.day)")
        .distinct()
        .collect()
    ]
    if not days:
        return []
    window_days = math.ceil(within / timedelta(days=1))

    def build_day_filter(before: int, after: int) -> Column:
        return F.col("day").isin(
            {day + offset for day in days for offset in range(-before, after + 1)}
        )

    admissions, exams = (
        batch.filter(F.isnotnull(struct_col)).select(f"{struct_col}.*")
        for struct_col in ("admission", "exam")
    )
    existing_exams = db.read_where(
        EXAMS_TABLE, EXAMS_SCHEMA, build_day_filter(window_days, window_days)
    )
    exams_change = db.stage_append(
        EXAMS_TABLE, exams.join(existing_exams, "seq", "left_anti")
    )
    new_exams = db.staged_rows(exams_change)
    existing_matches = db.read_where(
        MATCHES_TABLE, MATCHES_SCHEMA, build_day_filter(window_days, 0)
    )
    affected = _filter_nearby_calls(
        existing_matches.withColumnRenamed("admitted_at", "emitida"),
        new_exams,
        -window_days,
    )
    to_recompute = materialize(
        affected.select(admissions.columns).union(admissions).distinct()
    )

    candidate_exams = _filter_nearby_calls(
        existing_exams.union(new_exams), to_recompute, window_days
    )
    exam_counts = count_events_after(
        to_recompute, candidate_exams, "id_persona", "emitida", "seq", within
    )
    matches = to_recompute.join(exam_counts, "seq").selectExpr(
        "seq",
        "id_persona",
        "emitida AS admitted_at",
        "events AS exams",
        "first.seq AS first_exam_seq",
        "first.emitida AS first_exam_at",
        "day",
    )
    return [exams_change, db.stage_upsert(MATCHES_TABLE, matches, ["day", "seq"])]


def _filter_nearby_calls(
    calls: DataFrame, reference_calls: DataFrame, days: int
) -> DataFrame:
    """Return calls up to ``days`` after (before, if negative) a reference call by the same person."""
    join_keys = reference_calls.selectExpr(
        "id_persona", f"explode(sequence(day, day + {days})) AS day"
    )
    return skew_aware_join(
        calls, join_keys.distinct(), ["id_persona", "day"], "left_semi"
    )
