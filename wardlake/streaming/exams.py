"""Continuously ingest exam results from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import hour_start
from wardlake.sources import Change, Database, RangedTable
from wardlake.streaming.calls import follow_calls
from wardlake.streaming.job import AVAILABLE_NOW, Pace, StreamJob
from wardlake.writes.requests import RECORD_EXAM

HOURLY_CALLS = RangedTable(
    "exam_calls_per_hour",
    "hour_start timestamp_ntz, accepted bigint, rejected bigint",
    ["hour_start"],
    position="unix_date(date(hour_start))",
)


def stream_exam_results(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each valid exam call to the exam results exactly once and return hourly call counts.

    Rejected calls are stored with a rejection reason. Late calls count in the hour they were issued.
    """
    job = StreamJob(spark, "exam_results", extract_dir, database_dir, pace)
    return HOURLY_CALLS.read(follow_calls(job, [RECORD_EXAM], _stage_hourly_counts))


def _stage_hourly_counts(db: Database, decided: DataFrame) -> Change:
    hourly_counts = decided.groupBy(hour_start("emitida").alias("hour_start")).agg(
        F.expr("count_if(reason IS NULL) AS accepted"),
        F.expr("count(reason) AS rejected"),
    )
    return HOURLY_CALLS.stage_increments(db, hourly_counts)
