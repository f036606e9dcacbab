"""Sessionize each person's write requests into bursts of activity.

Spark's session windows hold open bursts in state, then emit and evict each one once the watermark
passes its end. Calls that arrive behind the watermark never reach the session windows. They are
written to ``late_burst_calls`` and merged into the stored bursts, where a late call may extend one
burst or bridge two.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import to_epoch_micros, timestamp_literal
from wardlake.operators.frames import union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.moments import merge_time_spans
from wardlake.operators.scratch import materialize
from wardlake.sources import Change, Database, RangedTable
from wardlake.streaming.job import (
    AVAILABLE_NOW,
    SESSION_WINDOW_OPERATOR,
    Pace,
    StreamJob,
)
from wardlake.writes import requests

OPERATIONS = [
    requests.ASSIGN_CONTACT,
    requests.ADMIT,
    requests.ADMIT_IF_AVAILABLE,
    requests.RECORD_EXAM,
    requests.INSERT_APPOINTMENTS,
]

BURSTS_TABLE = "call_bursts"
BURST_COLUMNS = ["id_persona", "first_call", "last_call"]
BURST_AGGREGATES = {"calls": "sum", "operation_bits": "bit_or"}
BURSTS_SCHEMA = """id_persona bigint, first_call timestamp_ntz, last_call timestamp_ntz,
    calls bigint, operation_bits int"""

LATE_CALLS_TABLE = "late_burst_calls"
SEEN_CALLS = RangedTable("seen_burst_calls", "seq bigint", ["seq"])


def stream_call_bursts(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap_hours: int = 6,
    lateness: str = "2 hours",
) -> DataFrame:
    """Sessionize each person's calls and return all bursts, including those still open.

    A burst ends after more than ``gap_hours`` of inactivity. Closed bursts are stored as event time
    advances. ``lateness`` is the watermark delay; calls that arrive later are still counted.
    """
    job = StreamJob(spark, BURSTS_TABLE, extract_dir, database_dir, pace)
    job.keep_constant(gap_hours=gap_hours)
    gap = timedelta(hours=gap_hours)
    calls = (
        job.follow("solicitud")
        .filter(F.isnotnull("id_persona") & F.col("operacion").isin(OPERATIONS))
        .select("seq", "id_persona", "emitida", "operacion")
    )
    on_time_calls = (
        calls.withColumn("at", F.timestamp_micros(to_epoch_micros("emitida")))
        .withWatermark("at", lateness)
        .dropDuplicates(["seq", "at"])
    )
    closed_bursts = (
        _calls_to_bursts(on_time_calls, "at")
        .groupBy("id_persona", F.session_window("at", f"{gap_hours} hours"))
        .agg(
            F.min("first_call").alias("first_call"),
            F.max("last_call").alias("last_call"),
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in BURST_AGGREGATES.items()
            ),
        )
        .select(F.struct(*BURST_COLUMNS, *BURST_AGGREGATES).alias("finished"))
    )
    # Spark does not expose dropped late rows, so emit all calls and the on-time ones to derive them.
    all_calls = calls.selectExpr("struct(*) AS arrived")
    combined_stream = union_all(
        [closed_bursts, all_calls, on_time_calls.selectExpr("seq AS on_time")]
    )
    db = job.run_stateful(combined_stream, partial(_stage_bursts, gap=gap))

    burst_dfs = [db.read(BURSTS_TABLE, BURSTS_SCHEMA)]
    if (open_sessions := job.state_of(SESSION_WINDOW_OPERATOR)) is not None:
        burst_dfs.append(
            open_sessions.drop("session_window").toDF(*BURST_COLUMNS, *BURST_AGGREGATES)
        )
    return _merge_bursts(union_all(burst_dfs), gap).selectExpr(
        *BURST_COLUMNS, "calls", "bit_count(operation_bits) AS operations"
    )


def _calls_to_bursts(calls: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each call into a single-call burst."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {1 << bit}" for bit, name in enumerate(OPERATIONS)
    )
    return calls.selectExpr(
        "id_persona",
        "emitida AS first_call",
        "emitida AS last_call",
        "1L AS calls",
        f"CASE operacion {when_clauses} END AS operation_bits",
        *extra_cols,
    )


def _merge_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    return merge_time_spans(bursts, *BURST_COLUMNS, gap, BURST_AGGREGATES)


def _stage_bursts(db: Database, batch: DataFrame, gap: timedelta) -> list[Change]:
    closed_bursts, all_calls = (
        batch.filter(F.isnotnull(struct_col)).select(f"{struct_col}.*")
        for struct_col in ("finished", "arrived")
    )
    if all_calls.isEmpty():
        return _stage_merged_bursts(db, closed_bursts, gap)
    new_calls = materialize(SEEN_CALLS.unseen(db, all_calls))
    on_time_seqs = batch.selectExpr("on_time AS seq")
    late_change = db.stage_append(
        LATE_CALLS_TABLE, new_calls.join(on_time_seqs, "seq", "left_anti")
    )
    new_bursts = closed_bursts.unionByName(
        _calls_to_bursts(db.staged_rows(late_change))
    )
    return [
        SEEN_CALLS.stage_upsert(db, new_calls),
        late_change,
        *_stage_merged_bursts(db, new_bursts, gap),
    ]


def _stage_merged_bursts(
    db: Database, new_bursts: DataFrame, gap: timedelta
) -> list[Change]:
    """Merge new bursts into the stored table, replacing only the affected rows."""
    (min_start,) = new_bursts.agg(F.min("first_call")).first()
    if min_start is None:
        return []
    recent = db.read_where(
        BURSTS_TABLE,
        BURSTS_SCHEMA,
        F.col("last_call") >= timestamp_literal(min_start) - gap,
    )
    person_ids = new_bursts.select("id_persona").distinct()
    existing = materialize(
        skew_aware_join(recent, person_ids, ["id_persona"], "left_semi")
    )
    merged = materialize(_merge_bursts(existing.unionByName(new_bursts), gap))
    changes = [db.stage_append(BURSTS_TABLE, merged.exceptAll(existing))]
    superseded = existing.exceptAll(merged).select(*BURST_COLUMNS)
    return (
        changes
        if superseded.isEmpty()
        else [db.stage_delete(BURSTS_TABLE, superseded), *changes]
    )
