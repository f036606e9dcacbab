"""Close open stays from a log of discharge calls and release the rooms that become empty.

The result is equivalent to applying the calls sequentially in ``seq`` order. A stay is closed by
its first valid call, and a room is released by the last of the calls that close its stays, so two
aggregations determine the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.literals import parse_literal
from wardlake.operators.joins import skew_aware_join, deduplicate_against_history
from wardlake.operators.scratch import materialize, scratch_scope
from wardlake.quality.rules import (
    BEFORE_START,
    MALFORMED,
    MISSING,
    Rule,
    describe_violations,
)
from wardlake.schema import TABLES, Kind
from wardlake.sources import Database, Extract
from wardlake.writes import outcomes
from wardlake.writes.deliveries import open_synced_database

DISCHARGE_OUTCOMES_TABLE = "discharge_outcomes"

UNKNOWN_STAY = "unknown_stay"
ALREADY_DISCHARGED = "already_discharged"

STAY, ROOM = "id_hospitalizacion", "id_habitacion"

DATE_RULES = (
    Rule(MISSING, "fecha", "fecha IS NULL"),
    Rule(MALFORMED, "fecha", "fechaalta IS NULL"),
    Rule(BEFORE_START, "fecha", "fechaalta < fechaingreso"),
)


def discharge_patients(
    spark: SparkSession, extract_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Apply the logged discharge calls and return each with its status and ``room_freed`` flag."""
    extract = Extract(spark, extract_dir)
    db = open_synced_database(extract, database_dir)
    apply_discharges(db, extract.file("solicitudalta"))
    return db.read(DISCHARGE_OUTCOMES_TABLE).select(
        "seq", STAY, "status", "fechaalta", ROOM, "room_freed"
    )


@scratch_scope()
def apply_discharges(db: Database, log: DataFrame) -> None:
    """Apply the new calls (``seq``, ``id_hospitalizacion``, ``fecha`` as text) of a log.

    Stays, rooms and the outcome of every call, with the ``reason`` for a refusal, are published
    together.
    """
    calls = log.selectExpr("bigint(seq) AS seq", f"bigint({STAY}) AS {STAY}", "fecha")
    calls = deduplicate_against_history(
        calls, db.read(DISCHARGE_OUTCOMES_TABLE, "seq bigint"), "seq"
    )
    if db.has(DISCHARGE_OUTCOMES_TABLE) and calls.isEmpty():
        return
    staged_outcomes = db.stage_append(
        DISCHARGE_OUTCOMES_TABLE,
        _with_room_freed_flag(db, _validate_discharges(db, calls)),
    )
    accepted_df = db.staged_rows(staged_outcomes).filter(outcomes.IS_ACCEPTED)

    closed_stays = (
        db["hospitalizacion"]
        .drop("fechaalta")
        .join(accepted_df.select(STAY, "fechaalta"), STAY)
    )
    freed_rooms = db["habitacion"].join(
        accepted_df.filter("room_freed"), ROOM, "left_semi"
    )
    db.publish(
        [
            staged_outcomes,
            db.stage_upsert(
                "hospitalizacion",
                closed_stays[TABLES["hospitalizacion"].columns],
                [STAY],
            ),
            db.stage_upsert(
                "habitacion", freed_rooms.withColumn("disponible", F.lit(True)), [ROOM]
            ),
        ]
    )


def _validate_discharges(db: Database, calls: DataFrame) -> DataFrame:
    stays = (
        db["hospitalizacion"]
        .withColumn("open", F.isnull("fechaalta"))
        .drop("fechaalta")
    )
    parsed_df = skew_aware_join(calls, stays, [STAY]).withColumn(
        "fechaalta", parse_literal("fecha", Kind.DATE)
    )
    validated_df = materialize(
        outcomes.with_status(
            parsed_df.withColumn("reason", describe_violations(DATE_RULES))
        )
    )
    valid_df = validated_df.filter(f"open AND {outcomes.IS_ACCEPTED}")

    outcomes_df = skew_aware_join(
        validated_df,
        valid_df.groupBy(STAY).agg(F.min("seq").alias("closed_by")),
        [STAY],
    )
    is_already_closed = "NOT open OR seq > closed_by"
    outcomes_df = outcomes.override_status(
        outcomes_df, is_already_closed, ALREADY_DISCHARGED, "'the stay is closed'"
    )
    outcomes_df = outcomes.override_status(
        outcomes_df, "open IS NULL", UNKNOWN_STAY, f"'unknown {STAY}'"
    )
    discharge_date_expr = f"IF({outcomes.IS_ACCEPTED}, fechaalta, NULL) AS fechaalta"
    return materialize(
        outcomes_df.selectExpr(
            *calls.columns, "status", "reason", discharge_date_expr, ROOM
        )
    )


def _with_room_freed_flag(db: Database, outcomes_df: DataFrame) -> DataFrame:
    open_stay_counts = (
        db["hospitalizacion"].filter("fechaalta IS NULL").groupBy(ROOM).count()
    )
    room_freeing_calls = (
        outcomes_df.filter(outcomes.IS_ACCEPTED)
        .groupBy(ROOM)
        .agg(F.count("*").alias("count"), F.max("seq").alias("seq"))
        .join(open_stay_counts, [ROOM, "count"])
        .join(db.keys("habitacion"), ROOM, "left_semi")
        .selectExpr("seq", "true AS room_freed")
    )
    return outcomes_df.join(room_freeing_calls, "seq", "left").fillna(
        {"room_freed": False}
    )
