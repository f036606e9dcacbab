"""Incrementally update room availability from new stays and admission calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.streaming.calls import follow_calls
from wardlake.streaming.job import AVAILABLE_NOW, Pace, StreamJob
from wardlake.writes.requests import ADMIT_IF_AVAILABLE
from wardlake.writes.rooms import ROOM_HOLDERS, stage_occupied_rooms


def stream_room_occupancy(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Mark the room of each new stay as unavailable and return the room table.

    Availability flags are only ever set to false, so ordering, late data and replays have no effect.
    """
    job = StreamJob(spark, "room_occupancy", extract_dir, database_dir, pace)
    new_stays = job.follow("hospitalizacion").select("id_habitacion")
    db = job.run(
        new_stays, lambda db, batch: [stage_occupied_rooms(db, batch)], ["habitacion"]
    )
    return db["habitacion"]


def stream_guarded_admissions(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Allocate available rooms to incoming admission calls and return each room's holder.

    A room is allocated to the valid call with the lowest ``seq``, so a late call can replace the
    current holder. Each holder's stay is stored, then deleted if the room is reallocated.
    """
    job = StreamJob(spark, "guarded_admissions", extract_dir, database_dir, pace)
    holders = ROOM_HOLDERS.read(follow_calls(job, [ADMIT_IF_AVAILABLE]))
    return holders.filter("guarded").drop("guarded", "id_hospitalizacion")
