"""Alerts for overdue stays, raised by an event-time timeout and resolved by a discharge.

Spark keeps a small state and a timeout per stay, so raising an alert requires neither a scan of the
open stays nor a new row for that stay. Timeouts fire as the watermark advances. Only separate
heartbeat rows carry an event time; stays and calls have none, so Spark never drops them as late.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import astuple, dataclass, field
from datetime import datetime
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardlake.functions.dates import (
    EPOCH,
    MICROSECOND,
    resolve_now,
    to_epoch_micros,
    from_epoch_micros,
)
from wardlake.functions.literals import parse_literal
from wardlake.operators.frames import union_all
from wardlake.schema import Kind
from wardlake.sources import Change, Database
from wardlake.streaming.job import AVAILABLE_NOW, Pace, StreamJob

# Serialize the state function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERTS_TABLE = "overdue_stays"
ALERT_LOG_TABLE = "overdue_stay_log"
ALERTS_SCHEMA = """id_hospitalizacion bigint, id_paciente bigint, id_habitacion bigint,
    due_at timestamp_ntz, closed_at timestamp_ntz, status string"""

OPEN = "open"
RESOLVED = "resolved"
WITHDRAWN = "withdrawn"

STAY_KEY = "id_hospitalizacion"

# Output schema of the state function.
ALERT_CHANGE_FIELDS = {
    STAY_KEY: "long",
    **dict(details="string", due_at="long", closed_at="long", status="string"),
}

MICROS_PER_DAY = 86_400_000_000


@dataclass
class StayState:
    """Streaming state for one stay. Dates are epoch days and timestamps are epoch microseconds.

    ``calls`` holds (seq, discharge day, issue time) for each call that could still be the first
    valid one. ``details`` is JSON because pandas would round large IDs in columns containing nulls.
    """

    details: str | None = None
    admitted: int | None = None
    calls: list[tuple[int, int, int]] = field(default_factory=list)
    status: str | None = None
    closed_at: int | None = None

    SCHEMA = """details string, admitted int, calls array<array<bigint>>, status string,
        closed_at bigint"""

    def learn(self, events: pd.DataFrame) -> None:
        calls = list(map(tuple, self.calls))
        for details, *call in zip(
            *(events[c].tolist() for c in ("details", "seq", "day", "at"))
        ):
            if details:
                self.details, self.admitted = details, call[1]
            else:
                calls.append(tuple(call))
        self.calls = []
        for call in sorted(calls):
            if not self.calls or call[1] > self.calls[-1][1]:
                self.calls.append(call)
        if self.details:
            self.calls = [call for call in self.calls if call[1] >= self.admitted][:1]

    def alert(self, due_at: int) -> tuple[str | None, int | None]:
        """Return (status, closed_at) once a stay is due, or (None, None) if it closed on time."""
        if not self.calls:
            return OPEN, None
        _, _, closed_at = self.calls[0]
        return (RESOLVED, closed_at) if closed_at > due_at else (None, None)


def stream_overdue_stays(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    days: int = 30,
    now: datetime | None = None,
) -> DataFrame:
    """Maintain and return one alert for each stay still open ``days`` after admission.

    Event time starts at ``now`` and advances with discharge calls. A stay's first valid call by
    ``seq`` marks its alert 'resolved', or withdraws it if the call was issued on time. Stays and
    calls may arrive in any order. ``overdue_stay_log`` records each alert change exactly once.
    """
    job = StreamJob(spark, ALERTS_TABLE, extract_dir, database_dir, pace)
    job.keep_constant(days=days)
    start = (resolve_now(now).replace(tzinfo=None) - EPOCH) // MICROSECOND
    changes = (
        _build_event_stream(
            job.follow("hospitalizacion"), job.follow("solicitudalta"), start
        )
        .groupBy(STAY_KEY)
        .applyInPandasWithState(
            partial(_update_stay_state, days, start),
            ", ".join(map(" ".join, ALERT_CHANGE_FIELDS.items())),
            StayState.SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn(
            "details",
            F.from_json("details", "id_paciente bigint, id_habitacion bigint"),
        )
        .withColumns(
            {name: from_epoch_micros(name) for name in ("due_at", "closed_at")}
        )
        .select(STAY_KEY, "details.*", "due_at", "closed_at", "status")
    )
    return job.run_stateful(changes, _stage_alerts).read(ALERTS_TABLE, ALERTS_SCHEMA)


def _build_event_stream(stays: DataFrame, calls: DataFrame, start: int) -> DataFrame:
    """Union open stays and calls with a valid date, with a watermark driven by all call times."""
    open_stays = stays.where(
        "fechaalta IS NULL AND fechaingreso IS NOT NULL"
    ).selectExpr(
        STAY_KEY,
        "to_json(struct(id_paciente, id_habitacion)) AS details",
        "0L AS seq",
        "unix_date(fechaingreso) AS day",
        "0L AS at",
    )
    day = F.unix_date(parse_literal("fecha", Kind.DATE)).alias("day")
    parsed_calls = calls.select(
        STAY_KEY, "seq", day, to_epoch_micros("emitida").alias("at")
    ).dropna()
    heartbeats = [
        df.select(F.timestamp_micros(event_time).alias("clock"))
        for df, event_time in (
            (stays, F.lit(start)),
            (calls, F.greatest(to_epoch_micros("emitida"), F.lit(start))),
        )
    ]
    events = union_all(
        [
            open_stays,
            parsed_calls.mapInPandas(_prefilter_discharge_calls, parsed_calls.schema),
            *heartbeats,
        ]
    )
    return events.withWatermark("clock", "0 seconds").where("clock IS NULL")


def _prefilter_discharge_calls(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Prune calls before the shuffle to reduce skew. A call can only be a stay's first valid one
    if its date is later than that of every call with a lower ``seq``.
    """
    for calls in batches:
        calls = calls.sort_values("seq")
        yield calls[calls.day == calls.groupby(STAY_KEY).day.cummax()].drop_duplicates(
            [STAY_KEY, "day"]
        )


def _update_stay_state(
    days: int,
    start: int,
    key: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Process a stay's new events or timeout, and yield its alert if it changed."""
    stay = StayState(*state.get) if state.exists else StayState()
    for events in () if state.hasTimedOut else batches:
        stay.learn(events)
    state.update(astuple(stay))
    if not stay.details:
        return
    due_at = (stay.admitted + days) * MICROS_PER_DAY
    if due_at > max(1000 * state.getCurrentWatermarkMs(), start):
        # Subtract 1 ms because a timeout fires only once the watermark is strictly past it.
        state.setTimeoutTimestamp(due_at // 1000 - 1)
    elif stay.alert(due_at) != (stay.status, stay.closed_at):
        stay.status, stay.closed_at = stay.alert(due_at)
        state.update(astuple(stay))
        row = *key, stay.details, due_at, stay.closed_at, stay.status or WITHDRAWN
        yield pd.DataFrame([row], columns=list(ALERT_CHANGE_FIELDS), dtype=object)


def _stage_alerts(db: Database, changes: DataFrame) -> list[Change]:
    status_counts = dict(changes.groupBy("status").count().collect())
    if not status_counts:
        return []
    is_withdrawn = F.col("status") == WITHDRAWN
    staged = [
        db.stage_append(
            ALERT_LOG_TABLE, changes.withColumn("version", F.lit(db.version + 1))
        ),
        db.stage_upsert(ALERTS_TABLE, changes.where(~is_withdrawn), [STAY_KEY]),
    ]
    if WITHDRAWN in status_counts:
        staged.append(
            db.stage_delete(ALERTS_TABLE, changes.where(is_withdrawn).select(STAY_KEY))
        )
    return staged
