"""Tests for event-time streams: call bursts, overdue stays, and exams after admissions."""

import os
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.compare import connect_duckdb, sort_rows, rows
from tests.crashes import crash
from tests.extracts import append_part_file, make_request
from wardlake.operators.moments import count_events_after
from wardlake.plain_sql import get_plain_sql
from wardlake.sources import Database
from wardlake.streaming import (
    stream_admission_exams,
    stream_call_bursts,
    stream_overdue_stays,
)
from wardlake.streaming.bursts import BURSTS_TABLE, LATE_CALLS_TABLE
from wardlake.streaming.job import SESSION_WINDOW_OPERATOR, Pace, StreamJob
from wardlake.streaming.overdue import ALERT_LOG_TABLE
from wardlake.writes.requests import ADMIT, RECORD_EXAM

# Daylight saving time starts in the test time zone two hours after this timestamp.
START = datetime(2025, 3, 9)
MICROSECOND_IN_HOURS = 1 / 3_600_000_000


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_event(seq, hours, operation=ADMIT, person=1):
    return make_request(
        seq, operation, emitida=hours_after_start(hours), id_persona=person
    )


@pytest.mark.parametrize(
    ("stream", "files"),
    [
        (stream_call_bursts, ["solicitud"]),
        (stream_admission_exams, ["solicitud"]),
        (stream_overdue_stays, ["hospitalizacion", "solicitudalta"]),
    ],
)
def test_result_matches_sql_despite_out_of_order_rows_and_crashes(
    spark, sample_dir, extract, out, stream, files
):
    """Rows arrive mostly in order, but about a quarter are assigned to a random part file."""
    rng = random.Random(1)
    folder = extract()
    parts = {}
    for file in files:
        source_rows = pq.read_table(f"{sample_dir}/{file}.parquet").to_pylist()
        for index, row in enumerate(source_rows):
            part_number = (
                rng.randrange(3)
                if rng.random() < 0.25
                else 3 * index // len(source_rows)
            )
            parts.setdefault((file, part_number), []).append(row)

    def write_part_files(part_number):
        for file in files:
            os.utime(
                append_part_file(folder, file, parts[file, part_number]),
                (1e9 + part_number,) * 2,
            )

    write_part_files(0)
    with crash(after_publishing=True):
        stream(spark, folder, out)
    write_part_files(1)
    with crash():
        stream(spark, folder, out)
    write_part_files(2)
    result = rows(stream(spark, folder, out, Pace(files_per_batch=1)))
    assert result == sort_rows(
        connect_duckdb(folder).sql(get_plain_sql(stream)).fetchall()
    )


def test_closed_bursts_are_evicted_from_state_and_late_call_merges_them(
    spark, extract, out
):
    calls = [
        make_event(1, 0),
        make_event(2, 2.5),
        make_event(3, 8.5),
        make_event(4, 14.5 + MICROSECOND_IN_HOURS),
        make_event(5, 100, person=2),
    ]
    folder = extract(solicitud=calls)
    open_burst = (2, hours_after_start(100), hours_after_start(100), 1, 1)
    closed_bursts = [
        (1, hours_after_start(0), hours_after_start(8.5), 3, 1),
        (
            1,
            hours_after_start(14.5 + MICROSECOND_IN_HOURS),
            hours_after_start(14.5 + MICROSECOND_IN_HOURS),
            1,
            1,
        ),
    ]
    assert rows(stream_call_bursts(spark, folder, out)) == [*closed_bursts, open_burst]
    assert rows(Database(spark, out).read(BURSTS_TABLE), "id_persona", "calls") == [
        (1, 1),
        (1, 3),
    ]
    state_df = StreamJob(spark, BURSTS_TABLE, folder, out, Pace()).state_of(
        SESSION_WINDOW_OPERATOR
    )
    assert rows(state_df, "id_persona") == [(2,)]

    append_part_file(
        folder,
        "solicitud",
        [*calls, *[make_event(6, 12, RECORD_EXAM)] * 2, make_event(7, 95, person=2)],
    )
    assert rows(stream_call_bursts(spark, folder, out)) == [
        (1, hours_after_start(0), hours_after_start(14.5 + MICROSECOND_IN_HOURS), 5, 2),
        (2, hours_after_start(95), hours_after_start(100), 2, 1),
    ]
    assert rows(Database(spark, out).read(LATE_CALLS_TABLE), "seq") == [(6,), (7,)]
    assert rows(
        Database(spark, out).read(BURSTS_TABLE).filter("id_persona = 1"), "calls"
    ) == [(5,)]
    with pytest.raises(ValueError, match="was started with"):
        stream_call_bursts(spark, folder, out, gap_hours=1)


def test_timer_raises_each_alert_once_and_discharge_calls_resolve_or_withdraw_it(
    spark, extract, out
):
    large_id, due_at = 2**60 + 1, datetime(2025, 7, 5)
    stays = [(n, large_id, None, 1, "2025-06-05") for n in (1, 2, 3)] + [
        (4, 1, 1, 1, "2025-06-06")
    ]
    discharge_before_admission = (50, "2025-07-04 23:59:59.999999", 3, "2025-06-04")
    discharge_for_unseen_stay = (51, "2025-07-02", large_id, "2025-07-02")
    folder = extract(
        hospitalizacion=stays,
        solicitudalta=[discharge_before_admission, discharge_for_unseen_stay],
    )

    def collect_alerts():
        return rows(stream_overdue_stays(spark, folder, out))

    assert collect_alerts() == []
    append_part_file(folder, "solicitudalta", [(60, "2025-07-05", None, None)])
    assert collect_alerts() == [
        (n, large_id, None, due_at, None, "open") for n in (1, 2, 3)
    ]

    calls = [
        (70, "2025-07-05 10:00", 1),
        (65, "2025-07-05 11:00", 1),
        (10, "2025-07-05", 2),
    ]
    append_part_file(folder, "solicitudalta", [(*call, "2025-07-05") for call in calls])
    append_part_file(
        folder, "hospitalizacion", [(large_id, None, large_id, 1, "1969-01-01")]
    )
    assert collect_alerts() == [
        (1, large_id, None, due_at, datetime(2025, 7, 5, 11), "resolved"),
        (3, large_id, None, due_at, None, "open"),
        (
            large_id,
            None,
            large_id,
            datetime(1969, 1, 31),
            datetime(2025, 7, 2),
            "resolved",
        ),
    ]
    assert rows(
        Database(spark, out).read(ALERT_LOG_TABLE), "id_hospitalizacion", "status"
    ) == [
        (1, "open"),
        (1, "resolved"),
        (2, "open"),
        (2, "withdrawn"),
        (3, "open"),
        (large_id, "resolved"),
    ]


@pytest.mark.parametrize("exams_first", [True, False])
def test_exam_window_bounds_are_inclusive_in_either_arrival_order(
    spark, extract, out, exams_first
):
    admissions = [
        make_event(1, 0),
        make_event(2, 48),
        make_event(3, 200),
        make_event(4, 0, person=None),
    ]
    exam_hours = [-MICROSECOND_IN_HOURS, 0, 0, 48, 48 + MICROSECOND_IN_HOURS]
    exams = [
        make_event(seq, hours, RECORD_EXAM) for seq, hours in enumerate(exam_hours, 10)
    ]
    exams.append(make_event(20, 1, RECORD_EXAM, person=None))
    first_batch, second_batch = (
        (exams, admissions) if exams_first else (admissions, exams)
    )
    folder = extract(solicitud=first_batch)
    stream_admission_exams(spark, folder, out)
    append_part_file(folder, "solicitud", second_batch + first_batch[:2])
    assert rows(stream_admission_exams(spark, folder, out)) == [
        (1, 1, hours_after_start(0), 3, 11, hours_after_start(0)),
        (2, 1, hours_after_start(48), 2, 13, hours_after_start(48)),
        (3, 1, hours_after_start(200), 0, None, None),
        (4, None, hours_after_start(0), 0, None, None),
    ]


def test_counts_five_billion_hot_key_matches_without_materializing_pairs(spark):
    time_expr = "TIMESTAMP_NTZ '2025-07-01' + make_dt_interval(0, 0, 0, id) AS time"
    events_df = spark.range(100_000).selectExpr("1 AS key", "id", time_expr)
    counts_df = count_events_after(
        events_df, events_df, "key", "time", "id", timedelta(hours=48)
    )
    assert counts_df.filter("events = 100000 - id AND first.id = id").count() == 100_000
