"""Streams produce the same final tables regardless of batching, late data or replays."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import connect_duckdb, sort_rows, rows
from tests.extracts import append_part_file, make_request
from wardlake import reports, streaming, writes
from wardlake.plain_sql import get_plain_sql
from wardlake.session import run_concurrently
from wardlake.sources import Database, Extract, TableStore
from wardlake.sources.store import MAX_PARTS
from wardlake.streaming.job import Pace
from wardlake.writes.outcomes import REQUEST_OUTCOMES_TABLE
from wardlake.writes.requests import ADMIT_IF_AVAILABLE, RECORD_EXAM

SOURCE_FILE_BY_STREAM = {
    streaming.stream_exam_results: "solicitud",
    streaming.stream_guarded_admissions: "solicitud",
    streaming.stream_latest_appointments: "cita",
    streaming.stream_monthly_drug_demand: "receta",
    streaming.stream_revenue_by_method: "detallecita",
    streaming.stream_room_occupancy: "hospitalizacion",
}


def test_running_stream_picks_up_new_files_and_parent_rows(spark, extract, out):
    folder = extract(habitacion=[(1, "A", True)], hospitalizacion=[(1, 1, 1)])

    def wait_for_occupied_rooms(expected):
        deadline = time.monotonic() + 60
        while rows(reports.occupied_rooms(spark, out)) != expected:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    Database.over(Extract(spark, folder), out)
    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(interval="200 milliseconds")
        future = pool.submit(
            streaming.stream_room_occupancy, spark, folder, out, trigger
        )
        try:
            wait_for_occupied_rooms([("A",)])
            append_part_file(folder, "habitacion", [(2, "B", True)])
            append_part_file(folder, "hospitalizacion", [(2, 1, 2)])
            wait_for_occupied_rooms([("A",), ("B",)])
        finally:
            for query in spark.streams.active:
                query.stop()


def test_file_with_old_modification_time_is_processed(spark, extract, out):
    folder = extract(cita=[(1, 1, 1, "", "2025-01-01")])
    streaming.stream_latest_appointments(spark, folder, out)
    a_year_ago = time.time() - 365 * 86400
    os.utime(
        append_part_file(folder, "cita", [(2, 2, 1, "", "2024-01-01")]),
        (a_year_ago, a_year_ago),
    )
    assert rows(
        streaming.stream_latest_appointments(spark, folder, out), "id_cita"
    ) == [(1,), (2,)]


def test_late_request_with_lower_seq_displaces_existing_admission(spark, extract, out):
    def make_admission(seq, patient_id):
        arguments = dict(
            id_persona=patient_id, id_medico=7, id_habitacion=1, desde="2025-07-02"
        )
        return make_request(seq, ADMIT_IF_AVAILABLE, **arguments)

    folder = extract(
        solicitud=[make_admission(5, 1)],
        persona=[(1,), (2,)],
        personalmedico=[(7,)],
        habitacion=[(1, "A", True), (2, "B", True)],
    )
    assert rows(streaming.stream_guarded_admissions(spark, folder, out), "seq") == [
        (5,)
    ]
    append_part_file(
        folder,
        "solicitud",
        [make_admission(1, 99), make_admission(3, 2), make_admission(9, 1)],
    )
    admissions_df = streaming.stream_guarded_admissions(spark, folder, out)
    assert rows(admissions_df, "seq", "id_paciente") == [(3, 2)]
    db = Database(spark, out)
    assert rows(db["habitacion"]) == [(1, "A", False), (2, "B", True)]
    assert rows(db["hospitalizacion"], "id_hospitalizacion", "id_paciente") == [(2, 2)]
    displaced = rows(
        db.read(REQUEST_OUTCOMES_TABLE).filter("seq = 5"), "status", "reason", "new_id"
    )
    assert displaced == [
        ("room_unavailable", "displaced by call 3, which arrived late", None)
    ]
    assert rows(writes.repair_room_flags(spark, folder, out)) == rows(db["habitacion"])


def test_exam_requests_are_stored_or_quarantined_exactly_once(spark, extract, out):
    requests = [
        make_request(1, RECORD_EXAM, id_persona=1, id_catalogo=1, texto=""),
        make_request(2, RECORD_EXAM, id_persona=2, id_catalogo=1),
    ]
    folder = extract(solicitud=requests, persona=[(1,)], catalogo=[(1, "tipoexamen")])
    streaming.stream_exam_results(spark, folder, out)
    append_part_file(folder, "solicitud", requests)
    streaming.stream_exam_results(spark, folder, out)
    db = Database(spark, out)
    assert rows(db["resultadoexamen"]) == [(1, 1, 1, "")]
    assert rows(reports.exams_by_type(spark, out), "total") == [(1,)]
    outcomes = rows(db.read(REQUEST_OUTCOMES_TABLE), "seq", "reason")
    assert outcomes == [(1, None), (2, "unknown id_persona, missing resultado")]


def test_bytes_read_per_batch_do_not_grow_with_history(
    spark, extract, out, monkeypatch
):
    """Run 20 batches of 300 rows; each of the last 10 also duplicates a row of the first batch."""
    monkeypatch.setattr("wardlake.sources.ranged.RANGE_BYTES", 4000)
    ids = range(6000)
    inputs_by_stream = {
        streaming.stream_monthly_drug_demand: (
            "receta",
            [(n, n, n % 3, 1) for n in ids],
        ),
        streaming.stream_exam_results: (
            "solicitud",
            [
                make_request(n, RECORD_EXAM, id_persona=1, id_catalogo=1, texto="")
                for n in ids
            ],
        ),
    }
    parent_tables = dict(
        persona=[(1,)],
        catalogo=[(1, "tipoexamen")],
        detallecita=[(n, n) for n in ids],
        cita=[(n, n, 1, "", "2025-01-01") for n in ids],
    )
    original_scan = TableStore.scan
    bytes_read = Counter()

    def instrumented_scan(store, schema, parts):
        range_parts = [part for part in parts if part.range_start is not None]
        batch = len(list(Path(store.folder).glob("_checkpoints/*/commits/[0-9]*")))
        bytes_read[store.folder, batch] += sum(map(store.size_of, range_parts))
        return original_scan(store, schema, parts)

    def run_and_verify(stream):
        file, records = inputs_by_stream[stream]
        folder, db_path = folders[stream], f"{out}/{file}"
        for batch in range(20):
            duplicates = [records[batch]] if batch >= 10 else []
            part = append_part_file(
                folder, file, records[300 * batch : 300 * batch + 300] + duplicates
            )
            os.utime(part, (1e9 + batch, 1e9 + batch))
        result = rows(stream(spark, folder, db_path, Pace(files_per_batch=1)))
        assert result == sort_rows(
            set(connect_duckdb(folder).sql(get_plain_sql(stream)).fetchall())
        )
        batch_bytes = [bytes_read[db_path, batch] for batch in range(20)]
        assert 0 < max(batch_bytes[15:]) <= max(batch_bytes[2:7]) + 2 * 4000
        assert len(Database(spark, db_path).parts("resultadoexamen")) <= MAX_PARTS

    monkeypatch.setattr(TableStore, "scan", instrumented_scan)
    folders = {
        s: extract(**{**parent_tables, file: []})
        for s, (file, _) in inputs_by_stream.items()
    }
    run_concurrently(spark, run_and_verify, inputs_by_stream)


def test_bytes_written_by_random_upserts_do_not_grow_with_patient_count(
    spark, extract, out
):
    """Run 12 batches of 300 randomly sampled patients against 20,000 and 200,000 stored ones."""
    stream = streaming.stream_latest_appointments

    def measure_bytes_written(num_patients):
        folder = folders[num_patients]
        db_path = Path(out, str(num_patients))
        rng = random.Random(1)
        stream(spark, folder, str(db_path))
        initial_files = set(db_path.rglob("*.parquet"))
        for start in range(num_patients, num_patients + 3600, 300):
            sampled_ids = enumerate(rng.choices(range(num_patients), k=300), start)
            append_part_file(
                folder, "cita", [(*ids, 1, "", "2025-02-01") for ids in sampled_ids]
            )
        result = stream(spark, folder, str(db_path), Pace(files_per_batch=1)).toArrow()
        expected = (
            connect_duckdb(folder)
            .sql(get_plain_sql(stream))
            .select("id_cita")
            .fetchall()
        )
        assert sorted(result["id_cita"].to_pylist()) == sorted(
            key for (key,) in expected
        )
        return sum(
            file.stat().st_size
            for file in set(db_path.rglob("*.parquet")) - initial_files
        )

    sizes = (20_000, 200_000)
    folders = {
        n: extract(cita=[(i, i, 1, "", "2025-01-01") for i in range(n)]) for n in sizes
    }
    small_table_bytes, large_table_bytes = run_concurrently(
        spark, measure_bytes_written, sizes
    )
    assert large_table_bytes < 1.2 * small_table_bytes
