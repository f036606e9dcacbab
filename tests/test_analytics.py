"""Boundary tests with hand-computed expected results. The current date is fixed at 1 July 2025."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, connect_duckdb, sort_rows, rows
from wardlake import analytics, metrics, quality, reports, writes
from wardlake.functions.dates import NOW_ENV_VAR
from wardlake.operators import graph
from wardlake.operators.frames import create_local_df
from wardlake.operators.scratch import materialize
from wardlake.plain_sql import get_plain_sql


def june(day: int | None) -> date | None:
    return day and date(2025, 5, 31) + timedelta(day)


def make_stays(*specs) -> list[tuple]:
    """Build stay rows from (patient, room, admission day, discharge day), with IDs from 0."""
    return [(n, *spec[:2], 1, *map(june, spec[2:])) for n, spec in enumerate(specs)]


def test_readmission_window_includes_day_thirty(spark, extract):
    folder = extract(
        hospitalizacion=make_stays(
            *[(1, 1, 1, 2), (1, 1, 32, None)],
            *[(2, 1, 1, 2), (2, 1, 33, None)],
            *[(3, 1, 1, 5), (3, 1, 3, 4), (3, 1, 5, 5)],
        )
    )
    assert rows(analytics.readmissions(spark, folder)) == [
        (0, 1, 1, june(32), True),
        (2, 2, 1, june(33), False),
        (4, 3, 4, june(5), True),
        (5, 3, 1, june(5), True),
        (6, 3, 0, None, False),
    ]


def test_admission_on_discharge_day_is_not_an_overlap(spark, extract):
    folder = extract(
        habitacion=[(1, "A"), (2, "B"), (3, "C")],
        hospitalizacion=make_stays(
            (1, 1, 26, 28), (2, 1, 28, None), (3, 1, 30, 31), (4, 2, 29, 29)
        ),
    )
    assert rows(analytics.room_double_bookings(spark, folder)) == [(1, 1, 1), (2, 1, 1)]
    assert rows(analytics.daily_inpatient_census(spark, folder)) == [
        (june(26), 1, 0, 1, 1),
        (june(27), 0, 0, 1, 1),
        (june(28), 1, 1, 1, 1),
        (june(29), 1, 1, 1, 1),
        (june(30), 1, 0, 2, 1),
        (june(31), 0, 1, 1, 1),
    ]
    rates_df = analytics.room_occupancy_rates(spark, folder, nights=10)
    assert rows(rates_df) == [(1, "A", 6, 0.6), (2, "B", 0, 0), (3, "C", 0, 0)]


def test_stay_charges_include_admission_and_discharge_days(spark, extract):
    times = [
        "2025-06-09 23:59:59",
        "2025-06-10 00:00",
        "2025-06-12 23:59:59",
        "2025-06-13 00:00",
    ]
    folder = extract(
        hospitalizacion=make_stays((1, 1, 10, 12), (1, 1, 12, None), (2, 1, 10, 12)),
        cita=[(n, 1, 1, "", time) for n, time in enumerate(times)],
        detallecita=[*((n, n, "", 1, str(10**n)) for n in range(4)), (9, 1)],
    )
    assert rows(analytics.charges_during_stays(spark, folder)) == [
        (0, 2, 3, 110),
        (1, 2, 2, 1100),
        (2, 0, 0, 0),
    ]


@pytest.mark.parametrize("rooms", ["one room", "a room for each pair"])
def test_long_chain_converges_quickly_and_cleans_up_scratch(
    spark, extract, monkeypatch, rooms
):
    chain = [(n, 1, n - 300, n - 298) for n in range(200)]
    if rooms != "one room":
        chain = [(n, n + offset, 1, 2) for n in range(200) for offset in (0, 1)]
    exam_result = (1, 0, 1, "Germen resistente")
    folder = extract(hospitalizacion=make_stays(*chain), resultadoexamen=[exam_result])
    scratch_files = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        scratch_files.append(
            Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        )
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    assert rows(analytics.room_exposure_distance(spark, folder)) == [
        (n, n) for n in range(200)
    ]
    assert len(scratch_files) < 10 and sum(map(Path.exists, scratch_files)) == 1


def test_exposure_distance_matches_sql_with_multiple_blocks(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(graph, "BLOCK_EDGES", 20)
    expected = (
        connect_duckdb(sample_dir)
        .sql(get_plain_sql(analytics.room_exposure_distance))
        .fetchall()
    )
    assert_same_rows(
        rows(analytics.room_exposure_distance(spark, sample_dir)), sort_rows(expected)
    )


def test_frequent_drug_sets_require_minimum_support_of_five(spark, extract):
    baskets = [[2, 10]] + [[2, 10, 3, 3]] * 4 + [[3]] * 5
    items = [(basket, drug) for basket, drugs in enumerate(baskets) for drug in drugs]
    folder = extract(receta=[(n, *item) for n, item in enumerate(items)])
    assert rows(analytics.frequent_drug_sets(spark, folder)) == [("2,10", 2, 5, 0.5)]


def test_well_equipped_units_require_more_than_five_items(spark, extract):
    folder = extract(
        catalogo=[(1, "unidad", "Five"), (2, "unidad", "Six"), (3, "unidad", "Six")],
        inventario=[
            (n, "equipamiento", unit) for n, unit in enumerate([1] * 5 + [2, 3] * 3)
        ],
    )
    assert rows(reports.well_equipped_units(spark, folder)) == [("Six", 6)]


def test_stock_coverage_uses_ninety_day_lookback_excluding_today(spark, extract):
    times = [
        "2025-04-01 23:59:59",
        "2025-04-02 00:00",
        "2025-06-30 23:59:59",
        "2025-07-01 00:00",
    ]
    folder = extract(
        catalogo=[(1, "medicamento", "Used"), (2, "medicamento", "Idle")],
        inventario=[(1, "almacen", 1, 1, 30), (2, "almacen", 1, 2, 4)],
        cita=[(n, 1, 1, "", time) for n, time in enumerate(times)],
        detallecita=[(n, n) for n in range(4)],
        receta=[(n, n, 1, 2**n) for n in range(4)] * 2,
    )
    coverage = rows(analytics.drug_stock_coverage(spark, folder))
    assert coverage == [(1, "Used", 30, 6, 450), (2, "Idle", 4, 0, None)]


def test_night_shift_and_contract_bounds(spark, extract):
    times = [
        "2025-07-05 23:00",
        "2025-07-06 00:59:59",
        "2025-07-06 01:00",
        "2025-07-07 23:30",
    ]
    contracts = [(1, "2025-05-31", "90", "2025-07-06"), (2, "2025-08-01", "5")]
    folder = extract(
        catalogo=[(1, "turno", "Noche", "23:00:00", "01:00:00")],
        personalmedico=[(7, 1, 4, 1, contracts)],
        cita=[(n, 1, 7, "Programada", time) for n, time in enumerate(times)],
    )
    off_duty_df = analytics.appointments_off_duty(spark, folder)
    assert rows(off_duty_df, "id_cita", "outside_shift", "outside_contract") == [
        (2, True, False),
        (3, False, True),
    ]
    coverage = rows(analytics.shift_coverage(spark, folder))
    assert coverage == [(4, 0, 1, 1), (4, 1, 0, 1), (4, 23, 1, 2)]
    payroll = rows(analytics.monthly_payroll(spark, folder))
    assert payroll == [(date(2025, month, 1), 4, 1, 1, 90) for month in (5, 6, 7)]


def test_repairs_room_flags_and_detects_overlong_room_numbers(spark, extract):
    rooms = [(1, "x" * 10, True), (2, "x" * 11, False), (3, "C", None)]
    folder = extract(
        habitacion=rooms, hospitalizacion=make_stays((1, 1, 1, None), (2, 2, 1, 99))
    )
    repaired = rows(
        writes.repair_room_flags(spark, folder), "id_habitacion", "disponible"
    )
    assert repaired == [(1, False), (2, True), (3, True)]
    violations_df = quality.check_text_formats(spark, folder)
    assert rows(violations_df, "table_name", "row_key") == [("habitacion", 2)]


def test_metrics_return_one_row_per_supplied_key(spark, extract):
    folder = extract(
        cita=[(1, 1)],
        detallecita=[(1, 1, "", 1, "8")],
        personalmedico=[(1, 1, 1, 1, [(1, "2025-01-01")])],
    )
    keys_df = create_local_df(spark, [(1,), (1,), (2,), (None,)], "id bigint")
    paid_df = metrics.total_paid_by_patient(
        spark, folder, keys=keys_df.toDF("id_persona")
    )
    assert rows(paid_df) == [(None, 0), (1, 8), (1, 8), (2, 0)]
    employed_df = metrics.doctor_is_employed(
        spark, folder, keys=keys_df.toDF("id_personalmedico")
    )
    assert rows(employed_df) == [(None, False), (1, True), (1, True), (2, False)]


def test_now_defaults_to_system_time_unless_overridden(spark, extract, monkeypatch):
    monkeypatch.delenv(NOW_ENV_VAR)
    yesterday, tomorrow = (datetime.now() + timedelta(days) for days in (-1, 1))
    folder = extract(
        persona=[(1,)], cita=[(1, 1, 1, "", yesterday), (2, 1, 1, "", tomorrow)]
    )
    assert rows(reports.upcoming_appointments(spark, folder), "fechahora") == [
        (tomorrow,)
    ]
    assert rows(reports.upcoming_appointments(spark, folder, now=tomorrow)) == []
