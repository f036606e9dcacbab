"""Staff analytics: doctor workload, payroll and shift coverage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.analytics.patients import get_upcoming_appointments
from wardlake.functions.dates import (
    resolve_now,
    date_literal,
    month_start,
    second_of_day,
)
from wardlake.functions.literals import parse_literal
from wardlake.functions.money import cast_total
from wardlake.metrics.definitions import doctors_with_employment
from wardlake.metrics.rollups import appointments_with_charges
from wardlake.operators.frames import union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.ordered import with_rank
from wardlake.operators.periods import merge_periods, build_timeline
from wardlake.schema import COMPLETED, Kind
from wardlake.sources import Source, Tables, open_tables

# All three columns are seconds since midnight. Offsets from the shift start handle overnight shifts.
_ON_SHIFT_CONDITION = "pmod(clock - starts, 86400) <= pmod(ends - starts - 1, 86400)"


def doctor_scorecard(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return each doctor's appointments, patients, stays, revenue and revenue rank by specialty."""
    now = resolve_now(now)
    db = open_tables(spark, source)
    workload = (
        appointments_with_charges(db)
        .groupBy(F.expr("id_medico AS id_personalmedico"))
        .agg(
            F.count("*").alias("appointments"),
            F.count_if(F.col("estado") == COMPLETED).alias("completed"),
            F.count_distinct("id_persona").alias("patients"),
            F.sum("paid").alias("revenue"),
        )
    )
    stay_counts = (
        db["hospitalizacion"]
        .groupBy(F.expr("id_medico AS id_personalmedico"))
        .agg(F.count("*").alias("stays"))
    )
    scorecard = (
        doctors_with_employment(db, now, "employed")
        .select("id_personalmedico", "id_especialidad", "employed")
        .join(workload, "id_personalmedico", "left")
        .join(stay_counts, "id_personalmedico", "left")
        .fillna(0, ["appointments", "completed", "patients", "stays"])
        .withColumn("revenue", cast_total("revenue"))
    )
    return with_rank(scorecard, ["id_especialidad"], "revenue", "revenue_rank")


def monthly_payroll(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Aggregate contracts, headcount and payroll by month and specialty, through the current month.

    A contract counts in full in every month it overlaps; salaries are not prorated.
    """
    now = resolve_now(now)
    current_month = F.trunc(date_literal(now), "month")
    contracts = _get_contract_periods(open_tables(spark, source)).withColumns(
        {"first_day": month_start("first_day"), "last_day": month_start("last_day")}
    )
    # Merge each doctor's periods first so that overlapping contracts do not inflate the headcount.
    employment_periods = merge_periods(
        contracts, ["id_especialidad", "id_personalmedico"]
    )
    period_cols = ["id_especialidad", "first_day", "last_day"]
    periods = union_all(
        [
            contracts.selectExpr(*period_cols, "1 AS contracts", "salario AS payroll"),
            employment_periods.selectExpr(*period_cols, "1 AS doctors"),
        ]
    )
    timeline = build_timeline(periods, ["id_especialidad"], current_month, "month")
    return timeline.filter("active.contracts > 0").select(
        F.expr("day AS month"),
        "id_especialidad",
        "active.contracts",
        "active.doctors",
        cast_total("active.payroll").alias("payroll"),
    )


def appointments_off_duty(spark: SparkSession, source: Source) -> DataFrame:
    """Find appointments outside the doctor's shift or not covered by any of their contracts.

    Shifts are end-exclusive, may cross midnight, and span 24 hours if start and end are equal.
    ``outside_shift`` is null if the doctor's shift or its times are unknown.
    """
    db = open_tables(spark, source)
    # Merged periods are disjoint, so each doctor's array is bounded by the number of calendar days.
    employment = (
        merge_periods(_get_contract_periods(db), ["id_personalmedico"])
        .groupBy(F.expr("id_personalmedico AS id_medico"))
        .agg(F.expr("collect_list(struct(first_day, last_day)) AS periods"))
    )
    schedules = (
        db.doctors("id_turno")
        .join(_get_shift_bounds(db), "id_turno", "left")
        .join(employment, "id_medico", "left")
    )
    is_under_contract = (
        "exists(periods, p -> to_date(fechahora) BETWEEN p.first_day AND p.last_day)"
    )
    return (
        skew_aware_join(
            db["cita"].filter("fechahora IS NOT NULL"),
            schedules,
            ["id_medico"],
            "inner",
        )
        .withColumn("clock", second_of_day(F.col("fechahora")))
        .selectExpr(
            "id_cita",
            "id_medico",
            "fechahora",
            f"NOT ({_ON_SHIFT_CONDITION}) AS outside_shift",
            f"{is_under_contract} IS NOT TRUE AS outside_contract",
        )
        .filter("outside_shift OR outside_contract")
    )


def shift_coverage(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Count employed doctors on shift and upcoming bookings by specialty and hour of day.

    A doctor is counted if their shift covers the start of the hour. Hours with bookings but few or
    no doctors show where shifts should be reassigned.
    """
    now = resolve_now(now)
    db = open_tables(spark, source)
    hourly_staffing = (
        doctors_with_employment(db, now, "employed")
        .filter("employed")
        .groupBy("id_especialidad", "id_turno")
        .agg(F.count("*").alias("doctors"))
        .join(_get_shift_bounds(db), "id_turno")
        .selectExpr("*", "posexplode(sequence(0, 86399, 3600)) AS (hour, clock)")
        .filter(_ON_SHIFT_CONDITION)
        .select("id_especialidad", "hour", "doctors")
    )
    bookings = (
        get_upcoming_appointments(db, now)
        .join(db.doctors("id_especialidad"), "id_medico")
        .selectExpr("id_especialidad", "hour(fechahora) AS hour", "id_cita")
    )
    return (
        union_all([hourly_staffing, bookings])
        .groupBy("id_especialidad", "hour")
        .agg(
            F.expr("nvl(sum(doctors), 0) AS doctors"),
            F.expr("count(id_cita) AS bookings"),
        )
    )


def _get_contract_periods(db: Tables) -> DataFrame:
    """Return contracts covering at least one day, with inclusive ``first_day`` and ``last_day``."""
    periods = db.doctor_contracts().selectExpr(
        "*", "fechainicio AS first_day", "nvl(fechafin, DATE '9999-12-31') AS last_day"
    )
    return periods.filter("first_day <= last_day")


def _get_shift_bounds(db: Tables) -> DataFrame:
    def time_to_seconds(column: str) -> Column:
        timestamp_str = F.concat(F.lit("2000-01-01 "), parse_literal(column, Kind.TIME))
        return second_of_day(timestamp_str.cast("timestamp_ntz"))

    return db.dimension("turno").select(
        "id_turno",
        time_to_seconds("horainicio").alias("starts"),
        time_to_seconds("horafin").alias("ends"),
    )
