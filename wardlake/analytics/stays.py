"""Hospital stay analytics: census, occupancy, double bookings, readmissions and charges."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import resolve_now, date_literal
from wardlake.functions.money import cast_total
from wardlake.metrics.rollups import appointments_with_charges
from wardlake.operators.frames import union_all
from wardlake.operators.periods import (
    merge_periods,
    build_timeline,
    with_next_event,
    with_cumulative_totals,
)
from wardlake.sources import Source, Tables, open_tables


def get_valid_stays(db: Tables) -> DataFrame:
    """Return stays that have an admission date and are not discharged before it."""
    return db["hospitalizacion"].filter("fechaingreso <= nvl(fechaalta, fechaingreso)")


def get_stay_nights(db: Tables, now: datetime) -> DataFrame:
    """Return valid stays with their nights as an inclusive ``first_day`` to ``last_day`` range.

    The discharge date is excluded, and an open stay runs through the current date.
    """
    last_night = F.coalesce(F.date_sub("fechaalta", 1), date_literal(now))
    return get_valid_stays(db).withColumns(
        {"first_day": F.col("fechaingreso"), "last_day": last_night}
    )


def get_occupied_nights(db: Tables, now: datetime) -> DataFrame:
    """Return stays that occupy a room for at least one night."""
    return get_stay_nights(db, now).filter(
        "id_habitacion IS NOT NULL AND first_day <= last_day"
    )


def find_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return stays that overlap others in the same room, with the overlap count in ``clashes``.

    The count is the number of other stays that started by this stay's last night, minus those that
    ended before its first night.
    """
    occupancy_events = stays.selectExpr(
        "id_habitacion",
        "stack(2, first_day, 1, 0, last_day + 1, 0, 1) AS (day, came, went)",
    )
    as_of_cols = {"at_start": "first_day", "at_end": "last_day"}
    return (
        with_cumulative_totals(stays, occupancy_events, "id_habitacion", as_of_cols)
        .selectExpr(*stays.columns, "at_end.came - at_start.went - 1 AS clashes")
        .filter("clashes > 0")
    )


def daily_inpatient_census(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Count admissions, discharges, overnight patients and occupied rooms per day, through today.

    Stays are aggregated to daily deltas in parallel; only the cumulative sum runs sequentially.
    """
    now = resolve_now(now)
    db = open_tables(spark, source)
    stays = get_stay_nights(db, now).selectExpr(
        "first_day", "last_day", "1 AS patients"
    )
    room_periods = merge_periods(get_occupied_nights(db, now), ["id_habitacion"])
    periods = union_all(
        [stays, room_periods.selectExpr("first_day", "last_day", "1 AS rooms")]
    )
    return build_timeline(periods, [], date_literal(now), "day").selectExpr(
        "day",
        "nvl(started.patients, 0) AS admissions",
        "nvl(ended.patients, 0) AS discharges",
        "active.patients AS inpatients",
        "active.rooms AS rooms_in_use",
    )


def room_occupancy_rates(
    spark: SparkSession, source: Source, now: datetime | None = None, nights: int = 90
) -> DataFrame:
    """Compute each room's occupancy rate over the last ``nights`` nights, including tonight.

    A night with overlapping stays is counted once, so the rate never exceeds 1.
    """
    now = resolve_now(now)
    db = open_tables(spark, source)
    today = date_literal(now)
    clipped_stays = get_occupied_nights(db, now).withColumns(
        {
            "first_day": F.greatest("first_day", F.date_sub(today, nights - 1)),
            "last_day": F.least("last_day", today),
        }
    )
    occupancy = (
        merge_periods(clipped_stays.filter("first_day <= last_day"), ["id_habitacion"])
        .groupBy("id_habitacion")
        .agg(F.expr("sum(datediff(last_day, first_day) + 1) AS nights_in_use"))
    )
    return (
        db["habitacion"]
        .join(occupancy, "id_habitacion", "left")
        .fillna({"nights_in_use": 0})
        .selectExpr(
            "id_habitacion",
            "numero",
            "nights_in_use",
            f"nights_in_use / {nights} AS rate",
        )
    )


def room_double_bookings(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Find stays that overlap others in the same room by at least one night, with overlap counts."""
    now = resolve_now(now)
    overlapping_stays = find_overlapping_stays(
        get_occupied_nights(open_tables(spark, source), now)
    )
    return overlapping_stays.select("id_hospitalizacion", "id_habitacion", "clashes")


def readmissions(
    spark: SparkSession, source: Source, within_days: int = 30
) -> DataFrame:
    """Return each completed stay with the patient's next admission and a readmission flag.

    The next admission must be on or after the discharge date and strictly after the admission
    date, which excludes duplicate records and stays that started earlier.
    """
    stays = get_valid_stays(open_tables(spark, source)).filter(
        "id_paciente IS NOT NULL"
    )
    admissions = stays.selectExpr("id_paciente", "fechaingreso AS day")
    completed_stays = stays.filter("fechaalta IS NOT NULL").withColumn(
        "earliest", F.expr("greatest(fechaalta, fechaingreso + 1)")
    )
    with_next_admission = with_next_event(
        completed_stays, admissions, "id_paciente", "earliest", "next_admission"
    )
    return with_next_admission.selectExpr(
        "id_hospitalizacion",
        "id_paciente",
        "datediff(fechaalta, fechaingreso) AS nights",
        "next_admission",
        f"nvl(datediff(next_admission, fechaalta) <= {within_days:d}, false) AS readmitted",
    )


def charges_during_stays(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Total the patient's appointments, charges and payments from each admission through discharge.

    An open stay runs through today. An appointment within overlapping stays counts toward each.
    """
    now = resolve_now(now)
    db = open_tables(spark, source)
    visits = appointments_with_charges(db).selectExpr(
        "id_persona AS id_paciente",
        "to_date(fechahora) AS day",
        "1 AS visits",
        "charges",
        "paid",
    )
    # Clamp the end to the day before admission, so a stay that ends before it starts totals zero.
    day_before_admission = F.date_sub("fechaingreso", 1)
    last_day = F.greatest(
        F.coalesce("fechaalta", date_literal(now)), day_before_admission
    )
    stays = db["hospitalizacion"].withColumns(
        {"eve": day_before_admission, "last_day": last_day}
    )
    as_of_cols = {"before": "eve", "after": "last_day"}
    return with_cumulative_totals(stays, visits, "id_paciente", as_of_cols).select(
        "id_hospitalizacion",
        F.expr("nvl(after.visits - before.visits, 0) AS appointments"),
        F.expr("nvl(after.charges - before.charges, 0) AS charges"),
        cast_total(F.expr("after.paid - before.paid")).alias("paid"),
    )
