"""Incrementally aggregate monthly drug demand from the prescription stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.operators.frames import union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.scratch import materialize
from wardlake.session import run_concurrently
from wardlake.sources import Change, Database, RangedTable
from wardlake.streaming.job import AVAILABLE_NOW, Pace, StreamJob

COUNTED_PRESCRIPTIONS = RangedTable(
    "counted_prescriptions", "id_receta bigint", ["id_receta"]
)
CHARGE_LOOKUP = RangedTable(
    "charge_lookup", "id_detallecita bigint, id_cita bigint", ["id_detallecita"]
)
APPOINTMENT_LOOKUP = RangedTable(
    "appointment_lookup", "id_cita bigint, month date", ["id_cita"]
)
MONTHLY_DRUG_DEMAND = RangedTable(
    "monthly_drug_demand",
    "month date, id_medicamento bigint, prescriptions bigint, units bigint",
    ["month", "id_medicamento"],
    position="unix_date(month)",
)


def stream_monthly_drug_demand(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return prescription and unit totals per drug and appointment month.

    Months are never finalized, and prescriptions are deduplicated regardless of delay.
    Charges and appointments are also streamed into two lookup tables, so each is read only once.
    """
    job = StreamJob(spark, MONTHLY_DRUG_DEMAND.name, extract_dir, database_dir, pace)
    month = month_start("fechahora").alias("month")
    streams = [
        job.follow("receta").filter("id_medicamento IS NOT NULL").drop("dosis"),
        job.extract.stream("detallecita").selectExpr(
            "struct(id_detallecita, id_cita) AS charge"
        ),
        job.extract.stream("cita").select(
            F.struct("id_cita", month).alias("appointment")
        ),
    ]
    return MONTHLY_DRUG_DEMAND.read(job.run(union_all(streams), _stage_demand))


def _stage_demand(db: Database, arrivals: DataFrame) -> list[Change]:
    """Stage demand updates, pre-aggregating before each join to avoid skew from hot drugs or charges.

    Looking up and replacing stored rows takes several passes over the micro-batch. The initial
    load contains the full history and has no stored rows to match, so it is not materialized first.
    """
    is_incremental = db.has(COUNTED_PRESCRIPTIONS.name)
    maybe_materialize = materialize if is_incremental else lambda df: df
    arrivals = maybe_materialize(arrivals)

    def stage_lookup(table: RangedTable, struct_col: str) -> list[Change]:
        lookup_df = arrivals.select(f"{struct_col}.*").dropna()
        return (
            []
            if is_incremental and lookup_df.isEmpty()
            else [table.stage_upsert(db, lookup_df)]
        )

    prescriptions = arrivals.drop("charge", "appointment").filter(
        "id_receta IS NOT NULL"
    )
    tasks = [
        lambda: materialize(COUNTED_PRESCRIPTIONS.unseen(db, prescriptions)),
        lambda: stage_lookup(CHARGE_LOOKUP, "charge"),
        lambda: stage_lookup(APPOINTMENT_LOOKUP, "appointment"),
    ]
    new_prescriptions, charge_changes, appointment_changes = run_concurrently(
        db.spark, lambda task: task(), tasks
    )
    if is_incremental and new_prescriptions.isEmpty():
        return charge_changes + appointment_changes

    demand = new_prescriptions.selectExpr(
        "*", "1 AS prescriptions", "nvl(cantidad, 0) AS units"
    )
    by_charge = _aggregate_demand(demand, "id_detallecita")
    with_appointment = skew_aware_join(
        by_charge,
        CHARGE_LOOKUP.near(db, new_prescriptions, charge_changes),
        CHARGE_LOOKUP.keys,
        "inner",
    )
    by_appointment = maybe_materialize(_aggregate_demand(with_appointment, "id_cita"))
    with_month = skew_aware_join(
        by_appointment,
        APPOINTMENT_LOOKUP.near(db, by_appointment, appointment_changes),
        APPOINTMENT_LOOKUP.keys,
        "inner",
    )
    tasks = [
        lambda: MONTHLY_DRUG_DEMAND.stage_increments(
            db, maybe_materialize(_aggregate_demand(with_month, "month"))
        ),
        lambda: COUNTED_PRESCRIPTIONS.stage_upsert(db, new_prescriptions),
    ]
    return (
        charge_changes
        + appointment_changes
        + run_concurrently(db.spark, lambda task: task(), tasks)
    )


def _aggregate_demand(df: DataFrame, group_key: str) -> DataFrame:
    return df.groupBy(group_key, "id_medicamento").agg(
        F.sum("prescriptions").alias("prescriptions"), F.sum("units").alias("units")
    )
