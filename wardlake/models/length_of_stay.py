"""Length-of-stay prediction, in nights, for newly admitted patients."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import date_literal
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.scratch import materialize
from wardlake.sources import Source, Tables, open_tables

# Shrinkage strength: the number of stays at which a specialty or patient effect gets half weight.
SPECIALTY_PRIOR = 2
PATIENT_PRIOR = 12


@dataclass(frozen=True)
class StayLengthModel:
    """Additive model of log(1 + nights): a global baseline plus specialty and patient effects.

    Length of stay is long-tailed, so the first two terms use medians, which minimise absolute
    error. The median's aggregation buffer holds one counter per distinct length, not per stay.
    """

    typical: float
    specialty_effects: DataFrame
    patient_effects: DataFrame

    @classmethod
    def fit(cls, completed_stays: DataFrame) -> StayLengthModel:
        """Fit the model on stays with known ``nights``."""
        stays = completed_stays.selectExpr(
            "id_especialidad", "id_paciente", "log1p(nights) AS length"
        )
        global_median = stays.agg(F.median("length")).first()[0] or 0.0
        stays = stays.withColumn("excess", F.col("length") - global_median)

        shrunk_median = f"median(excess) * count(*) / (count(*) + {SPECIALTY_PRIOR})"
        specialty_effects = materialize(
            stays.groupBy("id_especialidad").agg(
                F.expr(f"{shrunk_median} AS specialty_effect")
            )
        )
        shrunk_mean = (
            f"sum(excess - nvl(specialty_effect, 0)) / (count(*) + {PATIENT_PRIOR})"
        )
        patient_effects = (
            stays.join(specialty_effects, "id_especialidad", "left")
            .groupBy("id_paciente")
            .agg(F.expr(f"{shrunk_mean} AS patient_effect"))
        )
        return cls(global_median, specialty_effects, patient_effects)

    def score(self, admissions: DataFrame) -> DataFrame:
        """Add ``predicted_nights``. Effects default to zero for unseen specialties and patients."""
        with_effects = admissions.join(
            self.specialty_effects, "id_especialidad", "left"
        )
        with_effects = skew_aware_join(
            with_effects, self.patient_effects, ["id_paciente"]
        )
        log_nights = (
            F.expr("nvl(specialty_effect, 0) + nvl(patient_effect, 0)") + self.typical
        )
        nights = F.greatest(F.round(F.expm1(log_nights), 3), F.lit(0.0))
        return with_effects.select(
            *admissions.columns, nights.alias("predicted_nights")
        )


def predict_length_of_stay(
    spark: SparkSession, source: Source, cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Train on stays that ended before ``cutoff`` and score all admissions on or after it."""
    stays = stay_features(open_tables(spark, source))
    completed_stays = stays.filter("nights IS NOT NULL").filter(
        F.col("fechaalta") < date_literal(cutoff)
    )
    history = materialize(
        completed_stays.select("id_especialidad", "id_paciente", "nights")
    )
    scored = StayLengthModel.fit(history).score(
        stays.filter(F.col("fechaingreso") >= date_literal(cutoff))
    )
    return scored.select("id_hospitalizacion", "nights", "predicted_nights")


def stay_features(db: Tables) -> DataFrame:
    """Return stays with the doctor's specialty and ``nights`` (null for missing or invalid dates)."""
    nights_expr = "IF(fechaalta >= fechaingreso, datediff(fechaalta, fechaingreso), NULL) AS nights"
    stays = db["hospitalizacion"].join(
        db.doctors("id_especialidad"), "id_medico", "left"
    )
    return stays.selectExpr("*", nights_expr)
