"""No-show probability prediction for appointments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import timestamp_literal
from wardlake.operators.frames import create_local_df, union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.scratch import materialize
from wardlake.schema import COMPLETED, MISSED
from wardlake.sources import Source, Tables, open_tables

SLOT_COLUMNS = ["id_especialidad", "weekday", "hour"]

# Precisions of the normal priors on the log-odds. They shrink small-sample effects towards zero.
SLOT_PRIOR = 8.0
PATIENT_PRIOR = 1.2


@dataclass(frozen=True)
class NoShowModel:
    """Additive log-odds model that combines slot features with a per-patient effect."""

    slot_model: Transformer
    patient_effects: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> NoShowModel:
        """Fit the model on appointments with a known ``missed`` label.

        Each patient effect is one Newton step from the slot model, which needs a single aggregation.
        """
        slot_model = _fit_slot_model(history)
        predictions = _with_slot_log_odds(slot_model, history).selectExpr(
            "*", "1 / (1 + exp(-odds)) AS p"
        )
        effect_expr = (
            f"sum(int(missed) - p) / (sum(p * (1 - p)) + {PATIENT_PRIOR}) AS effect"
        )
        return cls(
            slot_model, predictions.groupBy("id_persona").agg(F.expr(effect_expr))
        )

    def score(self, appointments: DataFrame) -> DataFrame:
        """Add the no-show ``probability``. Missing features and unseen patients have no effect."""
        with_effects = skew_aware_join(
            _with_slot_log_odds(self.slot_model, appointments),
            self.patient_effects,
            ["id_persona"],
        )
        probability_expr = (
            "round(1 / (1 + exp(-odds - nvl(effect, 0))), 6) AS probability"
        )
        return with_effects.selectExpr(*appointments.columns, probability_expr)


def predict_missed_appointments(
    spark: SparkSession, source: Source, cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Train on appointments before ``cutoff``; return scores and outcomes for those on or after it."""
    appointments = appointment_features(open_tables(spark, source))
    is_before_cutoff = F.col("fechahora") < timestamp_literal(cutoff)
    history = appointments.filter(is_before_cutoff).filter("missed IS NOT NULL")
    model = NoShowModel.fit(
        materialize(history.select("id_persona", "missed", *SLOT_COLUMNS))
    )
    return model.score(appointments.filter(~is_before_cutoff)).select(
        "id_cita", "missed", "probability"
    )


def appointment_features(db: Tables) -> DataFrame:
    """Return appointments with slot features and a ``missed`` label (null unless missed or completed)."""
    return (
        db["cita"]
        .join(db.doctors("id_especialidad"), "id_medico", "left")
        .selectExpr(
            "id_cita",
            "id_persona",
            "fechahora",
            "id_especialidad",
            "weekday(fechahora) AS weekday",
            "hour(fechahora) AS hour",
            f"CASE estado WHEN '{MISSED}' THEN true WHEN '{COMPLETED}' THEN false END AS missed",
        )
    )


def _fit_slot_model(history: DataFrame) -> Transformer:
    """Fit a ridge logistic regression on one weighted row per slot and outcome."""
    counts = history.groupBy(*SLOT_COLUMNS, F.expr("double(missed) AS label")).count()
    # One pseudo-count per class keeps the log-odds finite when only one class has been observed.
    pseudo_counts = create_local_df(
        history.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    train_df = materialize(
        union_all([counts, pseudo_counts]).orderBy(*SLOT_COLUMNS, "label")
    )
    total_weight = train_df.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(
        numFeatures=1 << 14,
        inputCols=SLOT_COLUMNS,
        categoricalCols=SLOT_COLUMNS,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=SLOT_PRIOR / total_weight,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def _with_slot_log_odds(slot_model: Transformer, appointments: DataFrame) -> DataFrame:
    log_odds = vector_to_array(F.col("rawPrediction"))[1].alias("odds")
    return slot_model.transform(appointments).select(*appointments.columns, log_odds)
