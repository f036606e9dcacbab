"""Top-down forecast of monthly prescriptions per drug.

Most drugs are prescribed too rarely to estimate their own trend or seasonality. The hospital-wide
total is forecast instead, then allocated to drugs in proportion to their recent share.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import resolve_now, date_literal, month_start
from wardlake.operators.scratch import materialize
from wardlake.sources import Source, Tables, open_tables

# Half-life of the exponential decay used to weight historical months.
HALF_LIFE_MONTHS = 24

# Prior scales for the annual trend and seasonality, as fractions of the level. The less history
# there is, the more both are shrunk towards zero.
TREND_PRIOR_SCALE = 0.15
SEASONALITY_PRIOR_SCALE = 0.1

# A month at this fraction of the typical total gets half weight, as its data is likely incomplete.
SPARSE_MONTH_RATIO = 0.25


def forecast_drug_demand(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = datetime(2025, 4, 1),
    months: int = 6,
    now: datetime | None = None,
) -> DataFrame:
    """Forecast each drug's prescriptions for ``months`` months, starting with the ``cutoff`` month.

    Only earlier months are used for training. ``actual`` is populated for completed months.
    """
    now = resolve_now(now)
    db = open_tables(spark, source)
    first_month = F.trunc(date_literal(cutoff), "month")
    demand = materialize(_monthly_demand(db, first_month))
    forecasts = forecast_from_history(demand.filter("ahead < 0"), months)
    month = F.add_months(first_month, "ahead")
    is_complete = month < F.trunc(date_literal(now), "month")
    return forecasts.join(demand, ["id_medicamento", "ahead"], "left").select(
        "id_medicamento",
        month.alias("month"),
        F.when(is_complete, F.zeroifnull("prescriptions")).alias("actual"),
        "forecast",
    )


def forecast_from_history(history: DataFrame, months: int) -> DataFrame:
    """Forecast each drug for 0 to ``months`` - 1 months ``ahead``, from history with ``ahead`` < 0."""
    totals_by_month = dict(
        history.groupBy("ahead").agg(F.sum("prescriptions")).collect()
    )
    totals = [
        totals_by_month.get(offset, 0)
        for offset in range(min(totals_by_month, default=-1), 0)
    ]
    forecast_totals = F.array(
        *map(F.lit, extrapolate(np.array(totals, dtype=float), months).tolist())
    )

    weighted_demand = F.expr(f"sum(prescriptions * pow(2, ahead / {HALF_LIFE_MONTHS}))")
    total_weighted_demand = history.agg(weighted_demand).first()[0] or 1.0
    return (
        history.groupBy("id_medicamento")
        .agg((weighted_demand / total_weighted_demand).alias("share"))
        .select(
            "id_medicamento",
            "share",
            F.posexplode(forecast_totals).alias("ahead", "total"),
        )
        .selectExpr("id_medicamento", "ahead", "round(share * total, 4) AS forecast")
    )


def extrapolate(totals: np.ndarray, months: int) -> np.ndarray:
    """Extrapolate a monthly series using a log-linear trend and annual seasonality.

    Fits a ridge regression over all months, weighted by recency and volume, so the empty years
    introduced by a mistyped date have no effect. Iteratively reweighted least squares downweights
    outliers, so a single bulk entry does not distort the fit.
    """
    if not totals.any():
        return np.zeros(months)
    years = np.arange(-len(totals), months) / 12
    phase = 2 * np.pi * years
    design = np.column_stack([np.ones_like(years), years, np.sin(phase), np.cos(phase)])
    nonzero_idx = np.flatnonzero(totals)
    x_train = design[nonzero_idx]
    x_future = design[len(totals) :]
    totals = totals[nonzero_idx]

    recency_weights = 2.0 ** ((nonzero_idx - nonzero_idx[-1]) / HALF_LIFE_MONTHS)
    median_total = _weighted_median(totals, recency_weights * np.sqrt(totals))
    sample_weights = recency_weights / (
        1 + (SPARSE_MONTH_RATIO * median_total / totals) ** 4
    )
    ridge_penalty = np.diag(
        [
            0,
            TREND_PRIOR_SCALE**-2,
            SEASONALITY_PRIOR_SCALE**-2,
            SEASONALITY_PRIOR_SCALE**-2,
        ]
    )
    residuals = y_train = np.log(totals / median_total)
    for _ in range(30):
        # Poisson noise sets a floor on the variance, even when a few points can be fitted exactly.
        variance = (
            1.5 * _weighted_median(np.abs(residuals), sample_weights)
        ) ** 2 + 1 / median_total
        weighted_xt = x_train.T * sample_weights / (variance + residuals**2 / 4)
        coefficients = np.linalg.solve(
            weighted_xt @ x_train + ridge_penalty, weighted_xt @ y_train
        )
        residuals = y_train - x_train @ coefficients
    return median_total * np.exp(x_future @ coefficients)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return values[
        order[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
    ]


def _monthly_demand(db: Tables, first_month: Column) -> DataFrame:
    """Count ``prescriptions`` per drug and month offset (``ahead``) from ``first_month``."""
    month_offset = F.months_between(month_start("fechahora"), first_month).cast("int")
    appointments = (
        db["cita"]
        .filter("fechahora IS NOT NULL")
        .select("id_cita", month_offset.alias("ahead"))
    )
    return (
        db.prescriptions("id_detallecita", "id_medicamento")
        .filter("id_medicamento IS NOT NULL")
        .join(db["detallecita"].join(appointments, "id_cita"), "id_detallecita")
        .groupBy("id_medicamento", "ahead")
        .agg(F.count("*").alias("prescriptions"))
    )
