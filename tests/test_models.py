"""Test that models outperform simple baselines on holdout data without data leakage."""

import random
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, connect_duckdb, rows
from wardlake import analytics, models
from wardlake.models.drug_demand import extrapolate
from wardlake.schema import TABLES
from wardlake.sources import Extract, FrameTables


def override_columns(spark, folder: str, table: str, **columns: str) -> FrameTables:
    """Return an extract's tables with the given columns of ``table`` set to SQL expressions."""
    extract = Extract(spark, folder)
    dfs = {name: extract[name] for name in TABLES}
    dfs[table] = dfs[table].withColumns({c: F.expr(sql) for c, sql in columns.items()})
    return FrameTables(dfs)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.astype(bool)
    return (scores.rank()[positives].mean() - (positives.sum() + 1) / 2) / (
        ~positives
    ).sum()


def test_no_show_model_outperforms_specialty_rate_baseline(spark, sample_dir):
    baseline = connect_duckdb(sample_dir).sql("""
        SELECT id_cita, avg((estado = 'Ausente')::INT) FILTER (fechahora < DATE '2025-01-01')
                        OVER (PARTITION BY id_especialidad) AS rate
        FROM cita LEFT JOIN personalmedico ON id_personalmedico = id_medico
        WHERE estado IN ('Ausente', 'Completada')
    """)
    predictions = models.predict_missed_appointments(spark, sample_dir).toPandas()
    assert predictions.probability.between(0, 1).all()
    holdout = predictions.merge(baseline.df()).dropna()
    model_auc = area_under_roc(holdout.missed, holdout.probability)
    assert model_auc > area_under_roc(holdout.missed, holdout.rate) + 0.05
    assert holdout.probability.mean() == pytest.approx(holdout.missed.mean(), abs=0.03)


def test_no_show_model_ignores_outcomes_after_cutoff(spark, sample_dir):
    all_missed_expr = "IF(year(fechahora) > 2024, 'Ausente', estado)"
    masked_tables = override_columns(spark, sample_dir, "cita", estado=all_missed_expr)
    scores = [
        rows(
            models.predict_missed_appointments(spark, source), "id_cita", "probability"
        )
        for source in (sample_dir, masked_tables)
    ]
    assert_same_rows(*scores)


def test_length_of_stay_model_matches_specialty_median_baseline(spark, sample_dir):
    baseline = connect_duckdb(sample_dir).sql("""
        SELECT id_hospitalizacion, median(fechaalta - fechaingreso)
               FILTER (fechaalta BETWEEN fechaingreso AND '2024-12-31')
               OVER (PARTITION BY id_especialidad) AS usual
        FROM hospitalizacion LEFT JOIN personalmedico ON id_personalmedico = id_medico
    """)
    predictions = models.predict_length_of_stay(spark, sample_dir).toPandas()
    assert (predictions.predicted_nights >= 0).all()
    holdout = predictions.merge(baseline.df()).dropna()
    mae = (holdout.predicted_nights - holdout.nights).abs().mean()
    assert mae <= 1.02 * (holdout.usual - holdout.nights).abs().mean()
    assert mae < 0.9 * (holdout.nights.median() - holdout.nights).abs().mean()


def test_length_of_stay_model_ignores_discharges_after_cutoff(spark, sample_dir):
    backdated = "IF(year(fechaingreso) > 2024, DATE '2024-06-01', fechaalta)"
    predictions = [
        rows(
            models.predict_length_of_stay(spark, source),
            "id_hospitalizacion",
            "predicted_nights",
        )
        for source in (
            sample_dir,
            override_columns(spark, sample_dir, "hospitalizacion", fechaalta=backdated),
        )
    ]
    assert_same_rows(*predictions)


@pytest.mark.parametrize("stray_date", [None, "1900-01-15", "2020-06-15", "2021-01-15"])
def test_forecast_outperforms_prior_year_mean_baseline(spark, sample_dir, stray_date):
    baseline = connect_duckdb(sample_dir).sql("""
        SELECT id_medicamento,
               count(DISTINCT id_receta) FILTER (fechahora >= DATE '2024-04-01') / 12 AS usual
        FROM receta JOIN detallecita USING (id_detallecita) JOIN cita USING (id_cita)
        WHERE fechahora < DATE '2025-04-01' AND id_medicamento IS NOT NULL
        GROUP BY 1
    """)
    ((oldest_id,),) = connect_duckdb(sample_dir).sql("""
        SELECT arg_min(id_cita, fechahora)
        FROM receta JOIN detallecita USING (id_detallecita) JOIN cita USING (id_cita)
    """).fetchall()
    outlier_expr = f"IF(id_cita = {oldest_id}, TIMESTAMP_NTZ '{stray_date}', fechahora)"
    source = (
        override_columns(spark, sample_dir, "cita", fechahora=outlier_expr)
        if stray_date
        else sample_dir
    )
    forecasts = models.forecast_drug_demand(spark, source).toPandas()
    assert len(forecasts) == 6 * len(baseline) and (forecasts.forecast >= 0).all()
    assert (forecasts.actual.notna() == (forecasts.month < date(2025, 7, 1))).all()
    holdout = forecasts.merge(baseline.df()).dropna()
    error = np.linalg.norm(holdout.forecast - holdout.actual)
    assert error < np.linalg.norm(holdout.usual - holdout.actual)


def test_forecast_ignores_demand_after_cutoff(spark, sample_dir):
    before_cutoff = "IF(fechahora < TIMESTAMP_NTZ '2025-04-01', fechahora, NULL)"
    forecasts = [
        rows(
            models.forecast_drug_demand(spark, source),
            "id_medicamento",
            "month",
            "forecast",
        )
        for source in (
            sample_dir,
            override_columns(spark, sample_dir, "cita", fechahora=before_cutoff),
        )
    ]
    assert_same_rows(*forecasts)


def test_extrapolate_fits_trend_and_seasonality_despite_outlier():
    months = np.arange(33)
    series = 1000 * 1.01**months * np.exp(0.2 * np.sin(2 * np.pi * months / 12))
    history = series[:27].copy()
    history[20] *= 30
    assert extrapolate(history, 6) == pytest.approx(series[27:], rel=0.01)


@pytest.mark.parametrize("length", [1, 2, 5, 17, 18, 200])
def test_extrapolate_stays_near_mean_of_stationary_series_of_any_length(length):
    history = np.random.default_rng(length).poisson(1000, length).astype(float)
    assert extrapolate(history, 6) == pytest.approx([1000] * 6, rel=0.15)


@pytest.mark.parametrize("cut", [datetime(2000, 1, 1), datetime(2025, 5, 1)])
def test_models_score_every_messy_row_even_without_training_data(spark, messy_dir, cut):
    conn = connect_duckdb(messy_dir)
    probabilities = rows(
        models.predict_missed_appointments(spark, messy_dir, cut), "probability"
    )
    assert len(probabilities) == len(conn.sql(f"FROM cita WHERE fechahora >= '{cut}'"))
    assert all(0 < probability < 1 for (probability,) in probabilities)
    stay_lengths = rows(
        models.predict_length_of_stay(spark, messy_dir, cut), "predicted_nights"
    )
    assert len(stay_lengths) == len(
        conn.sql(f"FROM hospitalizacion WHERE fechaingreso >= '{cut}'")
    )
    assert all(0 <= nights < 100 for (nights,) in stay_lengths)


def assert_valid_segments(result: pd.DataFrame) -> None:
    features = result[["appointments", "stays", "total_paid"]].astype(float)
    log_features = np.log1p(features.clip(lower=0))
    scaled = ((log_features - log_features.mean()) / log_features.std(ddof=0)).fillna(0)
    centroids = scaled.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert result.groupby(list(features)).segment.nunique().max() == 1


@pytest.mark.parametrize("data", ["messy_dir", "sample_dir"])
def test_segments_are_valid_and_match_patient_profiles(spark, request, data):
    folder = request.getfixturevalue(data)
    segments_df = models.segment_patients(spark, folder)
    assert_valid_segments(segments_df.toPandas())
    profiles_df = analytics.patient_profile(spark, folder).where(
        "appointments + stays > 0"
    )
    assert rows(segments_df.drop("segment")) == rows(
        profiles_df, *segments_df.columns[:-1]
    )


def test_five_distinct_points_yield_five_segments_even_when_close(spark, extract):
    amounts = ["0"] * 300 + ["1000.00", "1000.01", "1000.02", "1000.03"]
    folder = extract(
        persona=[(n,) for n in range(len(amounts))],
        cita=[(n, n) for n in range(len(amounts))],
        detallecita=[(n, n, "", 1, amount) for n, amount in enumerate(amounts)],
    )
    assert_valid_segments(models.segment_patients(spark, folder).toPandas())


def test_identical_patients_share_one_segment(spark, extract):
    folder = extract(persona=[(1,), (2,), (3,)], cita=[(1, 1), (2, 2), (3, 3)])
    assert rows(models.segment_patients(spark, folder), "segment") == [(0,)] * 3


def test_audit_flags_injected_outliers_and_overbilling_doctor(spark, extract):
    # Synthetic billing: surgery is always expensive, specialty 2 charges double, doctor 5 adds 60%.
    rng = random.Random(13)
    fees = {"Tos": 20, "Control": 45, "Cirugía": 2000}
    multipliers = defaultdict(lambda: 1, {100: 100, 200: -1})
    charges = []
    for n in range(2000):
        reason, doctor = rng.choice(list(fees)), n % 20
        base_fee = fees[reason] * (1 + doctor % 2) * (1.6 if doctor == 5 else 1)
        charges.append(
            (
                n,
                n,
                reason,
                1,
                f"{base_fee * multipliers[n] * rng.uniform(0.7, 1.3):.2f}",
            )
        )
    folder = extract(
        personalmedico=[(doctor, doctor, 1 + doctor % 2) for doctor in range(20)],
        cita=[(n, n, n % 20) for n in range(2000)],
        detallecita=charges,
        receta=[
            (100 * n + i, n)
            for n in range(2000)
            for i in range(60 if n == 300 else n % 7)
        ],
    )
    flagged_df = models.flag_unusual_billing(spark, folder).where("flagged")
    assert rows(
        flagged_df.where("subject = 'charge'"), "id_detallecita", "measure"
    ) == [
        (100, "payment"),
        (200, "payment"),
        (300, "prescriptions"),
    ]
    doctors_df = flagged_df.where("subject = 'doctor'")
    assert rows(doctors_df, "audit_rank", "id_medico", "measure") == [(1, 5, "payment")]


def test_audit_flags_overprescribing_doctor_and_ranks_refunds_by_amount(spark, extract):
    # Synthetic billing: doctor 3 prescribes two drugs at every visit, the others at 10% of visits.
    rng = random.Random(17)
    refunds = {0: "-5", 1: "-5000000"}
    prescribing_visits = [n for n in range(2000) if n % 20 == 3 or rng.random() < 0.1]
    folder = extract(
        personalmedico=[(doctor, doctor, 1) for doctor in range(20)],
        cita=[(n, n, n % 20) for n in range(2000)],
        detallecita=[
            (n, n, "Tos", 1, refunds.get(n, rng.randint(15, 25))) for n in range(2000)
        ],
        receta=[(2 * n + i, n) for n in prescribing_visits for i in range(2)],
    )
    flagged_df = models.flag_unusual_billing(spark, folder).where("flagged")
    assert rows(
        flagged_df, "subject", "audit_rank", "id_detallecita", "id_medico", "measure"
    ) == [
        ("charge", 1, 1, 1, "payment"),
        ("charge", 2, 0, 0, "payment"),
        ("doctor", 1, None, 3, "prescriptions"),
    ]


def test_audit_ranks_every_charge_and_catches_100x_outliers_at_low_flag_rate(
    spark, sample_dir
):
    audit_df = models.flag_unusual_billing(spark, sample_dir)
    charges_df = Extract(spark, sample_dir)["detallecita"]
    ranked = audit_df.where("subject = 'charge'").toPandas()
    assert len(ranked) == charges_df.count()
    assert (ranked.audit_rank == ranked.score.rank(method="min", ascending=False)).all()

    flagged_df = audit_df.where("flagged")
    flag_rates_df = audit_df.groupBy("subject").agg(F.expr("avg(int(flagged))"))
    assert all(rate < 0.03 for _, rate in rows(flag_rates_df))
    assert (
        rows(
            charges_df.where("pago > 2000").join(
                flagged_df, "id_detallecita", "left_anti"
            )
        )
        == []
    )
