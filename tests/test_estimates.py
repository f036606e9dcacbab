"""Check that sketches and iterative algorithms stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import assert_same_rows, connect_duckdb, rows
from tests.test_operators import reference_page_rank
from wardlake import analytics
from wardlake.sources import FrameTables


@pytest.fixture(params=["messy_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_patients(spark, folder):
    exact_result = connect_duckdb(folder).sql("""
        SELECT id_especialidad, date_trunc('month', fechahora)::DATE AS month, count(*),
               count(DISTINCT cita.id_persona)
        FROM cita JOIN personalmedico ON id_personalmedico = id_medico
        WHERE cita.id_persona IS NOT NULL AND fechahora IS NOT NULL AND id_especialidad IS NOT NULL
        GROUP BY CUBE (id_especialidad, month)
    """)
    exact_counts = {row[:3]: row[3] for row in exact_result.fetchall()}
    estimates = {
        row[:3]: row[3]
        for row in rows(analytics.approx_distinct_patients(spark, folder))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_payment_quantiles(spark, folder):
    payments_sql = "SELECT id_metodopago, list(pago ORDER BY pago) FROM detallecita WHERE pago NOTNULL"
    groups = dict(connect_duckdb(folder).sql(f"{payments_sql} GROUP BY 1").fetchall())
    result = rows(analytics.approx_payment_quantiles(spark, folder))
    assert {row[0]: row[1] for row in result} == {
        key: len(g) for key, g in groups.items()
    }
    for method, n, *estimates in result:
        for q, value in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(groups[method], value), bisect_right(groups[method], value)
            )
            assert any(abs(rank + 1 - q * n) <= 0.001 * n + 1 for rank in ranks)


def assert_finds_frequent_doses(spark, prescriptions_df):
    pairs_df = prescriptions_df.select("id_medicamento", "dosis").dropna()
    n = pairs_df.count()
    frequent_df = (
        pairs_df.groupBy("id_medicamento", "dosis")
        .count()
        .filter(f"count >= {n / 2000}")
    )
    exact_counts = {row[:2]: row[2] for row in rows(frequent_df)}
    estimates_df = analytics.approx_frequent_doses(
        spark, FrameTables({"receta": prescriptions_df})
    )
    estimates = {row[:2]: row[2] for row in rows(estimates_df)}
    assert {
        pair for pair, count in exact_counts.items() if count >= n / 1000
    } <= estimates.keys()
    assert estimates
    assert all(
        abs(exact_counts[pair] - count) <= n / 2000 for pair, count in estimates.items()
    )


def test_frequent_doses(spark, folder):
    assert_finds_frequent_doses(spark, spark.read.parquet(f"{folder}/receta.parquet"))


def test_frequent_doses_when_cardinality_exceeds_sketch_capacity(spark):
    prescriptions_df = spark.range(0, 1_000_000, 1, 100).selectExpr(
        "id AS id_receta",
        "id AS id_detallecita",
        "-1L AS id_medicamento",
        "1 AS cantidad",
        "concat('a:', CASE WHEN id % 1000 < 9 THEN id % 1000 WHEN id % 10 = 0 THEN id % 2010 "
        "ELSE id END) AS dosis",
    )
    assert_finds_frequent_doses(spark, prescriptions_df)


def assert_ranks_doctors(spark, folder):
    conn = connect_duckdb(folder)
    doctor_ids = [
        row[0] for row in conn.sql("FROM personalmedico ORDER BY 1").fetchall()
    ]
    referral_edges = conn.sql("""
        SELECT previous, id_medico, count(*) FROM (
            SELECT id_medico,
                   lag(id_medico) OVER (PARTITION BY id_persona ORDER BY fechahora, id_cita)
                       AS previous
            FROM cita SEMI JOIN personalmedico ON id_personalmedico = id_medico
            WHERE id_persona IS NOT NULL AND fechahora IS NOT NULL
        ) WHERE previous <> id_medico GROUP BY ALL
    """).fetchall()

    def weighted_degree(doctor_id, endpoint_index):
        return sum(
            edge[2] for edge in referral_edges if edge[endpoint_index] == doctor_id
        )

    expected = [
        (d, weighted_degree(d, 1), weighted_degree(d, 0), s)
        for d, s in reference_page_rank(doctor_ids, referral_edges)
    ]
    assert_same_rows(rows(analytics.doctor_referral_rank(spark, folder)), expected)


def test_referral_rank(spark, sample_dir):
    assert_ranks_doctors(spark, sample_dir)


def test_referral_rank_with_split_patient_partitions_and_shuffle_joins(
    spark, messy_dir, as_if_large
):
    assert_ranks_doctors(spark, messy_dir)
