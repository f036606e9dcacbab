"""Billing anomaly detection for charges and doctors, using reason and specialty peer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.text import fingerprint
from wardlake.metrics.rollups import charges_with_drug_costs
from wardlake.operators.frames import union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.ordered import with_rank
from wardlake.operators.scratch import materialize
from wardlake.sources import Source, Tables, open_tables

# SQL expression for each audited measure of a charge. Measures are compared on a log scale.
MEASURES = {
    "payment": "pago",
    "prescriptions": "nvl(prescriptions, 0)",
    "drug_cost": "IF(prescriptions IS NULL, 0, drug_cost)",
}

PEER_GROUP_KEYS = ["reason", "id_especialidad"]

AUDIT_COLUMNS = [
    "subject",
    "id_detallecita",
    "id_medico",
    "especialidad",
    "charges",
    "measure",
    "observed",
    "expected",
    "score",
    "flagged",
    "audit_rank",
]

# Shrinkage strength: the charge count at which a group's statistics and its prior get equal weight.
PEER_PRIOR = 10

# Interquartile range (IQR) of a normal distribution, in standard deviations.
NORMAL_QUARTILE_RANGE = 1.35

# Lower bound on a group's spread, so that tiny deviations from a fixed fee are not flagged.
MIN_SPREAD = 0.1

# Legitimate between-doctor variation, in z-score units. Without it, high-volume doctors would be
# flagged for differences that are statistically significant but negligible.
DOCTOR_VARIATION = 0.1


def flag_unusual_billing(
    spark: SparkSession,
    source: Source,
    charge_threshold: float = 4.0,
    doctor_threshold: float = 2.5,
    max_z_score: float = 3.0,
) -> DataFrame:
    """Rank charges and doctors by anomaly score; ``flagged`` marks those at or above the threshold.

    A charge's ``score`` is the robust z-score of its most anomalous ``measure`` relative to the
    ``expected`` value for its peer group. A doctor's score is the number of standard errors by which
    their charges exceed their peers' on average; ``observed`` and ``expected`` are then typical
    per-charge values. ``audit_rank`` starts at 1 for the highest score within each ``subject``.

    An extreme charge is flagged individually and is weak evidence of a pattern, so its z-score is
    clipped to ``max_z_score`` in magnitude when computing the doctor's score.
    """
    db = open_tables(spark, source)
    charges = materialize(_charges_with_measures(db))
    with_baselines = skew_aware_join(
        charges,
        materialize(compute_billing_baselines(charges)),
        PEER_GROUP_KEYS,
        match_nulls=True,
    )
    scored = union_all(
        [
            _select_top_measure(
                _score_charges(with_baselines), "charge", charge_threshold
            ),
            _select_top_measure(
                _score_doctors(with_baselines, max_z_score), "doctor", doctor_threshold
            ),
        ]
    )
    ranked = with_rank(scored, ["subject"], "score", "audit_rank")
    return ranked.join(db.names("especialidad"), "id_especialidad", "left").select(
        *AUDIT_COLUMNS
    )


def compute_billing_baselines(charges: DataFrame) -> DataFrame:
    """Compute ``<measure>_usual`` and ``<measure>_spread`` per reason and specialty.

    Uses medians and quartiles because the outliers being detected would bias a mean. Small groups
    are shrunk towards their specialty's baseline, adjusted for the overall effect of their reason.
    """
    robust_stats = materialize(_compute_robust_stats(charges))

    def select_level(alias: str, *keys: str) -> DataFrame:
        conditions = [
            f"{'' if key in keys else 'NOT'} by_{key}" for key in PEER_GROUP_KEYS
        ]
        level_stats = robust_stats.filter(" AND ".join(conditions))
        return level_stats.selectExpr(
            "measure", *keys, f"struct(weight, median, spread) AS {alias}"
        )

    peer_stats = select_level("own", *PEER_GROUP_KEYS)
    parent_levels = {
        "of_reason": ["reason"],
        "of_specialty": ["id_especialidad"],
        "overall": [],
    }
    for alias, keys in parent_levels.items():
        peer_stats = skew_aware_join(
            peer_stats, select_level(alias, *keys), ["measure", *keys], match_nulls=True
        )

    prior_median = (
        "of_specialty.median + of_reason.weight * (of_reason.median - overall.median)"
    )
    shrunk_spread = "own.weight * own.spread + (1 - own.weight) * of_specialty.spread"
    return (
        peer_stats.groupBy(*PEER_GROUP_KEYS)
        .pivot("measure", list(MEASURES))
        .agg(
            F.expr(
                f"max(own.weight * own.median + (1 - own.weight) * ({prior_median})) AS usual"
            ),
            F.expr(f"max(greatest({shrunk_spread}, {MIN_SPREAD}D)) AS spread"),
        )
    )


def _charges_with_measures(db: Tables) -> DataFrame:
    appointments = db["cita"].join(db.doctors("id_especialidad"), "id_medico", "left")
    log_measures = [
        F.expr(f"signum({expr}) * log1p(abs({expr})) AS {m}")
        for m, expr in MEASURES.items()
    ]
    return (
        charges_with_drug_costs(db)
        .withColumn("reason", fingerprint("motivo"))
        .join(appointments, "id_cita", "left")
        .select("id_detallecita", "id_medico", *PEER_GROUP_KEYS, *log_measures)
    )


def _compute_robust_stats(charges: DataFrame) -> DataFrame:
    """Compute each measure's median and spread by reason and specialty, by each alone, and overall.

    Quantiles are approximated from histograms with 1% steps, which have at most a few thousand bins.
    Many charges have no prescriptions, so both quartiles may be zero. The two drug measures
    therefore use the RMS deviation of values above the median as their spread, instead of the IQR.
    """
    bin_counts = (
        charges.unpivot(PEER_GROUP_KEYS, list(MEASURES), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy(*PEER_GROUP_KEYS, "measure", F.expr("rint(value * 100) / 100 AS bin"))
        .count()
    )
    grouping_sets = [
        ["measure", "bin", *keys]
        for keys in (PEER_GROUP_KEYS, PEER_GROUP_KEYS[:1], PEER_GROUP_KEYS[1:], [])
    ]
    histograms = bin_counts.groupingSets(
        grouping_sets, "measure", "bin", *PEER_GROUP_KEYS
    ).agg(
        F.sum("count").alias("n"),
        *(F.expr(f"grouping({key}) = 0 AS by_{key}") for key in PEER_GROUP_KEYS),
    )
    group_cols = [
        "measure",
        *PEER_GROUP_KEYS,
        *(f"by_{key}" for key in PEER_GROUP_KEYS),
    ]
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("n").over(window.orderBy("bin")) / F.sum("n").over(window)
    q1, median, q3 = (
        F.expr(f"min(IF(reached >= {q}, bin, NULL))") for q in (0.25, 0.5, 0.75)
    )
    count_above = "IF(bin > median, n, 0)"
    upper_rms = F.expr(
        f"sqrt(sum({count_above} * pow(bin - median, 2)) / (sum({count_above}) + 1))"
    )
    spread = F.when(F.col("measure") == "payment", (q3 - q1) / NORMAL_QUARTILE_RANGE)
    return (
        histograms.withColumn("reached", cdf)
        .withColumn("median", median.over(window))
        .groupBy(*group_cols, "median")
        .agg(
            F.expr(f"sum(n) / (sum(n) + {PEER_PRIOR}) AS weight"),
            spread.otherwise(upper_rms).alias("spread"),
        )
    )


def _z_score_sql(measure: str) -> str:
    """Return the SQL expression for a measure's robust z-score against its baseline."""
    return f"({measure} - {measure}_usual) / {measure}_spread"


def _score_charges(charges: DataFrame) -> DataFrame:
    """Score each charge. Payments are two-sided; only high drug counts and costs are anomalous."""
    scores = {f"{m}_score": F.expr(_z_score_sql(m)) for m in MEASURES}
    scores["payment_score"] = F.abs(scores["payment_score"])
    return charges.withColumns({**scores, "charges": F.lit(1)})


def _score_doctors(charges: DataFrame, max_z_score: float) -> DataFrame:
    """Compare each doctor's mean clipped z-score with the global mean, which skewed measures inflate."""
    agg_exprs = ["count(*) AS charges", "CAST(NULL AS bigint) AS id_detallecita"]
    for m in MEASURES:
        clipped_z = f"signum({_z_score_sql(m)}) * least(abs({_z_score_sql(m)}), double('{max_z_score}'))"
        agg_exprs += [
            f"count({m}) AS {m}_count",
            f"avg({m}) AS {m}",
            f"avg({m}_usual) FILTER (WHERE {m} IS NOT NULL) AS {m}_usual",
            f"avg({clipped_z}) AS {m}_excess",
            f"avg(pow({clipped_z}, 2)) AS {m}_square",
        ]
    by_doctor = charges.filter("id_medico IS NOT NULL").groupBy(
        "id_medico", "id_especialidad"
    )
    doctor_stats = materialize(by_doctor.agg(*map(F.expr, agg_exprs)))

    def weighted_mean_sql(m: str, stat: str) -> str:
        return f"nvl(try_divide(sum({m}_{stat} * {m}_count), sum({m}_count)), 0)"

    moments = [
        f"struct({weighted_mean_sql(m, 'excess')}, {weighted_mean_sql(m, 'square')})"
        for m in MEASURES
    ]
    scores = {}
    for m, (mean, mean_square) in zip(
        MEASURES, doctor_stats.selectExpr(*moments).first()
    ):
        stddev = max(mean_square - mean**2, MIN_SPREAD**2) ** 0.5
        std_error = stddev * F.expr(
            f"sqrt(try_divide(1, {m}_count) + pow({DOCTOR_VARIATION}, 2))"
        )
        scores[f"{m}_score"] = (F.col(f"{m}_excess") - mean) / std_error
    return doctor_stats.withColumns(scores)


def _select_top_measure(scored: DataFrame, subject: str, threshold: float) -> DataFrame:
    """Select each row's highest-scoring measure and convert it back to its original scale."""

    def inverse_log_sql(log_col: str) -> str:
        return f"round(signum({log_col}) * expm1(abs({log_col})), 2)"

    candidates = ", ".join(
        f"IF({m} IS NULL, NULL, struct({m}_score score, '{m}' name, {m} own, {m}_usual usual))"
        for m in MEASURES
    )
    return (
        scored.withColumn("top", F.expr(f"greatest({candidates})"))
        .selectExpr(
            f"'{subject}' AS subject",
            "id_detallecita",
            "id_medico",
            "id_especialidad",
            "charges",
            "top.name AS measure",
            f"{inverse_log_sql('top.own')} AS observed",
            f"{inverse_log_sql('top.usual')} AS expected",
            "round(greatest(top.score, 0), 3) AS score",
        )
        .withColumn("flagged", F.col("score") >= threshold)
    )
