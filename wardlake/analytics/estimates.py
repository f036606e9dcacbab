"""Single-pass approximate aggregations using mergeable sketches; only the sketches are shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.sources import Source, open_tables

# Number of groups that per-partition frequency sketches are merged into before the final merge.
MERGE_GROUPS = 64


def approx_distinct_patients(
    spark: SparkSession, source: Source, precision: int = 14
) -> DataFrame:
    """Count appointments and estimate distinct patients over a cube of specialty and month.

    A null specialty or month marks a total. Totals union the HyperLogLog sketches of their groups,
    so patients are not double-counted. The standard error is about 1 / sqrt(2 ** ``precision``).
    """
    db = open_tables(spark, source)
    return (
        db["cita"]
        .dropna(subset=["id_persona", "fechahora"])
        .join(db.doctors("id_especialidad").dropna(), "id_medico")
        .groupBy("id_especialidad", month_start("fechahora").alias("month"))
        .agg(
            F.count("*").alias("booked"),
            F.hll_sketch_agg("id_persona", precision).alias("seen"),
        )
        .cube("id_especialidad", "month")
        .agg(
            F.sum("booked").alias("appointments"),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("patients"),
        )
    )


def approx_payment_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 5000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of payments for each payment method.

    Each estimate is an observed payment, with a relative rank error of at most 1 / ``accuracy``.
    """
    quantiles = F.percentile_approx("pago", [0.5, 0.9, 0.99], accuracy)
    return (
        open_tables(spark, source)["detallecita"]
        .filter("pago IS NOT NULL")
        .groupBy("id_metodopago")
        .agg(F.count("*").alias("payments"), quantiles.alias("q"))
        .selectExpr(
            "id_metodopago", "payments", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def approx_frequent_doses(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Find the most frequent (drug, dose text) pairs across all source prescription rows.

    Every pair with a frequency of at least 1 / ``one_in`` is returned, and none below half of that.
    The sketch is sized to keep its error under 25% of that threshold, so the cutoff is set at 75%.
    """
    max_items_tracked = 20 * one_in
    sketches_df = (
        open_tables(spark, source)["receta"]
        .dropna(subset=["id_medicamento", "dosis"])
        .selectExpr(
            "concat(id_medicamento, ':', dosis) AS pair",
            f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so empty input returns no rows; a global aggregation would fail on it.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n").alias("n"),
    )
    return (
        merged_df.selectExpr(
            "n", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))"
        )
        .filter(f"count >= 0.75D * n / {one_in}")
        .selectExpr(
            "CAST(substring_index(item, ':', 1) AS bigint) AS id_medicamento",
            "substring(item, instr(item, ':') + 1) AS dosis",
            "count AS estimated_rows",
        )
    )
