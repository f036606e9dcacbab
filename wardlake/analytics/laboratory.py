"""Extract and summarize numeric measurements from free-text laboratory results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.text import NUMBER_PATTERN, fingerprint, extract_measurement
from wardlake.operators.ordered import exact_medians
from wardlake.operators.scratch import materialize
from wardlake.sources import Source, open_tables

# Matches a name and colon. The number and unit use a lookahead, as the next name may include them.
_MEASUREMENT_PATTERN = (
    rf"(?<![^:;,\n])([^:;,\n]*+):(?= *+({NUMBER_PATTERN}) *+([^ :;,\n]*))"
)


def exam_value_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the result count, value count, min, median, mean and max for each exam type.

    A result such as 'Glucosa: 92,5 mg/dL' has the value 92.5. The median is exact.
    """
    results_df = open_tables(spark, source).exam_results(
        extract_measurement("resultado").alias("value")
    )
    with_exam_type_df = results_df.filter("id_tipoexamen IS NOT NULL")
    value_counts_df = materialize(
        with_exam_type_df.groupBy("id_tipoexamen", "value").agg(F.count("*").alias("n"))
    )
    medians_df = exact_medians(
        value_counts_df.filter("value IS NOT NULL"), ["id_tipoexamen"], "value", "n"
    )
    return (
        value_counts_df.groupBy("id_tipoexamen")
        .agg(
            F.expr("sum(n) AS results"),
            F.expr("sum(IF(value IS NULL, 0, n)) AS measured"),
            F.expr("min(value) AS lowest"),
            F.expr("sum(value * n) AS total"),
            F.expr("max(value) AS highest"),
        )
        .join(medians_df, "id_tipoexamen", "left")
        .withColumn("mean", F.try_divide("total", "measured"))
        .select(
            "id_tipoexamen",
            "results",
            "measured",
            "lowest",
            "median",
            "mean",
            "highest",
        )
    )


def register_measurements_udtf(spark: SparkSession) -> None:
    """Register the SQL table function ``MedicionesExamen(text)``, which parses measurements.

    A measurement is a colon followed by a number. Each row has a 1-based ``position``, the ``name``
    before the colon, the ``value`` and the ``unit`` after it; an empty name or unit is null. Spark
    inlines the function, so a lateral join with it needs neither a shuffle nor a Python worker.
    """
    extract_exprs = ", ".join(
        f"regexp_extract_all(text, r'{_MEASUREMENT_PATTERN}', {n})" for n in (1, 2, 3)
    )
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION MedicionesExamen(text string)
        RETURNS TABLE (position int, name string, value double, unit string)
        RETURN SELECT * FROM inline(transform(arrays_zip({extract_exprs}), (found, before) -> struct(
            before + 1,
            nullif(trim(found.`0`), ''),
            double(translate(found.`1`, ',', '.')),
            nullif(found.`2`, '')
        )))""")


def sql_exam_measurements(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each measurement's name, value and unit from exam results via the SQL table function.

    'Glucosa: 92,5 mg/dL; pH: 7.4' has two measurements. Identical results are deduplicated.
    """
    register_measurements_udtf(spark)
    db = open_tables(spark, source)
    results_df = db["resultadoexamen"].withColumn("digest", fingerprint("resultado"))
    measurements_df = spark.sql(
        "SELECT * EXCEPT (resultado) FROM {results}, LATERAL MedicionesExamen(resultado)",
        results=results_df,
    )
    return db.without_copies(measurements_df).drop("digest")
