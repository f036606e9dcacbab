"""Pharmacy analytics: stock coverage, top drugs per specialty and co-prescribed drugs."""

from datetime import datetime, time, timedelta

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import resolve_now, timestamp_literal
from wardlake.metrics.definitions import drug_stock
from wardlake.operators.frames import empty
from wardlake.operators.scratch import materialize
from wardlake.sources import Source, open_tables


def drug_stock_coverage(
    spark: SparkSession, source: Source, now: datetime | None = None, days: int = 90
) -> DataFrame:
    """Estimate each drug's days of stock cover from its usage over the ``days`` before today.

    ``days_of_cover`` is null for drugs whose recent usage is not positive.
    """
    now = resolve_now(now)
    db = open_tables(spark, source)
    midnight = datetime.combine(now.date(), time.min)
    start = timestamp_literal(midnight - timedelta(days))
    end = timestamp_literal(midnight)
    recent_appointments = db["cita"].filter(
        (F.col("fechahora") >= start) & (F.col("fechahora") < end)
    )
    charges = db["detallecita"].join(recent_appointments, "id_cita", "left_semi")
    usage = (
        db.prescriptions("id_detallecita", "id_medicamento", "cantidad")
        .groupBy("id_detallecita", "id_medicamento")
        .agg(F.sum("cantidad").alias("units"))
        .join(charges, "id_detallecita", "left_semi")
        .groupBy("id_medicamento")
        .agg(F.sum("units").alias("recent_units"))
    )
    days_of_cover = F.expr(
        f"IF(recent_units > 0, {days}D * stock / recent_units, NULL)"
    )
    return (
        db["medicamento"]
        .select("id_medicamento", "nombre")
        .join(
            drug_stock(db).values.withColumnRenamed("value", "stock"),
            "id_medicamento",
            "left",
        )
        .join(usage, "id_medicamento", "left")
        .fillna(0, ["stock", "recent_units"])
        .withColumn("days_of_cover", days_of_cover)
    )


def top_drugs_per_specialty(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return each specialty's most prescribed drugs, with patient counts and prescription share.

    The share is relative to all of the specialty's prescriptions. Ties are broken by lowest drug id.
    """
    db = open_tables(spark, source)
    appointments = db["cita"].join(db.doctors("id_especialidad").dropna(), "id_medico")
    charges = db["detallecita"].join(appointments, "id_cita")
    usage = materialize(
        db.prescriptions("id_detallecita", "id_medicamento")
        .filter("id_medicamento IS NOT NULL")
        .join(charges, "id_detallecita")
        .groupBy("id_especialidad", "id_medicamento")
        .agg(
            F.count("*").alias("prescriptions"),
            F.count_distinct("id_persona").alias("patients"),
        )
    )
    totals = usage.groupBy("id_especialidad").agg(F.sum("prescriptions").alias("total"))
    # Spark pushes the rank limit down, so each input partition shuffles only its ``top`` rows
    # per specialty.
    specialty_window = Window.partitionBy("id_especialidad")
    rank_window = specialty_window.orderBy(F.desc("prescriptions"), "id_medicamento")
    return (
        usage.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .join(totals, "id_especialidad")
        .withColumn("share", F.expr("prescriptions / total"))
        .select(
            "id_especialidad",
            "place",
            "id_medicamento",
            "prescriptions",
            "patients",
            "share",
        )
    )


def frequent_drug_sets(
    spark: SparkSession, source: Source, at_least: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find sets of two or more drugs frequently prescribed on the same charge, using FP-growth.

    A set must appear in at least ``at_least`` baskets and have a support of at least 1/``one_in``.
    """
    prescriptions = (
        open_tables(spark, source)["receta"]
        .select("id_detallecita", "id_medicamento")
        .dropna()
    )
    total_baskets = prescriptions.select("id_detallecita").distinct().count()
    min_count = max(at_least, -(-total_baskets // one_in))

    # Prune infrequent drugs, which cannot be in a frequent itemset. This also bounds basket size.
    frequent_drugs = materialize(
        prescriptions.groupBy("id_medicamento")
        .count()
        .filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        prescriptions.join(frequent_drugs, "id_medicamento", "left_semi")
        .groupBy("id_detallecita")
        .agg(F.collect_set("id_medicamento").alias("items"))
        .filter("size(items) > 1")
        .select("items")
    )
    itemsets = _mine_frequent_itemsets(baskets, min_count).filter("size(items) > 1")
    return itemsets.selectExpr(
        "array_join(CAST(sort_array(items) AS array<string>), ',') AS drugs",
        "size(items) AS set_size",
        "freq AS baskets",
        f"freq / {total_baskets} AS support",
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    num_baskets = baskets.count()
    if num_baskets < min_count:
        return empty(baskets.sparkSession, "items array<bigint>, freq bigint")
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Subtract 0.5 so that floating-point error cannot raise the count threshold by one.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets, numPartitions=num_partitions
    )
    return fp_growth.fit(baskets).freqItemsets
