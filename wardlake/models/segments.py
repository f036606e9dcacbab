"""Patient segmentation by hospital usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.money import cast_total
from wardlake.metrics.rollups import appointments_with_charges
from wardlake.operators.frames import union_all
from wardlake.operators.scratch import materialize
from wardlake.sources import Source, Tables, open_tables

Point = tuple[float, ...]

AXES = {"x": "appointments", "y": "stays", "z": "total_paid"}

# Grid cell size, in standard deviations. The initial k-means fit runs on cells, not on patients.
CELL_SIZE = 0.05

# k-means has converged once the fraction of patients that would be reassigned falls below this.
CONVERGENCE_THRESHOLD = 0.01

# Tolerance for floating-point error in distances.
EPSILON = 1e-12


def segment_patients(
    spark: SparkSession, source: Source, num_segments: int = 5, seed_radius: float = 3.0
) -> DataFrame:
    """Cluster all patients with an appointment or a stay into segments using k-means.

    The features are appointment count, stay count and total paid, each log-transformed and
    standardised. Segments are numbered from lowest to highest usage.

    Initial centres are fitted on features clipped to ``seed_radius`` standard deviations, so that a
    few outliers do not form their own segment. Later iterations use the unclipped features.
    """
    usage = materialize(_usage_features(open_tables(spark, source)))
    points = _standardise(usage)
    centres = _refine_centres(
        points, _fit_initial_centres(points, num_segments, seed_radius), num_segments
    )
    return _with_nearest_centre(points, sorted(centres, key=sum)).select(
        *usage.columns, "nearest.segment"
    )


def _usage_features(db: Tables) -> DataFrame:
    appointments = appointments_with_charges(db).selectExpr(
        "id_persona", "id_cita", "paid"
    )
    stays = db["hospitalizacion"].selectExpr(
        "id_paciente AS id_persona", "id_hospitalizacion"
    )
    return (
        union_all([appointments, stays])
        .groupBy("id_persona")
        .agg(
            F.count("id_cita").alias("appointments"),
            F.count("id_hospitalizacion").alias("stays"),
            cast_total(F.sum("paid")).alias("total_paid"),
        )
        .join(db.keys("persona"), "id_persona")
    )


def _standardise(usage: DataFrame) -> DataFrame:
    log_features = usage.withColumns(
        {a: F.expr(f"log1p(greatest({c}, 0))") for a, c in AXES.items()}
    )
    moments = log_features.agg(
        *(F.struct(F.avg(a), F.stddev_pop(a)) for a in AXES)
    ).first()
    return log_features.withColumns(
        {
            axis: (
                (F.col(axis) - mean) / stddev if (stddev or 0) > EPSILON else F.lit(0.0)
            )
            for axis, (mean, stddev) in zip(AXES, moments)
        }
    )


def _fit_initial_centres(
    points: DataFrame, num_segments: int, radius: float
) -> list[Point]:
    clipped_cols = {
        axis: F.least(F.greatest(axis, F.lit(-radius)), F.lit(radius)) for axis in AXES
    }
    cell_keys = [
        F.floor(F.col(axis) / CELL_SIZE).alias(f"cell_{axis}") for axis in AXES
    ]
    cells = materialize(
        points.withColumns(clipped_cols)
        .groupBy(*cell_keys)
        .agg(F.array(*map(F.avg, AXES)).alias("mean"), F.count("*").alias("patients"))
        .orderBy("mean")
    )
    first_cells = cells.take(num_segments + 1)
    if len(first_cells) <= num_segments:
        return [tuple(cell.mean) for cell in first_cells] or [(0.0,) * len(AXES)]
    vectors = cells.select(array_to_vector(F.col("mean")).alias("features"), "patients")
    k_means = KMeans(
        k=num_segments,
        weightCol="patients",
        initSteps=num_segments,
        maxIter=100,
        tol=2e-3,
        seed=1,
    )
    model = k_means.fit(vectors)
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def _refine_centres(
    points: DataFrame, centres: list[Point], num_segments: int
) -> list[Point]:
    """Run k-means iterations on the individual patients until convergence.

    Empty clusters are reseeded with the point farthest from its nearest centre.
    """
    while True:
        assignments = _with_nearest_centre(points, centres)
        clusters = (
            assignments.groupBy("nearest.segment")
            .agg(
                F.struct(*map(F.avg, AXES)).alias("mean"),
                F.max("nearest.distance").alias("radius"),
            )
            .collect()
        )
        if not clusters:
            return centres
        clusters.sort()
        centres = [centres[cluster.segment] for cluster in clusters]
        if (
            len(centres) < num_segments
            and max(cluster.radius for cluster in clusters) > EPSILON**2
        ):
            centres.append(
                tuple(assignments.orderBy(F.desc("nearest")).select(*AXES).first())
            )
            continue
        new_centres = [tuple(cluster.mean) for cluster in clusters]
        prev_assignments = _with_nearest_centre(points, centres).withColumnRenamed(
            "nearest", "before"
        )
        reassignment_rate = F.expr("avg(int(before.segment <> nearest.segment))")
        if (
            _with_nearest_centre(prev_assignments, new_centres)
            .agg(reassignment_rate)
            .first()[0]
            < CONVERGENCE_THRESHOLD
        ):
            return centres
        centres = new_centres


def _with_nearest_centre(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add a ``nearest`` struct with the closest centre's squared ``distance`` and ``segment``."""
    candidates = []
    for segment, centre in enumerate(centres):
        distance_expr = " + ".join(
            f"pow({axis} - ({coord!r}D), 2)" for axis, coord in zip(AXES, centre)
        )
        candidates.append(f"struct({distance_expr} AS distance, {segment} AS segment)")
    return points.withColumn(
        "nearest", F.expr(f"array_min(array({', '.join(candidates)}))")
    )
