"""Graph analytics on shared contact details, shared rooms and doctor referrals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.analytics.stays import get_occupied_nights
from wardlake.functions.dates import resolve_now
from wardlake.functions.text import contains_phrase
from wardlake.operators.graph import connected_components, hop_distances, page_rank
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.ordered import running_max_before, with_running
from wardlake.operators.periods import with_overlap_join_spans
from wardlake.operators.scratch import materialize
from wardlake.sources import Source, Tables, open_tables


def shared_contact_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group people into connected components by shared phone numbers or email addresses.

    ``group_id`` is the group's lowest person id; a person with no shared contact is a group of one.
    """
    db = open_tables(spark, source)
    links_df = (
        db["personacontacto"]
        .filter("id_contacto IS NOT NULL")
        .join(db.keys("persona"), "id_persona", "left_semi")
    )
    # Linking everyone to the contact's lowest person id gives the same components as all pairs.
    hubs_df = links_df.groupBy("id_contacto").agg(
        F.min("id_persona").alias("a"), F.count("*").alias("n")
    )
    edges_df = skew_aware_join(
        links_df, hubs_df.filter("n > 1"), ["id_contacto"], "inner"
    )
    components_df = connected_components(edges_df.selectExpr("a", "id_persona AS b"))
    return (
        db["persona"]
        .join(
            components_df.withColumnRenamed("node", "id_persona"), "id_persona", "left"
        )
        .selectExpr(
            "id_persona",
            "nvl(component, id_persona) AS group_id",
            "nvl(size, 1) AS group_size",
        )
    )


def room_exposure_distance(
    spark: SparkSession,
    source: Source,
    phrase: str = "germen resistente",
    now: datetime | None = None,
) -> DataFrame:
    """Return each exposed patient's shortest distance to a carrier, in shared-room contacts.

    Carriers have an exam result that contains ``phrase``, and are at 0 ``hops``. Two patients are
    in contact if they spent a night in the same room; the order of contacts is not considered.
    """
    now = resolve_now(now)
    db = open_tables(spark, source)
    positive_results_df = db["resultadoexamen"].filter(
        contains_phrase("resultado", phrase)
    )
    carriers_df = materialize(
        positive_results_df.selectExpr("string(id_persona) AS node").dropna()
    )
    stays_df = get_occupied_nights(db, now).filter("id_paciente IS NOT NULL")

    # Patients are linked through span nodes, not pairwise, so a contact is two hops. Each span has
    # one directed path from patients who cover it to those who start in it, and a separate one back.
    edges_df = with_overlap_join_spans(
        stays_df, "id_habitacion", "id_paciente"
    ).selectExpr(
        """stack(2,
            string(id_paciente), concat(span, '@', covers),
            concat(span, '@', NOT covers), string(id_paciente)
        ) AS (a, b)""",
        "id_habitacion AS place",
    )
    distances_df = hop_distances(carriers_df, edges_df, directed=True).filter(
        "NOT contains(node, '@')"
    )
    return distances_df.selectExpr(
        "try_cast(node AS bigint) AS id_persona", "int(hops / 2) AS hops"
    )


def doctor_referral_rank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Compute each doctor's PageRank in the patient handover graph. Scores sum to 1.

    A handover is two consecutive appointments of one patient with different doctors.
    """
    db = open_tables(spark, source)
    edges_df = materialize(_get_referral_edges(db))
    endpoints_df = edges_df.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, i, o)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("i").alias("handovers_in"), F.sum("o").alias("handovers_out")
    )
    return (
        page_rank(db.doctors().toDF("node"), edges_df, damping)
        .join(degrees_df, "node", "left")
        .fillna(0, ["handovers_in", "handovers_out"])
        .selectExpr(
            "node AS id_personalmedico", "handovers_in", "handovers_out", "score"
        )
    )


def _get_referral_edges(db: Tables) -> DataFrame:
    appointments_df = (
        db["cita"]
        .drop("estado")
        .dropna(subset=["id_persona", "fechahora"])
        .join(db.doctors(), "id_medico", "left_semi")
    )
    order_cols = ["fechahora", "id_cita"]
    previous = running_max_before(F.struct(*order_cols, "id_medico"))
    return (
        with_running(appointments_df, ["id_persona"], order_cols, previous=previous)
        .selectExpr("previous.id_medico AS source", "id_medico AS target")
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
