"""An index for fuzzy name matching without pairwise comparisons.

Names are similar if both surnames are equal and the given names differ by at most one character.
Each person is indexed under some keys (``listed``) and probes some keys (``seeks``); everyone
indexed under a key is similar to everyone who probes it. Similarity queries thus become
aggregations per key, which stay linear even if a third of all people have the same name.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.text import (
    fingerprint,
    normalize_name,
    normalize_identity_number,
)
from wardlake.operators.scratch import materialize

INDEX_KEY_COLUMNS = ["paternal", "maternal", "stem", "relation"]

# How the indexed name relates to the probe name. A positive relation is the position at which one
# character may differ; exact matches are indexed there as well.
SAME = 0
LONGER = -1
SHORTER = -2

# The given name with the character at position ``gap`` deleted; gap 0 leaves it unchanged.
_STEM_EXPR = "concat(left(given, gap - 1), substr(given, gap + 1))"


def normalize_people(people: DataFrame) -> DataFrame:
    """Normalize ``given``, ``paternal``, ``maternal`` and ``identity``; drop unusable names."""
    normalized = people.select(
        "id_persona",
        "genero",
        normalize_name("nombre").alias("given"),
        normalize_name("apellidopaterno").alias("paternal"),
        normalize_name("apellidomaterno").alias("maternal"),
        normalize_identity_number("ci").alias("identity"),
    )
    return materialize(normalized).filter("given <> '' AND paternal <> ''")


def build_name_index(people: DataFrame) -> DataFrame:
    """Return one row per normalized person and index key, with ``listed`` and ``seeks`` flags.

    Keys that match no other person are pruned, so most people have no row.
    """
    name_columns = ["paternal", "maternal", "given"]
    names = people.groupBy(*name_columns).agg(
        F.expr("min(id_persona) AS name_id"), F.expr("count(*) > 1 AS has_namesakes")
    )
    stems = names.join(_find_candidate_gaps(names), "name_id").withColumn(
        "stem", fingerprint(_STEM_EXPR)
    )

    is_full_name = "gap = 0 AND shared"
    # Deleting any character in a run of equal characters gives the same stem; use the first.
    is_deletion = (
        "gap = 1 OR gap > 1 AND substr(given, gap, 1) <> substr(given, gap - 1, 1)"
    )
    is_same_length = "gap > 0 OR has_namesakes"
    relations_expr = f"""stack(3,
        IF(gap = 0, {SAME}, gap), {is_same_length}, {is_same_length},
        {LONGER}, {is_deletion}, {is_full_name},
        {SHORTER}, {is_full_name}, {is_deletion}
    ) AS (relation, listed, seeks)"""
    entries = stems.selectExpr(*name_columns, "stem", relations_expr).filter(
        "listed OR seeks"
    )
    return people.join(entries, name_columns)


def _find_candidate_gaps(names: DataFrame) -> DataFrame:
    """Return the gaps whose stem is ``shared`` with another name, plus gap 0 of repeated names.

    Most stems match no other name, so they are pruned by hash; a collision only retains an extra
    candidate. The number of names per stem is bounded by its length times the alphabet size.
    """
    stem_window = Window.partitionBy("stem")
    is_shared = F.min("name_id").over(stem_window) != F.max("name_id").over(stem_window)
    return (
        names.selectExpr("*", "explode(sequence(0, length(given))) AS gap")
        .withColumn("stem", F.expr(f"xxhash64(paternal, maternal, {_STEM_EXPR})"))
        .withColumn("shared", is_shared)
        .filter("shared OR gap = 0 AND has_namesakes")
        .select("name_id", "gap", "shared")
    )
