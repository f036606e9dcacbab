"""Detect likely duplicate person records for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.identity.name_index import (
    INDEX_KEY_COLUMNS,
    SAME,
    normalize_people,
    build_name_index,
)
from wardlake.operators.ordered import (
    running_min_before,
    running_sum_before,
    with_running,
)
from wardlake.sources import Source, open_tables

# Split each name index entry by identity number. A record with a number matches records with the
# same number or a null one; a record with a null number matches regardless of number.
_IDENTITY_CLASSES = """stack(3,
    'everyone', listed, seeks AND identity IS NULL,
    'none', listed AND identity IS NULL, seeks AND identity IS NOT NULL,
    identity, listed AND identity IS NOT NULL, seeks AND identity IS NOT NULL
) AS (class, listed, seeks)"""


def duplicate_person_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find people who match a record with a lower id, with the lowest matching id and match count.

    Two people match if, ignoring case and accents, their surnames are equal, their given names
    differ by at most one character, and their identity numbers are equal or either is missing.
    Match counts are exact and use running totals over the name index to avoid generating pairs.
    """
    name_index = build_name_index(
        normalize_people(open_tables(spark, source)["persona"])
    )
    class_entries = name_index.selectExpr(
        "id_persona", *INDEX_KEY_COLUMNS, _IDENTITY_CLASSES
    ).filter("listed OR seeks")
    running_matches = with_running(
        class_entries,
        keys=[*INDEX_KEY_COLUMNS, "class"],
        order=["id_persona"],
        earlier=running_sum_before(F.expr("IF(listed, 1, 0)")),
        first=running_min_before(F.expr("IF(listed, id_persona, NULL)")),
    )
    # Exact name matches are counted again at every probed position, so subtract them once for each.
    num_positions = (
        f"count_if(relation > 0) DIV greatest(count_if(relation = {SAME}), 1)"
    )
    num_exact_matches = f"sum(IF(relation = {SAME}, earlier, 0))"
    return (
        running_matches.filter("seeks")
        .groupBy("id_persona")
        .agg(
            F.expr("min(first) AS first_match"),
            F.expr(
                f"sum(earlier) - ({num_positions}) * {num_exact_matches} AS earlier_matches"
            ),
        )
        .filter("earlier_matches > 0")
    )
