"""Deduplicate person registrations into one master record per person.

A false merge of two patients is worse than a missed duplicate, so the match rules are stricter
than those for duplicate candidates, and records with different identity numbers are never merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.identity.name_index import (
    INDEX_KEY_COLUMNS,
    SAME,
    normalize_people,
    build_name_index,
)
from wardlake.operators.frames import union_all
from wardlake.operators.graph import connected_components
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.scratch import materialize
from wardlake.schema import GENDERS, TABLES
from wardlake.sources import Database, Extract
from wardlake.writes.deliveries import open_synced_database
from wardlake.writes.masters import (
    MERGED_PEOPLE_TABLE,
    MERGED_PEOPLE_SCHEMA,
    remap_person_ids,
)

NAME_PARTS = ("given", "paternal", "maternal")
MAX_EXPECTED_NAME_COLLISIONS = 0.05


def merge_duplicate_people(
    spark: SparkSession,
    extract_dir: str,
    database_dir: str | None = None,
    max_name_collisions: float = MAX_EXPECTED_NAME_COLLISIONS,
) -> DataFrame:
    """Merge duplicate registrations into the oldest record and remap foreign keys to it.

    Contacts, staff records, appointments, history, stays and exams are published together with
    the deduplicated ``persona`` table. Returns every registration with its ``master_id``, the rule
    that matched it (null for masters), and the master's attributes. Likely but uncertain matches
    are flagged for manual review: ``review_with`` holds the id of the other record.
    """
    db = open_synced_database(Extract(spark, extract_dir), database_dir)
    duplicates, needs_review = find_duplicates(db["persona"], max_name_collisions)
    merge_people(db, duplicates)
    masters = db["persona"].withColumnRenamed("id_persona", "master_id")
    merged = db.read(MERGED_PEOPLE_TABLE, MERGED_PEOPLE_SCHEMA).join(
        masters, "master_id"
    )
    registrations = union_all(
        [merged, masters.selectExpr("master_id AS id_persona", "*")]
    )
    return registrations.join(needs_review, "id_persona", "left").select(
        "id_persona", "master_id", "matched_by", *masters.columns[1:], "review_with"
    )


def find_duplicates(
    registrations: DataFrame, max_name_collisions: float = MAX_EXPECTED_NAME_COLLISIONS
) -> tuple[DataFrame, DataFrame]:
    """Return duplicates (``master_id``, ``matched_by``) and matches to review (``review_with``).

    'identity_number': equal identity numbers, and at most one typo in the first surname or, unless
    the genders differ, in the given name. These matches are transitive.
    'unique_name': no identity number, and a name similar to that of exactly one person who has one
    and whose gender does not differ. If the given names differ, both genders and both second
    surnames must be known.
    'full_name': no identity number and no similar person who has one, but equal given name, both
    surnames and gender.

    Name-only matches require a rare name: based on the frequency of its parts, at most
    ``max_name_collisions`` other people may be expected to share it by chance.
    """
    gender_cases = (
        F.when(F.trim("genero").rlike(f"(?i)^{gender}$"), gender) for gender in GENDERS
    )
    people = normalize_people(registrations).withColumn(
        "genero", F.coalesce(*gender_cases)
    )
    identified = materialize(_match_by_identity_number(people))
    fuzzy_matches = materialize(
        _fuzzy_match_identified_people(
            materialize(build_name_index(people)), identified
        )
    )
    unmatched = people.filter("identity IS NULL").join(
        fuzzy_matches, "id_persona", "left_anti"
    )
    name_matches = materialize(
        _with_expected_name_collisions(
            union_all([fuzzy_matches, _match_by_full_name(unmatched)]), people
        )
        .withColumn("safe", F.col("safe") & (F.col("namesakes") <= max_name_collisions))
        .select(*fuzzy_matches.columns)
    )

    cluster_members = materialize(
        union_all([identified, name_matches.filter("safe").drop("safe")])
    )
    masters = cluster_members.groupBy("person").agg(
        F.expr("min(id_persona) AS master_id"),
        F.expr(
            "min_by(matched_by = 'unique_name', id_persona) AS master_has_no_number"
        ),
        F.expr("count(*) AS size"),
    )
    masters = masters.filter("size > 1")
    matched_by_expr = (
        "IF(master_has_no_number, 'unique_name', matched_by) AS matched_by"
    )
    duplicates = skew_aware_join(cluster_members, masters, ["person"], "inner").filter(
        "id_persona <> master_id"
    )
    needs_review = skew_aware_join(
        name_matches.filter("NOT safe AND id_persona <> person"), masters, ["person"]
    )
    return (
        duplicates.selectExpr("id_persona", "master_id", matched_by_expr),
        needs_review.selectExpr("id_persona", "nvl(master_id, person) AS review_with"),
    )


def merge_people(db: Database, duplicates: DataFrame) -> None:
    """Publish the database without ``duplicates``, recording the master id of each one."""
    duplicates = materialize(duplicates)
    if duplicates.isEmpty():
        return
    previous_merges = db.read(MERGED_PEOPLE_TABLE, MERGED_PEOPLE_SCHEMA)
    tables = {
        "persona": _build_master_records(db["persona"], duplicates),
        MERGED_PEOPLE_TABLE: remap_person_ids(
            previous_merges, "master_id", duplicates
        ).unionByName(duplicates),
        **{
            table.name: remap_person_ids(db[table.name], column, duplicates)
            for table in TABLES.values()
            for column in table.references_to("persona")
        },
    }
    db.replace_tables(tables)


def _match_by_identity_number(people: DataFrame) -> DataFrame:
    """Assign a cluster id (``person``) to each registration that has an identity number.

    Names within one typo of each other share a variant with at most one character deleted.
    """
    with_identity = people.filter("identity IS NOT NULL")
    duplicate_identities = with_identity.groupBy("identity").count().filter("count > 1")
    candidates = skew_aware_join(
        with_identity, duplicate_identities, ["identity"], "left_semi"
    )

    def explode_deletion_variants(column: str) -> Column:
        deletion_expr = f"overlay({column} PLACING '' FROM at FOR 1)"
        return F.expr(
            f"explode(transform(sequence(1, length({column}) + 1), at -> {deletion_expr}))"
        )

    possible_genders = F.explode(
        F.nvl2("genero", F.array("genero"), F.lit(list(GENDERS)))
    )
    any_gender = candidates.withColumn("genero", F.lit(""))
    surname_variants = any_gender.withColumn(
        "paternal", explode_deletion_variants("paternal")
    )
    given_variants = candidates.withColumn(
        "given", explode_deletion_variants("given")
    ).withColumn("genero", possible_genders)
    match_keys = ["identity", "given", "paternal", "genero"]
    variants = materialize(
        union_all([surname_variants, given_variants]).select("id_persona", *match_keys)
    )
    min_ids = variants.groupBy(*match_keys).agg(F.min("id_persona").alias("a"))
    edges = skew_aware_join(variants, min_ids, match_keys, "inner").selectExpr(
        "a", "id_persona AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "id_persona")
    return with_identity.join(components, "id_persona", "left").selectExpr(
        "id_persona",
        "nvl(component, id_persona) AS person",
        "'identity_number' AS matched_by",
    )


def _fuzzy_match_identified_people(
    name_index: DataFrame, identified: DataFrame
) -> DataFrame:
    """Match registrations without an identity number to a ``person``, flagging ``safe`` matches."""
    candidates = (
        name_index.filter("listed")
        .join(identified, "id_persona")
        .groupBy(*INDEX_KEY_COLUMNS, F.expr("genero AS their_gender"))
        .agg(F.min("person").alias("lowest"), F.max("person").alias("highest"))
    )
    probes = name_index.filter("seeks AND identity IS NULL")
    is_strong_match = (
        f"relation = {SAME} OR maternal <> '' AND (genero = their_gender) IS TRUE"
    )
    return (
        skew_aware_join(
            probes,
            candidates,
            INDEX_KEY_COLUMNS,
            "inner",
            where="nvl(genero = their_gender, true)",
        )
        .groupBy("id_persona")
        .agg(
            F.expr("min(lowest) AS person"),
            F.expr("'unique_name' AS matched_by"),
            F.expr(f"min(lowest) = max(highest) AND any({is_strong_match}) AS safe"),
        )
    )


def _match_by_full_name(people: DataFrame) -> DataFrame:
    match_keys = [*NAME_PARTS, "genero"]
    with_full_name = people.filter("maternal <> ''")
    groups = with_full_name.groupBy(*match_keys).agg(
        F.min("id_persona").alias("person"), F.expr("count(*) > 1 AS safe")
    )
    matches = skew_aware_join(
        with_full_name, groups.filter("safe"), match_keys, "inner"
    )
    return matches.selectExpr(
        "id_persona", "person", "'full_name' AS matched_by", "safe"
    )


def _with_expected_name_collisions(matches: DataFrame, people: DataFrame) -> DataFrame:
    """Add the expected number of people with each name, assuming its parts are independent.

    The two matched records are excluded from the counts, as they may be the same person.
    """
    population = max(people.count(), 1)
    scored = matches.join(people, "id_persona").withColumn(
        "namesakes", F.lit(population)
    )
    for name_part in NAME_PARTS:
        frequency = F.greatest(F.col("count") - 2, F.lit(0)) / population
        scored = skew_aware_join(scored, people.groupBy(name_part).count(), [name_part])
        scored = scored.withColumn("namesakes", F.col("namesakes") * frequency).drop(
            "count"
        )
    return scored


def _build_master_records(people: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return master records, filling null or blank fields from the oldest duplicate with a value."""
    attribute_columns = [field.name for field in TABLES["persona"].fields]
    oldest_value_exprs = [
        f"min_by({c}, id_persona) FILTER (WHERE trim({c}) <> '') AS other_{c}"
        for c in attribute_columns
    ]
    fallback_values = (
        people.join(duplicates, "id_persona")
        .groupBy("master_id")
        .agg(*map(F.expr, oldest_value_exprs))
        .withColumnRenamed("master_id", "id_persona")
    )
    fill_exprs = [
        f"IF(trim({c}) <> '', {c}, nvl(other_{c}, {c})) AS {c}"
        for c in attribute_columns
    ]
    masters = people.join(duplicates, "id_persona", "left_anti")
    return masters.join(fallback_values, "id_persona", "left").selectExpr(
        "id_persona", *fill_exprs
    )
