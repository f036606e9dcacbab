"""Tests for finding and merging duplicate person records. All names and numbers are synthetic."""

import random
import unicodedata
from functools import cache

from tests.compare import rows
from wardlake import identity, quality
from wardlake.identity.merge import find_duplicates
from wardlake.schema import GENDERS, TABLES
from wardlake.sources import Database, Extract


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def reference_normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    return (
        "".join(c for c in decomposed if not 0x300 <= ord(c) <= 0x36F)
        .lower()
        .strip(" ")
    )


def test_candidates_match_brute_force_pairwise_comparison(spark, extract, as_if_large):
    rng = random.Random(11)
    normalized_numbers = {None: None, "000": None, "7": 7, "0-7": 7, "70": 70}
    names = ["".join(rng.choices("aaÁbЖ𝔵한 ", k=rng.randint(0, 4))) for _ in range(400)]
    people = [
        (key, rng.choice(list(normalized_numbers)), name, "Paz")
        for key, name in enumerate(names)
    ]
    normalized_people = [
        (key, normalized_numbers[ci], reference_normalize_name(name))
        for key, ci, name, _ in people
        if reference_normalize_name(name)
    ]
    expected = []
    for key, number, name in normalized_people:
        earlier_matches = [
            other_key
            for other_key, other_number, other_name in normalized_people
            if other_key < key
            and edit_distance(name, other_name) <= 1
            and (number == other_number or None in (number, other_number))
        ]
        if earlier_matches:
            expected.append((key, min(earlier_matches), len(earlier_matches)))
    assert (
        rows(identity.duplicate_person_candidates(spark, extract(persona=people)))
        == expected
    )


def test_counts_common_name_matches_without_materializing_pairs(spark, extract):
    people = [
        (key, None, "Ana" if key % 2 else "Anna", "Soto") for key in range(60_000)
    ]
    candidates_df = identity.duplicate_person_candidates(spark, extract(persona=people))
    assert (
        candidates_df.filter("first_match = 0 AND earlier_matches = id_persona").count()
        == 59_999
    )


def test_merge_rules(spark, extract):
    people = [
        # Transitive typo matches on one identity number, and a relative who gave the same number.
        (1, "0100", "Marta", "Soto", "Paz"),
        (2, "100", "MARTHA", "Sóto", "Paz"),
        (3, "1-00", "Marthe", "Soto", "Paz"),
        (4, "100", "Pedro", "Soto", "Paz"),
        # Same name with different identity numbers, and an ambiguous record that matches both.
        (10, "200", "Luis", "Rey", "Gil"),
        (11, "300", "Luis", "Rey", "Gil"),
        (12, None, "Luis", "Rey", "Gil"),
        # An older record without an identity number, and a brother with a similar name.
        (20, None, "Maria", "Luna", None, "Femenino"),
        (21, "400", "María", "Luna", None, "Femenino"),
        (22, None, "Mario", "Luna", None, "Masculino"),
        # Without any identity number, names must be complete and equal to match.
        (30, None, "Eva", "Ruiz", "Mar", "Otro"),
        (31, "s/d", "EVA", "Ruiz", "Mar", "Otro"),
        (32, None, "Sin identificar", "Sin datos"),
        (33, None, "Sin identificar", "Sin datos"),
        # A shared identity number tolerates a mistyped or missing surname, but twins are not merged.
        (40, "500", "Rosa", "Gonzalez", "Rio"),
        (41, "500", "Rosa", "Gonzales", "Rio"),
        (42, "500", "Rosa", "Gonzalez", None),
        (50, "600", "Julio", "Vega", "Sol", "Masculino"),
        (51, "600", "Julia", "Vega", "Sol", "Femenino"),
        # Edit distance 1 and no identity number: a different gender rules out the match even in
        # lowercase, while a null gender leaves it ambiguous.
        (60, "700", "Mario", "Soto", "Lago", "Masculino"),
        (61, None, "Maria", "Soto", "Lago", "femenino"),
        (62, None, "Maria", "Soto", "Lago", None),
    ]
    duplicates_df, ambiguous_df = find_duplicates(
        Extract(spark, extract(persona=people))["persona"]
    )
    assert rows(ambiguous_df) == [(12, 10), (62, 60)]
    assert rows(duplicates_df) == [
        (2, 1, "identity_number"),
        (3, 1, "identity_number"),
        (21, 20, "unique_name"),
        (31, 30, "full_name"),
        (41, 40, "identity_number"),
        (42, 40, "identity_number"),
    ]


def test_precision_and_recall_with_many_shared_names(spark, extract):
    rng = random.Random(5)
    name_pool = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(300)]
    weights = [1 / rank**1.2 for rank in range(1, 301)]
    people = []
    for key in range(8000):
        name = rng.choices(name_pool, weights, k=3)
        number = str(key + 1) if rng.random() < 0.9 else None
        people.append((key, number, *name, GENDERS[name_pool.index(name[0]) % 2]))
    assert len({person[2:] for person in people}) < 0.8 * len(people)

    true_pairs = {(10_000 + key, key) for key in range(600)}
    for key, number, given_name, paternal_surname, *rest in people[:600]:
        name_variant = rng.choice(
            [
                (given_name, paternal_surname),
                (given_name[1:], paternal_surname),
                (given_name, paternal_surname + "s"),
            ]
        )
        people.append((10_000 + key, number if key % 5 else None, *name_variant, *rest))
    duplicates_df, _ = find_duplicates(
        Extract(spark, extract(persona=people))["persona"]
    )
    predicted_pairs = set(rows(duplicates_df, "id_persona", "master_id"))
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.75 * len(true_pairs)


def test_merge_fills_nulls_in_master_record_and_is_idempotent(spark, extract, out):
    folder = extract(
        persona=[
            (1, None, "Ana", "Soto", "Paz"),
            (2, "55", "ÁNA", "SOTO", "Paz", "Femenino"),
        ],
        cita=[(1, 2), (2, None), (3, 99)],
    )
    master_record = ("55", "Ana", "Soto", "Paz", "Femenino")
    for _ in range(2):
        result_df = identity.merge_duplicate_people(spark, folder, out)
        assert rows(result_df) == [
            (1, 1, None, *master_record, None),
            (2, 1, "unique_name", *master_record, None),
        ]
        assert rows(Database(spark, out)["cita"], "id_persona") == [
            (None,),
            (1,),
            (99,),
        ]


def test_merge_loses_no_rows_and_creates_no_orphans(spark, sample_dir, out):
    result_df = identity.merge_duplicate_people(spark, sample_dir, out)
    raw = Extract(spark, sample_dir)
    db = Database(spark, out)
    merged_count = result_df.filter("id_persona <> master_id").count()
    assert 0.03 < merged_count / result_df.count() < 0.045
    assert (
        db["persona"].count() + merged_count
        == raw["persona"].count()
        == result_df.count()
    )
    for name in TABLES.keys() - {"persona"}:
        assert not db.has(name) or db[name].count() == raw[name].count()
    orphans_before = rows(quality.check_foreign_keys(spark, raw))
    assert rows(quality.check_foreign_keys(spark, db)) == orphans_before
