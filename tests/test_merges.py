"""Tests that bulk merges match applying changes sequentially. All names and numbers are synthetic."""

import random
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest

from tests.compare import sort_rows, rows
from tests.crashes import crash
from tests.plain_database import merge_one
from wardlake.identity.merge import merge_people
from wardlake.operators.frames import create_local_df
from wardlake.schema import TABLES
from wardlake.sources import Database
from wardlake.writes import unique_values
from wardlake.writes.inserts import insert_rows
from wardlake.writes.masters import MERGED_PEOPLE_SCHEMA
from wardlake.writes.merges import merge_rows

CLAIMS_SCHEMA = "key long, value string"


def make_changes(spark, table_name, records):
    return {
        table_name: create_local_df(
            spark, records, f"seq long, {TABLES[table_name].ddl}"
        ).repartition(3)
    }


def get_rejected_claims_and_rounds(spark, stored_rows, claims):
    dfs = create_local_df(spark, stored_rows, CLAIMS_SCHEMA), create_local_df(
        spark, claims, f"seq long, {CLAIMS_SCHEMA}"
    )
    with patch.object(unique_values, "_round", wraps=unique_values._round) as round_spy:
        return [
            seq for (seq,) in rows(unique_values.find_rejected_claims(*dfs))
        ], round_spy.call_count


def reference_rejected_claims(stored_rows, claims):
    value_by_key = dict(stored_rows)
    key_by_value = {value: key for key, value in stored_rows}
    for seq, key, value in sorted(claims):
        if value is not None and key_by_value.get(value, key) != key:
            yield seq
        else:
            key_by_value.pop(value_by_key.get(key), None)
            value_by_key[key], key_by_value[value] = value, key


@pytest.mark.parametrize("claims_per_walk", [1000, 10_000])
def test_interdependent_claims_match_sequential_reference(
    spark, monkeypatch, claims_per_walk
):
    monkeypatch.setattr(unique_values, "CLAIMS_PER_WALK", claims_per_walk)
    rng, stored_rows, updates = random.Random(claims_per_walk), [], []
    for base_key in range(0, 3000, 10):
        values = [None, *(f"{base_key}/{n}" for n in range(rng.randint(2, 6)))]
        stored_rows += [(base_key + n, value) for n, value in enumerate(values[:3])]
        updates += [
            (base_key + rng.randrange(4), rng.choice(values)) for _ in range(14)
        ]
    seqs = rng.sample(range(-9999, 9999), len(updates))
    claims = [(seq, *update) for seq, update in zip(seqs, updates)]
    rejected_seqs, num_rounds = get_rejected_claims_and_rounds(
        spark, stored_rows, claims
    )
    assert rejected_seqs == list(reference_rejected_claims(stored_rows, claims))
    assert (num_rounds > 1) == (claims_per_walk == 1000)


@pytest.mark.parametrize("head", ["free", "v5000"])
def test_first_claim_determines_outcome_of_long_dependency_chain(spark, head):
    stored_rows = [(key, f"v{key}") for key in range(5001)]
    claims = [(0, 0, head), *((key, key, f"v{key - 1}") for key in range(1, 5000))]
    rejected_seqs, num_rounds = get_rejected_claims_and_rounds(
        spark, stored_rows, claims
    )
    assert (
        rejected_seqs == ([] if head == "free" else [*range(5000)]) and num_rounds == 1
    )


def test_claims_on_hot_value_are_resolved_in_parallel(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(unique_values, "CLAIMS_PER_WALK", 1)
    claims = [(seq, seq, "hot") for seq in range(1, 6000) if seq != 3000] + [
        (3000, 0, None)
    ]
    rejected_seqs, num_rounds = get_rejected_claims_and_rounds(
        spark, [(0, "hot")], claims
    )
    assert rejected_seqs == [*range(1, 3000), *range(3002, 6000)] and num_rounds <= 3


def test_many_changes_per_person_match_sequential_merges(spark, loaded):
    reference_db = {
        "persona": {row[0]: row.asDict() for row in loaded["persona"].collect()}
    }
    rng = random.Random(3)
    existing_keys = sorted(reference_db["persona"])[:12]
    identity_numbers = [
        None,
        "x" * 51,
        *"abcdefgh",
        *(reference_db["persona"][key]["ci"] for key in existing_keys),
    ]
    keys = [None, -1, -2, *existing_keys, *[existing_keys[0]] * 6]
    genders = [None] * 9 + ["?"]
    records = [
        (
            seq,
            rng.choice(keys),
            rng.choice(identity_numbers),
            "Ana",
            "Paz",
            None,
            rng.choice(genders),
        )
        for seq in range(600)
    ]
    columns = TABLES["persona"].columns
    expected = [
        (seq, merge_one(reference_db, "persona", dict(zip(columns, row))))
        for seq, *row in records
    ]
    assert len({status for _, status in expected}) == 5
    outcomes_df = merge_rows(loaded, make_changes(spark, "persona", records))
    assert rows(outcomes_df, "seq", "status") == expected
    assert rows(loaded["persona"]) == sort_rows(
        row.values() for row in reference_db["persona"].values()
    )


def test_stays_can_reference_new_rooms_and_only_inserts_mark_them_occupied(
    spark, loaded
):
    stay_id, patient_id, _, doctor_id, *_ = loaded["hospitalizacion"].first()
    first_room_id = 10**15
    admission_date = date(2025, 7, 1)
    rooms = [(n, first_room_id + n, f"N{n}", True) for n in range(3)]
    stays = [
        (1, -1, patient_id, first_room_id, doctor_id, admission_date, None),
        (2, -1, patient_id, first_room_id + 1, doctor_id, admission_date, None),
        (3, stay_id, patient_id, first_room_id + 2, doctor_id, admission_date, None),
        (4, -2, patient_id, first_room_id + 3, doctor_id, admission_date, None),
        (
            5,
            -2,
            patient_id,
            first_room_id + 3,
            doctor_id,
            admission_date,
            date(2025, 6, 30),
        ),
    ]
    changes = make_changes(spark, "hospitalizacion", stays) | make_changes(
        spark, "habitacion", rooms
    )
    outcomes_df = merge_rows(loaded, changes).filter("table_name = 'hospitalizacion'")
    assert rows(outcomes_df, "seq", "status", "reason") == [
        (1, "inserted", None),
        (2, "updated", None),
        (3, "updated", None),
        (4, "unknown_reference", "unknown id_habitacion"),
        (5, "constraint_violation", "unknown id_habitacion, before_start fechaalta"),
    ]
    room_df = spark.sql("SELECT 1 AS source_key, 'N3' AS numero, true AS disponible")
    insert_rows(loaded, {"habitacion": room_df})
    assert rows(loaded["habitacion"])[-4:] == [
        (first_room_id + n, f"N{n}", n > 0) for n in range(4)
    ]


def test_partial_updates_from_strings_are_applied_exactly_once_across_crashes(
    spark, loaded
):
    drug = loaded["medicamento"].first()
    price_updates = [
        (1, drug[0], "1.005"),
        (2, drug[0], "100000000"),
        (3, drug[0], "free"),
        (4, -1, "2"),
    ]
    schema = "seq int, id_medicamento long, preciounitario string"

    def merge_prices(records):
        changes = {"medicamento": create_local_df(spark, records, schema)}
        return rows(
            merge_rows(Database(spark, loaded.folder), changes), "seq", "status"
        )

    def read_drug():
        return Database(spark, loaded.folder)["medicamento"].filter(
            f"id_medicamento = {drug[0]}"
        )

    with crash():
        merge_prices(price_updates)
    assert read_drug().collect() == [drug]
    assert merge_prices(price_updates) == [
        (1, "updated"),
        *[(seq, "constraint_violation") for seq in (2, 3, 4)],
    ]
    assert rows(read_drug()) == [(*drug[:-1], Decimal("1.01"))]
    merge_prices([(5, drug[0], "7")])
    assert (
        len(merge_prices(price_updates)) == 5
        and read_drug().first().preciounitario == 7
    )
    with pytest.raises(ValueError, match="a seq of its own"):
        merge_prices([(6, drug[0], "8"), (6, drug[0], "9")])


def test_update_to_merged_person_is_applied_to_master_record(spark, loaded):
    def upsert_people(*people):
        schema = "seq int, id_persona long, nombre string, apellidopaterno string"
        return merge_rows(loaded, {"persona": create_local_df(spark, people, schema)})

    upsert_people((1, -2, "Ines", "Paz"), (2, -1, "Innes", "Paz"))
    merge_people(
        loaded, create_local_df(spark, [(-1, -2, "full_name")], MERGED_PEOPLE_SCHEMA)
    )
    assert rows(upsert_people((3, -1, "Inés", "Paz")), "seq", "row_key", "status")[
        -1
    ] == (3, -2, "updated")
    assert rows(loaded["persona"].filter("id_persona < 0"), "id_persona", "nombre") == [
        (-2, "Inés")
    ]
