"""Tests that key bitmaps give exact results and avoid shuffling large tables."""

from unittest.mock import patch

import pytest

from tests.compare import connect_duckdb, sort_rows, rows
from tests.plans import parquet_writes, get_physical_plan
from wardlake.operators import key_sets
from wardlake.operators.frames import empty, create_local_df
from wardlake.operators.key_sets import (
    KeySet,
    deduplicate_rows,
    split_by_key_uniqueness,
)
from wardlake.operators.scratch import materialize
from wardlake.plain_sql import get_plain_sql
from wardlake.plans import load_tables_with_quarantine
from wardlake.plans.load import load_valid_rows
from wardlake.schema import TABLES
from wardlake.session import session_settings
from wardlake.sources import Database


@pytest.mark.parametrize("most_words", [0, 100])
def test_membership_is_exact_across_bigint_range(
    spark, with_bitmaps, monkeypatch, out, most_words
):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_WORDS", most_words)
    members = [(key,) for key in (-(2**63), -65, -1, 0, 63, 64, 2**40, 2**63 - 1)]
    non_members = [(key,) for key in (None, 1 - 2**63, -64, 1, 31, 32, 127, 2**40 + 64)]
    create_local_df(spark, [*members, (None,)], "id bigint").write.parquet(
        f"{out}/100% of keys"
    )
    key_set = KeySet(spark.read.parquet(f"{out}/100% of keys"))
    probe_df = create_local_df(spark, members + non_members, "id bigint")
    assert rows(key_set.inside(probe_df, "id")) == members
    assert rows(key_set.outside(probe_df, "id")) == non_members
    assert (
        rows(key_set.mark(probe_df, "id", "known").filter("known IS NULL"), "id")
        == non_members
    )


def test_only_rows_with_possible_duplicate_keys_are_compared(spark, with_bitmaps):
    unique_key_rows = [(-1, "a"), (1, "a"), (3, "a")]
    duplicate_key_rows = [
        *[(None, "a"), (63, "a")] * 2,
        (2, "a"),
        (2, "b"),
        *[(70, "a")] * 3,
    ]
    stored_df = materialize(
        create_local_df(
            spark, unique_key_rows + duplicate_key_rows, "id bigint, text string"
        )
    )
    assert list(map(rows, split_by_key_uniqueness(stored_df, "id"))) == [
        unique_key_rows,
        sort_rows(duplicate_key_rows),
    ]
    assert rows(deduplicate_rows(stored_df, "id")) == sort_rows(
        {*unique_key_rows, *duplicate_key_rows}
    )


@pytest.mark.parametrize(
    "more",
    [
        [],
        [(None, "a")],
        [(None, "a"), (None, None)] * 2,
        [(1, "a"), (2, "b"), (2, None)],
    ],
    ids=["unique keys", "one null key", "copies without a key", "repeated keys"],
)
def test_deduplicated_plan_has_one_scan_and_no_shuffle(spark, with_bitmaps, out, more):
    input_rows = [(1, "a"), (2, None), (64, ""), *more]
    create_local_df(spark, input_rows, "id bigint, text string").write.parquet(
        f"{out}/table"
    )
    deduplicated_df = deduplicate_rows(spark.read.parquet(f"{out}/table"), "id")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert get_physical_plan(deduplicated_df).count(f"{out}/table") == 1
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert rows(deduplicated_df) == sort_rows(set(input_rows))


def test_empty_table_has_no_duplicates(spark, with_bitmaps):
    stored_df = materialize(empty(spark, "id bigint, text string"))
    assert list(map(rows, split_by_key_uniqueness(stored_df, "id"))) == [[], []]
    assert rows(deduplicate_rows(stored_df, "id")) == []


def test_load_checks_foreign_keys_without_shuffling_rows(
    spark, messy_dir, with_bitmaps, out
):
    with parquet_writes() as writes:
        counts = rows(load_tables_with_quarantine(spark, messy_dir, out))
    expected = connect_duckdb(messy_dir).sql(get_plain_sql(load_tables_with_quarantine))
    assert counts == sort_rows(expected.fetchall())
    (appointments_df,) = (df for path, df in writes.items() if "/cita/" in path)
    assert "hashpartitioning" not in get_physical_plan(appointments_df)


def test_load_reads_keys_once_per_parent_table(spark, empty_dir, out):
    with patch.object(
        Database, "keys", autospec=True, side_effect=Database.keys
    ) as keys_spy:
        load_valid_rows(spark, empty_dir, out)
    parent_tables = {
        field.parent for table in TABLES.values() for field in table.foreign_keys
    }
    assert sorted(call.args[1] for call in keys_spy.call_args_list) == sorted(
        parent_tables
    )
