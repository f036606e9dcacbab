import random

import pytest

from tests.compare import rows
from wardlake.operators.frames import create_local_df
from wardlake.sources import Database, Extract, RangedTable, TableStore, open_tables
from wardlake.sources.store import MAX_PARTS


@pytest.fixture
def pairs(spark):
    return lambda *data: create_local_df(spark, data, "key int, value bigint")


def test_staged_changes_become_visible_atomically_on_publish(spark, out, pairs):
    store = TableStore(spark, out)
    changes = [
        store.stage_append("a", pairs((1, 1))),
        store.stage_replace("b", pairs((2, 2))),
    ]
    assert not TableStore(spark, out).has("a")

    store.publish(changes, {"step": 1})
    reader = TableStore(spark, out)
    assert (rows(reader.read("a")), rows(reader.read("b"))) == ([(1, 1)], [(2, 2)])
    assert reader.notes == {"step": 1}


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, out, pairs):
    store = TableStore(spark, out)
    store.publish([store.stage_append("a", pairs((1, 1)))])
    reader = TableStore(spark, out)
    store.publish([store.stage_replace("a", pairs((2, 2)))])
    assert (rows(reader.read("a")), rows(store.read("a"))) == ([(1, 1)], [(2, 2)])


def test_concurrent_writer_fails_instead_of_losing_an_update(spark, out):
    first = TableStore(spark, out)
    second = TableStore(spark, out)
    first.publish([], {"by": "first"})
    with pytest.raises(FileExistsError):
        second.publish([], {"by": "second"})
    assert TableStore(spark, out).notes == {"by": "first"}


def test_store_opens_at_latest_version(spark, out):
    for expected in range(20):
        store = TableStore(spark, out)
        assert store.version == expected
        store.publish([])


def test_upsert_replaces_all_rows_of_a_key_including_null(spark, out, pairs):
    store = TableStore(spark, out)
    store.publish([store.stage_append("a", pairs((1, 1), (1, 2), (2, 3), (None, 4)))])
    store.publish([store.stage_upsert("a", pairs((1, 5), (None, 6), (3, 7)), ["key"])])
    store.publish([store.stage_append("a", pairs((1, 8)))])
    assert rows(store.read("a")) == [(None, 6), (1, 5), (1, 8), (2, 3), (3, 7)]


def test_increments_are_summed_and_compacted_past_max_parts(spark, out, pairs):
    store = TableStore(spark, out)
    steps = MAX_PARTS + 1
    for step in range(steps):
        store.publish(
            [store.stage_increments("a", pairs((-1, 1), (step, 10)), ["key"])]
        )
    assert rows(store.read("a")) == [
        (-1, steps),
        *((step, 10) for step in range(steps)),
    ]
    assert len({file.rsplit("/", 1)[0] for file in store.read("a").inputFiles()}) == 1


def test_missing_table_raises_unless_schema_is_given(spark, out):
    store = TableStore(spark, out)
    assert store.read("a", "key int").dtypes == [("key", "int")]
    with pytest.raises(KeyError):
        store.read("a")


def test_database_overlay_on_extract_writes_only_changes(spark, out, extract):
    raw = Extract(spark, extract(habitacion=[(1, "A", True), (2, "B", True)]))
    db = Database.over(raw, out)
    change = db.stage_upsert(
        "habitacion",
        raw["habitacion"].filter("numero = 'B'").replace("B", "C"),
        ["id_habitacion"],
    )
    db.publish([change])
    assert rows(db.staged_rows(change)) == [(2, "C", True)]
    assert rows(open_tables(spark, out)["habitacion"]) == [
        (1, "A", True),
        (2, "C", True),
    ]
    assert rows(raw["habitacion"], "numero") == [("A",), ("B",)]


def test_compaction_preserves_rows_and_reports_unused_folders(spark, out, pairs):
    store = TableStore(spark, out)
    appends = [
        store.stage_append("a", pairs((1, 1))),
        store.stage_append("a", pairs((2, 2))),
    ]
    store.publish([*appends, store.stage_append("b", pairs((3, 3)))])
    assert store.unused_folders() == []
    store.compact()
    assert rows(store.read("a")) == [(1, 1), (2, 2)]
    assert store.unused_folders() == sorted(
        f"{out}/{change.parts[0].path}" for change in appends
    )


def test_small_part_compaction_preserves_rows_and_skips_large_part(spark, out, pairs):
    store = TableStore(spark, out)
    rng = random.Random(1)
    expected = {key: rng.getrandbits(60) for key in range(5000)}
    store.publish([store.stage_replace("a", pairs(*expected.items()))])
    (large_part,) = store.parts("a")
    for step in range(MAX_PARTS):
        upsert_key, delete_key, append_key = (
            rng.randrange(6),
            rng.randrange(6),
            -1 - step,
        )
        store.publish(
            [
                store.stage_upsert("a", pairs((upsert_key, step)), ["key"]),
                store.stage_append("a", pairs((append_key, step))),
                store.stage_delete(
                    "a", pairs((delete_key, 0), (-2 * delete_key, 0)).select("key")
                ),
            ]
        )
        expected |= {upsert_key: step, append_key: step}
        expected = {
            key: value
            for key, value in expected.items()
            if key not in (delete_key, -2 * delete_key)
        }
        assert len(store.parts("a")) <= MAX_PARTS and store.parts("a")[0] == large_part
    assert rows(store.read("a")) == sorted(expected.items())


def test_ranged_table_splits_on_growth_and_rewrites_only_affected_ranges(
    spark, out, pairs, monkeypatch
):
    monkeypatch.setattr("wardlake.sources.ranged.RANGE_BYTES", 8000)
    store = TableStore(spark, out)
    table = RangedTable("a", "key int, value bigint", ["key"])
    expected = {7 * key: key for key in range(4000)}
    store.publish([table.stage_upsert(store, pairs(*expected.items()))])
    old_paths = {part.path for part in store.parts("a")}

    increments_df = pairs((-9, 1), (0, 1), (10**9, 1))
    assert table.near(store, increments_df).count() < 1500
    store.publish([table.stage_increments(store, increments_df)])
    assert (
        len(old_paths) > 6
        and len(old_paths - {part.path for part in store.parts("a")}) == 2
    )
    assert rows(table.read(store)) == sorted(
        (expected | {-9: 1, 0: 1, 10**9: 1}).items()
    )
