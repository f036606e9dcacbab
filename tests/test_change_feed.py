"""Tests for change feeds, which capture net changes between two versions to sync a replica."""

import shutil
from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pytest

from tests.compare import rows
from tests.plain_database import diff_snapshots, take_snapshot
from wardlake.operators.frames import create_local_df
from wardlake.plans import change_feed, database_change_feed
from wardlake.plans.change_feed import (
    apply_change_feed,
    read_change_feed,
    write_change_feed,
)
from wardlake.schema import TABLES
from wardlake.sources import Database, Extract, open_tables
from wardlake.writes.deletes import delete_rows
from wardlake.writes.merges import merge_rows


def test_full_workload_feed_syncs_replica(spark, small_dir, loaded, tmp_path):
    old_snapshot = take_snapshot(loaded)
    feed_dir = str(tmp_path / "feed")
    replica_dir = str(shutil.copytree(loaded.folder, tmp_path / "copy"))
    changes = rows(database_change_feed(spark, small_dir, loaded.folder, feed_dir))
    new_snapshot = take_snapshot(Database(spark, loaded.folder))
    assert changes == diff_snapshots(old_snapshot, new_snapshot)
    assert {change_type for _, _, change_type, _ in changes} == {
        "inserted",
        "updated",
        "deleted",
    }
    assert (
        rows(database_change_feed(spark, small_dir, loaded.folder, feed_dir)) == changes
    )

    for _ in range(2):
        apply_change_feed(spark, feed_dir, replica_dir)
    assert take_snapshot(Database(spark, replica_dir)) == new_snapshot
    assert rows(write_change_feed(spark, replica_dir, loaded.folder, feed_dir)) == []


def test_feed_captures_exact_net_changes_before_and_after_compaction(
    spark, loaded, out
):
    def upsert_people(sender, *people):
        schema = "seq int, id_persona int, nombre string, apellidopaterno string, genero string"
        merge_rows(loaded, {"persona": create_local_df(spark, people, schema)}, sender)

    upsert_people("start", *((n, -n, "Inés", "Paz", None) for n in range(1, 5)))
    base_ref = f"{loaded.folder}@{loaded.version}"
    upsert_people(
        "edit",
        (1, -1, "Inés", "Paz ", "Otro"),
        (2, -2, "Eva", "Paz", None),
        (3, -9, "Eva", "Paz", None),
    )
    upsert_people("undo", (1, -2, "Inés", "Paz", None))
    delete_rows(loaded, "persona", "id_persona IN (-3, -9)")

    expected = [(-3, "deleted", None), (-1, "updated", "apellidopaterno,genero,nombre")]
    assert (
        rows(write_change_feed(spark, base_ref, loaded, out).drop("table_name"))
        == expected
    )
    names = rows(
        read_change_feed(spark, out)["persona"], "row_key", "old.nombre", "new.nombre"
    )
    assert names == [(-3, "Inés", None), (-1, "Inés", "Inés")]
    no_changes_df = change_feed.table_changes(
        open_tables(spark, base_ref), loaded, TABLES["cita"]
    )
    assert no_changes_df.inputFiles() == []

    loaded.compact()
    side_effects = [change_feed.table_changes(loaded, loaded, TABLES["cita"])] * 5 + [
        OSError()
    ] * 17
    with patch.object(
        change_feed, "table_changes", side_effect=side_effects
    ), pytest.raises(OSError):
        write_change_feed(spark, loaded, loaded, out)
    assert read_change_feed(spark, out)["persona"].count() == 2
    assert (
        rows(write_change_feed(spark, base_ref, loaded, out).drop("table_name"))
        == expected
    )
    with pytest.raises(FileNotFoundError, match="no version 999"):
        write_change_feed(spark, f"{loaded.folder}@999", loaded, out)


def test_ignores_duplicates_and_null_keys_in_raw_extracts(spark, extract):
    common_rows = [(None, 1, 1, "a"), (1, 1, 1, "a"), (1, 1, 1, "b")]
    old_extract = Extract(spark, extract(resultadoexamen=[*common_rows, (2, 1, 1, "")]))
    new_extract = Extract(
        spark, extract(resultadoexamen=[*common_rows, *common_rows, (2, 1, 1, None)])
    )
    changes_df = change_feed.table_changes(
        old_extract, new_extract, TABLES["resultadoexamen"]
    )
    assert rows(changes_df.drop("old", "new")) == [(2, "updated", "resultado")]


def upsert_records(db, table_name, *records):
    changes_df = create_local_df(db.spark, records, TABLES[table_name].ddl)
    merge_rows(
        db,
        {table_name: changes_df.selectExpr("*", f"id_{table_name} AS seq")},
        f"at {db.version}",
    )


def test_replica_rejects_out_of_order_feed(spark, loaded, tmp_path):
    replica_dir = str(shutil.copytree(loaded.folder, tmp_path / "copy"))
    writes = [
        lambda: upsert_records(loaded, "unidad", (-1, "Norte")),
        lambda: delete_rows(loaded, "unidad", "id_unidad = -1"),
        lambda: upsert_records(loaded, "unidad", (-2, "Sur")),
    ]
    first_feed, second_feed, third_feed = feed_dirs = [
        str(tmp_path / f"feed{n}") for n in range(3)
    ]
    for write, feed_dir in zip(writes, feed_dirs):
        base_ref = f"{loaded.folder}@{loaded.version}"
        write()
        write_change_feed(spark, base_ref, loaded, feed_dir)

    apply_change_feed(spark, first_feed, replica_dir)
    with pytest.raises(ValueError, match="has followed"):
        apply_change_feed(spark, third_feed, replica_dir)
    apply_change_feed(spark, second_feed, replica_dir)
    version = Database(spark, replica_dir).version
    apply_change_feed(spark, second_feed, replica_dir)
    with pytest.raises(ValueError, match="has followed"):
        apply_change_feed(spark, first_feed, replica_dir)
    assert Database(spark, replica_dir).version == version

    write_change_feed(spark, replica_dir, loaded, first_feed)
    apply_change_feed(spark, first_feed, replica_dir)
    assert rows(Database(spark, replica_dir)["unidad"]) == rows(loaded["unidad"])


def test_diverged_replica_rejects_entire_feed(spark, loaded, tmp_path, out):
    price = Decimal(1)
    upsert_records(loaded, "unidad", *((-n, f"Sala {n}") for n in range(1, 5)))
    replica = Database(spark, shutil.copytree(loaded.folder, tmp_path / "copy"))
    base_ref = f"{loaded.folder}@{loaded.version}"
    upsert_records(loaded, "unidad", (-1, "Norte"), (-4, "Oeste"))
    delete_rows(loaded, "unidad", "id_unidad = -2")
    upsert_records(loaded, "equipamiento", (-1, -3, "Camilla"))
    upsert_records(loaded, "medicamento", (-1, "Z99", "Uno", "", price))
    write_change_feed(spark, base_ref, loaded, out)

    upsert_records(replica, "unidad", (-1, "Sur"))
    delete_rows(replica, "unidad", "id_unidad = -3")
    upsert_records(replica, "equipamiento", (-2, -2, "Monitor"))
    upsert_records(replica, "medicamento", (-2, "Z99", "Otro", "", price))
    with pytest.raises(ValueError, match="does not fit"):
        apply_change_feed(spark, out, replica.folder)
    assert Database(spark, replica.folder).version == replica.version
    assert rows(change_feed.feed_conflicts(spark, out, replica.folder)) == [
        ("equipamiento", -2, "unknown id_unidad"),
        ("equipamiento", -1, "unknown id_unidad"),
        ("medicamento", -1, "repeated atc"),
        ("unidad", -1, "diverged"),
    ]


def test_feed_applies_to_replica_without_fractional_seconds(
    spark, loaded, tmp_path, out
):
    appointment = loaded["cita"].first().asDict()

    def reschedule(db, timestamp):
        upsert_records(
            db, "cita", tuple((appointment | {"fechahora": timestamp}).values())
        )

    noon = datetime(2025, 7, 1, 12)
    reschedule(loaded, noon)
    replica_dir = str(shutil.copytree(loaded.folder, tmp_path / "copy"))
    reschedule(loaded, noon.replace(microsecond=500))
    base_ref = f"{loaded.folder}@{loaded.version}"
    reschedule(loaded, noon.replace(hour=13))
    write_change_feed(spark, base_ref, loaded, out)
    apply_change_feed(spark, out, replica_dir)
    assert rows(Database(spark, replica_dir)["cita"]) == rows(loaded["cita"])
