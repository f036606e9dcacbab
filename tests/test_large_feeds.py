"""Tests that deletes and change feeds shuffle only the changed rows, not entire tables."""

from tests.compare import rows
from tests.plain_database import diff_snapshots, take_snapshot
from tests.plans import parquet_writes, get_physical_plan
from wardlake.plans.change_feed import write_change_feed
from wardlake.writes.deletes import delete_rows


def test_unchanged_rows_are_filtered_out_without_shuffle(
    spark, loaded, with_bitmaps, out
):
    old_snapshot = take_snapshot(loaded)
    old_version = f"{loaded.folder}@{loaded.version}"
    with parquet_writes() as writes:
        delete_rows(loaded, "cita", "id_cita % 3 = 1")
        delete_rows(loaded, "cita", "id_cita % 3 = 0", cascade=True)
        feed_rows = rows(write_change_feed(spark, old_version, loaded, out))
    assert feed_rows and feed_rows == diff_snapshots(
        old_snapshot, take_snapshot(loaded)
    )

    delete_plan, feed_plan = (
        get_physical_plan(df) for path, df in writes.items() if "/receta" in path
    )
    assert "hashpartitioning" not in delete_plan
    semi_joins = [line for line in feed_plan.splitlines() if "LeftSemi" in line]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)
