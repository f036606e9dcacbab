"""Tests that foreign keys are checked during the scan, without sorting the child rows."""

from tests.compare import connect_duckdb, sort_rows, rows
from tests.plans import get_physical_plan
from wardlake.plain_sql import get_plain_sql
from wardlake.quality import check_foreign_keys


def test_foreign_key_check_avoids_sort_merge_join(spark, messy_dir, with_bitmaps):
    orphans_df = check_foreign_keys(spark, messy_dir)
    assert "SortMergeJoin" not in get_physical_plan(orphans_df)
    expected = (
        connect_duckdb(messy_dir).sql(get_plain_sql(check_foreign_keys)).fetchall()
    )
    assert expected and rows(orphans_df) == sort_rows(expected)
