"""Tests that new rows are assigned IDs without being shuffled."""

from tests.compare import rows
from tests.plans import parquet_writes, get_physical_plan
from wardlake.operators.frames import create_local_df
from wardlake.schema import TABLES
from wardlake.sources import Database
from wardlake.writes.inserts import insert_rows


def test_ids_are_assigned_in_source_key_order_without_shuffle(spark, with_bitmaps, out):
    db = Database(spark, out)
    db.replace_tables(
        {"unidad": create_local_df(spark, [(9, "a")], TABLES["unidad"].ddl)}
    )
    valid_keys = [-(2**63), -64, -1, 0, 2, 31, 32, 63, 64, 2**40, 2**63 - 1]
    input_rows = [*((key, "b") for key in reversed(valid_keys)), (1, None), (500, None)]
    new_rows = {
        "unidad": create_local_df(spark, input_rows, "source_key bigint, nombre string")
    }
    with parquet_writes() as writes:
        outcomes_df = insert_rows(db, new_rows)
    assert rows(outcomes_df, "new_id", "source_key") == [
        (None, 1),
        (None, 500),
        *enumerate(valid_keys, 10),
    ]
    (units_df,) = (df for path, df in writes.items() if "/unidad/" in path)
    assert "Exchange" not in get_physical_plan(units_df).split("BroadcastExchange")[0]
    assert rows(insert_rows(db, new_rows)) == rows(outcomes_df)
