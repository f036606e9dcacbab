"""Test that valid and rejected rows are written with concurrent file writers to avoid a sort."""

from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tests.compare import rows
from wardlake.session import run_concurrently, session_settings
from wardlake.sources import TableStore

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_parallel_split_writes_enable_concurrent_writers_and_restore_session_conf(
    spark, out
):
    store = TableStore(spark, out)
    original_parquet = DataFrameWriter.parquet
    writer_limits = []
    df = spark.range(0, 6, 1, 1).selectExpr("id", "id % 2 = 0 AS good")

    def write_and_record_limit(writer, path, **options):
        original_parquet(writer, path, **options)
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_KEY)))

    with session_settings(spark, {MAX_FILE_WRITERS_KEY: "0"}):
        with patch.object(DataFrameWriter, "parquet", write_and_record_limit):
            splits = run_concurrently(
                spark, lambda name: store.write_split(name, df, "good"), "abc"
            )
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    assert min(writer_limits) > 2
    for partitions in splits:
        assert rows(store.scan("id bigint", [partitions["true"]])) == [(0,), (2,), (4,)]
        assert rows(store.scan("id bigint", [partitions["false"]])) == [
            (1,),
            (3,),
            (5,),
        ]
