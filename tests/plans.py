"""Helpers for inspecting Spark query plans and DataFrame writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan if the DataFrame was collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def parquet_writes() -> Iterator[dict[str, DataFrame]]:
    """Capture the DataFrames written to Parquet within the context, keyed by output path."""
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_parquet(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield dfs_by_path
