"""Exact decimal totals for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(20,2)"


def cast_total(amount: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Cast a total to a fixed type that is stable across re-aggregation. Null becomes 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(data_type)
