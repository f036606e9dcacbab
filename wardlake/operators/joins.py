"""Joins for skewed tables, where a single key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_aware_join(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    where: str | None = None,
) -> DataFrame:
    """Join detail rows to a per-key summary in a way that lets Spark split a hot key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A summary that was just grouped by the join key is already partitioned by it and is not
    reshuffled, which forces all detail rows of a hot key into one task. Joining on a computed copy
    of the key forces a shuffle of the summary. A small summary is still broadcast as usual.

    ``keys`` lists shared column names, or maps columns of ``df`` to columns of ``summary_df``.
    ``where`` is an additional SQL join condition over the columns of both sides.
    """
    key_map = keys if isinstance(keys, Mapping) else {key: key for key in keys}
    lookup_keys = [
        f"coalesce({key}, {key}) AS _lookup_{key}" for key in key_map.values()
    ]
    value_cols = [
        column for column in summary_df.columns if column not in key_map.values()
    ]
    equality_op = "<=>" if match_nulls else "="
    conditions = [
        f"{left_key} {equality_op} _lookup_{key}" for left_key, key in key_map.items()
    ]
    if where:
        conditions.append(f"({where})")
    joined = df.join(
        summary_df.selectExpr(*lookup_keys, *value_cols),
        F.expr(" AND ".join(conditions)),
        how,
    )
    return joined.drop(*(f"_lookup_{key}" for key in key_map.values()))


def rows_at_maximum(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the rows with the maximum ``column`` per key, including ties. Nulls never match.

    Unlike a ranking window, this never needs all rows of a key, or all its ties, in one task.
    """
    max_per_key = df.groupBy(key).agg(F.max(column).alias(column))
    return skew_aware_join(df, max_per_key, [key, column], "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` are not in ``right``, treating nulls as equal."""
    return skew_aware_join(
        left, right.select(*keys).distinct(), keys, "left_anti", match_nulls=True
    )


def increment_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments``, summing every non-key column."""
    measures = [(name, type_) for name, type_ in increments.dtypes if name not in keys]
    old_totals = totals.withColumnsRenamed(
        {name: f"old_{name}" for name, _ in measures}
    )
    return skew_aware_join(increments, old_totals, keys, match_nulls=True).selectExpr(
        *keys,
        *(
            f"CAST({name} + nvl(old_{name}, 0) AS {type_}) AS {name}"
            for name, type_ in measures
        ),
    )


def deduplicate_against_history(
    df: DataFrame, history: DataFrame, key: str
) -> DataFrame:
    """Return the distinct rows whose numeric ``key`` is not already in ``history``.

    Keys mostly increase over time, so filtering the history to the incoming key range lets Parquet
    statistics skip nearly all of it.
    """
    if history.isEmpty():
        return df.distinct()
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    existing_keys = history.select(key).filter(F.col(key).between(min_key, max_key))
    return df.distinct().join(existing_keys, key, "left_anti")
