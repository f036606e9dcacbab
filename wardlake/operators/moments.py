"""Sessionization and time-window event counts that avoid pairwise range joins."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import MICROSECOND, to_epoch_micros
from wardlake.operators.frames import union_all
from wardlake.operators.ordered import (
    running_min_before,
    running_sum_before,
    with_running,
)


def merge_time_spans(
    spans: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    gap: timedelta,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Merge each key's time spans that overlap or are at most ``gap`` apart.

    ``aggregates`` maps each additional column to the SQL aggregate function that combines it.
    Spans are first pre-aggregated by start time into buckets of width ``gap``, so the time range
    bounds the window size even for a hot key.
    """
    gap_micros = gap // MICROSECOND
    agg_exprs = [
        F.expr(f"{f}({c}) AS {c}")
        for c, f in {start_col: "min", end_col: "max", **aggregates}.items()
    ]
    by_start = Window.partitionBy(key).orderBy(start_col)
    max_prior_end = F.max(to_epoch_micros(end_col)).over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(
            key,
            to_epoch_micros(start_col)
            - F.pmod(to_epoch_micros(start_col), F.lit(gap_micros)),
        )
        .agg(*agg_exprs)
        .withColumn("breaks", to_epoch_micros(start_col) - max_prior_end > gap_micros)
        .withColumn("run", F.count_if("breaks").over(by_start))
        .groupBy(key, "run")
        .agg(*agg_exprs)
        .drop("run")
    )


def count_events_after(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    within: timedelta,
) -> DataFrame:
    """Return, per ``id_col``, the count of subsequent same-key ``events`` and the ``first`` one.

    The interval runs from the row's ``time_col`` to ``within`` later, inclusive. Null keys match no
    events. A single reverse-chronological sweep counts the events beyond each interval endpoint,
    so the work is linear even if all rows and events of a key match each other.
    """
    epoch_micros = to_epoch_micros(time_col)
    window_micros = within // MICROSECOND
    endpoints = df.select(key, id_col, epoch_micros.alias("at")).selectExpr(
        key,
        id_col,
        f"stack(2, -at - {window_micros}L, -1, -at, 1) AS (backwards, side)",
    )
    event_struct = F.struct(time_col, id_col).alias("event")
    event_points = events.filter(F.isnotnull(key)).select(
        key,
        id_col,
        (-epoch_micros).alias("backwards"),
        F.lit(0).alias("side"),
        event_struct,
    )
    running_counts = with_running(
        union_all([endpoints, event_points]),
        [key],
        ["backwards", "side", id_col],
        beyond=running_sum_before(F.expr("IF(side = 0, 1, 0)")),
        nearest=running_min_before("event"),
    )
    return (
        running_counts.filter("side <> 0")
        .groupBy(id_col)
        .agg(F.expr("sum(side * beyond) AS events"), F.min("nearest").alias("nearest"))
        .selectExpr(id_col, "events", "IF(events > 0, nearest, NULL) AS first")
    )
