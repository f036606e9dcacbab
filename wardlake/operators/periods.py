"""Date-range operators that avoid pairwise comparison of periods.

Each operator first aggregates its input to one row per key and day. The size of each subsequent
window is then bounded by the number of calendar days, regardless of how many rows a key has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlake.operators.frames import union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.scratch import materialize


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping periods. ``first_day`` and ``last_day`` are both inclusive."""
    by_start = Window.partitionBy(*keys).orderBy("first_day")
    max_prior_end = F.max("last_day").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.groupBy(*keys, "first_day")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn("reach", max_prior_end)
        .withColumn("run", F.expr("count_if(first_day > reach)").over(by_start))
        .groupBy(*keys, "run")
        .agg(F.expr("min(first_day) AS first_day"), F.expr("max(last_day) AS last_day"))
        .drop("run")
    )


def with_overlap_join_spans(periods: DataFrame, key: str, owner_col: str) -> DataFrame:
    """Return the spans that each period ``covers`` or starts in, with its ``key`` and ``owner_col``.

    A ``span`` is a dyadic interval: a power-of-two number of days, aligned to its length. Each
    period therefore needs only a logarithmic number of spans. Two periods overlap if and only if
    one starts in a span that the other covers. Spans that cannot produce an overlap between two
    different owners are dropped.
    """
    max_days = (
        periods.selectExpr("max(datediff(last_day, first_day)) + 1").first()[0] or 1
    )
    span_keys = [key, "level", "number"]
    spans = materialize(
        periods.selectExpr(
            "*", f"explode(sequence(0, {max_days.bit_length() - 1})) AS level"
        )
        .withColumn("low", F.expr("-shiftright(-unix_date(first_day), level)"))
        .withColumn("high", F.expr("shiftright(unix_date(last_day) + 1, level)"))
        .selectExpr(
            key,
            owner_col,
            "level",
            """stack(3,
                IF(low < high AND low & 1 = 1, low, NULL), true,
                IF(low < high AND high & 1 = 1, high - 1, NULL), true,
                shiftright(unix_date(first_day), level), false
            ) AS (number, covers)""",
        )
        .filter("number IS NOT NULL")
    )
    can_overlap = F.expr(
        f"any(covers) AND NOT every(covers) AND min({owner_col}) < max({owner_col}) AS meet"
    )
    candidates = skew_aware_join(
        spans,
        spans.groupBy(*span_keys).agg(can_overlap).filter("meet"),
        span_keys,
        "left_semi",
    )
    return candidates.select(
        key, owner_col, F.concat_ws("/", *span_keys).alias("span"), "covers"
    )


def with_cumulative_totals(
    df: DataFrame, events: DataFrame, key: str, as_of_cols: Mapping[str, str]
) -> DataFrame:
    """Add cumulative totals of each key's events as of the given dates, inclusive.

    ``events`` has ``key``, ``day`` and measure columns. ``as_of_cols`` maps each output column, a
    struct of cumulative measures, to its as-of date column in ``df``. A period's total is the
    difference between two such structs, which avoids a range join between events and periods.
    """
    measures = [column for column in events.columns if column not in (key, "day")]
    lookup_dates = df.selectExpr(
        key, f"explode(array({', '.join(as_of_cols.values())})) AS day", "true AS asked"
    )
    by_day = Window.partitionBy(key).orderBy("day")
    totals = materialize(
        union_all([events, lookup_dates])
        .filter(f"{key} IS NOT NULL AND day IS NOT NULL")
        .groupBy(key, "day")
        .agg(F.max("asked").alias("asked"), *(F.sum(m).alias(m) for m in measures))
        .withColumn("totals", _running_sums(measures, by_day))
        .filter("asked")
        .select(key, "day", "totals")
    )
    for output_col, date_col in as_of_cols.items():
        df = skew_aware_join(df, totals, {key: key, date_col: "day"}).withColumnRenamed(
            "totals", output_col
        )
    return df


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, date_col: str, output_col: str
) -> DataFrame:
    """Add the earliest ``day`` of the key's ``events`` on or after each row's ``date_col``."""
    lookup_dates = df.selectExpr(key, f"{date_col} AS day")
    by_day_desc = Window.partitionBy(key).orderBy(F.desc("day"))
    next_events = (
        union_all([events.selectExpr(key, "day", "day AS event"), lookup_dates])
        .groupBy(key, "day")
        .agg(F.max("event").alias("event"))
        .select(key, "day", F.min("event").over(by_day_desc).alias(output_col))
    )
    return skew_aware_join(df, next_events, {key: key, date_col: "day"})


def build_timeline(
    periods: DataFrame, keys: Sequence[str], end_date: Column, step: str
) -> DataFrame:
    """Build one row per key and ``step`` ('day' or 'month'), from its first period to ``end_date``.

    ``periods`` has the keys, ``first_day``, ``last_day`` and measure columns. Besides ``day``, the
    result has three structs that sum the measures over the periods that are ``active``, ``started``
    in this step, or ``ended`` in the previous step. The last two are null when nothing changes.
    Each period expands to just two change rows, its start and its end, regardless of its length.
    """
    measures = [c for c in periods.columns if c not in (*keys, "first_day", "last_day")]
    interval = f"INTERVAL 1 {step}"
    changes = periods.selectExpr(
        *keys,
        *measures,
        f"stack(2, first_day, 1, last_day + {interval}, -1) AS (day, sign)",
    )

    def sum_measures(sign: int) -> Column:
        return F.struct(
            *(F.expr(f"sum(IF(sign = {sign}, {m}, 0)) AS {m}") for m in measures)
        )

    net_changes = [F.expr(f"sum(sign * {m}) AS {m}") for m in measures]
    by_day = Window.partitionBy(*keys).orderBy("day")
    last_unchanged_day = F.coalesce(
        F.lead("day").over(by_day) - F.expr(interval), end_date
    )
    return (
        changes.filter(F.col("day") <= end_date)
        .groupBy(*keys, "day")
        .agg(
            sum_measures(1).alias("started"),
            sum_measures(-1).alias("ended"),
            *net_changes,
        )
        .withColumn("active", _running_sums(measures, by_day))
        .withColumn("days", F.sequence("day", last_unchanged_day, F.expr(interval)))
        .selectExpr(
            *keys,
            "active",
            "started",
            "ended",
            "posexplode(days) AS (since_change, day)",
        )
        .selectExpr(
            *keys,
            "day",
            "active",
            "IF(since_change = 0, started, NULL) AS started",
            "IF(since_change = 0, ended, NULL) AS ended",
        )
    )


def _running_sums(measures: Sequence[str], window: WindowSpec) -> Column:
    return F.struct(*(F.zeroifnull(F.sum(m).over(window)).alias(m) for m in measures))
