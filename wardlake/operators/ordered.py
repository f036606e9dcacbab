"""Running totals, ranks and medians over groups that may be too large for one task.

A window function sorts each group in a single task. This module instead range-partitions large
groups into similarly sized slices, using sampled rows as boundaries. The window runs per slice,
and a small broadcast table supplies the aggregate of the preceding slices (the carry).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlake.operators.joins import skew_aware_join
from wardlake.operators.scratch import materialize

SLICES_PER_PARTITION = 4

# Inputs up to this row count have no group large enough to be worth slicing.
SMALL_INPUT_ROWS = 50_000

# Limits both broadcast tables: the slice boundaries and the carries (at most two per boundary).
MAX_SLICES = 50_000


class RunningAggregate(NamedTuple):
    """An associative aggregate: ``reduce`` aggregates values, ``merge`` combines partial results."""

    value: Column | str
    reduce: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum_before(value: Column | str) -> RunningAggregate:
    """Define a running sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_min_before(value: Column | str) -> RunningAggregate:
    """Define a running minimum over the preceding rows, or null if there are none."""
    return RunningAggregate(value, F.min, F.least)


def running_max_before(value: Column | str) -> RunningAggregate:
    """Define a running maximum over the preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    always_slice: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each row's group.

    ``order`` sorts ascending with nulls first and must be unique within a group. Null keys are
    grouped like any other value. The input is materialized once, when this function is called.
    Small inputs are not sliced unless ``always_slice`` forces the same plan at every size.
    """
    stored_df = materialize(rows)
    row_count = stored_df.count()
    if row_count <= SMALL_INPUT_ROWS and not always_slice:
        null_carry = F.struct(*(F.lit(None).alias(name) for name in aggregates))
        with_carry = stored_df.withColumn("_carry", null_carry)
        window = Window.partitionBy(*keys)
    else:
        with_carry = _with_carries(
            _with_slices(stored_df, row_count, keys, order), aggregates
        )
        window = Window.partitionBy(*keys, "_slice")

    preceding_rows = _preceding_rows_frame(window.orderBy(*order))
    running_cols = [
        agg.merge(
            F.col(f"_carry.{name}"), agg.reduce(agg.value).over(preceding_rows)
        ).alias(name)
        for name, agg in aggregates.items()
    ]
    return with_carry.select(*stored_df.columns, *running_cols)


def with_rank(
    rows: DataFrame, keys: Sequence[str], score_col: str, name: str
) -> DataFrame:
    """Add each row's rank in its group by descending ``score_col``. Ties share a rank, with gaps."""
    stored_df = materialize(rows)
    score_counts = stored_df.groupBy(*keys, score_col).agg(F.count("*").alias("_tied"))
    score_counts = score_counts.withColumn("_descending", -F.col(score_col))
    ranks = with_running(
        score_counts, keys, ["_descending"], _above=running_sum_before("_tied")
    )
    ranks = ranks.selectExpr(*keys, score_col, f"_above + 1 AS {name}")
    return skew_aware_join(stored_df, ranks, [*keys, score_col], match_nulls=True)


def exact_medians(
    frequencies: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``median`` from one row per distinct non-null value and its count."""
    group_sizes = frequencies.groupBy(*keys).agg(F.sum(count_col).alias("_size"))
    cumulative = with_running(
        frequencies, keys, [value_col], _below=running_sum_before(count_col)
    )
    is_middle = f"_size BETWEEN 2 * _below AND 2 * (_below + {count_col})"
    middle_values = skew_aware_join(
        cumulative, group_sizes, keys, "left_semi", match_nulls=True, where=is_middle
    )
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def _with_slices(
    rows: DataFrame, size: int, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, the number of slice boundaries that precede each row in its group.

    Boundaries are sampled by row hash, so they are deterministic across task retries. Each group
    gets boundaries in proportion to its size, and most groups get none.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_slices = min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES // 2)
    max_boundaries = 2 * target_slices - 1
    rows_per_slice = size // target_slices + 1

    keyed = rows.selectExpr(
        "*",
        f"struct({', '.join(keys)}) AS _group",
        f"struct({', '.join(order)}) AS _place",
    )
    boundaries = (
        keyed.selectExpr("xxhash64(_group, _place) AS _hash", "_group", "_place")
        .filter(f"pmod(_hash, {rows_per_slice}) = 0")
        .orderBy("_hash", "_group", "_place")
        .limit(max_boundaries)
        .groupBy("_group")
        .agg(F.expr("sort_array(collect_set(_place)) AS _cuts"))
    )

    # Binary search over the boundaries, unrolled so that it stays in generated code.
    sliced = keyed.join(F.broadcast(boundaries), "_group", "left").withColumn(
        "_slice", F.lit(0)
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = f"_slice + {1 << bit}"
        step_sql = (
            f"IF(get(_cuts, {candidate_slice} - 1) < _place, {candidate_slice}, _slice)"
        )
        sliced = sliced.withColumn("_slice", F.expr(step_sql))
    return sliced


def _with_carries(
    sliced: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Add ``_carry``, a struct of the aggregates over the preceding slices of the row's group.

    Each group's carries are broadcast as an array indexed by slice. Joining on ``_slice`` instead
    would make the optimizer inline the binary search expression, which triples in size per step.
    """
    preceding_slices = _preceding_rows_frame(
        Window.partitionBy("_group").orderBy("_slice")
    )
    carry_cols = [
        agg.reduce(name).over(preceding_slices).alias(name)
        for name, agg in aggregates.items()
    ]
    carries = (
        sliced.filter("_cuts IS NOT NULL")
        .groupBy("_group", "_slice")
        .agg(*(agg.reduce(agg.value).alias(name) for name, agg in aggregates.items()))
        .select("_group", F.struct("_slice", *carry_cols).alias("_carry"))
        .groupBy("_group")
        .agg(F.expr("sort_array(collect_list(_carry)) AS _carries"))
    )
    joined = sliced.drop("_cuts").join(F.broadcast(carries), "_group", "left")
    return joined.withColumn("_carry", F.expr("_carries[_slice]")).drop("_carries")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
