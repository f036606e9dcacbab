"""Audit what each filter of a cleaning pipeline removes, for every permutation of the filters.

Each filter is evaluated once per document, and documents are counted by the bitmask of filters
they fail. A permutation removes a mask at the step of its first failed filter. Permutations with
the same prefix are contiguous in lexicographic order, and the Lehmer code of the prefix gives their
first rank. A mask's count is therefore added at the start of each such rank interval and subtracted
at its end, and one prefix sum over this difference array gives the removals for all permutations.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.corpus import WORD_PATTERN, checkpoint_step, text_or_empty
from wardlake.operators.frames import create_local_df, union_all

# Bounds the two broadcast tables: 40,320 permutations and about 600,000 interval endpoints.
MAX_FILTERS = 8


def evaluate_common_filters(
    docs: DataFrame,
    passthrough_columns: Sequence[str] = (),
    *,
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_capital_percent: int = 2,
    symbols: str = "#$%&*|",
) -> DataFrame:
    """Return ``doc_id``, ``passthrough_columns`` and a failure flag for five common filters.

    ``too_short`` checks the word count, ``repetitive`` the percentage of distinct words,
    ``shouting`` the percentage of characters in A-Z, ``has_symbols`` whether any of ``symbols``
    occurs, and ``is_copy`` whether a document with a smaller id has the same text (by SHA-256).

    Texts are not truncated, and null is treated as empty. Every row is returned, including
    duplicates. Rows with a null id are excluded from duplicate detection. Other columns are
    ignored, and empty input gives empty output.
    """
    text = F.col("text")
    n_words = F.size("words").cast("long")
    n_capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    n_distinct_words = F.size(F.array_distinct("words")).cast("long")
    failure_flags = {
        "too_short": n_words < min_words,
        "repetitive": 100 * n_distinct_words < min_distinct_percent * n_words,
        "shouting": 100 * n_capitals
        > max_capital_percent * F.length(text).cast("long"),
        "has_symbols": F.lit(True).isin(*(text.contains(symbol) for symbol in symbols)),
    }
    passthrough_columns = [
        name
        for name in passthrough_columns
        if name not in ("doc_id", "is_copy", *failure_flags)
    ]
    row = F.struct("doc_id", *passthrough_columns).alias("row")
    flagged = checkpoint_step(
        docs.select("doc_id", row, text_or_empty().alias("text"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumns({**failure_flags, "digest": F.unhex(F.sha2(text, 256))})
        .drop("text", "words")
    )
    # Include the id in the join key so that heavily duplicated texts do not cause skew.
    originals = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("original")
    )
    joined = flagged.join(originals, ["doc_id", "digest"], "left")
    is_copy = F.isnotnull("doc_id") & F.isnull("original")
    return joined.select("row.*", *failure_flags, is_copy.alias("is_copy"))


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return row counts per ``part``, ``filter_order`` (a list of names) and ``step`` (1-based).

    ``failures`` maps each filter name to its failure condition. The counts are: ``kept`` after the
    step, ``removed`` by its ``filter``, ``redundant`` (failing it, but removed earlier),
    ``unique_fails`` (failing only this filter) and ``shapley``, the filter's removals summed over
    all permutations. Each condition in ``losses`` adds a count of the removed rows that satisfy it.

    Null conditions are treated as false, and a null ``part`` forms its own group. Duplicate rows
    are counted. Zero counts are included, other columns are ignored, and empty input gives empty
    output.
    """
    filter_names, losses = list(failures), losses or {}
    if not 0 < len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"Give 1 to {MAX_FILTERS} filters, not {len(filter_names)}")
    count_conditions = {
        f"tally_{i}": condition
        for i, condition in enumerate([F.lit(True), *losses.values()])
    }
    mask = sum(
        F.when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(failures.values())
    )
    mask_counts = checkpoint_step(
        docs.groupBy(part.alias("part"), mask.alias("mask")).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    filter_orders = create_local_df(
        docs.sparkSession,
        list(enumerate(permutations(range(len(filter_names))))),
        "rank int, bits array<int>",
    )
    removed, *loss_counts = map(F.col, count_conditions)
    filter_index = F.col("bits")[F.col("step") - 1]
    cumulative_removed = F.sum(removed).over(
        Window.partitionBy("part", "rank").orderBy("step")
    )
    return (
        _tally_removals(mask_counts, len(filter_names), list(count_conditions))
        .join(F.broadcast(filter_orders), "rank")
        .select(
            "part",
            F.transform("bits", lambda bit: F.lit(filter_names)[bit]).alias(
                "filter_order"
            ),
            "step",
            F.lit(filter_names)[filter_index].alias("filter"),
            (F.col("totals.rows") - cumulative_removed).alias("kept"),
            removed.alias("removed"),
            (F.col("totals.failing")[filter_index] - removed).alias("redundant"),
            F.col("totals.failing_only")[filter_index].alias("unique_fails"),
            *(loss_count.alias(name) for loss_count, name in zip(loss_counts, losses)),
            F.sum(removed)
            .over(Window.partitionBy("part", filter_index))
            .alias("shapley"),
        )
    )


def first_permutation_rank(prefix: Sequence[int], num_filters: int) -> int:
    """Return the lowest lexicographic rank of a ``range(num_filters)`` permutation with ``prefix``."""
    rank = 0
    for position, filter_index in enumerate(prefix):
        lehmer_digit = filter_index - sum(
            previous < filter_index for previous in prefix[:position]
        )
        rank += lehmer_digit * factorial(num_filters - 1 - position)
    return rank


def iter_interval_endpoints(num_filters: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield (mask, step, rank, sign) endpoints of the rank intervals removing a mask at a step."""
    for mask in range(1, 1 << num_filters):
        failed = [bit for bit in range(num_filters) if mask >> bit & 1]
        passed = [bit for bit in range(num_filters) if bit not in failed]
        for step in range(1, len(passed) + 2):
            for passed_prefix in permutations(passed, step - 1):
                for first_failed in failed:
                    start = first_permutation_rank(
                        [*passed_prefix, first_failed], num_filters
                    )
                    yield mask, step, start, 1
                    yield mask, step, start + factorial(num_filters - step), -1


def _tally_removals(
    mask_counts: DataFrame, num_filters: int, count_columns: Sequence[str]
) -> DataFrame:
    """Return the removal counts for every part, step and rank, along with the part's ``totals``."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_columns[0])).otherwise(0))

    mask = F.col("mask")
    filter_masks = [1 << bit for bit in range(num_filters)]
    totals = F.struct(
        F.sum(count_columns[0]).alias("rows"),
        F.array(
            *(
                count_rows_where(mask.bitwiseAND(filter_mask) > 0)
                for filter_mask in filter_masks
            )
        ).alias("failing"),
        F.array(
            *(count_rows_where(mask == filter_mask) for filter_mask in filter_masks)
        ).alias("failing_only"),
    )
    grid = (
        mask_counts.groupBy("part")
        .agg(totals.alias("totals"))
        .withColumn("step", F.expr(f"explode(sequence(1, {num_filters}))"))
        .withColumn(
            "rank", F.expr(f"explode(sequence(0, {factorial(num_filters) - 1}))")
        )
    )
    endpoints = create_local_df(
        mask_counts.sparkSession,
        list(iter_interval_endpoints(num_filters)),
        "mask int, step int, rank int, sign int",
    )
    deltas = mask_counts.join(
        F.broadcast(endpoints.filter(F.col("rank") < factorial(num_filters))), "mask"
    )
    prefix_sum_window = Window.partitionBy("part", "step").orderBy("rank")
    return (
        union_all([grid, deltas])
        .groupBy("part", "step", "rank")
        .agg(
            F.max("totals").alias("totals"),
            *(
                F.expr(f"nvl(sum(sign * {name}), 0) AS {name}")
                for name in count_columns
            ),
        )
        .withColumns(
            {name: F.sum(name).over(prefix_sum_window) for name in count_columns}
        )
    )
