"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

A document's sampling rate is its expected number of copies in the mix. Among all rates that give
each source its target word count, entropy balancing picks those closest to a uniform rate of 1:

    minimise    sum(rate * log(rate) - rate)
    subject to  sum(rate * size) = target in each source, and rate <= max_copies.

The solution is an exponential tilt, ``rate = min(max_copies, exp(tilt * size))``, with one dual
variable per source. Newton's method solves the convex dual; each step is one aggregation over the
table of document sizes, and the number of sources is not limited. The rates are then rounded to
integer copy counts by systematic sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.corpus import (
    checkpoint_step,
    deduplicate_by_id,
    text_or_empty,
    prepare_for_text_join,
    word_count,
)
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.ordered import running_sum_before, with_running

TOLERANCE = 1e-5
MAX_NEWTON_STEPS = 100

# Rates are summed as fixed-point integers at this scale, so results do not depend on row order.
RATE_SCALE = 1 << 20


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words, checkpointed so texts are read once.

    A null text has size 0, and a null source is treated as its own source. Rows are deduplicated
    by id, rows without an id are dropped, and other columns are ignored.
    """
    unique_docs = deduplicate_by_id(docs, ["text", "source"])
    size = word_count(text_or_empty()).alias("size")
    return checkpoint_step(
        unique_docs.select("doc_id", F.col("source").cast("string"), size)
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling ``pattern`` in code point order, nulls last."""
    sources = (
        sizes.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    )
    ranked = with_running(
        sources, [], ["unnamed", "source"], rank=running_sum_before(F.lit(1))
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source", weights[F.col("rank") % len(pattern)].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate ``budget`` times the total word count across sources, by weight.

    Returns each source's ``source_size`` and ``target``. Targets are capped at ``max_copies`` times
    the source size, and the excess is redistributed by weight. A source without a positive weight
    gets a target of 0.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = checkpoint_step(
        skew_aware_join(source_sizes, weights, ["source"], match_nulls=True)
        .withColumn("weight", F.col("weight").cast("double"))
        .withColumn("cap", F.col("source_size") * max_copies)
    )
    total_words, total_weight = sources.selectExpr(
        "nvl(sum(source_size), 0)", "nvl(sum(weight), 0)"
    ).first()

    # Water-filling: order sources by when they reach their cap. Assuming that only the preceding
    # ones are capped underestimates the words per unit of weight, except at the true breakpoint.
    cumulative = with_running(
        sources.filter("weight IS NOT NULL").withColumn(
            "full_at", F.expr("cap / weight")
        ),
        [],
        ["full_at", "source"],
        words_before=running_sum_before("cap"),
        weight_before=running_sum_before("weight"),
    )
    fill_level = F.try_divide(
        budget * total_words - F.col("words_before"),
        total_weight - F.col("weight_before"),
    )
    words_per_weight = cumulative.agg(F.max(fill_level)).first()[0] or 0.0
    target = F.least(F.col("cap"), F.zeroifnull("weight") * words_per_weight)
    return sources.select("source", "source_size", target.alias("target"))


def compute_sampling_rates(
    sizes: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Add ``rate``, ``copies`` and the source's ``source_size`` and ``target`` to each document.

    ``copies`` is the rate rounded down or up, such that a source misses its target by at most half
    of its longest document. Ties in size are broken by a hash of the id, so the result is
    deterministic. A document without words has rate 1 unless its source's target is 0. Empty input
    returns no rows.
    """
    size_counts = checkpoint_step(
        sizes.filter("size > 0").groupBy("source", "size").count()
    )
    tilts = _solve_dual(size_counts, targets, max_copies)
    rate = F.when(F.col("target") > 0, _sampling_rate(max_copies)).otherwise(0.0)
    rates = (
        skew_aware_join(sizes, tilts, ["source"], match_nulls=True)
        .withColumn("rate", rate)
        .drop("tilt")
    )
    return _adjust_rounding_to_target(_round_with_error_diffusion(rates)).select(
        *rates.columns, "copies"
    )


def repeat_documents(
    docs: DataFrame, mix: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the ``columns`` of each document, repeated according to its ``copies`` in ``mix``."""
    unique_docs = deduplicate_by_id(docs, columns).select(
        "doc_id", F.struct(*columns).alias("row")
    )
    sampled = unique_docs.join(
        prepare_for_text_join(mix.filter("copies > 0").select("doc_id", "copies")),
        "doc_id",
    )
    return sampled.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _round_with_error_diffusion(rates: DataFrame) -> DataFrame:
    """Round rates in size order, carrying the error forward so that similar sizes offset it."""
    scaled_rate = F.round(F.col("rate") * RATE_SCALE).cast("long")
    rates = rates.withColumns({"parts": scaled_rate, "draw": F.xxhash64("doc_id")})
    cumulative = _with_preceding_sum(rates, "parts")
    carry_sql = f"pmod(before + {RATE_SCALE // 2}, {RATE_SCALE})"
    copies = F.expr(f"int(({carry_sql} + parts) DIV {RATE_SCALE})")
    return checkpoint_step(cumulative.withColumn("copies", copies).drop("before"))


def _adjust_rounding_to_target(rounded: DataFrame) -> DataFrame:
    """Flip the rounding of a source's smallest documents while that reduces its target error."""
    residuals = rounded.groupBy("source").agg(
        F.expr("max(target) - sum(size * copies) AS lack")
    )
    candidates = skew_aware_join(
        rounded, residuals, ["source"], "inner", match_nulls=True
    ).filter(
        f"size BETWEEN 1 AND 2 * abs(lack) AND sign(parts - copies * {RATE_SCALE}) = sign(lack)"
    )
    adjustments = (
        _with_preceding_sum(candidates, "size")
        .filter("before + size / 2 < abs(lack)")
        .selectExpr("doc_id", "int(sign(lack)) AS change")
    )
    return rounded.join(adjustments, "doc_id", "left").withColumn(
        "copies", F.col("copies") + F.zeroifnull("change")
    )


def _with_preceding_sum(docs: DataFrame, column: str) -> DataFrame:
    """Add ``before``, the exclusive running sum per source in size order. Handles large sources."""
    order_by = ["size", "draw", "doc_id"]
    return with_running(
        docs, ["source"], order_by, always_slice=True, before=running_sum_before(column)
    )


def _solve_dual(
    size_counts: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's ``tilt``. It lies between 0 and log(target / source_size), as size >= 1."""
    tilt_bound = F.zeroifnull(F.log(F.try_divide("target", "source_size")))
    is_capped = F.col("target") >= max_copies * F.col("source_size")
    duals = targets.withColumns(
        {
            "tilt": F.when(is_capped, float(max_copies)).otherwise(0.0),
            "low": F.least(tilt_bound, F.lit(0.0)),
            "high": F.greatest(tilt_bound, F.lit(0.0)),
            "solved": is_capped | (F.col("target") <= 0),
        }
    )
    for _ in range(MAX_NEWTON_STEPS):
        duals = checkpoint_step(_newton_step(size_counts, duals, max_copies))
        if not duals.filter("NOT solved").count():
            return duals.drop("low", "high", "solved")
    raise ArithmeticError(f"The rates did not come within {TOLERANCE} of their targets")


def _newton_step(
    size_counts: DataFrame, duals: DataFrame, max_copies: int
) -> DataFrame:
    """Take one Newton step towards log(words) = log(target), or bisect if it leaves the bracket.

    The dual's gradient is ``words - target``, and its Hessian is diagonal (``curvature``).
    """
    words = F.col("count") * F.col("size") * _sampling_rate(max_copies)
    curvature = F.when(_sampling_rate(max_copies) < max_copies, words * F.col("size"))
    moments = (
        skew_aware_join(
            size_counts,
            duals.filter("NOT solved"),
            ["source"],
            "inner",
            match_nulls=True,
        )
        .groupBy("source")
        .agg(
            _deterministic_sum(words).alias("words"),
            _deterministic_sum(curvature).alias("curvature"),
        )
    )
    tilt = F.col("tilt")
    log_error = F.log(F.try_divide("words", "target"))
    solved = F.col("solved") | F.coalesce(F.abs(log_error) <= TOLERANCE, F.lit(False))
    low = F.when(F.col("words") < F.col("target"), tilt).otherwise(F.col("low"))
    high = F.when(F.col("words") > F.col("target"), tilt).otherwise(F.col("high"))
    newton_tilt = tilt - log_error * F.try_divide("words", "curvature")
    next_tilt = (
        F.when(solved, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    updated = skew_aware_join(duals, moments, ["source"], match_nulls=True)
    updated = updated.withColumns(
        {"tilt": next_tilt, "low": low, "high": high, "solved": solved}
    )
    return updated.drop("words", "curvature")


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(28,6)")).cast("double")
