import math
import random
from collections import defaultdict

import pytest

from tests.compare import rows
from tests.llm.texts import make_documents, make_edge_case_documents
from wardlake.llm.mixing import repeat_documents
from wardlake.llm.queries import build_weighted_mix

SOURCES = ["B", "a", "b", "c", "silent", "é", None]


def reference_targets(totals: dict) -> dict:
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(SOURCES)}
    targets, budget = {}, 1.5 * sum(totals.values())
    while True:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * totals[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * totals[source]
            budget -= targets[source]
            del weights[source]


def rates_by_bisection(sizes: list[int], target: float) -> list[float]:
    low, high = -1.0, 1.0
    for _ in range(60):
        tilt = (low + high) / 2
        rates = [math.exp(min(tilt * size, math.log(2))) for size in sizes]
        total_words = sum(rate * size for rate, size in zip(rates, sizes))
        low, high = (tilt, high) if total_words < target else (low, tilt)
    return rates if target else [0] * len(sizes)


def test_sampling_rates_follow_capped_exponential_tilt_and_meet_targets(
    spark, as_if_large
):
    rng = random.Random(6)
    sources = rng.choices(SOURCES, [1, 2, 6, 2, 1, 2, 6], k=900) + ["b"]
    sizes = [
        int(rng.lognormvariate(4, 1)) * (source != "silent") for source in sources[:-1]
    ]
    docs = make_documents(
        spark, ["w " * n or None for n in [*sizes, 20_000]], sources.__getitem__
    )
    mix_df = build_weighted_mix(docs)

    by_source = defaultdict(list)
    for row in mix_df.collect():
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == 901
    totals = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    targets = reference_targets(totals)
    assert (
        targets["b"] < totals["b"] and totals[None] < targets[None] <= 2 * totals[None]
    )
    for source, group in by_source.items():
        target = targets[source]
        assert {row.source_size for row in group} == {totals[source]}
        assert group[0].target == pytest.approx(target)
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            target, rel=1e-4
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in group
            if row.size and 0 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        expected_rates = rates_by_bisection([row.size for row in group], target)
        assert [row.rate for row in group] == pytest.approx(expected_rates, abs=1e-3)
        assert all(abs(row.copies - row.rate) < 1 and row.copies <= 2 for row in group)
        rounding_error = sum(row.copies * row.size for row in group) - target
        assert abs(rounding_error) <= max(row.size for row in group) / 2
    assert rows(build_weighted_mix(docs.repartition(5))) == rows(mix_df)


def test_edge_case_rows_are_deduplicated_by_id(spark):
    docs = make_edge_case_documents(spark)
    mix_df = build_weighted_mix(docs)
    assert rows(mix_df, "doc_id", "size", "target") == [
        (1, 60, 180),
        (2, 60, 180),
        (3, 0, 0),
    ]
    assert (
        rows(repeat_documents(docs, mix_df, ["source", "copies"]))
        == [("web", "clash")] * 3
    )


def test_empty_input(spark):
    assert rows(build_weighted_mix(make_documents(spark, []))) == []
