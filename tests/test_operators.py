"""Test the generic operators against brute-force implementations and under data skew."""

import random
import statistics
import time
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, sort_rows, rows
from wardlake.operators.frames import create_local_df
from wardlake.operators.graph import connected_components, hop_distances, page_rank
from wardlake.operators.joins import (
    skew_aware_join,
    deduplicate_against_history,
    rows_at_maximum,
)
from wardlake.operators.ordered import (
    exact_medians,
    running_max_before,
    running_min_before,
    running_sum_before,
    with_rank,
    with_running,
)
from wardlake.operators.periods import merge_periods, with_overlap_join_spans
from wardlake.operators.scratch import materialize
from wardlake.session import session_settings

HOT_KEY_ROWS = 600_000


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_size(request):
    if request.param == "sliced groups":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame (half its rows share a key) in a session that treats it as large."""
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with session_settings(spark, skew_conf):
        ids_df = spark.range(0, HOT_KEY_ROWS, 1, 16)
        yield ids_df.selectExpr("id", "IF(id % 2 = 0, 0, id % 5001) AS key")


def max_task_share(df, column: str) -> float:
    """Return the fraction of rows processed by the largest task when computing ``column``."""
    task_stats = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(column)).collect()
    )
    return max(task[1] for task in task_stats) / HOT_KEY_ROWS


def make_readings(count: int) -> list[tuple]:
    rng = random.Random(3)
    keys = [1, 1, 1, None, 2, 3]
    values = [None, *range(-20, 20)]
    positions = rng.sample(range(-(10**12), 10**12), count)
    return [(rng.choice(keys), pos, rng.choice(values)) for pos in positions] + [
        (4, 0, 7)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_running_aggregates(spark, either_size):
    data = make_readings(500)
    expected = []
    for key, pos, value in data:
        preceding = [v for k, p, v in data if k == key and p < pos and v is not None]
        min_max = min(preceding, default=None), max(preceding, default=None)
        expected.append((key, pos, value, sum(preceding), *min_max))
    result_df = with_running(
        create_local_df(spark, data, "key int, place bigint, value int").repartition(5),
        ["key"],
        ["place"],
        total=running_sum_before("value"),
        lowest=running_min_before("value"),
        highest=running_max_before("value"),
    )
    assert rows(result_df) == sort_rows(expected)


def test_tied_values_get_same_rank(spark, either_size):
    data = [row for row in make_readings(200) if row[2] is not None]
    expected = [(*r, 1 + sum(k == r[0] and v > r[2] for k, _, v in data)) for r in data]
    df = create_local_df(spark, data, "key int, place bigint, value int")
    assert rows(with_rank(df, ["key"], "value", "rank")) == sort_rows(expected)


def test_exact_medians(spark, either_size):
    groups = {
        1: [5],
        2: [1, 9],
        3: [1, 1, 2, 7],
        4: [3, 3, 3, 8],
        None: [*range(301), 4, 4],
    }
    data = [(key, float(value)) for key, values in groups.items() for value in values]
    counts_df = (
        create_local_df(spark, data, "key int, value double")
        .groupBy("key", "value")
        .count()
    )
    medians = dict(exact_medians(counts_df, ["key"], "value", "count").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_running_total_distributes_hot_key_across_tasks(hot_rows):
    numbered_df = with_running(
        hot_rows, ["key"], ["id"], earlier=running_sum_before(F.lit(1))
    )
    assert (
        numbered_df.filter("key = 0").agg(F.max("earlier")).first()[0]
        >= HOT_KEY_ROWS / 2 - 1
    )
    assert max_task_share(numbered_df, "earlier") < 0.15


def test_running_total_plans_quickly_with_many_shuffle_partitions(spark, as_if_large):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        ids_df = spark.range(100).selectExpr("id", "id % 2 AS key")
        totals_df = with_running(
            ids_df, ["key"], ["id"], earlier=running_sum_before("id")
        )
        start_time = time.monotonic()
        totals_df.explain()
        assert time.monotonic() - start_time < 20


def test_skew_aware_join_splits_hot_key_unlike_plain_join(hot_rows):
    summary_df = hot_rows.groupBy("key").agg(F.min("id").alias("first"))
    plain_join_df = hot_rows.join(summary_df, "key", "left")
    assert max_task_share(plain_join_df.selectExpr("id + first AS x"), "x") > 0.5
    skew_join_df = skew_aware_join(hot_rows, summary_df, ["key"])
    assert max_task_share(skew_join_df.selectExpr("id + first AS x"), "x") < 0.15


def test_rows_at_maximum_keeps_ties_and_skips_nulls(spark):
    data = [(1, 5, "a"), (1, 5, "b"), (1, 4, "c"), (2, None, "d"), (None, 9, "e")]
    df = create_local_df(spark, data, "key int, at int, name string")
    assert rows(rows_at_maximum(df, "key", "at"), "name") == [("a",), ("b",)]


def test_deduplicate_against_history_pushes_down_key_range_filter(spark):
    history_df = materialize(spark.range(1000))
    incoming_df = create_local_df(spark, [(998,), (1001,), (1001,)], "id bigint")
    new_df = deduplicate_against_history(incoming_df, history_df, "id")
    assert rows(new_df) == [(1001,)]
    assert (
        "GreaterThanOrEqual(id,998)"
        in new_df._jdf.queryExecution().executedPlan().toString()
    )


def test_merged_periods_are_disjoint_and_cover_the_same_days(spark):
    def expand_to_days(periods):
        return sorted(
            (k, a + timedelta(n))
            for k, a, b in periods
            for n in range((b - a).days + 1)
        )

    rng = random.Random(5)
    starts = [date(2025, 1, 1) + timedelta(rng.randrange(200)) for _ in range(80)]
    periods = [
        (rng.randrange(3), s, s + timedelta(rng.choice([0, 1, 3, 30]))) for s in starts
    ]
    df = create_local_df(spark, periods, "key int, first_day date, last_day date")
    assert expand_to_days(rows(merge_periods(df, ["key"]))) == sorted(
        set(expand_to_days(periods))
    )


@pytest.mark.parametrize("block_edges", [0, 50, 1000])
def test_connected_components_on_chain_star_and_pair(spark, monkeypatch, block_edges):
    monkeypatch.setattr("wardlake.operators.graph.BLOCK_EDGES", block_edges)
    chain = random.Random(7).sample(range(1000, 2000), 400)
    star = range(5000, 5300)
    edges = [
        *zip(chain, chain[1:]),
        *((5299, n) for n in star),
        (-2, -1),
        (-1, -2),
        (7, 7),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    groups = [chain, star, [-2, -1]]
    assert rows(components_df) == sorted((n, min(g), len(g)) for g in groups for n in g)


@pytest.mark.parametrize("block_edges", [2, 100])
def test_hop_distances_on_cycle_graph(spark, monkeypatch, block_edges):
    monkeypatch.setattr("wardlake.operators.graph.BLOCK_EDGES", block_edges)
    edges = [(n, (n + 1) % 9, n // 7) for n in range(9)]
    cycle_df = create_local_df(spark, edges, "a int, b int, place int")
    distances_df = hop_distances(
        create_local_df(spark, [(0,), (0,)], "node int"), cycle_df
    )
    assert rows(distances_df) == [(n, min(n, 9 - n)) for n in range(9)]


def test_hop_distances_traverses_multi_place_chain_in_one_pass_with_many_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr("wardlake.operators.graph.BLOCK_EDGES", 1000)
    chain_df = spark.range(200).selectExpr("id AS a", "id + 1 AS b", "id AS place")
    pairs_df = spark.range(1000, 13_000, 2).selectExpr(
        "id AS a", "id + 1 AS b", "id AS place"
    )
    sources_df = pairs_df.select("a").union(spark.range(1)).toDF("node")
    original_apply = GroupedData.applyInArrow
    with patch.object(
        GroupedData, "applyInArrow", autospec=True, side_effect=original_apply
    ) as apply_spy:
        distances = rows(hop_distances(sources_df, chain_df.union(pairs_df)))
    assert distances[:201] == [(n, n) for n in range(201)] and len(distances) == 12_201
    assert apply_spy.call_count == 1


def test_span_join_matches_exactly_the_overlapping_periods(spark):
    rng = random.Random(2)
    starts = [date(1970, 1, 1) + timedelta(rng.randint(-150, 150)) for _ in range(150)]
    lengths = [timedelta(days) for days in (0, 1, 6, 64)]
    periods = [(1, n, day, day + rng.choice(lengths)) for n, day in enumerate(starts)]
    periods_df = create_local_df(
        spark, periods, "room int, owner int, first_day date, last_day date"
    )
    spans_df = with_overlap_join_spans(periods_df, "room", "owner")
    start_spans_df = spans_df.filter("NOT covers").selectExpr("span", "owner AS other")
    matched_df = (
        spans_df.filter("covers").join(start_spans_df, "span").filter("owner <> other")
    )
    assert rows(
        matched_df.selectExpr(
            "least(owner, other)", "greatest(owner, other)"
        ).distinct()
    ) == [
        (a[1], b[1])
        for a, b in combinations(periods, 2)
        if a[2] <= b[3] and b[2] <= a[3]
    ]


def test_span_count_stays_bounded_for_many_open_periods(spark):
    periods_df = spark.range(2000).selectExpr(
        "1 AS room",
        "id",
        "DATE '2025-07-01' AS last_day",
        "last_day - int(id) AS first_day",
    )
    assert with_overlap_join_spans(periods_df, "room", "id").count() < 20 * 2000


def reference_page_rank(
    nodes: list, edges: list[tuple], damping: float = 0.85
) -> list[tuple]:
    """Compute exact PageRank scores by solving the linear system."""
    weights = defaultdict(
        float, {(source, target): weight for source, target, weight in edges}
    )
    transitions = np.array(
        [[weights[source, target] for target in nodes] for source in nodes]
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions = transitions / transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return list(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transitions.T, teleport
            ).tolist(),
        )
    )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([], id="no edges"),
        pytest.param(
            [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 1), (2, 3, 1)], id="sinks"
        ),
        pytest.param([(0, 1, 1), (1, 0, 1), (2, 0, 5), (3, 2, 1)], id="closed cycle"),
    ],
)
def test_page_rank(spark, edges, either_size):
    edges_df = create_local_df(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    scores_df = page_rank(spark.range(5).toDF("node"), edges_df)
    assert_same_rows(rows(scores_df), reference_page_rank(list(range(5)), edges))
