"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to truncate lineage and released once the next one is written.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.scratch import (
    promote_to_outer_scope,
    materialize,
    release,
    scratch_scope,
)

# Maximum number of edges to process locally in a single task.
BLOCK_EDGES = 100_000

RANK_STEPS_PER_PASS = 6
MAX_RANK_PASSES = 500

# Broadcast up to this many scores (16 bytes each). Above the threshold, scores are shuffled to
# join the edges, which are partitioned by source only once.
MAX_BROADCAST_SCORES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in edges (``a``, ``b``) with its ``component`` (min node) and ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled as its
    neighbour with the lowest hash. The graph shrinks by a constant factor per pass, so even a
    long chain needs only a logarithmic number of progressively cheaper passes. The first pass
    compares node IDs instead of hashes, so a star of any size centred on its lowest node collapses
    immediately. Once the edges fit in one block, a single task finishes with union-find.
    """
    edges = materialize(edges.filter("a <> b").select("a", "b"))
    label_maps = []
    while edges.count() > BLOCK_EDGES:
        priority = f"xxhash64({len(label_maps)}, other)" if label_maps else "other"
        label_sql = f"min_by(other, {priority}) AS label"
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        label_map = materialize(adjacency.groupBy("node").agg(F.expr(label_sql)))
        label_maps.append(label_map)
        contracted = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", label_map), "b", label_map)
        )
        edges, previous_edges = materialize(contracted), edges
        release(previous_edges)

    labels = _label_final_block(edges)
    for label_map in reversed(label_maps):
        labels = _relabel_nodes(label_map, "label", labels)
    labels = materialize(labels)
    release(edges, *label_maps)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_aware_join(labels, components, ["label"], "inner").drop("label")


@scratch_scope()
def hop_distances(
    sources: DataFrame, edges: DataFrame, directed: bool = False
) -> DataFrame:
    """Return the minimum ``hops`` from any source to each ``node`` reachable via (``a``, ``b``).

    Components without a source are dropped, and the rest are partitioned into blocks of bounded
    size. A component that fits in one block takes a single pass; larger ones are partitioned by
    ``place``. Each pass reads only blocks containing a node whose distance just improved, runs a
    full shortest-path search within each block, and writes only the improved distances.
    """

    def search_block(block_table: pa.Table) -> pa.Table:
        neighbours = defaultdict(list)
        for a, b in zip(
            *(block_table[endpoint].drop_null().to_pylist() for endpoint in "ab")
        ):
            neighbours[a].append(b)
        queue = sorted(
            zip(*(block_table[c].drop_null().to_pylist() for c in ("hops", "node")))
        )
        min_hops = {}
        while queue:
            hops, node = heappop(queue)
            min_hops.setdefault(node, hops)
            for neighbour in neighbours.pop(node, ()):
                heappush(queue, (hops + 1, neighbour))
        return pa.table(
            {
                "node": pa.array(min_hops.keys(), block_table["node"].type),
                "hops": pa.array(min_hops.values(), pa.int32()),
                "improved_in": pa.repeat(block_table["block"][0], len(min_hops)),
            }
        )

    if not directed:
        edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", "place")
    edges = _partition_into_blocks(edges, sources)
    node_blocks = materialize(edges.selectExpr("block", "a AS node").distinct())
    distances = frontier = sources.distinct().selectExpr(
        "node", "0 AS hops", "-1L AS improved_in"
    )
    while True:
        seeds = materialize(
            node_blocks.join(frontier, "node").filter("block <> improved_in")
        )
        active_blocks = [
            block for (block,) in seeds.select("block").distinct().collect()
        ]
        if not active_blocks:
            return promote_to_outer_scope(
                materialize(distances.groupBy("node").agg(F.min("hops").alias("hops")))
            )
        by_block = union_all(
            [edges.filter(F.col("block").isin(active_blocks)), seeds]
        ).groupBy("block")
        candidates = by_block.applyInArrow(search_block, frontier.schema.toNullable())
        shortest = candidates.groupBy("node").agg(
            F.expr("min(struct(hops, improved_in)) AS way")
        )
        improved = skew_aware_join(
            shortest, distances, ["node"], "left_anti", where="hops <= way.hops"
        )
        frontier = materialize(improved.select("node", "way.*"))
        distances = distances.union(frontier)
        release(seeds)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over edges (``source``, ``target``, ``weight``).

    Sink nodes (no outgoing edges) distribute their score uniformly. Each pass runs several steps
    as one Spark plan. Passes repeat until the total absolute score change in the last step is
    below ``tolerance``.
    """
    stored_links = materialize(_build_rank_links(nodes, edges))
    scores = materialize(
        stored_links.filter("sink IS NOT NULL").selectExpr(
            "source AS node", "1D AS score", "0D AS previous", "sink AS is_sink"
        )
    )
    links = stored_links
    broadcast_scores = scores.count() <= MAX_BROADCAST_SCORES
    if not broadcast_scores:
        num_partitions = int(
            stored_links.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        links = (
            stored_links.repartition(num_partitions, "source")
            .sortWithinPartitions("source")
            .persist()
        )
    try:
        return _iterate_page_rank(links, scores, damping, tolerance, broadcast_scores)
    finally:
        links.unpersist()
        release(stored_links)


def _iterate_page_rank(
    links: DataFrame,
    scores: DataFrame,
    damping: float,
    tolerance: float,
    broadcast_scores: bool,
) -> DataFrame:
    base_score = 1.0
    for _ in range(MAX_RANK_PASSES):
        num_nodes, num_sinks, total_mass, sink_mass, l1_delta = scores.selectExpr(
            "count(*)",
            "count_if(is_sink)",
            "sum(score)",
            "sum(IF(is_sink, score, 0))",
            "sum(abs(score - previous))",
        ).first()
        if not num_nodes or l1_delta < tolerance * total_mass:
            return scores.select("node", (F.col("score") / total_mass).alias("score"))

        # The uniform base score only scales the scores, so any value gives the same result.
        # Replacing exactly the mass that non-sink nodes lose to damping and sinks converges fastest.
        if num_sinks < num_nodes:
            lost_mass = (
                (1 - damping) * (total_mass - sink_mass)
                + sink_mass
                - base_score * num_sinks
            )
            base_score = lost_mass / (num_nodes - num_sinks)
        previous_scores = scores
        for _ in range(RANK_STEPS_PER_PASS):
            if broadcast_scores:
                scores = F.broadcast(scores)
            scores = _rank_step(links, scores, damping, base_score)
        scores = materialize(scores)
        release(previous_scores)
    raise ArithmeticError(f"PageRank did not settle within {tolerance}")


def _label_final_block(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a component ``label``. The edges must fit in a single task."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parents[find_root(a)] = find_root(b)
        if parents:
            columns = {
                "node": list(parents),
                "label": [find_root(node) for node in parents],
            }
            yield pa.record_batch(
                {c: pa.array(v, batch["a"].type) for c, v in columns.items()}
            )

    schema = edges.selectExpr("a AS node", "a AS label").schema
    return edges.coalesce(1).mapInArrow(union_find, schema)


def _partition_into_blocks(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Partition the components that contain a source into blocks.

    Small components stay whole, large ones are split by place, and large places are salted by edge.
    """
    stored_edges = materialize(edges)
    components = connected_components(_deduplicate_edges(stored_edges)).select(
        "node", "component"
    )
    source_components = components.join(sources, "node").select("component").distinct()
    member_nodes = skew_aware_join(
        components, source_components, ["component"], "left_semi"
    )
    reachable = skew_aware_join(stored_edges, member_nodes, {"a": "node"}, "inner")

    edge_counts = reachable.groupBy("component", "place").count()
    size_flags = edge_counts.groupBy("component").agg(
        F.expr(f"sum(count) > {BLOCK_EDGES} AS large")
    )
    salt_counts = skew_aware_join(
        edge_counts, size_flags.filter("large"), ["component"], "left_semi"
    ).selectExpr("component", "place", f"count DIV {BLOCK_EDGES} + 1 AS spread")
    min_blocks = stored_edges.count() // BLOCK_EDGES + 1
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_sql = f"""IF(
        spread IS NULL,
        {min_blocks} + pmod(xxhash64(component), {max(min_blocks, num_partitions)}),
        pmod(xxhash64(place, pmod(xxhash64(a, b), spread)), {min_blocks})
    ) AS block"""
    block_edges = skew_aware_join(
        reachable, salt_counts, ["component", "place"]
    ).selectExpr("a", "b", block_sql)
    return materialize(block_edges.repartition("block").sortWithinPartitions("block"))


def _build_rank_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return edges with their normalized weight (``share``), plus a zero-weight self-loop per node.

    Self-loops keep nodes without incoming edges in each step's result and carry the ``sink`` flag.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    weighted_edges = skew_aware_join(edges, out_weights, ["source"], "inner")
    self_loops = nodes.selectExpr("node AS source", "node AS target").join(
        out_weights, "source", "left"
    )
    return union_all(
        [
            weighted_edges.selectExpr("source", "target", "weight / outgoing AS share"),
            self_loops.selectExpr(
                "source", "target", "0D AS share", "outgoing IS NULL AS sink"
            ),
        ]
    )


def _rank_step(
    links: DataFrame, scores: DataFrame, damping: float, base_score: float
) -> DataFrame:
    contributions = skew_aware_join(
        links, scores.select("node", "score"), {"source": "node"}
    )
    return contributions.groupBy(F.expr("target AS node")).agg(
        F.expr(f"{base_score!r}D + {damping!r}D * sum(share * score) AS score"),
        F.expr("max(IF(sink IS NULL, NULL, score)) AS previous"),
        F.expr("max(sink) AS is_sink"),
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    new_labels = label_map.selectExpr(f"node AS {column}", "label AS new_name")
    joined = df.join(new_labels, column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")
