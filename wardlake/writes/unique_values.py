"""Enforce a unique constraint on a batch of changes as if they were applied sequentially.

A *claim* (``seq``, ``key``, ``value``) is rejected if another key holds its value at that point in
the sequence. A granted claim releases its key's previous value, so claims can depend on each other.

Nearly all values are held or claimed by only one key and cannot conflict. The rest are resolved
iteratively: each round resolves, in parallel, every claim that does not depend on a pending claim,
however many compete for a value. A dependency chain would take one round per claim, so each round
also makes a sequential pass over a bounded number of the earliest pending claims.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import empty, union_all
from wardlake.operators.joins import skew_aware_join
from wardlake.operators.ordered import (
    running_max_before,
    running_min_before,
    with_running,
)
from wardlake.operators.scratch import materialize, release

CLAIMS_PER_WALK = 200_000

MAX_SEQ = 2**63 - 1


def find_rejected_claims(existing: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the ``seq`` of each claim that violates the unique constraint.

    ``existing`` contains each ``key`` with its initial ``value``. A claim for a null value is
    always granted and releases the key's previous value.
    """
    rejected_dfs = [empty(claims.sparkSession, "seq bigint")]
    events = union_all([existing.filter("value IS NOT NULL"), claims])
    conflicting_values = materialize(
        events.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(F.expr("min(key) <> max(key) AS contested"))
        .filter("contested")
    )
    if conflicting_values.isEmpty():
        return rejected_dfs[0]

    events = skew_aware_join(events, conflicting_values, ["value"])
    conflicting_keys = events.filter("contested").select("key").distinct()
    live = materialize(
        skew_aware_join(events, conflicting_keys, ["key"], "left_semi").selectExpr(
            "seq",
            "key",
            "IF(contested, value, NULL) AS value",
            "seq IS NULL OR contested IS NULL AS granted",
        )
    )
    while True:
        results = _round(live)
        rejected_dfs.append(results.filter("NOT granted").select("seq"))
        if results.filter("granted IS NULL").isEmpty():
            return union_all(rejected_dfs)
        remaining = results.filter("granted IS NOT FALSE").fillna({"granted": False})
        live, previous = (
            materialize(live.filter("granted").union(remaining[live.columns])),
            live,
        )
        release(previous)


def _round(live: DataFrame) -> DataFrame:
    """Run one round on pending claims, setting ``granted`` to true, false or null (unresolved)."""
    granted_sql = """CASE
        WHEN holder.next_try >= seq AND holder.key <> key THEN false
        WHEN (holder IS NULL OR holder.key = key OR holder.until < seq)
            AND (rivals_until IS NULL OR rivals_until < seq) THEN true
    END"""
    results = materialize(
        _with_holders(live).withColumn("granted", F.expr(granted_sql))
    )
    if results.filter("granted IS NULL").isEmpty():
        return results
    # ``holder`` does not reflect claims granted in this round, so include them in the pass.
    earliest = (
        results.filter("granted IS NOT FALSE").orderBy("seq").limit(CLAIMS_PER_WALK)
    )
    resolved = materialize(_resolve_earliest_claims(earliest))
    return results.join(resolved, "seq", "left").withColumn(
        "granted", F.coalesce("granted", "is_free")
    )


def _with_holders(live: DataFrame) -> DataFrame:
    """Return pending claims with their value's last confirmed ``holder`` and ``rivals_until``.

    A key holds a granted value at least until its next claim (``next_try``) and at most until its
    next granted claim (``until``). ``rivals_until`` is the maximum ``until`` among earlier pending
    claims for the same value.
    """
    intervals = with_running(
        live.selectExpr("*", "seq IS NULL AS is_stored", "~seq AS backwards"),
        ["key"],
        ["is_stored", "backwards"],
        next_try=running_min_before("seq"),
        until=running_min_before(F.expr("IF(granted, seq, NULL)")),
    )
    intervals = intervals.withColumns(
        {c: F.nvl(c, F.lit(MAX_SEQ)) for c in ("next_try", "until")}
    )
    return with_running(
        intervals.filter("value IS NOT NULL"),
        ["value"],
        ["seq"],
        holder=running_max_before(
            F.expr("IF(granted, struct(seq, key, next_try, until), NULL)")
        ),
        rivals_until=running_max_before(F.expr("IF(granted, NULL, until)")),
    ).filter("NOT granted")


def _resolve_earliest_claims(earliest_claims: DataFrame) -> DataFrame:
    """Resolve claims sequentially in a single partition, returning ``seq`` and ``is_free``."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def get_seq(claim: dict) -> float:
            return -math.inf if claim["seq"] is None else claim["seq"]

        claims = sorted(
            (claim for batch in batches for claim in batch.to_pylist()), key=get_seq
        )
        holder_by_value = {}
        granted_seq_by_key = {}
        results = []
        for claim in claims:
            seq = claim["seq"]
            key = claim["key"]
            value = claim["value"]
            holders = filter(None, [claim["holder"], holder_by_value.get(value)])
            last_holder = max(holders, key=get_seq, default=None)
            results.append(
                last_holder is None
                or last_holder["key"] == key
                or last_holder["until"] < seq
                or granted_seq_by_key.get(last_holder["key"], -math.inf)
                > get_seq(last_holder)
            )
            if results[-1]:
                holder_by_value[value], granted_seq_by_key[key] = claim, seq
        yield pa.record_batch(
            {"seq": [claim["seq"] for claim in claims], "is_free": results}
        )

    input_df = earliest_claims.select(
        "seq", "key", "value", "until", "holder"
    ).coalesce(1)
    return input_df.mapInArrow(resolve_partition, "seq bigint, is_free boolean")
