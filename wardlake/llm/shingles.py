"""Word shingling, and grouping of the shingles that each document shares with others.

A shingle that occurs in only one document can never be in an intersection, so it is only counted.
Shingles that occur in exactly the same documents always appear together, so they are merged into
one *group* weighted by its shingle count. A long passage shared by two documents thus reduces to a
single value, and every intersection keeps its exact size.

Shingles and groups are identified by 64-bit hashes. A shingle's hash determines its bucket, within
which 48 of its bits identify it. For two 10,000-word documents in a gigabyte of text, the
probability that their intersection size is off by one is about 2 in 10**9, and it decreases as the
corpus grows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    HashIndex,
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    mix64,
    parent_indices,
    positions_in_list,
    slice_by_bytes,
    find_run_bounds,
    segment_sums,
)
from wardlake.llm.corpus import group_by_bucket, count_rows_and_bytes
from wardlake.llm.routing import bucket_spans_per_hop, relay_buckets
from wardlake.llm.words import Words

# Target bytes of text per bucket, which yields about a million shingles.
BUCKET_TEXT_BYTES = 6 << 20

# A shingle is common if it occurs in at least COMMON_IN_SAMPLE documents of a 1-in-SAMPLE_ONE_IN
# sample. Common shingles are spread across buckets to avoid skew. This only affects load balancing.
SAMPLE_ONE_IN = 256
COMMON_IN_SAMPLE = 32

# Caps the list of common shingles that is sent to every task, at eight bytes each.
MAX_COMMON_SHINGLES = 500_000

_COMMON_FREQUENCY_BASE = 1 << 60

# A posting is a six-byte value plus a document ID, stored as a ``width``-byte offset from ``base``.
# In rows sent to a relay (see ``routing``), ``onward`` is its bucket within the relay's region.
_POSTINGS_SCHEMA = """bucket long, base long, width long, offsets binary, values binary, onward binary,
    are_sizes boolean"""
_TRUNCATED_HASH_DTYPE = np.dtype([("dropped", "V2"), ("sent", "V6")])
_DROPPED_BITS = 16


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``size``-word shingle hashes, and the text index of each hash.

    Texts are ASCII-lowercased first. A text with fewer words yields a single shingle of all of them.
    """
    shingles, text_indices = [], []
    for chunk in slice_by_bytes(texts):
        words = Words.of(pc.ascii_lower(texts[chunk]))
        counts = np.diff(words.bounds)
        bounds = lengths_to_bounds(np.maximum(counts - size + 1, counts > 0))
        local_idx = parent_indices(bounds)
        hashes = words.ngrams(size)[words.bounds[local_idx] + positions_in_list(bounds)]
        for start, end in pairwise(bounds):
            hashes[start:end].sort()
        distinct = find_run_bounds(hashes, local_idx)[:-1]
        shingles.append(hashes[distinct])
        text_indices.append(local_idx[distinct] + chunk.start)
    return np.concatenate(shingles), np.concatenate(text_indices)


def group_shared_shingles(docs: DataFrame, size: int) -> DataFrame:
    """Return each document's shared shingle groups as (``name``, ``weight``) rows.

    A row with a null ``name`` holds the size of the document's shingle set. ``spread`` orders the
    groups from rare to common, consistently across documents.
    """
    common_shingles = _find_common_shingles(docs, size)
    num_buckets = max(1, math.ceil(count_rows_and_bytes(docs)[1] / BUCKET_TEXT_BYTES))
    spans = bucket_spans_per_hop(num_buckets)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(common_shingles)
        pack = partial(
            _pack_postings, span=spans[0], sender=TaskContext.get().partitionId()
        )
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], BUCKET_TEXT_BYTES):
                doc_ids = batch["doc_id"][chunk].to_numpy()
                shingles, doc_idx = shingle_sets(batch["text"][chunk], size)
                doc_hashes = mix64(doc_ids)
                routing_keys = shingles.copy()
                common_idx, _ = index.find(_truncate_hashes(shingles))
                routing_keys[common_idx] = doc_hashes[doc_idx[common_idx]]
                yield pack(
                    routing_keys % num_buckets,
                    doc_ids[doc_idx],
                    shingles,
                    are_sizes=False,
                )
                sizes = np.bincount(doc_idx, minlength=len(doc_ids)) << _DROPPED_BITS
                yield pack(doc_hashes % num_buckets, doc_ids, sizes, are_sizes=True)

    def assign_group_ids(bucket: pa.Table) -> pa.Table:
        doc_ids, shingles = _unpack_postings(
            bucket.filter(pc.invert(bucket["are_sizes"]))
        )
        order = np.argsort(shingles)
        doc_ids = doc_ids[order]
        shingles = shingles[order]
        runs = find_run_bounds(shingles)
        shingles = shingles[runs[:-1]].view(np.uint64)
        counts = np.diff(runs)
        group_ids = mix64(segment_sums(mix64(doc_ids), runs)) + counts.view(np.uint64)
        doc_freqs = counts.copy()
        common_idx, rank = HashIndex(common_shingles).find(shingles)
        group_ids[common_idx], doc_freqs[common_idx] = (
            shingles[common_idx],
            _COMMON_FREQUENCY_BASE - rank,
        )

        is_shared = np.repeat(doc_freqs > 1, counts)
        shingle_idx = parent_indices(runs)[is_shared]
        size_doc_ids, sizes = _unpack_postings(bucket.filter(bucket["are_sizes"]))
        nulls = pa.nulls(len(size_doc_ids), pa.int64())
        columns = {
            "doc_id": [doc_ids[is_shared], size_doc_ids],
            "spread": [pa.array(doc_freqs[shingle_idx]), nulls],
            "name": [pa.array(group_ids[shingle_idx].view(np.int64)), nulls],
            "weight": [np.ones(len(shingle_idx), np.int64), sizes >> _DROPPED_BITS],
        }
        return pa.table(
            {name: pa.chunked_array(chunks) for name, chunks in columns.items()}
        )

    postings = docs.mapInArrow(emit_postings, _POSTINGS_SCHEMA)
    for span, next_span in pairwise(spans):
        by_relay = group_by_bucket(postings, "bucket", num_buckets)
        postings = by_relay.applyInArrow(
            _make_forwarder(span, next_span), _POSTINGS_SCHEMA
        )
    return (
        group_by_bucket(postings, "bucket", num_buckets)
        .applyInArrow(
            assign_group_ids, "doc_id long, spread long, name long, weight long"
        )
        .repartition("doc_id")
        .groupBy("doc_id", "spread", "name")
        .agg(F.sum("weight").alias("weight"))
    )


def _find_common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Return the truncated hashes of common shingles in a document sample, most frequent first."""

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                shingles, _ = shingle_sets(batch["text"][chunk], size)
                yield pa.record_batch(
                    {"shingle": _truncate_hashes(shingles).view(np.int64)}
                )

    shingle_counts = (
        docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_ONE_IN)) == 0)
        .mapInArrow(emit_shingles, "shingle long")
        .groupBy("shingle")
        .count()
        .filter(F.col("count") >= COMMON_IN_SAMPLE)
        .orderBy(F.desc("count"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
    )
    return shingle_counts.toArrow()["shingle"].to_numpy().view(np.uint64)


def _truncate_hashes(shingles: np.ndarray) -> np.ndarray:
    return shingles >> _DROPPED_BITS << _DROPPED_BITS


def _make_forwarder(span: int, next_span: int) -> Callable[[pa.Table], pa.Table]:
    """Build a relay that repacks a ``span``-bucket region's postings into ``next_span`` regions."""

    def forward(rows: pa.Table) -> pa.Table:
        relay, batches = rows["bucket"][0].as_py(), []
        pack = partial(_pack_postings, span=next_span, sender=relay)
        for are_sizes in (False, True):
            postings = rows.filter(pc.equal(rows["are_sizes"], are_sizes)).sort_by(
                "width"
            )
            bucket_offsets = flatten_bytes(postings["onward"])[0].view(
                np.min_scalar_type(span - 1)
            )
            buckets = relay - relay % span + bucket_offsets.astype(np.int64)
            batches.append(
                pack(buckets, *_unpack_postings(postings), are_sizes=are_sizes)
            )
        return pa.Table.from_batches(batches)

    return forward


def _pack_postings(
    buckets: np.ndarray,
    doc_ids: np.ndarray,
    values: np.ndarray,
    *,
    span: int,
    sender: int,
    are_sizes: bool,
) -> pa.RecordBatch:
    """Pack postings into one row per region of ``span`` buckets.

    This is far cheaper to shuffle than one row per posting.
    """
    sort_keys = np.sort(buckets.view(np.int64) // span << 32 | np.arange(len(buckets)))
    regions = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    runs = find_run_bounds(regions)
    bucket_offsets = pa.nulls(len(runs) - 1, pa.binary())
    if span > 1:
        bucket_offsets = to_binary_array(
            (buckets[order] % span).astype(np.min_scalar_type(span - 1)), runs
        )
    base = doc_ids.min(initial=np.iinfo(np.int64).max)
    offsets = (doc_ids - base).view(np.uint64)
    offsets = offsets.astype(np.min_scalar_type(offsets.max(initial=0)))
    return pa.record_batch(
        {
            "bucket": relay_buckets(regions[runs[:-1]], span, sender),
            "base": np.full(len(runs) - 1, base),
            "width": np.full(len(runs) - 1, offsets.itemsize),
            "offsets": to_binary_array(offsets[order], runs),
            "values": to_binary_array(
                values.view(_TRUNCATED_HASH_DTYPE)["sent"][order], runs
            ),
            "onward": bucket_offsets,
            "are_sizes": np.full(len(runs) - 1, are_sizes),
        }
    )


def _unpack_postings(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode a bucket's packed rows into document IDs and values."""
    postings = postings.sort_by("width")
    value_bytes, bounds = flatten_bytes(postings["values"])
    values = np.zeros(
        len(value_bytes) // _TRUNCATED_HASH_DTYPE["sent"].itemsize,
        _TRUNCATED_HASH_DTYPE,
    )
    values["sent"] = value_bytes.view(_TRUNCATED_HASH_DTYPE["sent"])
    offsets = [
        flatten_bytes(postings["offsets"].filter(pc.equal(postings["width"], n)))[
            0
        ].view(f"<u{n}")
        for n in (1, 2, 4, 8)
    ]
    bases = np.repeat(
        postings["base"].to_numpy(),
        np.diff(bounds) // _TRUNCATED_HASH_DTYPE["sent"].itemsize,
    )
    return bases + np.concatenate(offsets).view(np.int64), values.view(np.int64)
