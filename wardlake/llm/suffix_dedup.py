"""Remove passages that occur in an earlier document, using a distributed suffix sort.

Sampled splitters range-partition all suffixes (see ``suffixes``) into equally sized buckets. Each
bucket is sorted by multikey quicksort, and a suffix is a duplicate if an equal neighbour belongs
to an earlier document. The document id is part of the sort key, so a passage shared by a third of
the corpus is spread over many buckets. Each bucket therefore also compares its suffixes with the
last suffix of the previous bucket, which is its splitter.

The splitters are stored in a DataFrame. A task receives only those that separate the regions it
routes to (see ``routing``), so neither the bucket size nor the per-task splitter list grows with
the corpus.

The sort goes only as deep as needed to find ties. Whole snippets are sorted first, and only those
that match another on the bytes common to their windows are expanded into single windows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wardlake.llm.arrays import to_binary_array, flatten_bytes, find_run_bounds
from wardlake.llm.corpus import (
    group_by_bucket,
    checkpoint_step,
    deduplicate_by_id,
    text_or_empty,
)
from wardlake.llm.routing import bucket_spans_per_hop, relay_buckets
from wardlake.llm.suffixes import SnippetCodec, multikey_ranks
from wardlake.operators.frames import union_all
from wardlake.operators.ordered import running_sum_before, with_running

SAMPLES_PER_BUCKET = 64

# Snippets are extracted in chunks that fit the CPU cache, and shuffled in larger batches.
CHUNK_BYTES = 1 << 16
SHUFFLE_BATCH_BYTES = 1 << 22

# Single windows take 20x the memory, so only about this many snippets are expanded at once.
SNIPPET_BATCH_SIZE = 8192

_PAYLOAD_SCHEMA = "bucket long, parcel binary"


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, bucket_bytes: int = 3 << 20
) -> DataFrame:
    """Remove every ``length``-byte window that also occurs in a document with a lower id.

    Takes ``doc_id`` and UTF-8 ``text``, and returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal
    removed ranges, ``start`` to ``end`` exclusive) and ``kept`` (the remaining bytes). A span can
    begin or end inside a character. Each bucket sorts the suffixes of ``bucket_bytes`` of text.

    Matches are computed on the original input and never cross document boundaries; repeats within
    one document are kept. Null text is treated as empty, and texts are never truncated. Rows with
    a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty input
    gives empty output.
    """
    texts = deduplicate_by_id(docs).select(
        "doc_id", text_or_empty().cast("binary").alias("text")
    )
    spans = checkpoint_step(
        _merge_ranges(_find_repeated_ranges(texts, SnippetCodec(length), bucket_bytes))
    )
    kept_segments_sql = """zip_with(array(0) || spans.end, spans.start || array(length(text)),
        (low, high) -> string(substring(text, low + 1, high - low)))"""
    return (
        texts.join(spans, "doc_id", "left")
        .withColumn("spans", F.expr("coalesce(spans, array())"))
        .selectExpr(
            "doc_id",
            "bigint(length(text)) AS n_bytes",
            "spans",
            f"binary(concat_ws('', {kept_segments_sql})) AS kept",
        )
    )


def _find_repeated_ranges(
    texts: DataFrame, form: SnippetCodec, bucket_bytes: int
) -> DataFrame:
    """Return the byte ranges (``doc_id``, ``start``, ``end``) covered by repeated windows."""
    splitters = checkpoint_step(_sample_splitters(texts, form, bucket_bytes))
    num_buckets = splitters.count() + 1
    hop_spans = bucket_spans_per_hop(num_buckets)

    def group_with_splitters(
        payloads: DataFrame, bucket_splitters: DataFrame
    ) -> GroupedData:
        return group_by_bucket(
            union_all([payloads, bucket_splitters]), "bucket", num_buckets
        )

    def sort_bucket(table: pa.Table) -> pa.Table:
        snippets = form.joined(_unpack_payloads(table, form))
        return pa.concat_tables(
            _covered_byte_ranges(repeats, form)
            for repeats in _find_repeats(snippets, form)
        )

    payloads = _route_first_hop(texts, form, splitters, hop_spans[0])
    for span, next_span in pairwise(hop_spans):
        by_relay = group_with_splitters(
            payloads, _splitters_by_relay(splitters, num_buckets, span, next_span)
        )
        payloads = by_relay.applyInArrow(
            _make_forwarder(form, span, next_span), _PAYLOAD_SCHEMA
        )
    by_bucket = group_with_splitters(
        payloads, splitters.selectExpr("bucket", "array(window) AS splitters")
    )
    return by_bucket.applyInArrow(sort_bucket, "doc_id long, start int, end int")


def _route_first_hop(
    texts: DataFrame, form: SnippetCodec, splitters: DataFrame, span: int
) -> DataFrame:
    """Build the first hop's payloads, collecting only its splitters (< ``routing.FAN_OUT``)."""
    hop_splitters = (
        splitters.filter(F.col("bucket") % span == 0).toArrow().sort_by("bucket")
    )
    windows = flatten_bytes(hop_splitters["window"])[0].view(form.dtype)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partitioner = _RangePartitioner(form, windows)
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            for snippets, regions in map(
                partitioner.route, _extract_snippets(batch, form)
            ):
                yield _pack_payloads(
                    snippets, relay_buckets(regions, span, partition_id)
                )

    return texts.mapInArrow(route_partition, _PAYLOAD_SCHEMA)


def _splitters_by_relay(
    splitters: DataFrame, num_buckets: int, span: int, next_span: int
) -> DataFrame:
    """Return, per relay bucket, the ``splitters`` that subdivide its region for the next hop."""
    inner_splitters = splitters.filter(
        f"bucket % {next_span} = 0 AND bucket % {span} > 0"
    )
    inner_splitters = inner_splitters.selectExpr("*", f"bucket DIV {span} AS region")
    explode_relays_sql = (
        f"explode(sequence(region * {span}, (region + 1) * {span} - 1)) AS bucket"
    )
    return (
        group_by_bucket(inner_splitters, "region", math.ceil(num_buckets / span))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(bucket, window))).window AS splitters"
            )
        )
        .selectExpr(explode_relays_sql, "splitters")
    )


def _make_forwarder(
    form: SnippetCodec, span: int, next_span: int
) -> Callable[[pa.Table], pa.Table]:
    def forward(table: pa.Table) -> pa.Table:
        relay_bucket = table["bucket"][0].as_py()
        splitters, snippets = _unpack_payloads(table, form)
        snippets, regions = _RangePartitioner(form, splitters).route(snippets)
        regions += (relay_bucket - relay_bucket % span) // next_span
        return pa.table(
            _pack_payloads(snippets, relay_buckets(regions, next_span, relay_bucket))
        )

    return forward


def _sample_splitters(
    texts: DataFrame, form: SnippetCodec, bucket_bytes: int
) -> DataFrame:
    """Select evenly spaced windows from a sorted sample, each with the ``bucket`` following it."""
    stride = math.ceil(bucket_bytes / SAMPLES_PER_BUCKET)
    windows_sql = f"transform(sequence(low, high, {stride}), at -> substring(text, at, {form.length}))"
    sample = (
        texts.withColumn("low", F.expr(f"int(pmod(xxhash64(doc_id), {stride})) + 1"))
        .withColumn("high", F.length("text") - form.length + 1)
        .filter("low <= high")
        .selectExpr("doc_id", f"explode({windows_sql}) AS text")
    )

    def add_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for windows in _extract_snippets(batch, form):
                bounds = np.arange(len(windows) + 1)
                keys = to_binary_array(form.sort_keys(windows), bounds)
                yield pa.record_batch(
                    {"key": keys, "window": to_binary_array(windows, bounds)}
                )

    keyed = sample.mapInArrow(add_sort_keys, "key binary, window binary")
    ranked = with_running(keyed, [], ["key"], rank=running_sum_before(F.lit(1)))
    splitters = ranked.filter((F.col("rank") + 1) % SAMPLES_PER_BUCKET == 0)
    return splitters.selectExpr(
        f"(rank + 1) DIV {SAMPLES_PER_BUCKET} AS bucket", "window"
    )


def _extract_snippets(
    batch: pa.RecordBatch, form: SnippetCodec
) -> Iterator[np.ndarray]:
    data, bounds = flatten_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    for start in range(0, len(data), SHUFFLE_BATCH_BYTES):
        offsets = range(start, min(start + SHUFFLE_BATCH_BYTES, len(data)), CHUNK_BYTES)
        yield form.joined(
            [
                form.cut(data, bounds, doc_ids, offset, offset + CHUNK_BYTES)
                for offset in offsets
            ]
        )


class _RangePartitioner:
    """Assigns to bucket i the windows after splitter i - 1, up to and including splitter i."""

    def __init__(self, form: SnippetCodec, splitters: np.ndarray):
        self._form = form
        self._tokens = form.tokens(splitters)
        self._keys = form.sort_keys(splitters)

    def route(self, snippets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return snippets and their buckets, routed by minimizer unless a splitter shares it."""
        tokens = self._form.tokens(snippets)
        buckets = np.searchsorted(self._tokens, tokens)
        is_tied = buckets < np.searchsorted(self._tokens, tokens, "right")
        tied_snippets = snippets.compress(is_tied)
        parts = [(snippets.compress(~is_tied), buckets[~is_tied])]
        for start in range(0, len(tied_snippets), SNIPPET_BATCH_SIZE):
            parts.append(self._split(tied_snippets[start : start + SNIPPET_BATCH_SIZE]))
        snippets, buckets = zip(*parts)
        return self._form.joined(snippets), np.concatenate(buckets)

    def _split(self, snippets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows, parent_idx = self._form.windows(snippets)
        buckets = np.searchsorted(self._keys, self._form.sort_keys(windows))
        run_bounds = find_run_bounds(parent_idx, buckets)
        run_starts = run_bounds[:-1]
        pieces = snippets.take(parent_idx[run_starts])
        return (
            self._form.narrow(
                pieces, windows["first"][run_starts], np.diff(run_bounds)
            ),
            buckets[run_starts],
        )


def _pack_payloads(snippets: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Build one payload per bucket. Zstandard output is a third smaller than Spark's default."""
    order = np.argsort(buckets, kind="stable")
    run_bounds = find_run_bounds(buckets[order])
    codec = pa.Codec("zstd", 1)
    payloads = [
        codec.compress(snippets.take(order[a:b]), asbytes=True)
        for a, b in pairwise(run_bounds)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order[run_bounds[:-1]]],
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_payloads(table: pa.Table, form: SnippetCodec) -> list[np.ndarray]:
    """Decode the splitters and snippets routed to one bucket."""
    splitters = flatten_bytes(pc.list_flatten(table["splitters"]))[0].view(form.dtype)
    stream = pa.input_stream(pa.py_buffer(flatten_bytes(table["parcel"])[0]), "zstd")
    return [splitters, np.frombuffer(stream.read(), form.dtype)]


def _find_repeats(snippets: np.ndarray, form: SnippetCodec) -> Iterator[np.ndarray]:
    """Yield a bucket's snippets or single windows that also occur in an earlier document."""
    is_duplicate = _has_earlier_duplicate(
        multikey_ranks(form.content(snippets)), snippets["doc_id"]
    )
    yield snippets.compress(is_duplicate)

    # Windows that start in the same half of the columns share more than half their bytes. If
    # those bytes are unique to a snippet, none of its windows in that half can be a duplicate.
    first_col = snippets["first"].astype(np.int64)
    end_col = first_col + snippets["count"]
    for low, high in pairwise((0, (form.reach + 1) // 2, form.reach + 1)):
        candidates = np.flatnonzero(
            (first_col < high) & (end_col > low) & ~is_duplicate
        )
        ranks = multikey_ranks(
            snippets["text"][candidates, high - 1 : low + form.length]
        )
        is_shared_rank = np.zeros(len(candidates), bool)
        is_shared_rank[
            ranks[_has_earlier_duplicate(ranks, snippets["doc_id"][candidates])]
        ] = True
        tied_idx = np.flatnonzero(is_shared_rank[ranks])
        tied_idx = tied_idx[np.argsort(ranks[tied_idx])]
        for start, stop in pairwise(
            find_run_bounds(ranks[tied_idx] // SNIPPET_BATCH_SIZE)
        ):
            batch_idx = candidates[tied_idx[start:stop]]
            start_col = np.maximum(first_col[batch_idx], low)
            clipped = form.narrow(
                snippets.take(batch_idx),
                start_col,
                np.minimum(end_col[batch_idx], high) - start_col,
            )
            windows, _ = form.windows(clipped)
            window_ranks = multikey_ranks(form.content(windows))
            yield windows.compress(
                _has_earlier_duplicate(window_ranks, windows["doc_id"])
            )


def _has_earlier_duplicate(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that share their rank with a row from an earlier document."""
    min_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[ranks]


def _covered_byte_ranges(snippets: np.ndarray, form: SnippetCodec) -> pa.Table:
    """Return the byte ranges of the snippets' windows, merging consecutive windows."""
    doc_ids = snippets["doc_id"]
    starts = snippets["origin"] + snippets["first"]
    ends = starts + snippets["count"] + snippets["stretch"] + (form.length - 1)
    run_bounds = find_run_bounds(
        doc_ids, starts - np.arange(len(starts)), ends - starts
    )
    first_idx = run_bounds[:-1]
    last_idx = run_bounds[1:] - 1
    return pa.table(
        {
            "doc_id": doc_ids[first_idx],
            "start": starts[first_idx],
            "end": ends[last_idx],
        }
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted ``spans`` array."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("reach", prev_max_end)
        .withColumn("span", F.expr("count_if(start > reach)").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.expr("struct(min(start) AS start, max(end) AS end) AS bytes"))
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(bytes)) AS spans"))
    )
