"""Pack training examples into sequences by vector bin packing.

A sequence has three limits: tokens, segments (attention kernels cap them) and loss tokens (which
determine the memory needed for logits). Each piece of an example is a demand vector over these
three dimensions. The dot-product heuristic (Panigrahy et al., 2011) fills one sequence at a time,
choosing among the pieces that fit the one whose demand has the largest dot product with the
remaining capacity, so that all three limits are reached together.

Pieces are hash-partitioned into pools of a few thousand, and each pool is packed independently.
This also shuffles the corpus, and costs at most one partially filled sequence per pool.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.llm.arrays import positions_in_list, find_run_bounds
from wardlake.llm.corpus import group_by_bucket, count_rows_and_bytes
from wardlake.llm.tokens import ID_BYTES, Vocabulary, pack_token_ids
from wardlake.operators.ordered import running_sum_before, with_running

POOL_EXAMPLES = 4096
POOL_TEXT_BYTES = 12 << 20

# Low bits of a sequence id, which hold its index within the pool. The high bits hold the pool.
NUMBER_BITS = 24


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Tokenize and pack documents (``doc_id``, ``text``). Every token contributes to the loss.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, ``start``, ``length``, ``loss_tokens``,
    ``ids``, ``sequence_id``, ``offset`` and ``copy``. A document is split only if it does not fit
    in a single sequence.

    Every row is packed, including rows without an id, and duplicates go into separate sequences. A
    null or empty text encodes to just the end token. Other columns are ignored, and empty input
    returns no rows.
    """
    max_length = min(limits.tokens, limits.loss_tokens)
    encoded = vocabulary.encode(docs, keep=["doc_id"])
    piece_sql = f"struct(start, substring(ids, start * {ID_BYTES} + 1, {max_length * ID_BYTES}) AS ids)"
    pieces = (
        encoded.withColumn("doc_tokens", F.expr(f"length(ids) DIV {ID_BYTES}"))
        .selectExpr(
            "doc_id",
            "doc_tokens",
            f"inline(transform(sequence(0, doc_tokens - 1, {max_length}), start -> {piece_sql}))",
        )
        .withColumn(
            "length", F.least(F.col("doc_tokens") - F.col("start"), F.lit(max_length))
        )
        .withColumn("loss_tokens", F.col("length"))
    )
    return pack_pieces(
        pieces, ["doc_id", "start", "ids"], _compute_pool_count(docs), limits
    )


def pack_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(loss_tokens=1536),
    trained_role: str = "assistant",
) -> DataFrame:
    """Tokenize and pack conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Only turns of ``trained_role`` contribute to the loss. Returns one row per piece: ``conv_id``,
    ``start``, ``length``, ``loss_tokens``, ``ids``, ``loss_mask`` (one byte per token),
    ``sequence_id`` and ``offset``. A conversation that fits in one sequence is not split.

    Turns are ordered by ``turn`` (nulls first), then by role and ids. Duplicate turns are kept, a
    null ``conv_id`` is treated as its own conversation, and a null text encodes to just the end
    token. Other columns are ignored, and empty input returns no rows.
    """
    encoded = vocabulary.encode(turns, keep=["conv_id", "turn", "role"]).withColumns(
        {
            "length": F.expr(f"length(ids) DIV {ID_BYTES}"),
            "trained": F.col("role").eqNullSafe(trained_role).cast("int"),
            "content": F.xxhash64("ids"),
        }
    )
    with_offsets = with_running(
        encoded,
        ["conv_id"],
        ["turn", "role", "content"],
        before=running_sum_before("length"),
        loss_before=running_sum_before(F.col("length") * F.col("trained")),
    )
    return pack_pieces(
        _chunk_turns(with_offsets, limits),
        ["conv_id", "start"],
        _compute_pool_count(turns),
        limits,
    )


def pack_pieces(
    pieces: DataFrame, keys: list[str], num_pools: int, limits: SequenceLimits
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to pieces with a ``length`` and ``loss_tokens``.

    A hash of ``keys`` partitions the pieces into ``num_pools`` pools and breaks ties, so the result
    is deterministic. Pieces with equal keys are numbered from 0 in ``copy`` and never share a
    sequence. Other columns are passed through. A piece that exceeds a limit raises an error.
    """
    placement_schema = StructType.fromDDL("sequence_id long, offset long, copy long")
    pieces = pieces.drop(*placement_schema.names)
    schema = StructType([*pieces.schema, *placement_schema])

    def pack_pool(pool: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(pool["piece"])
        columns = (rows["length"], rows["loss_tokens"], pool["draw"])
        placements = _place_copies_separately(
            *(column.to_numpy() for column in columns), limits
        )
        placements[0] += pool["pool"][0].as_py() << NUMBER_BITS
        return pa.table([*rows.columns, *placements], names=schema.names)

    hashed = pieces.select(
        F.struct("*").alias("piece"), F.xxhash64(*keys).alias("draw")
    )
    hashed = hashed.withColumn("pool", F.pmod("draw", F.lit(num_pools)))
    return group_by_bucket(hashed, "pool", num_pools).applyInArrow(
        pack_pool, schema.toNullable()
    )


def place_by_dot_product(
    lengths: np.ndarray,
    loss_tokens: np.ndarray,
    hashes: np.ndarray,
    limits: SequenceLimits,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence and offset of each piece in a pool. Equal demands are scored once."""
    queue = np.lexsort((hashes, loss_tokens, lengths))
    group_bounds = find_run_bounds(lengths[queue], loss_tokens[queue])
    heads = group_bounds[:-1].copy()
    ends = group_bounds[1:]
    token_demands = lengths[queue[heads]]
    loss_demands = loss_tokens[queue[heads]]
    if token_demands.max() > limits.tokens or loss_demands.max() > limits.loss_tokens:
        raise ValueError(f"A piece exceeds {limits}")

    # Each dimension is normalised by its limit. Every piece takes exactly one segment, which adds
    # a constant to all dot products, so segments only determine when a sequence is full.
    token_weights = token_demands / limits.tokens**2
    loss_weights = loss_demands / limits.loss_tokens**2
    sequence_ids, offsets = np.empty((2, len(queue)), np.int64)
    sequence_id, num_pending = 0, len(queue)
    while num_pending:
        token_capacity = limits.tokens
        loss_capacity = limits.loss_tokens
        for _ in range(limits.segments):
            fits = (
                (heads < ends)
                & (token_demands <= token_capacity)
                & (loss_demands <= loss_capacity)
            )
            dot_products = token_weights * token_capacity + loss_weights * loss_capacity
            best = np.where(fits, dot_products, -1).argmax()
            if not fits[best]:
                break
            piece = queue[heads[best]]
            sequence_ids[piece], offsets[piece] = (
                sequence_id,
                limits.tokens - token_capacity,
            )
            token_capacity = token_capacity - token_demands[best]
            loss_capacity = loss_capacity - loss_demands[best]
            heads[best] += 1
            num_pending -= 1
        sequence_id += 1
    return sequence_ids, offsets


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded ``ids``, ``loss_mask`` and ``segment_lengths``."""
    if "loss_mask" not in packed.columns:
        packed = packed.withColumn(
            "loss_mask", F.expr("binary(repeat(char(1), int(length)))")
        )
    pad_length_sql = f"{limits.tokens} - int(used)"
    pad_token_sql = f"string(X'{pack_token_ids([pad_id]).hex()}')"
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, length, ids, loss_mask))) AS pieces"
            ),
            F.expr("sum(length) AS used"),
        )
        .selectExpr(
            "sequence_id",
            f"concat({_concat_binaries('pieces.ids')}, binary(repeat({pad_token_sql}, {pad_length_sql}))) AS ids",
            f"rpad({_concat_binaries('pieces.loss_mask')}, {limits.tokens}, X'00') AS loss_mask",
            "pieces.length AS segment_lengths",
        )
    )


def _place_copies_separately(
    lengths: np.ndarray,
    loss_tokens: np.ndarray,
    hashes: np.ndarray,
    limits: SequenceLimits,
) -> np.ndarray:
    """Return each piece's sequence, offset and copy number, packing one copy number at a time."""
    sequence_ids, offsets, copy_numbers = placements = np.full((3, len(hashes)), -1)
    order = np.argsort(hashes)
    copy_numbers[order] = positions_in_list(find_run_bounds(hashes[order]))
    for copy_number in range(copy_numbers.max() + 1):
        indices = np.flatnonzero(copy_numbers == copy_number)
        demands = lengths[indices], loss_tokens[indices], hashes[indices]
        local_ids, offsets[indices] = place_by_dot_product(*demands, limits)
        sequence_ids[indices] = local_ids + sequence_ids.max() + 1
    return placements


def _chunk_turns(turns: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Concatenate turns into pieces, splitting at each multiple of the token or loss limit."""

    def split_points_sql(offset_col: str, limit: int) -> str:
        return f"sequence(pmod(-{offset_col}, {limit}), length + {limit}, {limit})"

    loss_splits_sql = f"IF(trained = 1, {split_points_sql('loss_before', limits.loss_tokens)}, array())"
    all_splits_sql = f"array(0, length) || {split_points_sql('before', limits.tokens)} || {loss_splits_sql}"
    last_loss_token_sql = "greatest(loss_before + trained * (cut + 1) - 1, 0)"
    parts = (
        turns.withColumn(
            "cuts", F.expr(f"sort_array(array_distinct({all_splits_sql}))")
        )
        .selectExpr("*", "posexplode(filter(cuts, cut -> cut < length)) AS (n, cut)")
        .selectExpr(
            "conv_id",
            f"(before + cut) DIV {limits.tokens} AS by_tokens",
            f"{last_loss_token_sql} DIV {limits.loss_tokens} AS by_loss",
            "before + cut AS start",
            "cuts[n + 1] - cut AS tokens",
            "trained",
            f"substring(ids, cut * {ID_BYTES} + 1, (cuts[n + 1] - cut) * {ID_BYTES}) AS ids",
        )
        .withColumn("mask", F.expr("binary(repeat(char(trained), int(tokens)))"))
    )
    return (
        parts.groupBy("conv_id", "by_tokens", "by_loss")
        .agg(
            F.expr("min(start) AS start"),
            F.expr("sum(tokens) AS length"),
            F.expr("sum(tokens * trained) AS loss_tokens"),
            F.expr("sort_array(collect_list(struct(start, ids, mask))) AS parts"),
        )
        .withColumn("ids", F.expr(_concat_binaries("parts.ids")))
        .withColumn("loss_mask", F.expr(_concat_binaries("parts.mask")))
        .drop("by_tokens", "by_loss", "parts")
    )


def _concat_binaries(array_sql: str) -> str:
    return f"aggregate({array_sql}, X'', (so_far, part) -> concat(so_far, part))"


def _compute_pool_count(texts: DataFrame) -> int:
    num_rows, text_bytes = count_rows_and_bytes(texts)
    return max(
        1, math.ceil(num_rows / POOL_EXAMPLES), math.ceil(text_bytes / POOL_TEXT_BYTES)
    )
