"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer
rank (``name``). Adjacent ranks are then paired and ranked in the same way, level by level, until
each document has a single rank. Two documents end with the same rank if and only if their bytes
are equal: hashes are used only for partitioning, never to test equality.

Hot values are salted across several buckets to avoid skew. One representative row (``witness``)
per bucket is then used to reconcile the value's ranks to their minimum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.corpus import (
    WHITE_SPACE,
    checkpoint_step,
    deduplicate_by_id,
    text_or_empty,
)
from wardlake.operators.frames import union_all
from wardlake.operators.joins import skew_aware_join

# ``name`` packs the bucket into the upper bits and the rank within the bucket into the lower bits.
BUCKET_BITS = 24
RANK_BITS = 63 - BUCKET_BITS

# Hot blocks are detected on a 1-in-N sample of documents. This affects only load balancing.
SAMPLE_ONE_IN = 32

# Bounds the broadcast of hot blocks, at twelve bytes each.
MAX_HOT_BLOCKS = 200_000


def remove_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose texts are identical, ignoring whitespace.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, a digest of the compared bytes that identifies them across runs. Each group
    keeps the document with the longest original text; ties are broken by the lowest id.

    Null, empty and blank texts form one group. Texts are never truncated; doubling the length adds
    one level. Rows with a null id are dropped, rows with the same id are deduplicated, other
    columns are ignored, and empty input gives empty output.
    """
    texts = deduplicate_by_id(docs).select("doc_id", text_or_empty().alias("text"))
    ranks = _rank_values(
        _split_into_blocks(texts, block_bytes), _find_hot_blocks(texts, block_bytes)
    )
    max_blocks = ranks.agg(F.max("parts")).first()[0] or 1
    finished_by_depth = [_select_finished_documents(ranks, 0)]
    for depth in range(1, (max_blocks - 1).bit_length() + 1):
        ranks = _rank_values(
            _pair_adjacent_ranks(_reconcile_salted_ranks(ranks, "parts > 1"))
        )
        finished_by_depth.append(_select_finished_documents(ranks, depth))

    ranked_docs = checkpoint_step(union_all(finished_by_depth))
    groups = ranked_docs.groupBy("depth", "name").agg(
        F.expr("min(struct(-chars, doc_id)).doc_id AS keep_id"),
        F.expr("count(*) AS group_size"),
    )
    return skew_aware_join(ranked_docs, groups, ["depth", "name"], "inner").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with its ``value``, index (``place``) and block count (``parts``).

    Only the first block of a document carries its metadata (``facts``).
    """
    normalized = texts.select(
        "doc_id",
        F.length("text").alias("chars"),
        remove_white_space(F.col("text")).cast("binary").alias("bytes"),
    )
    with_metadata = normalized.selectExpr(
        "doc_id",
        "struct(chars, sha2(bytes, 256) AS text_sha256) AS facts",
        f"int(greatest(ceil(length(bytes) / {block_bytes}), 1)) AS parts",
        "bytes",
    )
    blocks_expr = f"transform(sequence(0, parts - 1), i -> substring(bytes, i * {block_bytes} + 1, {block_bytes}))"
    blocks = with_metadata.selectExpr(
        "doc_id", "facts", "parts", f"posexplode({blocks_expr}) AS (place, value)"
    )
    return blocks.withColumn("facts", F.expr("IF(place = 0, facts, NULL)"))


def _find_hot_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return the ``digest`` and number of salt buckets (``spread``) of the most frequent blocks.

    The square root of a block's frequency balances rows per bucket against ranks to reconcile.
    """
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_ONE_IN)) == 0)
    return (
        _split_into_blocks(sample, block_bytes)
        .groupBy(F.xxhash64("value").alias("digest"))
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"), "digest")
        .limit(MAX_HOT_BLOCKS)
        .selectExpr("digest", f"int(ceil(sqrt(count * {SAMPLE_ONE_IN}))) AS spread")
    )


def _rank_values(values: DataFrame, hot_blocks: DataFrame | None = None) -> DataFrame:
    """Replace each ``value`` with its rank; salted values keep one ``witness`` per bucket."""
    if hot_blocks is not None:
        joined = values.join(
            F.broadcast(hot_blocks), F.xxhash64("value") == hot_blocks["digest"], "left"
        )
        values = joined.drop("digest").fillna({"spread": 1})
    bucket_expr = f"xxhash64(value, pmod(xxhash64(doc_id, place), spread)) & {(1 << BUCKET_BITS) - 1}"
    bucket_window = Window.partitionBy("bucket").orderBy("value")
    is_first = F.rank().over(bucket_window) == F.row_number().over(bucket_window)
    ranked = values.withColumn("bucket", F.expr(bucket_expr)).withColumns(
        {
            "name": F.shiftleft("bucket", RANK_BITS)
            + F.dense_rank().over(bucket_window),
            "witness": F.when((F.col("spread") > 1) & is_first, F.col("value")),
        }
    )
    return checkpoint_step(ranked.drop("bucket", "value"))


def _reconcile_salted_ranks(ranks: DataFrame, condition: str) -> DataFrame:
    """Filter by ``condition`` and give each salted value its minimum rank across buckets."""
    min_rank = F.min("name").over(Window.partitionBy("witness"))
    rank_mapping = ranks.filter("witness IS NOT NULL").select(
        "name", min_rank.alias("lowest")
    )
    joined = skew_aware_join(
        ranks.filter(condition).drop("witness"), rank_mapping, ["name"]
    )
    return joined.withColumn("name", F.coalesce("lowest", "name")).drop("lowest")


def _pair_adjacent_ranks(ranks: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ranks into one value, padding a trailing rank with null."""
    left, right = (f"max(IF(place % 2 = {side}, name, NULL))" for side in (0, 1))
    return ranks.groupBy("doc_id", F.expr("int(place DIV 2) AS place")).agg(
        F.expr(f"struct({left} AS left, {right} AS right) AS value"),
        F.expr("int((max(parts) + 1) DIV 2) AS parts"),
        F.expr("min(spread) AS spread"),
        F.expr("max(facts) AS facts"),
    )


def _select_finished_documents(ranks: DataFrame, depth: int) -> DataFrame:
    return _reconcile_salted_ranks(ranks, "parts = 1").selectExpr(
        "doc_id", f"{depth} AS depth", "name", "facts.*"
    )
