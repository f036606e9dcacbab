"""Readers for corpus tables, and pre- and post-processing steps shared by most operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.scratch import materialize
from wardlake.session import session_settings

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each bucket gets its own task, capped at this multiple of the session's shuffle partitions.
TASKS_PER_PARTITION = 8

MAX_BROADCAST_BYTES = 64 << 20

SMALL_ARROW_BATCHES_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "12m"}


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers for the rest of the session.

    Each task holds several off-heap copies of its batch, and Spark's default limit is 64 MB.
    """
    for key, value in SMALL_ARROW_BATCHES_CONF.items():
        spark.conf.set(key, value)


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1) by ``doc_id``, for a subset of documents."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def read_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{corpus_dir}/pages.parquet")


def read_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{corpus_dir}/conversations.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def deduplicate_by_id(docs: DataFrame, columns: Sequence[str] = ("text",)) -> DataFrame:
    """Return one row of ``columns`` per ``doc_id``, for operators that link documents by id.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the one
    with the greatest ``columns`` values is kept. Only ids are shuffled, unless duplicates are
    found.
    """
    columns = [name for name in columns if name != "doc_id"]
    valid_docs = docs.select(F.col("doc_id").cast("long"), *columns).filter(
        "doc_id IS NOT NULL"
    )
    if not valid_docs.groupBy("doc_id").count().filter("count > 1").count():
        return valid_docs
    deduplicated = valid_docs.groupBy("doc_id").agg(
        F.max(F.struct(*columns)).alias("row")
    )
    return deduplicated.select("doc_id", "row.*")


def count_rows_and_bytes(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and total text bytes, which operators use to size their buckets."""
    return tuple(
        docs.agg(F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))).first()
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``draw``, ``text`` and ``label`` for up to ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored. Taking the
    lowest id hashes (``draw``) makes the sample deterministic, and the limit bounds the broadcast.
    Identical texts are deduplicated; conflicting labels resolve to 1.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    by_text = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy("text")
    return by_text.agg(F.min("draw").alias("draw"), F.max("label").alias("label"))


def group_by_bucket(df: DataFrame, column: str, num_buckets: int) -> GroupedData:
    """Group by a bucket id below ``num_buckets``, assigning buckets to tasks round-robin.

    Hash partitioning so few keys would leave some tasks idle and give others several large buckets.
    A task with a single bucket also reads all its input before writing output, so its worker's
    socket cannot fill up in both directions at once.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(num_buckets, TASKS_PER_PARTITION * shuffle_partitions)
    bucketed = df.withColumn(column, F.col(column).cast("int"))
    return bucketed.repartitionById(num_tasks, column).groupBy(column)


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its shuffle files."""
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with session_settings(df.sparkSession, shuffle_cleanup_conf):
        return materialize(df)


def prepare_for_text_join(doc_results: DataFrame) -> DataFrame:
    """Checkpoint per-document numbers or numeric arrays, with a hint for joining them to the texts.

    If their estimated size is small, they are broadcast to avoid shuffling the texts. Otherwise a
    shuffle hash join is used, which shuffles both sides but avoids sorting the texts.
    """
    checkpointed = checkpoint_step(doc_results)
    array_sizes = [
        F.size(name) for name, type_ in checkpointed.dtypes if type_.startswith("array")
    ]
    row_bytes = F.lit(32 * len(checkpointed.columns)) + 8 * sum(array_sizes)
    can_broadcast = (
        checkpointed.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
        <= MAX_BROADCAST_BYTES
    )
    return (
        F.broadcast(checkpointed)
        if can_broadcast
        else checkpointed.hint("shuffle_hash")
    )
