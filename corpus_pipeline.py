"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the
last return the ``documents`` columns and drop any other input column. Texts are never truncated,
and empty input produces empty output. Stages that run Python lower the session's Arrow batch size
and leave it lowered, because their results are evaluated lazily; ``run`` restores the setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.corpus import (
    DOCUMENT_COLUMNS,
    SMALL_ARROW_BATCHES_CONF,
    WORD_PATTERN,
    checkpoint_step,
    limit_arrow_batches,
    deduplicate_by_id,
    read_documents,
    prepare_for_text_join,
)
from wardlake.llm.jaccard import JaccardJoin
from wardlake.llm.line_dedup import remove_repeated_lines
from wardlake.llm.mixing import repeat_documents
from wardlake.llm.packing import pack_documents
from wardlake.llm.queries import (
    train_toxicity_model,
    build_weighted_mix,
    load_word_vocabulary,
)
from wardlake.llm.toxicity import score_toxicity
from wardlake.operators.scratch import promote_to_outer_scope, release, scratch_scope
from wardlake.session import session_settings


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    Each row is scored independently. Null and empty texts are treated as non-toxic.
    """
    limit_arrow_batches(spark)
    scored_df = score_toxicity(
        docs.select(*DOCUMENT_COLUMNS), train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines within edit distance 1 and drop documents that lose most of their text.

    The first occurrence of each line is kept, so a near-duplicate document shrinks to the few lines
    that differ. That fragment is useless for training, and the next stage could no longer detect it
    as a duplicate. A document is kept if it retains at least one word and half of its bytes, or if
    no lines were removed (as with null and empty texts). Rows with a null id are dropped, and the
    rest are deduplicated by id.
    """
    sized_df = docs.withColumn("bytes_before", F.octet_length("text"))
    cleaned_df = remove_repeated_lines(
        sized_df, carry=[*DOCUMENT_COLUMNS, "bytes_before"]
    )
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    retains_half = F.octet_length("text") >= F.col("bytes_before") / 2
    filtered_df = cleaned_df.filter(
        is_unchanged | retains_half & F.col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each connected component.

    Documents are connected when their Jaccard similarity is at least 0.75. Texts with no words are
    always kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    limit_arrow_batches(spark)
    duplicate_ids_df = (
        JaccardJoin.of(docs)
        .components()
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return deduplicate_by_id(docs, DOCUMENT_COLUMNS).join(
        prepare_for_text_join(duplicate_ids_df), "doc_id", "left_anti"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share; repeated documents keep their id.

    A null source is treated as its own group. A null or empty text has no words and is sampled
    once, unless its source's target is zero. When rounding sampling rates, documents of equal size
    are ordered by a hash of their id. Rows with a null id are dropped, and duplicate ids count once.
    """
    return repeat_documents(docs, build_weighted_mix(docs), DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and position in a 2,048-token sequence.

    Every input row is packed. Repeats of a document are numbered in ``copy`` and never share a
    sequence. A null or empty text produces only the end-of-text token.
    """
    limit_arrow_batches(spark)
    return pack_documents(docs, load_word_vocabulary(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet.

    Once a checkpoint is written, the previous one and the stage's scratch data are deleted.
    """
    docs = read_documents(spark, sf_dir)
    previous_checkpoints = []
    for _, stage in STAGES:
        with session_settings(spark, SMALL_ARROW_BATCHES_CONF), scratch_scope():
            docs = promote_to_outer_scope(checkpoint_step(stage(spark, docs, sf_dir)))
        release(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs
