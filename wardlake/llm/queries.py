"""Flat reports that run each operator on a whole corpus folder with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import mixing
from wardlake.llm.corpus import (
    read_conversations,
    read_documents,
    read_labels,
    read_pages,
    text_or_empty,
)
from wardlake.llm.divergence import TermProfiles
from wardlake.llm.exact_dedup import find_exact_duplicates
from wardlake.llm.filter_audit import audit_filters, evaluate_common_filters
from wardlake.llm.jaccard import JaccardJoin
from wardlake.llm.language import fit_language_model, identify_languages
from wardlake.llm.line_dedup import remove_repeated_lines
from wardlake.llm.line_rules import clean_lines, with_text_statistics
from wardlake.llm.packing import pack_conversations, pack_documents
from wardlake.llm.pii import detect_pii, fit_pii_model, format_spans
from wardlake.llm.pii_examples import generate_synthetic_examples
from wardlake.llm.pii_patterns import PATTERN_DETECTORS
from wardlake.llm.quality import fit_quality_model, score_quality
from wardlake.llm.suffix_dedup import remove_repeated_passages
from wardlake.llm.tokens import Vocabulary
from wardlake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2

FILTERS = {
    "A": "too_short",
    "B": "repetitive",
    "C": "shouting",
    "D": "has_symbols",
    "E": "is_copy",
}


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are used for evaluation, never for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    labels = read_labels(spark, folder).filter(~is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    return fit_toxicity(
        read_documents(spark, folder), read_training_labels(spark, folder, "toxic")
    )


def load_word_vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.load(spark, "word_bpe_49k.json", end_id=1, by_word=True)


def build_weighted_mix(docs: DataFrame) -> DataFrame:
    """Compute sampling rates for a mix with source weights cycling through 5, 2, 1.

    The budget is 150% of the total word count, and each document is sampled at most twice.
    """
    sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    targets = mixing.compute_source_targets(sizes, weights, MIX_BUDGET, MAX_COPIES)
    return mixing.compute_sampling_rates(sizes, targets, MAX_COPIES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity; ``predicted`` is 1 for scores of at least 0.7."""
    scored = score_toxicity(
        read_documents(spark, folder), train_toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document text statistics and the length, repetition and line cleaning results."""
    cleaned = clean_lines(with_text_statistics(read_documents(spark, folder)))
    too_repetitive = f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    base_failed = F.expr(f"n_words < {MIN_WORDS} OR {too_repetitive}")
    return cleaned.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        F.size("broken_rules").alias("n_removed_lines"),
        "lost_share",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and report each chunk's position and checksum."""
    chunks = pack_documents(read_documents(spark, folder), load_word_vocabulary(spark))
    return chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Report each conversation's position in packed sequences that also cap assistant tokens."""
    chunks = pack_conversations(
        read_conversations(spark, folder), load_word_vocabulary(spark)
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids")).drop(
        "ids", "loss_mask", "copy"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the weighted mix; ``taken`` is the words sampled per document, including repeats."""
    return build_weighted_mix(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on the documents."""
    model = fit_language_model(read_documents(spark, folder))
    return identify_languages(read_pages(spark, folder), model)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return JaccardJoin.of(read_documents(spark, folder)).components()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality; ``predicted`` is 1 for scores of at least 0.5."""
    docs = read_documents(spark, folder)
    scored = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, folder, "quality"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics on removing 50-byte passages seen in earlier documents."""
    return remove_repeated_passages(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the lines within edit distance 1 of an earlier line."""
    cleaned = remove_repeated_lines(read_documents(spark, folder))
    return cleaned.selectExpr(
        "doc_id", "bigint(size(removed_lines)) AS n_removed_lines", "text"
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what five filters remove per source and step, for all 120 filter orderings.

    ``good_lost`` and ``toxic_lost`` count the removed documents labelled good and toxic.
    """
    labels = read_labels(spark, folder).groupBy("doc_id")
    labels = labels.agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    audit = audit_filters(
        evaluate_common_filters(read_documents(spark, folder), ["source"]).join(
            labels, "doc_id", "left"
        ),
        failures={letter: F.col(name) for letter, name in FILTERS.items()},
        part=text_or_empty("source"),
        losses={"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Report pairwise source distances and each source's top 50 distinctive terms, by language."""
    profiles = TermProfiles.of(read_documents(spark, folder))
    pairs = profiles.distances().selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "distance AS value", "rank"
    )
    terms = profiles.distinctive_terms().selectExpr(
        "lang", "source", "'term' AS part", "term AS item", "excess AS value", "rank"
    )
    return pairs.unionByName(terms)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII ``spans``, with counts and a digest of the pattern-based kinds."""
    docs = read_documents(spark, folder)
    detected = detect_pii(docs, fit_pii_model(generate_synthetic_examples(docs)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detected.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_DETECTORS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_DETECTORS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )
