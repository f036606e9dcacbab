"""Vocabulary divergence between the sources of a language, and each source's distinctive terms.

A byte translation table lowercases letters and replaces separators with spaces, ``split``
tokenizes the result, and a Counter per document gives both term counts and, through its keys,
document frequencies. Tasks pre-aggregate these before the shuffle, and only non-zero counts are
stored.

Term probabilities are smoothed and stored as integer parts per billion, so results do not depend
on floating-point rounding or row order.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.arrays import slice_by_bytes
from wardlake.llm.corpus import checkpoint_step, text_or_empty
from wardlake.operators.frames import union_all
from wardlake.operators.joins import skew_aware_join

PROBABILITY_SCALE = 1_000_000_000

GROUP_COLUMNS = ["lang", "source"]

# Lowercases ASCII letters, preserves multi-byte characters and maps all other bytes to a space.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
).lower()

# A task aggregates and flushes its buffered counts once they reach this many rows.
MAX_HELD_COUNTS = 1_000_000

# Distances are computed in tiles of at most about this many sources per side and this many terms.
TILE_SOURCES = 64
TILE_TERMS = 8192

# A tile emits one row per pair of sources. With this many terms per source, the output is small
# relative to the input, and a language with few sources is still spread over many tasks.
TERMS_PER_SOURCE = 8


@dataclass(frozen=True)
class TermProfiles:
    """The smoothed term distribution of every source within its language.

    ``groups`` has one row per ``lang`` and ``source``, with the language's ``vocabulary`` size, its
    number of ``sources``, and ``floor``: the smoothed probability of a term unseen in the source.
    ``shares`` has one row per ``term`` seen in a group, with its ``count`` and its probability in
    the group (``share``) and in the whole language (``lang_share``).
    """

    groups: DataFrame
    shares: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, min_documents: int = 30, smoothing: int = 5
    ) -> TermProfiles:
        """Build profiles from documents (``text``, ``lang``, ``source``), treating nulls as empty.

        A term is a run of lowercased ASCII letters and non-ASCII characters. A language's
        vocabulary is the terms found in at least ``min_documents`` of its documents. Each gets a
        pseudocount of ``smoothing`` in every group, including groups without any terms.

        Texts are not truncated, and duplicate rows are counted. Other columns are ignored, and
        empty input gives empty output.
        """

        def smoothed_probability(count: str, total: str) -> Column:
            numerator = (
                f"CAST({count} + {smoothing} AS decimal(20, 0)) * {PROBABILITY_SCALE}"
            )
            return F.expr(
                f"1 + {numerator} DIV greatest({total} + {smoothing} * vocabulary, 1)"
            )

        texts = docs.select(
            *(text_or_empty(name).alias(name) for name in (*GROUP_COLUMNS, "text"))
        )
        term_counts = checkpoint_step(_count_vocabulary_terms(texts, min_documents))
        group_sizes = checkpoint_step(_compute_group_sizes(texts, term_counts))
        probabilities = skew_aware_join(
            term_counts, group_sizes, GROUP_COLUMNS, "inner"
        ).select(
            *GROUP_COLUMNS,
            "term",
            "count",
            smoothed_probability("count", "total").alias("share"),
            smoothed_probability("lang_count", "lang_total").alias("lang_share"),
        )
        floor = smoothed_probability("0", "total").alias("floor")
        return cls(
            group_sizes.select(*GROUP_COLUMNS, "vocabulary", "sources", floor),
            probabilities,
        )

    def distances(self) -> DataFrame:
        """Return ``distance`` and ``rank`` for each ``source`` and ``other`` of the same language.

        This is the L1 distance between their term distributions over the whole vocabulary, from 0
        to about two billion. The farthest source has rank 1; ties are broken by name.
        """
        num_bands = f"ceil(sources / {TILE_SOURCES})"
        num_blocks = (
            f"1 + vocabulary DIV least({TERMS_PER_SOURCE} * sources, {TILE_TERMS})"
        )
        banded_groups = self.groups.selectExpr(
            "*",
            f"pmod(xxhash64(source), {num_bands}) AS band",
            f"{num_blocks} AS blocks",
        )
        source_rows = banded_groups.withColumn(
            "block", F.expr("explode(sequence(0, blocks - 1))")
        )
        term_rows = skew_aware_join(
            self.shares, banded_groups.drop("floor"), GROUP_COLUMNS, "inner"
        )
        term_rows = term_rows.withColumn(
            "block", F.expr("pmod(xxhash64(term), blocks)")
        )
        tiles = (
            union_all([source_rows, term_rows])
            .withColumn("facing", F.expr(f"explode(sequence(0, {num_bands} - 1))"))
            .selectExpr(
                *GROUP_COLUMNS,
                *(
                    "block",
                    "least(band, facing) AS low",
                    "greatest(band, facing) AS high",
                ),
                *("band", "facing", "vocabulary", "floor", "term", "share"),
            )
            .groupBy("lang", "block", "low", "high")
        )
        distances = (
            tiles.applyInArrow(
                _compute_tile_distances,
                "lang string, source string, other string, n long",
            )
            .groupBy(*GROUP_COLUMNS, "other")
            .agg(F.sum("n").alias("distance"))
        )
        return _with_rank(distances, "distance", "other")

    def distinctive_terms(self, top_n: int = 50) -> DataFrame:
        """Return each group's ``top_n`` terms by ``excess`` probability over the whole language.

        Only terms seen in the group with a positive excess get a ``rank``; ties are broken by term.
        """
        overrepresented = self.shares.filter("share > lang_share").selectExpr(
            *GROUP_COLUMNS, "string(term) AS term", "share - lang_share AS excess"
        )
        return _with_rank(overrepresented, "excess", "term").filter(
            F.col("rank") <= top_n
        )


def _with_rank(df: DataFrame, score_column: str, tiebreak_column: str) -> DataFrame:
    rank_window = Window.partitionBy(*GROUP_COLUMNS).orderBy(
        F.desc(score_column), tiebreak_column
    )
    return df.withColumn("rank", F.row_number().over(rank_window))


def _count_vocabulary_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Compute ``count`` and ``lang_count`` for each group's vocabulary terms in a single shuffle.

    Pre-aggregation limits even the most frequent term to one row per source and flush.
    """
    partial_counts = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        _count_terms,
        "lang string, source string, term binary, count long, documents long",
    )
    term_window = Window.partitionBy("lang", "term")
    return (
        partial_counts.repartition("lang", "term")
        .groupBy(*GROUP_COLUMNS, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumns(
            {
                "documents": F.sum("documents").over(term_window),
                "lang_count": F.sum("count").over(term_window),
                "is_first": F.col("source") == F.min("source").over(term_window),
            }
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )


def _compute_group_sizes(texts: DataFrame, term_counts: DataFrame) -> DataFrame:
    lang_window = Window.partitionBy("lang")
    return (
        union_all([texts.select(*GROUP_COLUMNS), term_counts])
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.expr("nvl(sum(count), 0) AS total"),
            F.count_if("is_first").alias("firsts"),
        )
        .select(
            *GROUP_COLUMNS,
            "total",
            F.sum("total").over(lang_window).alias("lang_total"),
            F.sum("firsts").over(lang_window).alias("vocabulary"),
            F.count("*").over(lang_window).alias("sources"),
        )
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            buffer.append(_count_document_terms(batch[chunk]))
            if sum(map(len, buffer)) >= MAX_HELD_COUNTS:
                yield from _sum_counts(buffer)
                buffer = []
    if buffer:
        yield from _sum_counts(buffer)


def _count_document_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Return term counts with one row per document and distinct term."""
    terms, counts, terms_per_doc = [], [], []
    for text in docs["text"].to_pylist():
        term_counts = Counter(text.translate(TERM_TRANSLATION_TABLE).split())
        terms += term_counts.keys()
        counts += term_counts.values()
        terms_per_doc.append(len(term_counts))
    return (
        docs.select(GROUP_COLUMNS)
        .take(np.repeat(np.arange(len(docs)), terms_per_doc))
        .append_column("term", pa.array(terms, pa.binary()))
        .append_column("count", pa.array(counts, pa.int64()))
    )


def _sum_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    keys = [*GROUP_COLUMNS, "term"]
    by_term = pa.Table.from_batches(counts).group_by(keys, use_threads=False)
    totals = by_term.aggregate([("count", "sum"), ("count", "count")])
    totals = totals.select([*keys, "count_sum", "count_count"])
    return totals.rename_columns([*keys, "count", "documents"]).to_batches()


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the distances between the sources of two bands.

    The first block adds a baseline that treats every vocabulary term as unseen, contributing the
    difference between the two floors. Every block then corrects the baseline for its own terms.
    """
    is_term_row = pc.is_valid(tile["term"])
    source_rows = tile.filter(pc.invert(is_term_row))
    term_rows = tile.filter(is_term_row)
    floors, bands, other_bands = (
        source_rows[name].to_numpy() for name in ("floor", "band", "facing")
    )
    terms = pc.unique(term_rows["term"])
    probabilities = np.repeat(floors[:, None], len(terms), axis=1)
    row_indices = pc.index_in(term_rows["source"], source_rows["source"]).to_numpy()
    probabilities[row_indices, pc.index_in(term_rows["term"], terms).to_numpy()] = (
        term_rows["share"].to_numpy()
    )

    distances = np.array(
        [np.abs(probabilities - row).sum(axis=1) for row in probabilities]
    )
    baseline_weight = source_rows["vocabulary"][0].as_py() * (
        source_rows["block"][0].as_py() == 0
    ) - len(terms)
    distances += baseline_weight * np.abs(floors[:, None] - floors)
    source_idx, other_idx = np.nonzero(
        (other_bands[:, None] == bands) & ~np.eye(len(source_rows), dtype=bool)
    )
    pairs = (
        source_rows.select(GROUP_COLUMNS)
        .take(source_idx)
        .append_column("other", source_rows["source"].take(other_idx))
    )
    return pairs.append_column("n", [distances[source_idx, other_idx]])
