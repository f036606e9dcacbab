"""Remove lines that duplicate an earlier line of the corpus, exactly or within a single edit.

Two lines are one edit apart if and only if deleting a character from one gives the other, or
deleting the same position from both makes them equal. Each line therefore emits itself and its
single-deletion variants as hashed join keys, and the edit distance of each match is verified (the
FastSS method; Bocek, Hunt and Stiller, 2007). Larger distances are not supported: a line of n
characters has n ** k variants within k edits.

Two lossless optimizations limit the cost. Identical lines are first deduplicated to their earliest
occurrence. And since one edit leaves one half of a line unchanged, a line that shares neither half
with another line of similar length has no near-duplicate and need not emit any variants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.corpus import (
    WORD_PATTERN,
    checkpoint_step,
    deduplicate_by_id,
    prepare_for_text_join,
)
from wardlake.operators.joins import skew_aware_join

# Variants are hashed block by block, so that a line's cost grows only linearly with its length.
BLOCK_CHARS = 64

# Sentinel deletion position for the variant that is the unmodified line.
NO_DELETION = -1


def remove_repeated_lines(
    docs: DataFrame, carry: Sequence[str] = (), min_fuzzy_chars: int = 0
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the ``carry`` columns and ``removed_lines``.

    Lines are split on line feeds and ordered by ``doc_id``, then by zero-based line number.
    ``removed_lines`` lists these numbers. A line is removed if any earlier input line is equal to
    it or one insertion, deletion or substitution away. Lines shorter than ``min_fuzzy_chars`` are
    removed only on an exact match.

    Blank lines and null or empty texts are always preserved. Lines are compared in full, whatever
    their length. Rows with a null id are dropped, rows are deduplicated by id, other columns not
    in ``carry`` are ignored, and empty input produces empty output.
    """
    carry = [name for name in carry if name not in ("doc_id", "text", "removed_lines")]
    docs = deduplicate_by_id(docs, ["text", *carry])
    removed_by_doc = prepare_for_text_join(
        _find_repeated_lines(docs.select("doc_id", "text"), min_fuzzy_chars)
        .groupBy("place.doc_id")
        .agg(F.expr("sort_array(collect_set(place.number)) AS removed_lines"))
    )
    marked = docs.join(removed_by_doc, "doc_id", "left").select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.struct(*carry).alias("carried"),
        F.expr("coalesce(removed_lines, array()) AS removed_lines"),
    )
    retained_numbers = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    text = F.array_join(
        F.expr(f"transform({retained_numbers}, number -> lines[number])"), "\n"
    )
    return marked.select("doc_id", text.alias("text"), "carried.*", "removed_lines")


def _find_repeated_lines(docs: DataFrame, min_fuzzy_chars: int) -> DataFrame:
    """Return the ``place`` of every exact duplicate or near-duplicate of an earlier line."""
    half_hashes = [
        f"xxhash64('{side}', chars - {length_delta}, {side}(line, (chars - {length_delta}) DIV 2))"
        for side in ("left", "right")
        for length_delta in (0, 1)
    ]
    lines = checkpoint_step(
        docs.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .filter(F.col("line").rlike(WORD_PATTERN))
        .withColumn("chars", F.length("line"))
        .selectExpr(
            "struct(doc_id, number) AS place",
            "unhex(left(sha2(line, 256), 32)) AS digest",
            f"IF(chars >= {min_fuzzy_chars}, array({', '.join(half_hashes)}), NULL) AS halves",
        )
    )
    earliest = F.min(F.struct("place", "halves")).alias("line")
    first_occurrences = checkpoint_step(
        lines.groupBy("digest").agg(earliest).select("line.*")
    )
    exact_duplicates = lines.select("place").join(
        first_occurrences, "place", "left_anti"
    )

    candidates = checkpoint_step(_find_candidate_lines(docs, first_occurrences))
    earlier_lines = candidates.selectExpr("place AS earlier", "line AS earlier_line")
    near_duplicates = (
        _find_earlier_neighbours(_hash_deletion_variants(candidates))
        .join(earlier_lines, "earlier")
        .join(candidates, "place")
        .filter(_within_one_edit("line", "earlier_line", "at"))
    )
    return exact_duplicates.union(near_duplicates.select("place"))


def _within_one_edit(a: str, b: str, pos: str) -> str:
    """Build SQL to verify an edit at ``pos``, skipping equal ends, which add no edit distance."""
    suffix_len = f"greatest(length({a}), length({b})) - {pos}"
    edit_spans = [
        f"substr(left({line}, length({line}) - ({suffix_len})), {pos})"
        for line in (a, b)
    ]
    return f"""abs(length({a}) - length({b})) <= 1 AND levenshtein({", ".join(edit_spans)}) <= 1
        AND left({a}, {pos} - 1) = left({b}, {pos} - 1) AND right({a}, {suffix_len}) = right({b}, {suffix_len})"""


def _find_candidate_lines(docs: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return ``place`` and ``line`` for the distinct lines that could have a near-duplicate."""
    half_hashes = first_occurrences.select("place", F.explode("halves").alias("half"))
    shared_hashes = (
        half_hashes.groupBy("half").count().filter("count > 1").drop("count")
    )
    candidates_by_doc = prepare_for_text_join(
        skew_aware_join(half_hashes, shared_hashes, ["half"], "left_semi")
        .groupBy("place.doc_id")
        .agg(F.collect_set("place.number").alias("numbers"))
    )
    split_docs = docs.join(candidates_by_doc, "doc_id").withColumn(
        "lines", F.split("text", "\n")
    )
    candidate_lines = (
        "transform(numbers, number -> struct(number, lines[number] AS line))"
    )
    return split_docs.selectExpr("doc_id", f"inline({candidate_lines})").selectExpr(
        "struct(doc_id, number) AS place", "line"
    )


def _hash_deletion_variants(lines: DataFrame) -> DataFrame:
    """Return each line's ``variant`` hash for every ``deleted`` position and for ``NO_DELETION``.

    A string's hash is the XOR of the hashes of its numbered blocks. A deletion leaves preceding
    blocks unchanged and shifts following blocks by one character, so both forms are hashed once
    per line, and only the block containing the deletion is hashed once per variant.
    """

    def hash_block(block: str) -> str:
        return f"(xxhash64(block_number, {block}) ^ xxhash64(block_number, ''))"

    line_window = Window.partitionBy("place").orderBy("block_number")
    prefix_window = line_window.rowsBetween(Window.unboundedPreceding, -1)
    suffix_window = Window.partitionBy("place").orderBy(F.desc("block_number"))
    suffix_window = suffix_window.rowsBetween(Window.unboundedPreceding, -1)
    block_array = F.regexp_extract_all("line", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0)
    blocks = (
        lines.select("place", F.posexplode(block_array).alias("block_number", "block"))
        .withColumn("next", F.left(F.lead("block", 1, "").over(line_window), F.lit(1)))
        .withColumn("reach", F.concat("block", "next"))
        .withColumn(
            "unmoved", F.expr(f"bit_xor({hash_block('block')})").over(prefix_window)
        )
        .withColumn(
            "moved",
            F.expr(f"bit_xor({hash_block('substr(reach, 2)')})").over(suffix_window),
        )
    )
    # The last block gets one extra position, which represents no deletion.
    positions = "explode(sequence(1, length(block) + int(next = ''))) AS at"
    edited_block_hash = hash_block("overlay(reach PLACING '' FROM at FOR 1)")
    return blocks.selectExpr("*", "length(block) AS chars", positions).selectExpr(
        "place",
        f"nvl(unmoved, 0) ^ {edited_block_hash} ^ nvl(moved, 0) AS variant",
        f"IF(at > chars, {NO_DELETION}, block_number * {BLOCK_CHARS} + at) AS deleted",
    )


def _find_earlier_neighbours(variants: DataFrame) -> DataFrame:
    """Pair each ``place`` with ``earlier`` lines whose variants imply one edit, at position ``at``.

    Lines with the same variant and deletion position are all within one edit of each other, so
    only the earliest is used as a match. This avoids an all-pairs join, however many lines share
    a variant.
    """
    shared_hashes = (
        variants.groupBy("variant").count().filter("count > 1").drop("count")
    )
    shared_variants = checkpoint_step(
        skew_aware_join(variants, shared_hashes, ["variant"], "left_semi")
    )
    earliest = shared_variants.groupBy("variant", "deleted").agg(
        F.min("place").alias("earlier")
    )

    # A deletion matches the same position or an unmodified line; an unmodified line matches any.
    build_side = earliest.selectExpr(
        "variant",
        "earlier",
        "deleted AS theirs",
        "explode(array(deleted, NULL)) AS kind",
    )
    probe_keys = (
        f"IF(deleted = {NO_DELETION}, array(NULL), array(deleted, {NO_DELETION}))"
    )
    probe_side = shared_variants.selectExpr("*", f"explode({probe_keys}) AS kind")
    pairs = skew_aware_join(
        probe_side,
        build_side,
        ["variant", "kind"],
        "inner",
        match_nulls=True,
        where="earlier < place",
    )
    return pairs.groupBy("place", "earlier").agg(
        F.expr("min(greatest(deleted, theirs)) AS at")
    )
