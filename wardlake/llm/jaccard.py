"""An exact Jaccard self-join over word shingles, computed in tiles partitioned by size band.

1. Each set is reduced to the shingle groups (``parts``) that it shares with other sets (see
   ``shingles``), and identical sets are deduplicated to one representative.
2. Length and prefix filtering: similar sets have similar sizes and share one of their rarest
   parts. Each set is therefore added to the posting lists of those parts, in its own size band and
   in the bands of any smaller sets that it could match.
3. Each posting list picks the member most similar to the others as its leader. Lists with the same
   leader and band are merged into a *neighbourhood*, so that a set is shuffled a few times rather
   than once per part.
4. A neighbourhood forms one tile, or is split into several of bounded size. Within a tile, bitmap
   filters prune most pairs before sorted arrays are intersected (see ``tiles``).

No step introduces false negatives, and candidates are never capped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wardlake.llm.corpus import checkpoint_step, deduplicate_by_id, text_or_empty
from wardlake.llm.shingles import group_shared_shingles
from wardlake.llm.tiles import Tile
from wardlake.operators.graph import connected_components
from wardlake.operators.joins import skew_aware_join

# Target sets per block (one side of a tile). Blocks hold fewer if they would exceed the shingle limit.
BLOCK_SETS = 256
SHINGLES_PER_BLOCK = 1 << 19

NEIGHBOURHOOD_KEYS = ["leader", "band"]

_EDGE_COLUMNS = ("doc_id AS a", "root AS b")


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    ``membership`` holds each document's ``n_shingles`` and its ``representative``: the lowest id
    with an identical set. Matches are reported between representatives.
    """

    membership: DataFrame
    percent: int
    _members: DataFrame
    _parts: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, shingle_size: int = 5, percent: int = 75
    ) -> JaccardJoin:
        """Index the full texts of ``docs`` (``doc_id``, ``text``) by ``shingle_size``-word shingles.

        Null, empty and blank texts have an empty set, which matches nothing. The ``percent``
        threshold is inclusive. Rows with a null id are dropped, rows are deduplicated by id, other
        columns are ignored, and empty input produces empty output.
        """
        if not 0 < percent <= 100:
            raise ValueError(f"percent must be between 1 and 100, not {percent}")
        texts = deduplicate_by_id(docs).select("doc_id", text_or_empty().alias("text"))
        shingle_sets = checkpoint_step(
            _build_shingle_sets(group_shared_shingles(texts, shingle_size), percent)
        )
        distinct_sets = checkpoint_step(
            shingle_sets.filter("prefix IS NOT NULL")
            .groupBy("content", "size", "prefix")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        representatives = distinct_sets.selectExpr("content", "doc_id AS lowest")
        membership = shingle_sets.join(representatives, "content", "left").selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(lowest, doc_id) AS representative"
        )
        members = checkpoint_step(_build_neighbourhoods(distinct_sets, percent))
        return cls(
            membership,
            percent,
            members,
            shingle_sets.select("doc_id", "parts").dropna(),
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives (``a`` < ``b``) with their ``similarity``."""
        percent = self.percent

        def find_tile_pairs(rows: pa.Table) -> pa.Table:
            edges = np.fromiter(Tile(rows, percent).links(), "i8, i8, f8")
            pair_ids = np.sort(
                rows["doc_id"].to_numpy()[[edges["f0"], edges["f1"]]], axis=0
            )
            return pa.table(
                {"a": pair_ids[0], "b": pair_ids[1], "similarity": edges["f2"]}
            )

        tiles = self._filled(
            _build_tile_grid(self._members.withColumn("settled", F.lit(False)))
        )
        return tiles.applyInArrow(
            find_tile_pairs, "a long, b long, similarity double"
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's lowest id.

        Sets that are already connected are not compared, so cost is linear in the size of a
        near-duplicate cluster. The first pass compares each block of a neighbourhood with itself
        and the leader, then merges the edges of all blocks. The second pass compares only the sets
        still outside their neighbourhood's largest component with the other blocks.
        """
        percent = self.percent

        def find_tile_components(rows: pa.Table) -> pa.Table:
            leader_first = np.argsort(
                rows["doc_id"].to_numpy() != rows["leader"][0].as_py()
            )
            rows = rows.take(leader_first)
            root_indices = Tile(rows, percent).connect(rows["root"].to_numpy())
            tile_members = rows.select(
                [*NEIGHBOURHOOD_KEYS, "blocks", "doc_id", "size"]
            )
            return tile_members.append_column("root", rows["root"].take(root_indices))

        schema = "leader long, band int, blocks long, doc_id long, size long, root long"
        blocks = self._filled(_tile_with_leader(self._members))
        first_pass = checkpoint_step(blocks.applyInArrow(find_tile_components, schema))
        components = connected_components(first_pass.selectExpr(*_EDGE_COLUMNS))
        multi_block_members = first_pass.filter("blocks > 1 AND doc_id <> leader")
        if multi_block_members.filter("root <> leader").count():
            marked = checkpoint_step(
                _mark_largest_components(multi_block_members, components)
            )
            if marked.filter("NOT settled").count():
                second_pass = self._filled(_build_tile_grid(marked)).applyInArrow(
                    find_tile_components, schema
                )
                components = connected_components(
                    first_pass.union(second_pass).selectExpr(*_EDGE_COLUMNS)
                )

        return skew_aware_join(
            self.membership, components, {"representative": "node"}
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, representative) AS component_id",
        )

    def _filled(self, tile_assignments: DataFrame) -> GroupedData:
        """Join each set's parts onto its tile assignments and group by ``tile``."""
        return (
            tile_assignments.join(self._parts, "doc_id")
            .repartition("tile")
            .groupBy("tile")
        )


def _build_shingle_sets(parts: DataFrame, percent: int) -> DataFrame:
    """Return each document's ``size``, plus ``parts`` and ``prefix`` if it shares enough to match.

    ``left`` is the total weight of a part and all more frequent parts in the set. Its value at a
    pair's rarest common part is an upper bound on their overlap, so the prefix holds the parts
    where it still meets the threshold. ``content`` is a deduplication key that only identical
    sets share.
    """
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("spread"), F.desc("name")
    )
    return (
        parts.withColumn("left", F.sum("weight").over(frequency_window))
        .groupBy("doc_id")
        .agg(
            F.expr("max(weight) FILTER (WHERE name IS NULL) AS size"),
            F.expr("sum(weight) FILTER (WHERE name IS NOT NULL) AS shared"),
            F.expr(
                "collect_list(struct(name, weight, left)) FILTER (WHERE name IS NOT NULL) AS p"
            ),
        )
        .withColumn(
            "p", F.expr(f"IF(100 * shared >= {percent} * size, sort_array(p), NULL)")
        )
        .selectExpr(
            "doc_id",
            "size",
            "transform(p, part -> struct(part.name, part.weight)) AS parts",
            f"filter(p, part -> 100 * part.left >= {percent} * size) AS prefix",
            "IF(shared = size, sha2(array_join(p.name, ' '), 256), string(doc_id)) AS content",
        )
    )


def _build_neighbourhoods(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per neighbourhood and member ``doc_id``. Band b holds sizes of bit length b.

    A pair is compared in the band of its smaller set, which must meet a stricter bound on
    ``left``. Posting lists in which no member could be the smaller set contain no match and are
    dropped, as are members whose ``left`` is too low to match even the list's smallest set. This
    prunes the lists of templates that are frequent but too short to make their documents similar.
    """
    min_match_size = f"({percent} * size + 99) DIV 100"
    could_be_smaller = f"band = home AND {100 + percent} * left >= {2 * percent} * size"
    postings = shingle_sets.selectExpr(
        "doc_id", "size", "length(bin(size)) AS home", "inline(prefix)"
    ).selectExpr("*", f"explode(sequence(length(bin({min_match_size})), home)) AS band")
    leaders = (
        postings.groupBy("name", "band")
        .agg(
            F.expr("min(struct(-left / size, doc_id)).doc_id AS leader"),
            F.expr("min(size) AS smallest"),
            F.expr(f"count(*) > 1 AND any({could_be_smaller}) AS useful"),
        )
        .filter("useful")
    )
    overlap_filter = (
        f"{100 + percent} * left >= {percent} * (size + smallest) OR doc_id = leader"
    )
    members = skew_aware_join(
        postings, leaders, ["name", "band"], "inner", where=overlap_filter
    )
    return members.select(*NEIGHBOURHOOD_KEYS, "doc_id", "size").distinct()


def _tile_with_leader(members: DataFrame) -> DataFrame:
    """Split each neighbourhood into ``blocks`` tiles, replicating the leader to all of them."""
    block_counts = members.groupBy(*NEIGHBOURHOOD_KEYS).agg(
        _count_blocks("true").alias("blocks")
    )
    hashed_block = "array(pmod(xxhash64(doc_id), blocks))"
    return (
        skew_aware_join(members, block_counts, NEIGHBOURHOOD_KEYS, "inner")
        .selectExpr(
            "*",
            f"explode(IF(doc_id = leader, sequence(0, blocks - 1), {hashed_block})) AS block",
        )
        .withColumn("root", F.col("doc_id"))
        .withColumn("tile", F.concat_ws(" ", *NEIGHBOURHOOD_KEYS, "block"))
    )


def _mark_largest_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``root`` to the component id and flag each neighbourhood's largest one as ``settled``."""
    members = members.join(
        components.selectExpr("node AS doc_id", "component"), "doc_id", "left"
    )
    members = members.withColumn("root", F.coalesce("component", "doc_id")).drop(
        "component"
    )
    sizes = members.groupBy(*NEIGHBOURHOOD_KEYS, "root").count()
    largest = sizes.groupBy(*NEIGHBOURHOOD_KEYS).agg(
        F.expr("max(struct(count, root)).root AS main")
    )
    marked = skew_aware_join(members, largest, NEIGHBOURHOOD_KEYS, "inner")
    return marked.withColumn("settled", F.expr("root = main")).drop("main")


def _build_tile_grid(members: DataFrame) -> DataFrame:
    """Assign tiles so that each member that is not ``settled`` is compared with all its neighbours.

    The first ``open`` blocks hold the unsettled members. Each tile pairs one of these blocks with
    itself or with a later block.
    """
    block_counts = members.groupBy(*NEIGHBOURHOOD_KEYS).agg(
        _count_blocks("NOT settled").alias("open"),
        _count_blocks("settled").alias("closed"),
    )
    block_expr = "IF(settled, open + pmod(xxhash64(doc_id), closed), pmod(xxhash64(doc_id), open))"
    return (
        skew_aware_join(
            members, block_counts.filter("open > 0"), NEIGHBOURHOOD_KEYS, "inner"
        )
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other", F.expr("explode(sequence(0, open + IF(settled, 0, closed) - 1))")
        )
        .withColumns(
            {"row": F.least("block", "other"), "column": F.greatest("block", "other")}
        )
        .withColumn("tile", F.concat_ws(" ", *NEIGHBOURHOOD_KEYS, "row", "column"))
    )


def _count_blocks(condition: str) -> Column:
    effective_size = f"greatest(size, {SHINGLES_PER_BLOCK // BLOCK_SETS})"
    return F.expr(
        f"ceil(sum(IF({condition}, {effective_size}, 0)) / {SHINGLES_PER_BLOCK})"
    )
