import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.compare import rows
from tests.llm.texts import (
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    make_prose,
)
from wardlake.llm.jaccard import JaccardJoin
from wardlake.llm.tiles import Tile


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force(texts):
    sets = [shingles(text) for text in texts]
    edges = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x and 100 * len(x & y) >= 75 * len(x | y)
    ]
    component_ids = list(range(len(sets)))
    for a, b, _ in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]
    canonical_edges = [
        edge for edge in edges if all(sets.index(sets[i]) == i for i in edge[:2])
    ]
    return [
        (i, len(sets[i]), component_ids[i]) for i in range(len(sets))
    ], canonical_edges


def test_matches_brute_force_when_large_clusters_span_many_tiles(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr("wardlake.llm.jaccard.BLOCK_SETS", 16)
    monkeypatch.setattr("wardlake.llm.shingles.SAMPLE_ONE_IN", 8)
    monkeypatch.setattr("wardlake.llm.shingles.COMMON_IN_SAMPLE", 4)
    monkeypatch.setattr("wardlake.llm.shingles.BUCKET_TEXT_BYTES", 20_000)
    rng = random.Random(3)
    words = make_prose(2, 400).split()
    texts = [
        replace_random_words(make_prose(1, 100), seed, rng.randrange(5))
        for seed in range(120)
    ]
    texts += [replace_random_words(make_prose(5, 130), seed, 2) for seed in range(60)]
    texts += [" ".join(words[7 * i : 7 * i + 70]) for i in range(30)]
    texts += [
        " ".join(words[300 : 300 + n])
        for n in (1, 2, 4, 5, 6, 7, 8, 10, 16, 20, 60, 70)
    ]
    texts += [f"{make_prose(3, 80)} {make_prose(seed, 18)}" for seed in range(10, 50)]
    texts += [
        None,
        "",
        " ",
        "Ab\tc",
        "aB c\n",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    rng.shuffle(texts)
    expected_components, expected_pairs = brute_force(texts)

    join = JaccardJoin.of(make_documents(spark, texts))
    assert rows(join.components()) == expected_components
    assert rows(join.pairs()) == expected_pairs


def test_bitmap_filter_prunes_most_dissimilar_sets_without_false_negatives():
    rng = random.Random(4)
    sets = [sorted(rng.sample(range(60), rng.randrange(40, 56))) for _ in range(80)]
    parts = [
        [{"name": 100 * element, "weight": 3} for element in elements]
        for elements in sets
    ]
    tile = Tile(
        pa.table({"size": [3 * len(elements) for elements in sets], "parts": parts}), 75
    )
    similarity = [
        len({*sets[0]} & {*elements}) / len({*sets[0], *elements}) for elements in sets
    ]
    candidates = set(tile.candidates(0, np.arange(80)))
    assert {i for i in range(80) if similarity[i] >= 0.75} <= candidates
    assert all(similarity[i] > 0.7 for i in candidates) and len(candidates) < 70


def test_very_long_texts_and_edge_case_rows(spark):
    long_text = make_prose(6, 100_000)
    different_suffix_text = long_text[: len(long_text) * 3 // 4] + make_prose(7, 25_000)
    docs = make_documents(
        spark,
        {
            -5: long_text,
            1 << 40: replace_random_words(long_text, 0, 500),
            9: different_suffix_text,
        },
    )
    result = JaccardJoin.of(docs.union(make_edge_case_documents(spark))).components()
    assert rows(result, "doc_id", "component_id") == [
        (-5, -5),
        (1, 1),
        (2, 1),
        (3, 3),
        (9, 9),
        (1 << 40, -5),
    ]


def test_empty_input(spark):
    assert rows(JaccardJoin.of(make_documents(spark, [])).components()) == []


def test_tile_rows_scale_linearly_with_templated_documents(spark, monkeypatch):
    original_filled = JaccardJoin._filled
    tile_row_counts = []

    def spy_filled(join, assignments_df):
        tile_row_counts[-1] += assignments_df.count()
        return original_filled(join, assignments_df)

    monkeypatch.setattr(JaccardJoin, "_filled", spy_filled)
    rng = random.Random(5)
    template_segments = [make_prose(seed, 11) for seed in range(30)]
    texts = [
        " ".join(f"{segment} {rng.choice('xy')}" for segment in template_segments)
        for _ in range(3000)
    ]
    for size in (1500, 3000):
        tile_row_counts.append(0)
        components_df = JaccardJoin.of(make_documents(spark, texts[:size])).components()
        assert rows(components_df.select("component_id").distinct()) == [(0,)]
    assert tile_row_counts[1] < 2.3 * tile_row_counts[0]


def test_bitmaps_do_not_saturate_on_large_sets():
    parts = [
        [{"name": n << 32, "weight": 10_000} for n in elements]
        for elements in ((1, 2), (2, 3))
    ]
    tile = Tile(pa.table({"size": [20_000] * 2, "parts": parts}), 75)
    assert tile.candidates(0, np.arange(2)).tolist() == [0]
