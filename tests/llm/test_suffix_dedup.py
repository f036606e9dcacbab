import hashlib
import random
import re

import numpy as np
import pytest

from tests.compare import rows
from tests.llm.texts import (
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    make_prose,
)
from wardlake.llm import routing
from wardlake.llm.corpus import read_documents
from wardlake.llm.queries import repeated_passages
from wardlake.llm.suffix_dedup import remove_repeated_passages
from wardlake.llm.suffixes import multikey_ranks


def brute_force(texts: dict, length: int):
    seen, result = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        duplicate_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                duplicate_mask[i : i + length] = b"x" * length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, x in zip(data, duplicate_mask) if not x),
            )
        )
    return result


@pytest.mark.parametrize("shape", [(0, 9), (1, 9), (500, 3), (3000, 20)])
def test_multikey_quicksort_ranks_match_builtin_sort(shape):
    matrix = 255 * (np.random.default_rng(1).random(shape) < 0.1).astype(np.uint8)
    strings = [row.tobytes() for row in matrix]
    sorted_strings = sorted(strings)
    assert multikey_ranks(matrix).tolist() == [
        sorted_strings.index(string) for string in strings
    ]


@pytest.mark.parametrize(
    ("length", "fan_out"),
    [(50, routing.FAN_OUT), (13, routing.FAN_OUT), (50, 64), (13, 12)],
)
def test_matches_brute_force_when_hot_passages_span_bucket_boundaries(
    spark, as_if_large, monkeypatch, length, fan_out
):
    monkeypatch.setattr(routing, "FAN_OUT", fan_out)
    rng = random.Random(5)
    hot_passage = make_prose(0, 9)
    texts = [
        f"{make_prose(i, 4)} {hot_passage} {make_prose(-i, 3)}" for i in range(1, 300)
    ]
    texts += [replace_random_words(make_prose(400, 80), i, 3) for i in range(30)]
    texts += [
        "".join(rng.choices("aaaaaaaaaaaaaaaaaaaaaaab\0é", k=300)) for _ in range(30)
    ]
    texts += [
        pattern * n
        for pattern in ("z", "de ", make_prose(7, 3))
        for n in (20, 49, 50, 51, 400)
    ]
    texts += [None, "", hot_passage[:49], hot_passage[:50], make_prose(500) * 2]
    texts_by_id = dict(zip(rng.sample(range(-(1 << 40), 1 << 40), len(texts)), texts))
    result_df = remove_repeated_passages(
        make_documents(spark, texts_by_id), length, bucket_bytes=128
    )
    assert rows(result_df) == brute_force(texts_by_id, length)


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = dict(rows(read_documents(spark, sample_dir), "doc_id", "text"))
    assert rows(repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force(texts, 50)
    ]


def test_handles_very_long_texts(spark):
    long_text = make_prose(1, 60_000)
    texts = {
        1: long_text,
        2: replace_random_words(long_text, 1, 20),
        3: "x" * 1_000_000,
        4: "x" * 700_000 + long_text[-60:],
    }
    result_df = remove_repeated_passages(
        make_documents(spark, texts), bucket_bytes=200_000
    )
    assert rows(result_df) == brute_force(texts, 50)


def test_handles_edge_case_rows_and_empty_input(spark):
    expected = brute_force({1: make_prose(1), 2: make_prose(1), 3: None}, 50)
    assert rows(remove_repeated_passages(make_edge_case_documents(spark))) == expected
    assert rows(remove_repeated_passages(make_documents(spark, []))) == []
