import hashlib
import random
from collections import defaultdict

from tests.compare import rows
from tests.llm.texts import make_documents, make_edge_case_documents
from wardlake.llm.exact_dedup import find_exact_duplicates


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (
            i,
            min(group)[1],
            len(group),
            i == min(group)[1],
            hashlib.sha256(normalized).hexdigest(),
        )
        for normalized, group in groups.items()
        for _, i in group
    )


def test_matches_brute_force_with_tiny_and_skewed_blocks(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr("wardlake.llm.exact_dedup.SAMPLE_ONE_IN", 2)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaab \n", k=rng.randrange(16))) for _ in range(400)]
    texts += ["a b" * 7] * 200 + [
        None,
        "",
        "\x0b\t",
        "é",
        "é ",
        "\xa0é",
        "a\0",
        "a\0\0",
    ]
    assert rows(
        find_exact_duplicates(make_documents(spark, texts), block_bytes=2)
    ) == brute_force(texts)


def test_very_long_texts_are_compared_in_full(spark):
    long_text = "word " * 200_000
    texts = [long_text + "a", long_text + "b", long_text + " a", long_text]
    assert rows(
        find_exact_duplicates(make_documents(spark, texts), 1 << 18)
    ) == brute_force(texts)


def test_edge_case_rows_and_empty_input(spark):
    result = find_exact_duplicates(make_edge_case_documents(spark))
    assert rows(result, "doc_id", "keep_id", "group_size") == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
    ]
    assert rows(find_exact_duplicates(make_documents(spark, []))) == []
