import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from tests.compare import sort_rows, rows
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_edge_case_documents,
    make_prose,
    with_conflicting_columns,
)
from wardlake.llm.divergence import TermProfiles
from wardlake.operators.frames import create_local_df


def brute_force(docs, min_documents, top):
    """Compute distances and distinctive terms from dense distributions using integer arithmetic."""
    by_lang = defaultdict(lambda: defaultdict(list))
    for _, text, lang, source, *_ in docs:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        by_lang[lang or ""][source or ""].append(terms)

    distances, distinctive_terms = [], []
    for lang, sources in by_lang.items():
        texts = sum(sources.values(), [])
        doc_freq = Counter(term for terms in texts for term in set(terms))
        vocab = {term for term, n in doc_freq.items() if n >= min_documents}
        q = smoothed_distribution(texts, vocab)
        p = {
            source: smoothed_distribution(source_texts, vocab)
            for source, source_texts in sources.items()
        }
        for a, b in permutations(p, 2):
            distances.append(
                (lang, a, b, sum(abs(p[a][term] - p[b][term]) for term in vocab))
            )
        for source, source_texts in sources.items():
            excess = {
                term: p[source][term] - q[term]
                for term in vocab & {*sum(source_texts, [])}
            }
            distinctive_terms += [
                (lang, source, term, n) for term, n in excess.items() if n > 0
            ]
    return rank_items(distances), [
        row for row in rank_items(distinctive_terms) if row[-1] <= top
    ]


def smoothed_distribution(texts, vocab):
    counts = Counter(term for terms in texts for term in terms if term in vocab)
    total = counts.total() + 5 * len(vocab)
    return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}


def rank_items(items):
    rank_by_group, result = Counter(), []
    for item in sorted(items, key=lambda item: (-item[3], item[2].encode())):
        rank_by_group[item[:2]] += 1
        result.append((*item, rank_by_group[item[:2]]))
    return sort_rows(result)


def assert_equals_brute_force(docs, min_documents, top):
    profiles = TermProfiles.of(docs, min_documents)
    expected_distances, expected_terms = brute_force(docs.collect(), min_documents, top)
    assert rows(profiles.distances()) == expected_distances
    assert rows(profiles.distinctive_terms(top)) == expected_terms


def test_matches_brute_force_across_many_tiles(spark, monkeypatch, as_if_large):
    monkeypatch.setattr("wardlake.llm.divergence.TILE_SOURCES", 3)
    monkeypatch.setattr("wardlake.llm.divergence.TILE_TERMS", 7)
    monkeypatch.setattr("wardlake.llm.divergence.MAX_HELD_COUNTS", 10)
    rng = random.Random(4)
    sources = [None, "", "é", "\uffff", "😀", *"abcde", *["hot"] * 5]
    alphabet = "aAbZÉé\xa0\uffff😀 7_@[`{\x7f\0\n"
    docs = [
        (
            i,
            "".join(rng.choices(alphabet, k=40)),
            rng.choice(["en", "", None]),
            rng.choice(sources),
        )
        for i in range(300)
    ]
    docs += [
        (300, None, "en", "no terms"),
        (301, "a " * 400_000 + "b", "en", "very long"),
    ]
    docs += [(302, "rare", "no vocabulary", "a"), (303, "", "no vocabulary", "b")]
    docs += [(304, "same", "one source", "a")] * 4
    docs_df = create_local_df(spark, [(*doc, None) for doc in docs], DOCUMENTS_SCHEMA)
    assert_equals_brute_force(with_conflicting_columns(docs_df), min_documents=4, top=5)


def test_min_documents_uses_document_frequency_not_term_frequency(spark):
    docs = make_documents(
        spark, ["Tea tea tea milk", "MILK!", "sugar", "sugar"], lambda i: "ab"[i // 2]
    )
    profiles = TermProfiles.of(docs, min_documents=2, smoothing=1)
    assert rows(profiles.distinctive_terms()) == [
        ("", "a", "milk", 250_000_000, 1),
        ("", "b", "sugar", 250_000_000, 1),
    ]
    assert rows(profiles.distances()) == [
        ("", "a", "b", 10**9, 1),
        ("", "b", "a", 10**9, 1),
    ]


def test_edge_case_rows_and_empty_input(spark):
    extra_docs = make_documents(
        spark, [make_prose(1), make_prose(2)], lambda i: f"source {i}"
    )
    assert_equals_brute_force(
        make_edge_case_documents(spark).union(extra_docs), min_documents=2, top=50
    )
    assert_equals_brute_force(make_documents(spark, []), min_documents=1, top=50)
