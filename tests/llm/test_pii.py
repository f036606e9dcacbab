"""All names, addresses, numbers and secrets in this file are synthetic test data."""

import hashlib
import random
import re
from itertools import pairwise

import numpy as np
import pytest

from tests.compare import rows
from tests.llm.texts import make_documents, make_edge_case_documents, make_prose
from wardlake.llm import queries
from wardlake.llm.corpus import read_documents
from wardlake.llm.pii import detect_pii, fit_pii_model, redact
from wardlake.llm.pii_examples import SPANS_TYPE, generate_synthetic_examples
from wardlake.llm.pii_patterns import PATTERN_DETECTORS, pattern_spans
from wardlake.llm.semi_crf import (
    decode_best_labelling,
    compute_marginals,
    prune_candidates,
)


def reference_pattern_spans(text):
    """Find PII spans with naive regexes that are not optimised for running time."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        reversed_digits = enumerate(extract_digits(value)[::-1])
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in reversed_digits
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (k, *m.span())
        for k, regex, is_valid in detectors
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


def enumerate_labellings(segments, scores, transitions):
    """Return every labelling of non-overlapping segments with entity types, and its score."""
    labellings = [((), 0.0)]
    for index, (start, _) in enumerate(segments):
        for entities, total in list(labellings):
            gap = start - segments[entities[-1][0]][1] if entities else 1
            for kind in range(len(transitions)) if gap >= 0 else ():
                transition = 0 if gap else transitions[entities[-1][1], kind]
                labellings.append(
                    (
                        (*entities, (index, kind)),
                        total + scores[index, kind] + transition,
                    )
                )
    return labellings


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents(
        spark, [make_prose(i).replace(". b", ". B") for i in range(300)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_pii_model(generate_synthetic_examples(corpus))


def redact_texts(spark, model, texts):
    redacted_df = redact(detect_pii(make_documents(spark, texts), model))
    return [text for _, text in rows(redacted_df, "doc_id", "text")]


def test_pattern_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(5), set()
    fragments = [
        *"@@..+-_ (é٣😀",
        "a",
        "b.c",
        "0",
        "1.2",
        "255",
        "256",
        "0018",
        "4242",
        "42424242",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert pattern_spans(text) == reference_pattern_spans(text), text
        seen_kinds.update(kind for kind, _, _ in pattern_spans(text))
    assert seen_kinds == set(PATTERN_DETECTORS)


def test_long_alphanumeric_runs_avoid_quadratic_backtracking():
    assert pattern_spans("a" * 1_000_000 + " " + "1" * 1_000_000) == []
    assert pattern_spans("0" * 1_000_000 + "1.2.3.4") == [("ip", 0, 1_000_007)]


@pytest.mark.parametrize("seed", range(25))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    segments = sorted(
        {(start, start + rng.integers(1, 4)) for start in rng.integers(12, size=9)}
    )
    scores = rng.normal(0, 2, (len(segments), 2))
    transitions = rng.normal(0, 1, (2, 2))
    labellings = enumerate_labellings(segments, scores, transitions)

    best, _ = max(labellings, key=lambda labelling: labelling[1])
    candidates = zip(*prune_candidates(scores, transitions))
    decoded = decode_best_labelling(
        [(*segments[n], k, scores[n, k]) for n, k in candidates], transitions
    )
    assert decoded == [(*segments[index], kind) for index, kind in best]

    entity_probs = np.zeros_like(scores)
    transition_probs = np.zeros_like(transitions)
    normaliser = sum(np.exp(total) for _, total in labellings)
    for entities, total in labellings:
        for entity in entities:
            entity_probs[entity] += np.exp(total) / normaliser
        for (a, kind), (b, next_kind) in pairwise(entities):
            is_adjacent = segments[a][1] == segments[b][0]
            transition_probs[kind, next_kind] += (
                is_adjacent * np.exp(total) / normaliser
            )
    marginals = compute_marginals(*np.array(segments).T, scores, transitions)
    assert np.allclose(marginals[0], entity_probs) and np.allclose(
        marginals[1], transition_probs
    )


def test_detects_held_out_entities_with_exact_boundaries_and_types(spark, model):
    held_out_df = make_documents(
        spark, [make_prose(i).replace("a", "y") for i in range(1000, 1200)]
    )
    examples_df = generate_synthetic_examples(
        held_out_df, 1000, seed=1
    ).withColumnRenamed("spans", "truth")
    n_correct = n_expected = n_predicted = 0
    for row in detect_pii(examples_df, model).collect():
        predicted = {span for span in row.spans if span.kind not in PATTERN_DETECTORS}
        n_correct += len(predicted & set(row.truth))
        n_expected = n_expected + len(row.truth)
        n_predicted = n_predicted + len(predicted)
    assert n_correct >= 0.95 * max(n_expected, n_predicted) > 1000


def test_redaction_uses_context_in_handwritten_sentences(spark, model):
    redactions = {
        "😀 Ask Dr. Okafor or Sarah Whitfield, who lives at 48 Juniper Lane, for it.": "😀 Ask Dr. [name] or [name], who lives at [address], for it.",
        "The tenant was born on 14 March 1982; call (212) 555-0187 or +44 20 7946 0958 today.": "The tenant was born on [birth_date]; call [local_phone] or [phone] today.",
        "Write to j.roe at example dot org or to x@10.0.0.1 with password: Tr0ub4dor3": "Write to [spelt_email] or to [email] with password: [secret]",
    }
    non_pii = [
        "The United Nations met in New York on 14 March 1982 and spent $1,250,000.00 on chairs.",
        "See commit 3f786850e387550fdab836ed7e6dc881de23001b, version 2.4.1 and page 12.",
    ]
    assert redact_texts(spark, model, [*redactions, *non_pii]) == [
        *redactions.values(),
        *non_pii,
    ]


def test_redacts_only_the_pii_at_end_of_long_text(spark, model):
    long_text = f"{make_prose(7, 100_000)}\n{make_prose(8, 5000).upper()}\n"
    assert redact_texts(spark, model, [f"{long_text}SSN 078-05-1120"]) == [
        f"{long_text}SSN [id_number]"
    ]


def test_spans_are_independent_of_chunk_size(spark, corpus, model, monkeypatch):
    passages = [
        text
        for (text,) in rows(generate_synthetic_examples(corpus, 600, seed=2), "text")
    ]
    docs_df = make_documents(
        spark, [" ".join(passages), *passages[:20], "x" * 5000 + " " * 5000]
    )
    baseline = rows(detect_pii(docs_df, model), "doc_id", "spans")
    monkeypatch.setattr("wardlake.llm.segments.STRETCH_CHARS", 37)
    assert rows(detect_pii(docs_df, model), "doc_id", "spans") == baseline
    assert len(baseline[0][1]) > 500


def test_context_does_not_leak_across_documents(spark, model):
    texts = ["born on", "14 March 1982"] * 6
    assert redact_texts(spark, model, texts) == texts


def test_learns_entity_types_from_custom_annotations(spark):
    annotated = [
        (f"ward file MRN-{n} and lot LOT-{n}", [("record", 10, 17)])
        for n in range(100, 250)
    ]
    annotated += [
        (f"LOT-{n} is for MRN-{n}", [("record", 15, 22)]) for n in range(250, 400)
    ]
    examples_df = spark.createDataFrame(
        [*annotated, (None, None)], f"text string, spans {SPANS_TYPE}"
    )
    custom_model = fit_pii_model(examples_df, epochs=20)
    assert redact_texts(spark, custom_model, ["lot LOT-777, file MRN-888"]) == [
        "lot LOT-777, file [record]"
    ]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    assert (
        rows(detect_pii(make_edge_case_documents(spark), model), "spans") == [([],)] * 7
    )
    assert redact_texts(spark, model, [None, "", "\n"]) == [None, "", "\n"]
    empty_df = make_documents(spark, [])
    assert rows(detect_pii(empty_df, model)) == []
    untrained_model = fit_pii_model(generate_synthetic_examples(empty_df, 10).limit(0))
    assert redact_texts(spark, untrained_model, ["Dr. Okafor, a@b.c"]) == [
        "Dr. Okafor, [email]"
    ]


def test_query_matches_reference_patterns_and_preserves_their_spans(spark, sample_dir):
    pii_df = queries.personal_data(spark, sample_dir)
    for row in pii_df.join(read_documents(spark, sample_dir), "doc_id").collect():
        base_spans = reference_pattern_spans(row.text or "")
        serialised = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in base_spans
        )
        assert row.base_sha256 == hashlib.sha256(serialised.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERN_DETECTORS] == [
            serialised.count(k) for k in PATTERN_DETECTORS
        ]
        assert row.spans.startswith(serialised)
        assert not row.spans or re.search("[0-9]", row.text)
