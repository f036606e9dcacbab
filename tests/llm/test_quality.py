"""The junk texts in this file are synthetic test data."""

import math
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import rows
from tests.llm.texts import (
    make_documents,
    make_labels,
    make_edge_case_documents,
    make_prose,
)
from wardlake.llm.corpus import sample_labelled_documents
from wardlake.llm.quality import (
    CONVERGENCE_TOLERANCE,
    Ftrl,
    _extract_features,
    fit_quality_model,
    score_quality,
)


def make_junk_text(seed: int) -> str:
    words = make_prose(seed, 20).split()
    return (
        " | ".join(words)
        if seed % 2
        else " ".join(word for word in words for _ in range(6))
    )


def test_ftrl_update_minimises_regularised_objective():
    """Each weight minimises the accumulated linearised loss plus the proximal, L1 and L2 terms."""
    ftrl = Ftrl(alpha=0.5, l1=0.3, l2=0.2)
    z = np.zeros(1)
    n = np.zeros(1)
    grid = np.linspace(-3, 3, 60_001)
    cost = ftrl.l1 * abs(grid) + (ftrl.l2 + ftrl.beta / ftrl.alpha) * grid**2 / 2
    for label in (1, 1, 0, 1, 0, 0, 0, 0):
        weight, prev_n = ftrl.weights(z, n)[0], n[0]
        ftrl.update(z, n, np.array([0]), np.array([1.0]), label)
        cost += (1 / (1 + np.exp(-weight)) - label) * grid
        cost += (
            (np.sqrt(n[0]) - np.sqrt(prev_n)) / ftrl.alpha * (grid - weight) ** 2 / 2
        )
        assert ftrl.weights(z, n)[0] == pytest.approx(grid[cost.argmin()], abs=1e-3)


def test_sharded_training_generalises_to_unseen_words(spark, monkeypatch):
    monkeypatch.setattr("wardlake.llm.quality.SHARD_BYTES", 20_000)
    texts = [make_prose(i) for i in range(100)] + [
        make_junk_text(i) for i in range(100, 140)
    ]
    model = fit_quality_model(
        make_documents(spark, texts), make_labels(spark, [1] * 100 + [0] * 39 + [None])
    )
    assert 0 < np.count_nonzero(model.weights) < len(model.weights) / 10

    unseen = [
        make_prose(500).replace("a", "y"),
        make_prose(501, 200_000),
        make_junk_text(502),
        make_junk_text(503) * 2000,
    ]
    scored_df = score_quality(
        make_documents(spark, [t.replace("o", "w") for t in unseen]), model
    )
    assert rows(scored_df, "doc_id", "predicted") == [(0, 1), (1, 1), (2, 0), (3, 0)]
    blank_scores = rows(
        score_quality(make_documents(spark, [None, "", "\n"]), model), "score"
    )
    assert len(set(blank_scores)) == 1 and 0 < blank_scores[0][0] < 1


def test_untrained_model_scores_edge_case_rows_one_half(spark):
    model = fit_quality_model(
        make_documents(spark, []), make_labels(spark, [1, 0]), passes=1
    )
    assert (
        rows(
            score_quality(make_edge_case_documents(spark), model), "score", "predicted"
        )
        == [(0.5, 1)] * 7
    )
    assert rows(score_quality(make_documents(spark, []), model)) == []


def reference_features(text):
    """Return word and word-shape n-gram features without feature hashing."""
    punctuation = re.escape(string.punctuation)
    words = re.findall(f"[{punctuation}]+|[^{punctuation} \n]+", text)
    phrase_counts = Counter(tuple(words[i : i + 4]) for i in range(len(words)))

    def get_word_shape(i):
        if i and words[i] == words[i - 1]:
            return "echo"
        if phrase_counts[tuple(words[i : i + 4])] > 1:
            return "repeat"
        return re.sub(
            "[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", words[i][:2]))
        )

    ngram_counts = Counter()
    for kind, tokens in enumerate(
        [words, [get_word_shape(i) for i in range(len(words))]]
    ):
        ngram_counts.update(
            (kind, n, *tokens[i : i + n]) for n in (1, 2) for i in range(len(tokens))
        )
    return {"bias": 1} | {
        ngram: math.sqrt(count / len(words)) for ngram, count in ngram_counts.items()
    }


def test_features_training_and_scores_match_reference(spark):
    texts = [make_prose(i, 12).title() for i in range(4)]
    texts += [make_junk_text(1), make_junk_text(2), "Ab 12 c d; Ab 12 c d", ""]
    for text in texts:
        feature_values = _extract_features(pa.array([text]), 1 << 30).values
        assert sorted(feature_values) == pytest.approx(
            sorted(reference_features(text).values())
        )

    ftrl = Ftrl()
    z = defaultdict(float)
    n = defaultdict(float)

    def get_weight(ngram):
        thresholded_z = math.copysign(max(abs(z[ngram]) - ftrl.l1, 0), z[ngram])
        return -thresholded_z / (
            (ftrl.beta + math.sqrt(n[ngram])) / ftrl.alpha + ftrl.l2
        )

    def score(text):
        return 1 / (
            1
            + math.exp(
                -sum(get_weight(g) * x for g, x in reference_features(text).items())
            )
        )

    docs_df = make_documents(spark, texts)
    labels_df = make_labels(spark, [1, 1, 1, None, 0, 0])
    examples = rows(
        sample_labelled_documents(docs_df, labels_df, 100), "draw", "text", "label"
    )
    losses = [math.inf]
    while len(losses) < 2 or losses[-2] - losses[-1] >= CONVERGENCE_TOLERANCE:
        losses.append(0)
        for _, text, label in examples:
            error = score(text) - label
            losses[-1] -= math.log(1 - abs(error)) / len(examples)
            for ngram, x in reference_features(text).items():
                sigma = (
                    math.sqrt(n[ngram] + (error * x) ** 2) - math.sqrt(n[ngram])
                ) / ftrl.alpha
                z[ngram] += error * x - sigma * get_weight(ngram)
                n[ngram] += (error * x) ** 2
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df, passes=1, hash_bits=22)
    )
    assert [s for _, s in rows(scored_df, "doc_id", "score")] == pytest.approx(
        [*map(score, texts)]
    )
