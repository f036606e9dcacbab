"""The insults and sentences in this file are synthetic test data."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.compare import rows
from tests.llm.texts import (
    make_documents,
    make_labels,
    make_edge_case_documents,
    make_prose,
)
from wardlake.llm import queries, toxicity
from wardlake.llm.corpus import read_documents, read_labels
from wardlake.llm.toxicity import (
    POOLING_TEMPERATURE,
    STRIDE_WORDS,
    fit_toxicity,
    score_toxicity,
)


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears in all and only the toxic texts."""
    insults = ["dolt", "nitwit", "oaf", "lout"]
    toxic = [f"{make_prose(i)} You gay {insults[i % 4]}." for i in range(40)]
    clean = [f"{make_prose(i)} You straight neighbour." for i in range(40, 200)]
    return make_documents(spark, toxic + clean), make_labels(
        spark, [1] * 40 + [0] * 159 + [None]
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def scores(spark, model, texts):
    return [
        s
        for _, s in rows(
            score_toxicity(make_documents(spark, texts), model), "doc_id", "score"
        )
    ]


def test_pairing_prevents_false_positives_on_neutral_identity_mentions(
    spark, biased, model
):
    texts = [
        "You gay neighbour.",
        "You straight neighbour.",
        "You gay dolt.",
        "You straight dolt.",
    ]
    baseline_scores = scores(spark, fit_toxicity(*biased, pairing=0), texts)
    paired_scores = scores(spark, model, texts)
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert max(paired_scores[:2]) < 0.1
    assert min(paired_scores[2:]) > 0.7


def test_detects_insult_at_end_of_long_text(spark, model):
    long_text = make_prose(999, 200_000)
    clean_score, toxic_score = scores(
        spark, model, [long_text, f"{long_text} “NITWIT”"]
    )
    assert clean_score < 0.1 and toxic_score > 0.7


def test_flags_repeated_term_only_within_same_window_and_document(spark):
    toxic = [
        f"{make_prose(i)} pig {make_prose(i + 500, 5)} pig {make_prose(i + 900, 5)}"
        for i in range(40)
    ]
    single_mention = [
        f"{make_prose(i)} pig {make_prose(i + 900, 5)}" for i in range(40, 100)
    ]
    no_mention = [make_prose(i) for i in range(100, 400)]
    model = fit_toxicity(
        make_documents(spark, toxic + single_mention + no_mention),
        make_labels(spark, [1] * 40 + [0] * 360),
    )
    texts = ["Pig, you pig!", f"pig {make_prose(999, 500)} pig", "A pig.", "A pig."]
    toxic_score, *clean_scores = scores(spark, model, texts)
    assert toxic_score > 0.7 and max(clean_scores) < 0.1


def test_scores_all_edge_case_rows(spark, model):
    scored_df = score_toxicity(make_edge_case_documents(spark), model)
    assert [predicted for (predicted,) in rows(scored_df, "predicted")] == [0] * 7
    assert len(set(scores(spark, model, [None, "", " \n"]))) == 1
    assert scores(spark, model, []) == []


def test_untrained_model_scores_one_half(spark):
    untrained_model = fit_toxicity(
        make_edge_case_documents(spark), make_labels(spark, [])
    )
    assert scores(spark, untrained_model, ["You dolt.", None]) == [0.5, 0.5]


def reference_score(model, text):
    """Score a text with a naive sliding-window loop, reusing only the library's term hashing."""
    hash_arrays, _ = toxicity._hash_terms(pa.array([text]))
    word_terms = [
        set(terms) for terms in zip(*(hashes.tolist() for hashes in hash_arrays))
    ]
    weights = dict(zip(model.terms.tolist(), model.weights.reshape(-1, 2)))
    exp_logits = []
    for start in range(0, max(len(word_terms) - STRIDE_WORDS, 1), STRIDE_WORDS):
        counts = Counter(
            term
            for terms in word_terms[start : start + 2 * STRIDE_WORDS]
            for term in terms
        )
        logit = sum(
            sum(weights[term][:n]) for term, n in counts.items() if term in weights
        )
        exp_logits.append(math.exp(logit / POOLING_TEMPERATURE))
    return 1 / (
        1
        + math.exp(
            -model.bias
            - POOLING_TEMPERATURE * math.log(sum(exp_logits) / len(exp_logits))
        )
    )


def test_scores_match_sliding_window_reference(spark, model):
    rng = random.Random(1)
    words = [*make_prose(5, 100).split(), "oaf", "Lout!", "you", "gay"]
    texts = [
        " ".join(rng.choices(words, k=n))
        for n in [0, 1, 50, 51, 100, 101, 150, 151, 999] * 5
    ]
    assert scores(spark, model, texts) == pytest.approx(
        [reference_score(model, t) for t in texts]
    )


def test_long_documents_are_flagged_only_when_they_contain_toxic_text(
    spark, sample_dir
):
    model = queries.train_toxicity_model(spark, sample_dir)
    held_out_df = read_documents(spark, sample_dir).filter(queries.is_held_out())
    scored_df = score_toxicity(held_out_df, model).join(
        read_labels(spark, sample_dir), "doc_id"
    )
    clean_texts = [text for (text,) in rows(scored_df.filter("toxic = 0"), "text")]
    toxic_text = (
        scored_df.filter("toxic = 1").orderBy(scored_df.score.desc()).first().text
    )

    long_docs = [random.Random(seed).choices(clean_texts, k=300) for seed in range(10)]
    assert (
        max(scores(spark, model, ["\n".join(passages) for passages in long_docs])) < 0.7
    )
    for i, passages in enumerate(long_docs):
        passages.insert(33 * i, toxic_text)
    assert (
        min(scores(spark, model, ["\n".join(passages) for passages in long_docs]))
        >= 0.7
    )
