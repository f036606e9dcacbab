"""The pages and URLs in this file are synthetic test data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.texts import with_conflicting_columns
from wardlake.llm.language import (
    INITIAL_TRUST,
    MAX_LANGUAGES,
    SMOOTHING,
    TEXT_WEIGHT,
    TRIGRAM_BITS,
    fit_language_model,
    identify_languages,
    extract_page_text,
)
from wardlake.operators.frames import create_local_df

GERMAN = "Der schnelle Fuchs springt über den schlafenden Hund und läuft zurück. "
ENGLISH = "The quick fox jumps over the sleeping dog and then walks away with it. "


@pytest.fixture(scope="module")
def model(spark):
    texts = [("de", GERMAN), ("en", ENGLISH * 50), ("en", None), (None, GERMAN)]
    return fit_language_model(create_local_df(spark, texts, "lang string, text string"))


def run_language_id(spark, model, pages):
    pages_df = create_local_df(spark, pages, "page_id long, url string, html string")
    return identify_languages(with_conflicting_columns(pages_df), model)


def test_each_signal_determines_language_when_others_are_absent(spark, model):
    background_pages = [(None, "https://news.example.org/a", f"<p>{GERMAN}")] * 30
    background_pages += [
        (None, f"https://site{i}.org/a", f"<html lang=en>{ENGLISH}") for i in range(60)
    ]
    hidden_html = (
        f"<script>{ENGLISH * 9}</script><!-- {ENGLISH * 9} --><nav>{ENGLISH * 9}"
    )
    cases = {
        "host": ("HTTP://me@News.Example.org:80/b", "42", "de"),
        "domain": ("https://new.example.org/", None, "de"),
        "unrelated host": ("https://other.org/", "", "en"),
        "country suffix": ("https://other.de/", "", "de"),
        "markup": (None, "<HTML class=x LANG='de-AT'>", "de"),
        "header": (
            "nonsense",
            '<meta http-equiv="Content-Language" content="de">',
            "de",
        ),
        "unknown markup": (None, "<html lang=xx>", "en"),
        "text over the rest": (
            "https://news.example.org/c",
            f"<html lang=de>{ENGLISH}",
            "en",
        ),
        "hidden text": (None, GERMAN + hidden_html, "de"),
        "very long text": (None, ENGLISH * 5_000 + GERMAN * 10_000, "de"),
        "nothing": (None, None, "en"),
    }
    pages = [(i, url, html) for i, (url, html, _) in enumerate(cases.values())]
    result = rows(
        run_language_id(spark, model, background_pages + pages),
        "page_id",
        "language",
        "confidence",
    )
    assert len(result) == len(background_pages + pages)
    predicted = {
        name: row[1] for name, row in zip(cases, result[len(background_pages) :])
    }
    assert predicted == {name: case[2] for name, case in cases.items()}
    assert all(0.5 <= confidence <= 1 for *_, confidence in result)


def test_tie_resolves_to_first_language(spark, model):
    result = run_language_id(spark, model, [(1, None, None)])
    assert rows(result, "language", "confidence") == [("de", 0.5)]


def test_empty_input_and_empty_training_data(spark, model):
    assert rows(run_language_id(spark, model, [])) == []
    untrained_model = fit_language_model(
        create_local_df(spark, [], "lang string, text string")
    )
    assert rows(
        run_language_id(spark, untrained_model, [(1, None, GERMAN)]), "language"
    ) == [(None,)]


def test_extracts_text_despite_unusual_markup_and_entities(spark, model):
    entity_encoded = "".join(f"&#{ord(char)};" for char in GERMAN).replace(
        "&#252;", "&uuml;"
    )
    prefixes = [
        "<nav-bar>",
        "<script src='a.js'/>",
        "<aside/>",
        "1 < 2 ",
        f"&#{'9' * 5000};",
    ]
    bodies = [*(prefix + GERMAN * 3 + ">" for prefix in prefixes), entity_encoded * 3]
    pages = [(n, None, f"<html lang=en>{body}") for n, body in enumerate(bodies)]
    assert rows(run_language_id(spark, model, pages), "language") == [("de",)] * len(
        pages
    )
    assert (
        spark.range(1).select(extract_page_text(F.lit(entity_encoded))).first()[0]
        == GERMAN
    )


def test_raises_on_too_many_languages(spark):
    training_df = spark.range(MAX_LANGUAGES + 1).selectExpr("id AS lang", "'a' AS text")
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(training_df)


def reference_trigrams(text):
    letters = re.sub(rb"[^a-z\x80-\xff]", b"\0", text.encode().lower())
    codes = (
        int.from_bytes((letters + b"\0\0")[i : i + 3], "big")
        for i in range(len(letters))
    )
    return [code * 0x9E3779B1 % 2**32 >> 32 - TRIGRAM_BITS for code in codes]


def test_confidences_match_per_page_bayes_reference(spark, model):
    rng, languages = random.Random(2), ["de", "en"]
    hosts = ["a.one.org", "b.one.org", "c.two.org", "d.three.de"]
    words = (GERMAN + ENGLISH).split()
    pages = [
        (rng.choice(hosts), rng.choice([*languages, ""]), rng.choice(words))
        for _ in range(40)
    ]
    trigram_counts = [
        Counter(reference_trigrams(text)) for text in (GERMAN, ENGLISH * 50)
    ]

    def text_probs(word):
        trigrams = list(filter(None, reference_trigrams(f" {word}")))
        epsilon = 0.01 / 2**TRIGRAM_BITS
        likelihoods = [
            math.prod(counts[g] / counts.total() + epsilon for g in trigrams)
            for counts in trigram_counts
        ]
        return (
            np.power(likelihoods, TEXT_WEIGHT)
            / np.power(likelihoods, TEXT_WEIGHT).sum()
        )

    def soft_counts(predicate):
        return sum(
            (text_probs(page[2]) for page in pages if predicate(page)), np.zeros(2)
        )

    def biased_prior(weights, lang):
        one_hot = np.array(languages) == lang
        return (1 - INITIAL_TRUST) * weights / weights.sum() + INITIAL_TRUST * one_hot

    declared_counts = {
        lang: soft_counts(lambda p: p[1] == lang)
        + SMOOTHING * biased_prior(np.ones(2), lang)
        for lang in languages
    }
    expected = []
    for host, declared_lang, word in pages:
        scores = biased_prior(
            soft_counts(bool) - text_probs(word) + SMOOTHING / 2, host.split(".")[-1]
        )
        for host_suffix in (host.split(".", 2)[2], host.split(".", 1)[1], host):
            scores = (
                soft_counts(lambda p: p[0].endswith(host_suffix))
                + SMOOTHING * scores / scores.sum()
            )
            scores -= text_probs(word)
        scores *= text_probs(word) * (
            declared_counts[declared_lang] / sum(declared_counts.values())
            if declared_lang
            else 1
        )
        expected.append(
            (languages[scores.argmax()], pytest.approx(scores.max() / scores.sum()))
        )

    page_rows = [
        (n, f"//{p[0]}/", f"<html lang='{p[1]}'>{p[2]}") for n, p in enumerate(pages)
    ]
    actual = rows(
        run_language_id(spark, model, page_rows), "page_id", "language", "confidence"
    )
    assert [row[1:] for row in actual] == expected
