"""Identify the language of web pages by combining evidence with Bayes' rule.

    posterior = P(text | language) * P(declared language | language) * P(language | URL)

The text likelihood comes from a naive Bayes model of byte trigrams. The other two factors are
estimated from the crawl itself, using each page's text prediction as a soft vote. Votes per
declared language measure how reliable the markup is. Votes per host, domain and suffix form a
hierarchical prior: each level is smoothed towards its parent, so a host with few pages backs off
to its domain and suffix. A page's own vote is always excluded from its prior (leave-one-out).
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import flatten_bytes, slice_by_bytes, segment_sums
from wardlake.llm.corpus import checkpoint_step, text_or_empty
from wardlake.operators.joins import skew_aware_join

TRIGRAM_BITS = 16

# Bounds the model size (2 ** TRIGRAM_BITS parameters per language). More labels raise an error.
MAX_LANGUAGES = 256

# Overlapping trigrams are far from independent, so their log-likelihood is scaled by this factor.
TEXT_WEIGHT = 0.15

# Pseudo-count, in pages, that each level of the prior inherits from its parent level.
SMOOTHING = 10.0

# Assumed accuracy of a declared language or a country suffix, before any votes are counted.
INITIAL_TRUST = 0.8

# Country-code TLDs with one clearly dominant language.
SUFFIXES_BY_LANGUAGE = {
    "de": ("de", "at"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe", "bo"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Matches non-content elements (unless self-closing), comments, tags and overlong numeric entities.
_NON_CONTENT_PATTERN = (
    r"(?is)<(script|style|nav|footer|aside)(?:\s[^<>]*+)?(?<!/)>.*?(?:</\1\s*>|\z)"
    r"|<!--.*?(?:-->|\z)|<[a-z/!?][^<>]*>|&#[0-9]{20,}"
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[^.]+))$"
)

# Lowercases ASCII letters, preserves the bytes of multi-byte characters and maps the rest to 0.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 0
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed byte trigrams for each of the ``languages``."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: Column) -> Column:
        """Return an array with the log-likelihood of the full text under each language."""

        @F.arrow_udf("array<double>")
        def score_texts(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(self.languages)))
            for chunk in slice_by_bytes(texts):
                trigrams, bounds = _hash_trigrams(texts[chunk])
                for language_index, log_probs in enumerate(self.log_probabilities):
                    scores[chunk, language_index] = segment_sums(
                        log_probs[trigrams], bounds
                    )
            return pa.array(scores.tolist(), pa.list_(pa.float64()))

        return score_texts(text)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a trigram model on each full ``text``, labelled by ``lang``. Unlabelled rows are ignored."""
    labelled = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    labels = labelled.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1)
    languages = [row.lang for row in labels.collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    n_cells = len(languages) << TRIGRAM_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            offsets = (
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
                << TRIGRAM_BITS
            )
            for chunk in slice_by_bytes(batch["text"]):
                trigrams, bounds = _hash_trigrams(batch["text"][chunk])
                np.add.at(
                    counts, trigrams + np.repeat(offsets[chunk], np.diff(bounds)), 1
                )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    partition_counts = labelled.mapInArrow(count_trigrams, "cell long, n long")
    totals = partition_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_cells)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    counts = counts.reshape(len(languages), 1 << TRIGRAM_BITS)

    # Smooth after normalizing, so an unseen trigram's probability is independent of training size.
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(frequencies + 0.01 / (1 << TRIGRAM_BITS))
    log_probabilities[:, 0] = 0
    return LanguageModel(languages, log_probabilities)


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``language`` and ``confidence`` for each page (``page_id``, ``url``, ``html``).

    The evidence is also returned: ``text_language``, ``declared`` and ``host``.

    Missing evidence is uninformative. A page without text is classified by its markup and URL, a
    page without a URL uses the crawl-wide prior, and a declared language unknown to the model is
    ignored. Ties go to the language that sorts first, and a model without languages predicts null.
    Every row, including duplicates, is scored on its full text and contributes a vote. Other
    columns are ignored, and empty input produces empty output.
    """
    languages = model.languages
    evidence = checkpoint_step(_extract_evidence(pages, model))
    by_host = checkpoint_step(
        _sum_votes(evidence, ["suffix", "domain", "host"], languages)
    )
    by_domain = _sum_votes(by_host, ["domain"], languages).withColumnRenamed(
        "vote", "domain_votes"
    )
    by_suffix = _sum_votes(by_host, ["suffix"], languages).withColumnRenamed(
        "vote", "suffix_votes"
    )
    hosts = skew_aware_join(
        skew_aware_join(by_host, by_domain, ["domain"]), by_suffix, ["suffix"]
    ).selectExpr("host", "vote AS host_votes", "domain_votes", "suffix_votes")
    supported_declaration = F.when(F.col("declared").isin(languages), F.col("declared"))
    declarations = evidence.withColumn("declared", supported_declaration)
    by_declared = dict(_sum_votes(declarations, ["declared"], languages).collect())

    labels = F.lit(list(languages)).cast("array<string>")
    uniform = F.transform(labels, lambda _: F.lit(1.0))
    global_votes = _double_array_literal(
        sum(map(np.array, by_declared.values()), np.zeros(len(languages)))
    )
    scored = skew_aware_join(evidence, hosts, ["host"]).withColumn(
        "belief", _smooth_votes(global_votes, uniform)
    )
    scored = scored.withColumn(
        "belief",
        _bias_towards_language(F.col("belief"), labels, _language_from_suffix()),
    )
    for level in ("suffix_votes", "domain_votes", "host_votes"):
        smoothed = _smooth_votes(F.col(level), F.col("belief"))
        scored = scored.withColumn("belief", F.coalesce(smoothed, "belief"))
    markup_likelihoods = F.coalesce(
        _declaration_likelihoods(by_declared, languages), uniform
    )
    scored = scored.withColumn(
        "belief",
        _elementwise_product(
            _elementwise_product(F.col("belief"), markup_likelihoods), F.col("text")
        ),
    )
    return scored.select(
        "page_id",
        _most_likely_language(F.col("belief"), labels).alias("language"),
        F.try_divide(F.array_max("belief"), _array_sum(F.col("belief"))).alias(
            "confidence"
        ),
        F.when(
            F.array_max("vote") > 0, _most_likely_language(F.col("vote"), labels)
        ).alias("text_language"),
        "declared",
        "host",
    )


def extract_page_text(html: Column) -> Column:
    """Extract a page's visible content as plain text, with HTML entities decoded."""

    @F.arrow_udf("string")
    def decode_entities(texts: pa.Array) -> pa.Array:
        has_entity = pc.match_substring(texts, "&")
        unescaped = pa.array(
            map(unescape, texts.filter(has_entity).to_pylist()), texts.type
        )
        return pc.replace_with_mask(texts, has_entity, unescaped)

    return decode_entities(
        F.make_valid_utf8(F.regexp_replace(html, _NON_CONTENT_PATTERN, " "))
    )


def _extract_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's URL components, declared language, ``text`` likelihoods and ``vote``."""

    def extract_or_null(text: Column | str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))

    def lower_ascii(text: Column) -> Column:
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    html = text_or_empty("html")
    parsed = pages.select(
        "page_id",
        extract_or_null(lower_ascii(text_or_empty("url")), _HOST_PATTERN).alias("host"),
        lower_ascii(
            F.coalesce(
                *(
                    extract_or_null(html, pattern)
                    for pattern in _LANG_DECLARATION_PATTERNS
                )
            )
        ).alias("declared"),
        model.log_likelihoods(extract_page_text(html)).alias("logs"),
    ).withColumn("best", F.array_max("logs"))
    relative_likelihoods = F.transform(
        "logs", lambda score: F.exp(TEXT_WEIGHT * (score - F.col("best")))
    )
    has_text = (F.col("best") < 0).cast("double")
    return parsed.withColumn("text", relative_likelihoods).select(
        "page_id",
        "host",
        F.coalesce(extract_or_null("host", _DOMAIN_PATTERN), "host").alias("domain"),
        F.substring_index("host", ".", -1).alias("suffix"),
        "declared",
        "text",
        F.transform(
            _normalize_array(F.col("text")), lambda prob: prob * has_text
        ).alias("vote"),
    )


def _sum_votes(
    df: DataFrame, keys: Sequence[str], languages: Sequence[str]
) -> DataFrame:
    totals = F.array(*(F.sum(F.col("vote")[i]) for i in range(len(languages))))
    return df.groupBy(*keys).agg(totals.cast("array<double>").alias("vote"))


def _smooth_votes(votes: Column, parent_prior: Column) -> Column:
    """Return one level's leave-one-out votes plus pseudo-counts from the parent level."""
    other_votes = F.zip_with(
        votes, "vote", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return F.zip_with(
        other_votes,
        _normalize_array(parent_prior),
        lambda count, prob: count + SMOOTHING * prob,
    )


def _bias_towards_language(prior: Column, labels: Column, language: Column) -> Column:
    """Shift the prior towards ``language``, if it is one of the ``labels``."""
    return F.zip_with(
        _normalize_array(prior),
        labels,
        lambda prob, label: (1 - INITIAL_TRUST) * prob
        + F.when(label == language, INITIAL_TRUST).otherwise(0.0),
    )


def _language_from_suffix() -> Column:
    suffix = F.col("suffix")
    return F.coalesce(
        *(
            F.when(suffix.isin(*tlds), lang)
            for lang, tlds in SUFFIXES_BY_LANGUAGE.items()
        )
    )


def _declaration_likelihoods(votes: dict, languages: Sequence[str]) -> Column:
    """Return P(declared | language) per language, or null if the declaration is missing or unknown."""
    n_langs = len(languages)
    confusion = np.array(
        [votes.get(lang, [0.0] * n_langs) for lang in languages]
    ).reshape(n_langs, n_langs)
    confusion += SMOOTHING * (
        INITIAL_TRUST * np.eye(n_langs) + (1 - INITIAL_TRUST) / max(n_langs, 1)
    )
    likelihoods = F.array(
        *map(_double_array_literal, confusion / confusion.sum(axis=0))
    ).cast("array<array<double>>")
    labels = F.lit(list(languages)).cast("array<string>")
    return F.get(
        likelihoods, F.array_position(labels, F.col("declared")).cast("int") - 1
    )


def _most_likely_language(scores: Column, labels: Column) -> Column:
    return F.get(labels, F.array_position(scores, F.array_max(scores)).cast("int") - 1)


def _double_array_literal(values: np.ndarray) -> Column:
    return F.lit(values.tolist()).cast("array<double>")


def _elementwise_product(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x * y)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_array(values: Column) -> Column:
    return F.zip_with(
        values,
        F.array_repeat(_array_sum(values), F.size(values)),
        lambda x, total: x / total,
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram hash bucket at each byte (0 if it has no letters) and the text bounds."""
    data, bounds = flatten_bytes(texts)
    letters = np.frombuffer(
        data.tobytes().translate(_LETTER_TRANSLATION_TABLE), np.uint8
    ).astype(np.uint32)
    last_byte_indices = bounds[1:][np.diff(bounds) > 0] - 1
    codes = letters.copy()
    for _ in range(2):
        letters = np.roll(letters, -1)
        letters[last_byte_indices] = 0
        codes = codes << 8 | letters
    return (codes * np.uint32(0x9E3779B1) >> 32 - TRIGRAM_BITS).astype(np.int64), bounds
