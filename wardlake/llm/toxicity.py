"""A toxicity classifier regularised with counterfactual sentences.

Identity terms are over-represented in abusive text, so a naive classifier learns to flag the terms
themselves. To counter this, every labelled sentence that contains an identity term is paired with
copies that substitute the other terms in its category, and any difference between the two logits
is penalised (counterfactual logit pairing; Garg et al., 2019).

The model scores overlapping, roughly paragraph-sized windows using unigrams, bigrams and stems.
Each term has one weight for presence and one for repetition. Weights are non-negative, so benign
text around an insult cannot mask it. A text's logit is the log-mean-exp of its window scores, which
normalises for the number of windows so that incidental matches in a long text do not accumulate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    HashIndex,
    lengths_to_bounds,
    parent_indices,
    positions_in_list,
    slice_by_bytes,
    find_run_bounds,
    segment_sums,
)
from wardlake.llm.corpus import (
    checkpoint_step,
    sample_labelled_documents,
    text_or_empty,
)
from wardlake.llm.linear import SparseRows, sigmoid
from wardlake.llm.words import DROP_PUNCTUATION, Words

# Neutral identity terms by category. Each term is swapped with the others in its tuple.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "african", "arab", "latino", "hispanic", "indigenous"),
    ("american", "mexican", "chinese", "indian", "nigerian", "european"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
)

# Sentences end at terminal punctuation or a line break; long ones are split every 60 words.
SENTENCE = re.compile(r"(?:[^\s.!?]+[^\S\n]*){1,60}")

STEM_BYTES = (4, 5, 6, 7, 8)

# Number of words between window starts. Each window is twice this long.
STRIDE_WORDS = 50

# The pooled score is at most this value times ln(window count) below the highest window score.
POOLING_TEMPERATURE = 0.25

# Terms in clean examples are counted only if this many leading hash bits match a toxic candidate.
PREFILTER_BITS = 24

# A term is selected as a feature only if its toxicity odds ratio exceeds this value.
MIN_ODDS_RATIO = 3

FIT_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed ``terms``, with two ``weights`` per term and a ``bias`` logit."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null text is treated as empty."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = HashIndex(self.terms)
            for texts in batches:
                logits = np.full(len(texts), self.bias)
                for chunk in slice_by_bytes(texts):
                    windows, bounds = _window_features(texts[chunk], index)
                    logits[chunk] += _softmax_pool(windows.dot(self.weights), bounds)[0]
                yield pa.array(sigmoid(logits))

        return toxicity(F.make_valid_utf8(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    shrinkage: float = 1.0,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    Uses at most ``max_examples`` labelled documents, without truncation. Spark reduces their
    windows to the terms associated with toxicity and aggregates their counterfactual pairs by the
    terms in which they differ. The weights are then fitted on the driver. ``pairing`` scales the
    counterfactual penalty relative to the loss, and ``shrinkage`` scales an elastic net penalty
    that is stronger for terms with weaker evidence.

    Null labels are ignored, and duplicate texts count once. Without labels every score is 0.5.
    """
    sample = checkpoint_step(sample_labelled_documents(docs, labels, max_examples))
    terms, evidence = _select_toxic_terms(sample)

    def featurise_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = HashIndex(terms)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                windows, bounds = _window_features(batch["text"][chunk], index)
                windows_by_text = pa.ListArray.from_arrays(
                    bounds.astype(np.int32), windows.column_lists()
                )
                yield batch[chunk].select(["draw", "label"]).append_column(
                    "windows", windows_by_text
                )

    def featurise_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(terms)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                *variants, pair_weights = _build_counterfactuals(
                    batch["text"][chunk], identity_terms
                )
                original, swapped = (
                    _sentence_features(sentences, index).column_lists()
                    for sentences in variants
                )
                yield pa.record_batch(
                    {
                        "own": original,
                        "swapped": swapped,
                        "share": np.array(pair_weights),
                    }
                )

    examples = sample.mapInArrow(
        featurise_windows, "draw long, label int, windows array<array<int>>"
    )
    pairs = (
        sample.mapInArrow(
            featurise_pairs, "own array<int>, swapped array<int>, share double"
        )
        .groupBy(
            F.array_except("own", "swapped").alias("own"),
            F.array_except("swapped", "own").alias("swapped"),
        )
        .agg(F.expr("double(sum(CAST(share AS decimal(18, 9)))) AS share"))
        .orderBy("own", "swapped")
    )
    reg_strengths = np.repeat(shrinkage / evidence, 2)
    fitted = _minimise_loss(
        examples.toArrow().sort_by("draw"), pairs.toArrow(), pairing, reg_strengths
    )
    return ToxicityModel(terms, *fitted)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add or overwrite the ``score`` and ``predicted`` (1 if ``score >= threshold``) columns.

    Each row is scored independently on its whole ``text``, so duplicate rows get equal scores and
    other columns pass through unchanged. Null and empty texts get the model's lowest score.
    """
    scored = docs.withColumn("score", model.score(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _hash_terms(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the unigram, bigram and stem hashes of each word, and the word bounds of each text."""
    cleaned = pc.replace_substring_regex(
        texts, r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]", " "
    )
    words = Words.of(pc.utf8_lower(cleaned), DROP_PUNCTUATION)
    stems = [words.prefixes(size) for size in STEM_BYTES]
    return [words.hashes, words.ngrams(2), *stems], words.bounds


def _match_terms(
    texts: pa.Array, index: HashIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index and term id of each match, and the word bounds of each text."""
    hash_arrays, bounds = _hash_terms(texts)
    word_idx, term_ids = map(np.concatenate, zip(*map(index.find, hash_arrays)))
    matches = np.sort(term_ids.astype(np.int64) << 32 | word_idx)
    matches = matches[find_run_bounds(matches)[:-1]]
    return matches & 0xFFFFFFFF, matches >> 32, bounds


def _build_feature_matrix(
    rows: np.ndarray, term_ids: np.ndarray, num_rows: int
) -> SparseRows:
    """Build binary features: column 2n marks term n as present, column 2n + 1 as repeated."""
    counts = SparseRows.counting(rows, 2 * term_ids, num_rows)
    rows = parent_indices(counts.bounds)
    columns = counts.columns
    is_repeated = counts.values > 1
    rows = np.append(rows, rows[is_repeated])
    columns = np.append(columns, columns[is_repeated] + 1)
    return SparseRows.counting(rows, columns, num_rows).as_presence()


def _sentence_features(sentences: Sequence[str], index: HashIndex) -> SparseRows:
    word_idx, term_ids, bounds = _match_terms(pa.array(sentences, pa.string()), index)
    return _build_feature_matrix(
        parent_indices(bounds)[word_idx], term_ids, len(sentences)
    )


def _window_features(
    texts: pa.Array, index: HashIndex
) -> tuple[SparseRows, np.ndarray]:
    """Return the window features and their bounds by text. Each text has at least one window."""
    word_idx, term_ids, word_bounds = _match_terms(texts, index)
    bounds = lengths_to_bounds(
        np.maximum((np.diff(word_bounds) - 1) // STRIDE_WORDS, 1)
    )
    text_idx = parent_indices(word_bounds)[word_idx]
    window_idx = (
        bounds[text_idx]
        + positions_in_list(word_bounds)[word_idx] // STRIDE_WORDS
        - np.array([[0], [1]])
    )
    in_bounds = (bounds[text_idx] <= window_idx) & (window_idx < bounds[text_idx + 1])
    return (
        _build_feature_matrix(
            window_idx[in_bounds], np.stack([term_ids, term_ids])[in_bounds], bounds[-1]
        ),
        bounds,
    )


def _softmax_pool(
    scores: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's pooled score and its gradient with respect to each window's score."""
    text_idx = parent_indices(bounds)
    max_scores = np.maximum.reduceat(scores, bounds[:-1])
    exp_scores = np.exp((scores - max_scores[text_idx]) / POOLING_TEMPERATURE)
    totals = segment_sums(exp_scores, bounds)
    return (
        max_scores + POOLING_TEMPERATURE * np.log(totals / np.diff(bounds)),
        exp_scores / totals[text_idx],
    )


def _select_toxic_terms(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms over-represented in toxic examples, and their log-likelihood ratios."""

    def count_doc_frequencies(
        label: int, hash_prefixes: np.ndarray | slice = slice(None)
    ) -> DataFrame:
        def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            prefilter = np.zeros(1 << PREFILTER_BITS, bool)
            prefilter[hash_prefixes] = True
            for batch in batches:
                for chunk in slice_by_bytes(batch["text"]):
                    hash_arrays, bounds = _hash_terms(batch["text"][chunk])
                    terms = np.stack(hash_arrays, axis=1).ravel()
                    match_idx = np.flatnonzero(
                        prefilter[(terms >> 64 - PREFILTER_BITS).view(np.int64)]
                    )
                    match_idx = match_idx[np.argsort(terms[match_idx], kind="stable")]
                    distinct_idx = match_idx[
                        find_run_bounds(
                            terms[match_idx],
                            parent_indices(bounds)[match_idx // len(hash_arrays)],
                        )[:-1]
                    ]
                    terms, counts = np.unique(
                        terms[distinct_idx].view(np.int64), return_counts=True
                    )
                    yield pa.record_batch({"term": terms, "texts": counts})

        texts = sample.filter(F.col("label") == label)
        return texts.mapInArrow(count_texts, "term long, texts long")

    toxic_rate = sample.agg(
        F.expr("(count_if(label = 1) + 0.5D) / (count(*) + 1)")
    ).first()[0]
    candidates = checkpoint_step(
        count_doc_frequencies(1)
        .groupBy("term")
        .agg(F.sum("texts").alias("toxic"))
        .filter("toxic > 1")
    )
    hash_prefixes = candidates.select(
        F.shiftrightunsigned("term", 64 - PREFILTER_BITS).cast("int")
    ).distinct()
    clean_counts = count_doc_frequencies(0, hash_prefixes.toArrow()[0].to_numpy())
    toxic = F.col("toxic")
    clean = F.zeroifnull("clean")

    def llr_component(observed: Column, prior: float) -> Column:
        return F.zeroifnull(observed * F.log(observed / (prior * (toxic + clean))))

    selected = (
        candidates.unionByName(clean_counts, allowMissingColumns=True)
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("clean"))
        .filter(toxic * (1 - toxic_rate) > MIN_ODDS_RATIO * clean * toxic_rate)
        .withColumn(
            "evidence",
            llr_component(toxic, toxic_rate) + llr_component(clean, 1 - toxic_rate),
        )
        .select("term", "evidence")
        .toArrow()
        .sort_by("term")
    )
    return selected["term"].to_numpy().view(np.uint64), selected["evidence"].to_numpy()


def _build_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> tuple[list[str], list[str], list[float]]:
    """Return original and swapped sentences, with weights that sum to 1 per sentence and term."""
    substitutes = {
        term: [t for t in category if t != term]
        for category in identity_terms
        for term in category
    }
    term_pattern = rf"\b(?:{'|'.join(map(re.escape, substitutes))})\b"
    lowered = pc.utf8_lower(texts)
    sentences, swapped, pair_weights = [], [], []
    for text in lowered.filter(
        pc.match_substring_regex(lowered, term_pattern)
    ).to_pylist():
        for sentence in SENTENCE.findall(text):
            for term in sorted(substitutes.keys() & re.findall(term_pattern, sentence)):
                for substitute in substitutes[term]:
                    sentences.append(sentence)
                    swapped.append(
                        re.sub(rf"\b{re.escape(term)}\b", substitute, sentence)
                    )
                    pair_weights.append(1 / len(substitutes[term]))
    return sentences, swapped, pair_weights


def _minimise_loss(
    examples: pa.Table, pairs: pa.Table, pairing: float, reg_strengths: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise log loss + pairing * squared logit gaps + elastic net, using projected Adam."""
    num_features = len(reg_strengths)
    windows = SparseRows.from_lists(pc.list_flatten(examples["windows"]))
    bounds = lengths_to_bounds(pc.list_value_length(examples["windows"]).to_numpy())
    original = SparseRows.from_lists(pairs["own"])
    swapped = SparseRows.from_lists(pairs["swapped"])
    labels = examples["label"].to_numpy()
    pair_weights = pairs["share"].to_numpy()

    params, first_moment, second_moment = np.zeros((3, num_features + 1))
    weights = params[:num_features]
    for step in range(FIT_STEPS):
        pooled, pool_grad = _softmax_pool(windows.dot(weights), bounds)
        errors = sigmoid(pooled + params[num_features]) - labels
        loss_grad = windows.weighted_sum(
            pool_grad * np.repeat(errors, np.diff(bounds)), num_features
        )
        gap_grad = (
            2 * pairing * pair_weights * (original.dot(weights) - swapped.dot(weights))
        )
        penalty_grad = original.weighted_sum(
            gap_grad, num_features
        ) - swapped.weighted_sum(gap_grad, num_features)
        penalty_grad = penalty_grad + reg_strengths * (1 + weights)
        grad = np.append(loss_grad + penalty_grad, errors.sum())
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        params -= (
            0.3
            * (1 - step / FIT_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(params[num_features])
