"""Detect and redact personally identifiable information (PII) in full texts.

Regular expressions detect e-mail addresses, IP addresses, card numbers and international phone
numbers. In the remaining text, a semi-Markov conditional random field detects entities that depend
on word shape and context, such as names, street addresses, dates of birth, account numbers and
secrets. It scores each candidate segment as a whole and predicts boundaries and kinds jointly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import HashIndex, lengths_to_bounds, slice_by_bytes
from wardlake.llm.corpus import text_or_empty
from wardlake.llm.pii_examples import ARROW_SPANS_TYPE, SPANS_TYPE
from wardlake.llm.pii_patterns import pattern_spans
from wardlake.llm.segments import TEXT_SEPARATOR, Tokens, iter_token_chunks
from wardlake.llm.semi_crf import (
    Lattice,
    SemiCrf,
    decode_best_labelling,
    prune_candidates,
)

Span = tuple[str, int, int]

EXAMPLES_PER_STEP = 250

# Candidates are scored in batches to bound memory use on texts with many of them.
CANDIDATE_BATCH_SIZE = 1 << 14


def fit_pii_model(
    examples: DataFrame,
    *,
    max_examples: int = 8_000,
    epochs: int = 4,
    learning_rate: float = 0.5,
    l2: float = 0.1,
) -> SemiCrf:
    """Train on passages (``text``) and their ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_examples`` passages are sampled by hash and fitted in a single process, so they
    should be sentences or paragraphs. The model learns the kinds present in the sample. Spans that
    do not match a candidate segment are ignored. Nulls are treated as an empty text or list. With
    no spans to train on, the model detects nothing beyond the patterns.
    """
    sample = (
        examples.select(F.make_valid_utf8(text_or_empty()).alias("text"), "spans")
        .orderBy(F.xxhash64("text"), "text", "spans")
        .limit(max_examples)
        .toArrow()
    )
    texts = sample["text"].to_pylist()
    annotations = [
        [(span["kind"], span["start"], span["end"]) for span in spans or ()]
        for spans in sample["spans"].to_pylist()
    ]
    kinds = sorted({kind for spans in annotations for kind, _, _ in spans})
    batches = [
        slice(i, i + EXAMPLES_PER_STEP) for i in range(0, len(texts), EXAMPLES_PER_STEP)
    ]
    lattices = [
        _build_lattice(texts[batch], annotations[batch], kinds)
        for batch in batches
        if kinds
    ]
    return SemiCrf.fit(
        kinds,
        [lattice for lattice in lattices if len(lattice.truth)],
        epochs,
        learning_rate,
        l2,
    )


def detect_pii(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Add or replace the ``spans`` column: ``kind``, ``start`` and ``end`` in code points.

    Pattern spans come first, then model spans, each ordered by kind and then by start. Model spans
    never overlap each other or the pattern spans; if labellings tie, the one that ends first is
    chosen. Each row's full ``text`` is processed independently, without a shuffle, so duplicate
    rows get identical spans and other columns are passed through. Null and empty texts have no
    spans, and empty input returns no rows.
    """

    @F.arrow_udf(SPANS_TYPE)
    def detect_pii_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = HashIndex(model.features)
        for texts in batches:
            results = [
                _detect_spans(texts[chunk].to_pylist(), model, index)
                for chunk in slice_by_bytes(texts)
            ]
            yield pa.array(
                [spans for chunk_spans in results for spans in chunk_spans],
                ARROW_SPANS_TYPE,
            )

    return docs.withColumn("spans", detect_pii_udf(F.make_valid_utf8(text_or_empty())))


def redact(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with their kind, e.g. ``[email]``. Null stays null.

    Overlapping spans are merged and take the kind of the one that starts first.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return docs.withColumn("text", redact_udf(F.make_valid_utf8("text"), "spans"))


def format_spans(spans: Column) -> Column:
    """Format spans as a single string, such as ``email:3:17,name:20:29``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _detect_spans(
    texts: Sequence[str], model: SemiCrf, index: HashIndex
) -> list[list[Span]]:
    spans_by_text = [pattern_spans(text) for text in texts]
    joined, offsets = _concat_texts(texts)
    pattern_ranges = _to_global_ranges(spans_by_text, offsets)

    # Token indices are global across chunks, so a single labelling covers the whole text.
    entities, char_ranges, token_offset = [], {}, 0
    for char_offset, tokens, owned_tokens in iter_token_chunks(joined):
        firsts, stops = tokens.candidates(pattern_ranges - char_offset)
        owned = slice(*firsts.searchsorted([owned_tokens.start, owned_tokens.stop]))
        for first, stop, *kind_and_score in _iter_viable_candidates(
            tokens, firsts[owned], stops[owned], model, index
        ):
            segment = (
                first - owned_tokens.start + token_offset,
                stop - owned_tokens.start + token_offset,
            )
            char_ranges[segment] = (
                char_offset + tokens.starts[first],
                char_offset + tokens.ends[stop - 1],
            )
            entities.append((*segment, *kind_and_score))
        token_offset += len(owned_tokens)

    decoded = decode_best_labelling(entities, model.transitions)
    for first, stop, kind in sorted(decoded, key=lambda entity: entity[2]):
        start, end = char_ranges[first, stop]
        row = offsets.searchsorted(start, "right") - 1
        spans_by_text[row].append(
            (model.kinds[kind], start - offsets[row], end - offsets[row])
        )
    return spans_by_text


def _iter_viable_candidates(
    tokens: Tokens,
    firsts: np.ndarray,
    stops: np.ndarray,
    model: SemiCrf,
    index: HashIndex,
) -> Iterator[tuple[int, int, int, float]]:
    """Yield the first token, stop, kind and score of each candidate that remains after pruning."""
    for i in range(0, len(firsts), CANDIDATE_BATCH_SIZE):
        bounds = (
            firsts[i : i + CANDIDATE_BATCH_SIZE],
            stops[i : i + CANDIDATE_BATCH_SIZE],
        )
        scores = model.scores(index, tokens.features(*bounds))
        segments, kinds = prune_candidates(scores, model.transitions)
        columns = (
            bounds[0][segments],
            bounds[1][segments],
            kinds,
            scores[segments, kinds],
        )
        yield from zip(*(column.tolist() for column in columns))


def _build_lattice(
    texts: Sequence[str], annotations: Sequence[list[Span]], kinds: list[str]
) -> Lattice:
    joined, offsets = _concat_texts(texts)
    tokens = Tokens.of(joined)
    firsts, stops = tokens.candidates(
        taken=_to_global_ranges(list(map(pattern_spans, texts)), offsets)
    )
    kind_ids = [kinds.index(kind) for spans in annotations for kind, _, _ in spans]
    true_kinds = dict(
        zip(zip(*tokens.covering(*_to_global_ranges(annotations, offsets).T)), kind_ids)
    )
    labels = np.array(
        [true_kinds.get(segment, -1) for segment in zip(firsts, stops)], int
    )
    return Lattice(firsts, stops, tokens.features(firsts, stops), labels)


def _concat_texts(texts: Sequence[str]) -> tuple[str, np.ndarray]:
    """Join texts with a separator that isolates their contexts, and return their offsets too."""
    return TEXT_SEPARATOR.join(texts), lengths_to_bounds(
        [len(text) + len(TEXT_SEPARATOR) for text in texts]
    )


def _to_global_ranges(spans: Sequence[list[Span]], offsets: np.ndarray) -> np.ndarray:
    ranges = [
        (offset + start, offset + end)
        for offset, row_spans in zip(offsets, spans)
        for _, start, end in row_spans
    ]
    return np.array(ranges, int).reshape(-1, 2)


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans or (), key=lambda span: span["start"]) if text else ():
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return text and "".join([*parts, text[cursor:]])
