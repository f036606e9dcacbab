"""Candidate entity segments of a text and their segment-level features.

All computation uses arrays of code points, so offsets match those of Python and Spark strings.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    parent_indices,
    positions_in_list,
    segment_sums,
)

# Maximum entity length in tokens. Text outside entities is labelled token by token.
MAX_TOKENS = 12

# Number of context tokens before a segment, and padding that keeps texts that far apart.
CONTEXT = 4
TEXT_SEPARATOR = "\n" * CONTEXT

# Long texts are tokenized in chunks of this many characters. Chunks overlap by more words than
# any candidate can depend on.
STRETCH_CHARS = 1 << 19
_OVERLAP = re.compile(rf"(?:\S*\s*){{{2 * MAX_TOKENS + CONTEXT}}}")

SPACE, SIGN, LOWER, UPPER, DIGIT = 0, 1, 2, 4, 8

# Replaces "." in spelled-out email addresses. Nearby words are candidates regardless of case.
SPELLED_OUT_DOT = "dot"


def _char_class(character: str) -> int:
    if character.isdigit():
        return DIGIT
    if unicodedata.category(character)[0] in "LM":
        return UPPER if character.isupper() else LOWER
    return SPACE if character.isspace() and character != "\n" else SIGN


# Lookup tables by code point. Code points beyond the BMP are clamped to U+FFFF, which is a SIGN.
_CHAR_CLASSES = np.array([_char_class(chr(cp)) for cp in range(1 << 16)], np.uint8)
_LOWERCASE_CODE_POINTS = np.array(
    [ord(chr(cp).lower()[0]) for cp in range(1 << 16)], np.uint16
)


@dataclass(frozen=True)
class Tokens:
    """A text split into alphanumeric runs and single symbols.

    A newline is a symbol that never occurs in an entity. ``words`` are case-insensitive hashes.
    ``shapes`` encode a token's character classes and bucketed length, or the symbol itself.
    ``glued`` is true for tokens with no preceding whitespace.
    """

    starts: np.ndarray
    ends: np.ndarray
    heads: np.ndarray
    classes: np.ndarray
    digits: np.ndarray
    words: np.ndarray
    shapes: np.ndarray
    glued: np.ndarray

    @classmethod
    def of(cls, text: str) -> Tokens:
        padded = (TEXT_SEPARATOR + text + TEXT_SEPARATOR).encode("utf-32-le")
        code_points = np.minimum(np.frombuffer(padded, np.uint32), 0xFFFF)
        char_classes = _CHAR_CLASSES[code_points]
        non_space = np.flatnonzero(char_classes)
        is_continuation = np.append(
            False, (char_classes[1:] > SIGN) & (char_classes[:-1] > SIGN)
        )
        bounds = np.append(np.flatnonzero(~is_continuation[non_space]), len(non_space))
        code_points = code_points[non_space]
        char_classes = char_classes[non_space]
        offsets, lengths = bounds[:-1], np.diff(bounds)

        starts = non_space[offsets] - CONTEXT
        heads = code_points[offsets].astype(np.int64)
        classes = np.bitwise_or.reduceat(char_classes, offsets)
        digits = segment_sums((char_classes == DIGIT).astype(np.int32), bounds)
        words = segment_sums(
            mix64(
                positions_in_list(bounds) << 16 | _LOWERCASE_CODE_POINTS[code_points]
            ),
            bounds,
        )
        sizes = np.where(digits > 0, _bucketize_sizes(lengths), np.minimum(lengths, 3))
        shapes = np.where(
            classes == SIGN, -heads, sizes << 8 | classes << 4 | char_classes[offsets]
        )
        glued = np.append(False, starts[1:] == (starts + lengths)[:-1])
        return cls(
            starts,
            starts + lengths,
            heads,
            classes,
            digits,
            words,
            mix64(shapes),
            glued,
        )

    def covering(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of tokens that overlap each character range."""
        return np.searchsorted(self.ends, starts, "right"), np.searchsorted(
            self.starts, ends
        )

    def candidates(self, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open token range of every candidate segment, in order.

        A candidate starts and ends with a word that contains an uppercase letter or a digit, or is
        near a spelled-out dot. It may also start with a parenthesis or a prefix, as in "sk-4f9".
        It never crosses a line break or overlaps the character ranges in ``taken``.
        """
        num_tokens = len(self.starts)
        dots = np.flatnonzero(self.words == Tokens.of(SPELLED_OUT_DOT).words[CONTEXT])
        near_dot = _range_mask(dots - MAX_TOKENS, dots + MAX_TOKENS, num_tokens)
        can_end = (self.classes >= UPPER) | (self.classes == LOWER) & near_dot
        excluded = (self.heads == ord("\n")) | _range_mask(
            *self.covering(*taken.T), num_tokens
        )

        is_connector = (
            np.isin(self.heads, [*b"-_"])
            & self.glued
            & np.roll(can_end & self.glued, -1)
        )
        is_prefix = (self.classes == LOWER) & np.roll(is_connector, -1)
        start_idx = np.flatnonzero(
            (can_end | is_prefix | (self.heads == ord("("))) & ~excluded
        )
        end_idx = np.flatnonzero(can_end)
        excluded_idx = np.flatnonzero(excluded)
        max_stops = np.minimum(
            start_idx + MAX_TOKENS,
            excluded_idx[np.searchsorted(excluded_idx, start_idx)],
        )
        first_end = np.searchsorted(end_idx, start_idx)
        bounds = lengths_to_bounds(np.searchsorted(end_idx, max_stops) - first_end)
        return (
            start_idx[parent_indices(bounds)],
            end_idx[first_end[parent_indices(bounds)] + positions_in_list(bounds)] + 1,
        )

    def features(self, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return one row of hashed features per segment: shape, size, boundaries and context."""
        words = self.words
        shapes = self.shapes
        lasts = stops - 1
        bounds = lengths_to_bounds(stops - firsts)
        offsets = positions_in_list(bounds)
        token_idx = firsts[parent_indices(bounds)] + offsets
        position_hashes = mix64(2 * offsets + (self.glued[token_idx] & (offsets > 0)))
        coarse_shapes = np.where(
            self.classes[token_idx] == SIGN, shapes[token_idx], self.classes[token_idx]
        )
        digits = segment_sums(self.digits[token_idx], bounds)
        classes = np.bitwise_or.reduceat(self.classes[token_idx], bounds[:-1])
        prev_shapes = shapes[firsts - 1] + self.glued[firsts]
        next_shapes = shapes[stops] + self.glued[stops]
        templates = [
            [np.zeros_like(firsts)],
            [segment_sums(mix64(shapes[token_idx] + position_hashes), bounds)],
            [segment_sums(mix64(coarse_shapes + position_hashes), bounds)],
            [stops - firsts, classes],
            [_bucketize_sizes(self.ends[lasts] - self.starts[firsts]), classes],
            [_bucketize_sizes(digits), classes],
            [words[firsts] == words[lasts], firsts == lasts],
            [shapes[firsts], shapes[lasts], firsts == lasts],
            [words[firsts], firsts == lasts],
            [words[lasts]],
            [words[np.minimum(firsts + 1, lasts)]],
            [words[np.minimum(firsts + 2, lasts)]],
            [words[np.maximum(lasts - 1, firsts)]],
            [prev_shapes, self.glued[firsts] & self.glued[firsts - 1]],
            [
                next_shapes,
                self.glued[stops]
                & self.glued[stops + 1]
                & (self.classes[stops + 1] > SIGN),
            ],
            [words[stops]],
            [words[firsts - 2], words[firsts - 1]],
            *([words[firsts - lag]] for lag in range(1, CONTEXT + 1)),
        ]
        return np.stack(
            [_hash_features(seed, *parts) for seed, parts in enumerate(templates)],
            axis=1,
        )


def iter_token_chunks(text: str) -> Iterator[tuple[int, Tokens, range]]:
    """Yield each overlapping chunk's offset, its tokens, and the token range it alone owns."""
    start = owned_start = 0
    while owned_start < len(text):
        next_start = min(owned_start + STRETCH_CHARS, len(text))
        owned_end = _OVERLAP.match(text, next_start).end()
        tokens = Tokens.of(text[start : _OVERLAP.match(text, owned_end).end()])
        yield start, tokens, range(
            *np.searchsorted(start + tokens.starts, [owned_start, owned_end])
        )
        start, owned_start = next_start, owned_end


def _hash_features(seed: int, *parts: np.ndarray) -> np.ndarray:
    hashes = np.full(len(parts[0]), seed, np.uint64)
    for part in parts:
        hashes = mix64(hashes * GOLDEN_GAMMA + part.astype(np.uint64))
    return hashes


def _bucketize_sizes(sizes: np.ndarray) -> np.ndarray:
    """Keep sizes up to 20 unchanged and map all larger ones to a single bucket."""
    return np.minimum(sizes, 21)


def _range_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the ranges."""
    start_counts, stop_counts = (
        np.bincount(idx.clip(0, size), minlength=size + 1) for idx in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:size] > 0
