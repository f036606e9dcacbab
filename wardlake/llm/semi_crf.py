"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labelling segments a text into entities of bounded length and single non-entity tokens.
Non-entity tokens score zero, so a labelling's score is the sum of its entity scores, plus a
transition score for each pair of adjacent entities. Training maximises the conditional likelihood
using the forward-backward algorithm. Viterbi decoding selects all entity boundaries and kinds of a
text jointly.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wardlake.llm.arrays import HashIndex, find_run_bounds

# A feature gets a weight if it occurs in at least this many gold segments, or this many
# candidates. Rarer features would only overfit to individual examples.
MIN_TRUE_SEGMENTS = 2
MIN_CANDIDATES = 30


class Lattice(NamedTuple):
    """Ordered candidates with their ``features`` and gold kind index (-1 for non-entities)."""

    firsts: np.ndarray
    stops: np.ndarray
    features: np.ndarray
    truth: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """The parameters of a semi-Markov CRF.

    ``weights`` has a row per feature, a final row for unknown features, and a column per kind.
    ``transitions[a, b]`` is added where an entity of kind b directly follows one of kind a.
    """

    kinds: Sequence[str]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        kinds: Sequence[str],
        batches: Sequence[Lattice],
        epochs: int,
        learning_rate: float,
        l2: float,
    ) -> SemiCrf:
        """Train the model, taking one AdaGrad step per batch in each epoch."""
        features = np.union1d(
            _frequent_features(
                [batch.features[batch.truth >= 0] for batch in batches],
                MIN_TRUE_SEGMENTS,
            ),
            _frequent_features([batch.features for batch in batches], MIN_CANDIDATES),
        )
        num_rows = len(features) + 1
        num_kinds = len(kinds)
        parameters = np.zeros((num_rows + num_kinds, num_kinds), np.float32)
        model = cls(kinds, features, parameters[:num_rows], parameters[num_rows:])

        index = HashIndex(features)
        squared_grad_sum = np.full(parameters.shape, 1e-2)
        batch_rows = [_lookup_feature_rows(index, batch.features) for batch in batches]
        for batch, rows in list(zip(batches, batch_rows)) * epochs:
            gradient = (
                np.vstack(model.gradient(batch, rows)) + l2 / len(batches) * parameters
            )
            squared_grad_sum += gradient**2
            parameters -= learning_rate * gradient / np.sqrt(squared_grad_sum)
        return model

    def scores(self, index: HashIndex, features: np.ndarray) -> np.ndarray:
        """Score each segment for each kind. ``index`` must be built from the model's features."""
        return self._scores(_lookup_feature_rows(index, features))

    def gradient(
        self, batch: Lattice, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradient: expected minus observed counts of features and transitions."""
        firsts, stops, _, labels = batch
        errors, transition_grad = compute_marginals(
            firsts, stops, self._scores(rows), self.transitions
        )
        gold = np.flatnonzero(labels >= 0)
        errors[gold, labels[gold]] -= 1
        adjacent = np.flatnonzero(stops[gold[:-1]] == firsts[gold[1:]])
        np.subtract.at(
            transition_grad, (labels[gold[adjacent]], labels[gold[adjacent + 1]]), 1
        )

        num_rows = len(self.weights)
        flat_rows = rows.ravel() % num_rows
        columns = [
            np.bincount(flat_rows, np.repeat(e, rows.shape[1]), num_rows)
            for e in errors.T
        ]
        weight_grad = np.stack(columns, axis=1)
        weight_grad[-1] = 0
        return weight_grad, transition_grad

    def _scores(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(column, axis=0) for column in rows.T)


def prune_candidates(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments and kinds that can appear in an optimal labelling.

    Dropping the others never lowers the best score.
    """
    max_transition_gain = transitions.max(axis=0, initial=0) + transitions.max(
        axis=1, initial=0
    )
    return np.nonzero(scores + max_transition_gain > 0)


def decode_best_labelling(
    entities: Sequence[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Select the highest-scoring non-overlapping subset of (first, stop, kind, score) entities."""
    # A path is a tuple of (total score, last entity, previous path).
    best_stops, best_paths = [-1], [(0.0, None, None)]
    paths_by_stop = defaultdict(dict)
    transition_scores = transitions.tolist()
    for first, stop, kind, score in sorted(entities, key=lambda entity: entity[1]):
        prev_path = best_paths[bisect_left(best_stops, first) - 1]
        total = prev_path[0]
        for prev_kind, path in paths_by_stop[first].items():
            if path[0] + transition_scores[prev_kind][kind] > total:
                total = path[0] + transition_scores[prev_kind][kind]
                prev_path = path
        path = (total + score, (first, stop, kind), prev_path)
        if path[0] > paths_by_stop[stop].get(kind, (-np.inf,))[0]:
            paths_by_stop[stop][kind] = path
        if path[0] > best_paths[-1][0]:
            best_stops.append(stop)
            best_paths.append(path)

    selected, (_, entity, prev_path) = [], best_paths[-1]
    while entity:
        selected.append(entity)
        _, entity, prev_path = prev_path
    return selected[::-1]


def compute_marginals(
    firsts: np.ndarray, stops: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability per candidate and kind, and the expected transition counts.

    Overlapping or adjacent candidates form a connected component. Components are independent of
    each other, so all of them are processed together in vectorized steps.
    """
    components = (
        np.cumsum(firsts > np.append(-1, np.maximum.accumulate(stops)[:-1])) - 1
    )
    alpha, adjacent_alpha, log_z = _forward_pass(
        firsts, stops, components, scores, transitions
    )
    beta, _, _ = _forward_pass(
        stops.max() - stops, stops.max() - firsts, components, scores, transitions.T
    )
    suffix_scores = scores + beta - log_z[components, None]
    transition_counts = np.exp(
        adjacent_alpha[:, :, None] + transitions + suffix_scores[:, None, :]
    ).sum(axis=0)
    return np.exp(alpha + suffix_scores), transition_counts


def _forward_pass(
    firsts: np.ndarray,
    stops: np.ndarray,
    components: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward algorithm and return three log-sum-exps of labelling scores.

    They cover the labellings that precede each candidate and kind, those among them that end in an
    adjacent entity of each kind, and all labellings of each component (its log partition function).
    """
    component_starts = np.full(components.max() + 1, stops.max())
    np.minimum.at(component_starts, components, firsts)
    log_z = np.zeros(len(component_starts))
    alpha_by_stop = np.full((stops.max() + 1, len(transitions)), -np.inf)
    alpha = np.empty(scores.shape)

    # Each step handles the candidates that start (even steps) or end (odd steps) at the same
    # offset within every component.
    steps = np.concatenate(
        [
            2 * (firsts - component_starts[components]),
            2 * (stops - component_starts[components]) + 1,
        ]
    )
    order = np.argsort(steps, kind="stable")
    for start, end in pairwise(find_run_bounds(steps[order])):
        active = order[start:end] % len(firsts)
        if steps[order[start]] % 2:
            end_scores = np.logaddexp.reduce(alpha[active] + scores[active], axis=1)
            np.logaddexp.at(log_z, components[active], end_scores)
            continue
        alpha[active] = log_z[components[active], None]
        adjacent = active[np.isfinite(alpha_by_stop[firsts[active], 0])]
        incoming = np.logaddexp.reduce(
            alpha_by_stop[firsts[adjacent], :, None] + transitions, axis=1
        )
        alpha[adjacent] = np.logaddexp(alpha[adjacent], incoming)
        np.logaddexp.at(alpha_by_stop, stops[active], alpha[active] + scores[active])
    return alpha, alpha_by_stop[firsts], log_z


def _frequent_features(features: Sequence[np.ndarray], min_count: int) -> np.ndarray:
    all_features = np.concatenate([np.zeros(0, np.uint64), *features], axis=None)
    distinct, counts = np.unique(all_features, return_counts=True)
    return distinct[counts >= min_count]


def _lookup_feature_rows(index: HashIndex, features: np.ndarray) -> np.ndarray:
    """Return each feature's row in the weight matrix, or -1 for unknown features."""
    rows = np.full(features.size, -1)
    known, positions = index.find(features.ravel())
    rows[known] = positions
    return rows.reshape(features.shape)
