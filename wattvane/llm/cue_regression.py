"""Sparse logistic regression with non-negative feature weights.

Features (cues) are selected in two phases. Forward selection first adds those that explain toxic
texts the model still misses. The second phase adds those that are predictive on their own: insults
usually co-occur in training texts, so most look redundant, yet a new text may contain only one.
For the same reason, each weight is regularised towards its univariate estimate rather than zero.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_EXPLANATORY_CUES = 256
_MAX_CUES = 4096
# Minimum gain in sample log-likelihood, in nats, to select a cue in the first and second phase.
_MIN_GAIN, _MIN_GAIN_ALONE = 7.0, 12.0
_MIN_STANDALONE_PRECISION = 0.9
# Each character boosts a cue's gain by this fraction, favouring longer, more specific cues.
_LENGTH_BONUS = 0.02
_CANDIDATE_WEIGHTS = (3.0, 10.0)
_RIDGE_PENALTY = 0.1
_NEWTON_ITERATIONS = 4


class CueCounts(NamedTuple):
    """Sparse (COO) counts: cue ``column`` occurs ``uses`` times in text ``row``.

    ``n_words`` holds the word count of each text.
    """

    row: np.ndarray
    column: np.ndarray
    uses: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True)
class CueRegression:
    """Logistic regression on log cue counts and log text length."""

    bias: float
    length_weight: float
    weights: np.ndarray

    def probabilities(self, counts: CueCounts) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        terms = self.weights[counts.column] * np.log1p(counts.uses)
        cue_scores = np.bincount(counts.row, terms, len(counts.n_words))
        return _sigmoid(
            self.bias
            + self.length_weight * _length_feature(counts.n_words)
            + cue_scores
        )

    @classmethod
    def fit(
        cls,
        counts: CueCounts,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        cue_lengths: np.ndarray,
        downsampling_factors: np.ndarray,
    ) -> tuple[np.ndarray, "CueRegression"]:
        """Select cues and return their column indices with the fitted model.

        ``sample_weights`` has one entry per text and ``cue_lengths`` one per cue. A sampled text
        with label ``y`` represents ``downsampling_factors[y]`` texts.
        """
        state = _RegressionState(counts, labels, sample_weights, len(cue_lengths))
        length_bonus = 1 + _LENGTH_BONUS * cue_lengths
        gains = standalone_gains = state.gains()
        while (
            gains.max(initial=0) >= _MIN_GAIN
            and len(state.chosen) < _MAX_EXPLANATORY_CUES
        ):
            state.add(int(np.argmax(gains * length_bonus)))
            state.refit()
            gains = state.gains()

        is_precise = state.toxic >= _MIN_STANDALONE_PRECISION * (
            state.toxic + state.clean
        )
        candidates = np.flatnonzero(is_precise & (standalone_gains >= _MIN_GAIN_ALONE))
        for cue in candidates[
            np.argsort(-(standalone_gains * length_bonus)[candidates], kind="stable")
        ]:
            if len(state.chosen) < _MAX_CUES and not state.is_variant(cue):
                state.add(int(cue))
        for _ in range(_NEWTON_ITERATIONS):
            state.refit()
        bias, neg_length_weight, *weights = state.weights
        bias += float(np.log(downsampling_factors[1] / downsampling_factors[0]))
        return np.array(state.chosen, np.int64), cls(
            bias, -neg_length_weight, np.array(weights)
        )


class _RegressionState:
    """Mutable training state. The first two features are the intercept and negated log length."""

    def __init__(
        self,
        counts: CueCounts,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        n_cues: int,
    ):
        self.counts = counts
        self.labels = labels
        self.shares = sample_weights
        self.n_cues = n_cues
        self.values = np.log1p(counts.uses)
        self.toxic = self._per_cue(labels[counts.row])
        self.clean = self._per_cue(1 - labels[counts.row])
        all_rows = np.arange(len(labels))
        self.features = [
            (all_rows, np.ones(len(labels))),
            (all_rows, -_length_feature(counts.n_words)),
        ]
        self.priors = [-3.0, 0.0]
        self.weights = [-3.0, 0.0]
        self.chosen = []
        self.logits = np.full(len(labels), self.weights[0])
        self.refit()

    def add(self, cue: int) -> None:
        """Add a cue, weighted so that one occurrence contributes its log-likelihood ratio."""
        toxic_rate = self.toxic[cue] / (self.shares @ self.labels)
        clean_rate = (self.clean[cue] + 0.5) / (self.shares @ (1 - self.labels) + 1)
        weight = max(float(np.log2(toxic_rate / clean_rate)), 0.0)
        cue_mask = self.counts.column == cue
        self.features.append((self.counts.row[cue_mask], self.values[cue_mask]))
        self.logits[self.counts.row[cue_mask]] += weight * self.values[cue_mask]
        self.chosen.append(cue)
        self.priors.append(weight)
        self.weights.append(weight)

    def refit(self) -> None:
        """Run coordinate descent with damped Newton steps. Only the bias may be negative."""
        for _ in range(_NEWTON_ITERATIONS):
            for index, (rows, values) in reversed(list(enumerate(self.features))):
                probs = _sigmoid(self.logits[rows])
                weighted = self.shares[rows] * values
                ridge_gradient = _RIDGE_PENALTY * (
                    self.weights[index] - self.priors[index]
                )
                gradient = (self.labels[rows] - probs) @ weighted - ridge_gradient
                step = np.clip(
                    gradient
                    / ((probs * (1 - probs) * values) @ weighted + _RIDGE_PENALTY),
                    -1,
                    1,
                )
                step = max(step, -self.weights[index]) if index else step
                self.weights[index] += float(step)
                self.logits[rows] += step * values

    def gains(self) -> np.ndarray:
        """Return the loss reduction from adding each unselected cue at its best candidate weight."""
        sign = (1 - 2 * self.labels)[self.counts.row]
        margin = sign * self.logits[self.counts.row]
        losses = [
            self._per_cue(np.logaddexp(0, margin + sign * weight * self.values))
            for weight in (0, *_CANDIDATE_WEIGHTS)
        ]
        gains = losses[0] - np.min(losses, axis=0)
        gains[self.chosen] = 0
        return gains

    def is_variant(self, cue: int) -> bool:
        """Check whether a cue's occurrences are a subset or superset of a selected cue's.

        This holds, for example, for a word and its stem.
        """
        cue_mask = self.counts.column == cue
        cue_values = np.zeros(len(self.labels))
        n_texts = cue_mask.sum()
        cue_values[self.counts.row[cue_mask]] = self.values[cue_mask]
        return any(
            (cue_values[rows] >= values).all()
            or ((cue_values[rows] > 0) & (cue_values[rows] <= values)).sum() == n_texts
            for rows, values in self.features[2:]
        )

    def _per_cue(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.counts.column, values * self.shares[self.counts.row], self.n_cues
        )


def _length_feature(n_words: np.ndarray) -> np.ndarray:
    """Return the log-scaled word count, capped so that padding a text cannot mask insults."""
    return np.log1p(np.minimum(n_words, 3000) / 100)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
