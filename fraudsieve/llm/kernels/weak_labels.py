"""Weak supervision for the quality classifier: a label model fitted on vote counts, and a sparse linear scorer."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

logger = logging.getLogger(__name__)

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior pseudo-counts of correct and incorrect votes, per labeller and class.
_PRIOR_VOTES = (2.0, 0.5)
_MAX_EM_STEPS = 10_000
# Features added to the active set per round, minimum number of rounds, and coordinate descent sweeps per round.
_ADMITTED, _MIN_ADMISSIONS, _SWEEPS = 32, 16, 6
# Clipped steps and a small L2 penalty spread weight across features that always co-occur.
_MAX_STEP, _RIDGE_SHARE = 0.4, 0.05
_FEATURES_PER_CHUNK = 2_048


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labeller's accuracy on good and on bad documents.

    Implements the Dawid-Skene model (Applied Statistics 28, 1979). Abstentions are treated as uninformative.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, credit: np.ndarray | float = 0.0
    ) -> Self:
        """Fit by expectation-maximisation over distinct vote rows, initialising rows with any bad vote as bad.

        ``credit`` adds prior pseudo-counts of correct votes to each labeller. It dominates when labellers barely
        overlap, because the votes alone then can't distinguish rare bad documents from labeller errors.
        """
        p_good = 1.0 - (votes == BAD).any(axis=1)
        for _ in range(_MAX_EM_STEPS):
            model = cls(
                good_share=(p_good @ counts + 1) / (counts.sum() + 2),
                accuracy_on_good=_estimate_accuracy(
                    votes, GOOD, p_good * counts, credit
                ),
                accuracy_on_bad=_estimate_accuracy(
                    votes, BAD, (1 - p_good) * counts, credit
                ),
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-7):
                break
        else:
            logger.warning(
                "The labellers' accuracies were still changing after %d steps",
                _MAX_EM_STEPS,
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            + (votes == BAD) @ bad_vote_weights
        )


@dataclass(frozen=True)
class LinearScorer:
    """Sparse logistic regression on hashed binary features. Only the ids in ``features`` have ``weights``."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, documents: Sequence[np.ndarray], targets: np.ndarray, penalty: float
    ) -> Self:
        """Fit soft labels by L1-regularised coordinate descent, activating the largest-gradient features first.

        ``documents`` holds each text's distinct features. The active set grows in increasingly large steps until no
        inactive feature's gradient exceeds the penalty. The model stays sparse, so thousands of benign words can't
        add up to skew the score of a long text.
        """
        inverted_index = _InvertedIndex(documents, penalty)
        bias = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 0.5)))
        margins, weights = np.full(len(targets), bias), {}
        for extra_rounds in count(1 - _MIN_ADMISSIONS):
            abs_gradient = np.abs(inverted_index.sums(sigmoid(margins) - targets))
            abs_gradient[list(weights)] = 0
            candidates = np.flatnonzero(abs_gradient > penalty)
            if extra_rounds > 0 and not len(candidates):
                break
            top_k = np.argsort(-abs_gradient[candidates], kind="stable")[
                : _ADMITTED * (1 + max(extra_rounds, 0))
            ]
            weights |= dict.fromkeys(candidates[top_k].tolist(), 0.0)
            for _ in range(_SWEEPS):
                for feature_idx, weight in weights.items():
                    weights[feature_idx] = _apply_newton_step(
                        margins,
                        inverted_index.of(feature_idx),
                        targets,
                        weight,
                        penalty,
                    )
                bias = _apply_newton_step(margins, slice(None), targets, bias, 0)
        nonzero = {
            feature_idx: weight
            for feature_idx, weight in sorted(weights.items())
            if weight
        }
        return cls(
            bias,
            inverted_index.features[np.array(list(nonzero), int)],
            np.array(list(nonzero.values())),
        )

    def predict(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        weight_indices = np.searchsorted(self.features, features)
        match_indices = np.flatnonzero(
            np.append(self.features, -1)[weight_indices] == features
        )
        rows = np.searchsorted(bounds, match_indices, "right") - 1
        return sigmoid(
            self.bias
            + np.bincount(
                rows, self.weights[weight_indices[match_indices]], len(bounds) - 1
            )
        )


class _InvertedIndex:
    """Maps each of ``features`` to the documents that contain it, using eight bytes per posting.

    Features with a document frequency of ``doc_freq_cutoff`` or less are omitted, because their gradient can never
    exceed the penalty.
    """

    def __init__(self, documents: Sequence[np.ndarray], doc_freq_cutoff: float):
        postings = np.empty((sum(map(len, documents)), 2), "<i4")
        end = 0
        for row, features in enumerate(documents):
            start, end = end, end + len(features)
            postings[start:end, 0], postings[start:end, 1] = row, features
        postings.view("<i8").sort(axis=0)
        self._rows, features = postings.T
        bounds = np.flatnonzero(
            np.r_[True, features[1:] != features[:-1], True]
        ).astype(np.int32)
        is_frequent = np.diff(bounds) > doc_freq_cutoff
        self._starts = bounds[:-1][is_frequent]
        self._ends = bounds[1:][is_frequent]
        self.features = features[self._starts]

    def of(self, feature_idx: int) -> np.ndarray:
        return self._rows[self._starts[feature_idx] : self._ends[feature_idx]]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the documents that contain each feature."""
        sums = np.empty(len(self.features))
        for offset in range(0, len(sums), _FEATURES_PER_CHUNK):
            starts, ends = (
                bounds[offset : offset + _FEATURES_PER_CHUNK]
                for bounds in (self._starts, self._ends)
            )
            prefix_sums = np.r_[0, values[self._rows[starts[0] : ends[-1]]].cumsum()]
            sums[offset : offset + _FEATURES_PER_CHUNK] = (
                prefix_sums[ends - starts[0]] - prefix_sums[starts - starts[0]]
            )
        return sums


def _estimate_accuracy(
    votes: np.ndarray, true_label: int, weights: np.ndarray, credit: np.ndarray | float
) -> np.ndarray:
    n_correct = weights @ (votes == true_label) + credit
    n_votes = weights @ (votes != ABSTAIN) + credit
    return (n_correct + _PRIOR_VOTES[0]) / (n_votes + sum(_PRIOR_VOTES))


def _apply_newton_step(
    margins: np.ndarray,
    rows: np.ndarray | slice,
    targets: np.ndarray,
    weight: float,
    penalty: float,
) -> float:
    """Take one damped Newton step, update the margins of ``rows`` in place, and return the new weight."""
    predicted = sigmoid(margins[rows])
    curvature = predicted @ (1 - predicted) + 1.0
    raw_weight = (
        weight
        - ((predicted - targets[rows]).sum() + _RIDGE_SHARE * penalty * weight)
        / curvature
    )
    step = np.clip(
        np.sign(raw_weight) * max(abs(raw_weight) - penalty / curvature, 0) - weight,
        -_MAX_STEP,
        _MAX_STEP,
    )
    margins[rows] += step
    return float(weight + step)
