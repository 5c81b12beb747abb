"""A linear-chain conditional random field (CRF) with binary labels, batched over many sequences.

Each item has one integer id per feature. Sequences are concatenated and delimited by offsets.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from fraudmart.llm.arrays import positions_in_row
from fraudmart.llm.learning import Adam, sigmoid


@dataclass(frozen=True)
class ChainField:
    """A CRF that scores a label sequence by its ``transitions`` plus the feature ``weights`` of items labelled 1."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_ids: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        num_features: int,
        l2_penalty: float = 1.0,
        num_steps: int = 80,
    ) -> "ChainField":
        """Maximize the label likelihood under a Gaussian prior. Feature ids must be less than ``num_features``."""
        model = cls(np.zeros(num_features), np.zeros((2, 2)))
        weight_optimizer = Adam(model.weights, 0.3, num_steps)
        transition_optimizer = Adam(model.transitions, 0.1, num_steps)
        successor_indices = np.flatnonzero(positions_in_row(np.diff(offsets)))
        observed_transitions = np.bincount(
            2 * labels[successor_indices - 1] + labels[successor_indices], minlength=4
        ).reshape(2, 2)
        for _ in range(num_steps):
            probs, expected_transitions = model.marginals(feature_ids, offsets)
            errors = np.repeat(probs - labels, feature_ids.shape[1])
            weight_optimizer.step(
                np.bincount(feature_ids.ravel(), errors, num_features)
                + l2_penalty * model.weights
            )
            transition_optimizer.step(
                expected_transitions
                - observed_transitions
                + l2_penalty * model.transitions
            )
        return model

    def marginals(
        self, feature_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward in log-odds space; return each item's P(label = 1) and expected transition counts."""
        emissions = self.weights[feature_ids].sum(axis=1)
        positions = positions_in_row(np.diff(offsets))
        indices_by_position = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:]

        def compute_message(log_odds: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.logaddexp(scores[0, 1], log_odds + scores[1, 1]) - np.logaddexp(
                scores[0, 0], log_odds + scores[1, 0]
            )

        forward = emissions.copy()
        backward = emissions.copy()
        for indices in indices_by_position:
            forward[indices] += compute_message(forward[indices - 1], self.transitions)
        for indices in reversed(indices_by_position):
            backward[indices - 1] += compute_message(
                backward[indices], self.transitions.T
            )

        successor_indices = np.flatnonzero(positions)
        prev_one_probs = sigmoid(forward + backward - emissions)[successor_indices - 1]
        prev_probs = np.stack([1 - prev_one_probs, prev_one_probs])
        to_one_probs = sigmoid(backward[successor_indices] + np.diff(self.transitions))
        expected_transitions = np.column_stack(
            [
                (prev_probs * (1 - to_one_probs)).sum(axis=1),
                (prev_probs * to_one_probs).sum(axis=1),
            ]
        )
        return sigmoid(forward + backward - emissions), expected_transitions

    def viterbi(self, feature_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each sequence, as booleans. Ties resolve to label 0."""
        # Score of the best path ending in label 1 minus that of the best path ending in label 0.
        margins = self.weights[feature_ids].sum(axis=1).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = [False] * len(margins)
        for start, stop in pairwise(np.unique(offsets).tolist()):
            for i in range(start + 1, stop):
                margins[i] += max(trans_01, margins[i - 1] + trans_11) - max(
                    trans_00, margins[i - 1] + trans_10
                )
            labels[stop - 1] = margins[stop - 1] > 0
            for i in reversed(range(start, stop - 1)):
                labels[i] = margins[i] > (
                    trans_01 - trans_11 if labels[i + 1] else trans_00 - trans_10
                )
        return np.array(labels, bool)
