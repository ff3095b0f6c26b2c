"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into labelled segments. Each segment is scored from segment-level features, and dynamic
programming selects boundaries and labels jointly. Label 0 is reserved for single tokens outside any entity.
The recursions are vectorised over a batch: each step advances every sequence by one token.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 16


class Lattice(NamedTuple):
    """Candidate segments for a batch of sequences, represented as edges between token boundaries.

    Boundaries are indexed across the batch; ``first`` and ``last`` hold each sequence's outer boundaries. Edge ``i``
    runs from ``start[i]`` to ``end[i]``. The first ``len(features)`` edges are entity candidates, each with a row of
    feature indices; the remaining edges are single non-entity tokens.
    """

    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray

    @property
    def sequence_of_boundary(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first)), self.last - self.first + 1)


@dataclass(frozen=True)
class SemiMarkovModel:
    """Model parameters: a weight per (feature, label) pair and a label transition matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, lattice: Lattice) -> np.ndarray:
        """Return the score of each (edge, label) pair, or ``-inf`` where the label is not allowed."""
        num_candidates = len(lattice.features)
        scores = np.full((len(lattice.start), len(self.transitions)), -np.inf)
        scores[:num_candidates, 1:] = sum(
            self.weights.take(column, axis=0) for column in lattice.features.T
        )[:, 1:]
        scores[num_candidates:, 0] = 0
        return scores

    def decode(self, lattice: Lattice) -> list[tuple[int, int]]:
        """Run Viterbi decoding and return ``(edge, label)`` for each entity in every sequence's best segmentation."""
        scores = self.scores(lattice)
        incoming, outgoing = _run_lattice_pass(
            lattice, scores, self.transitions, np.maximum
        )
        edges, labels = np.nonzero(
            outgoing[lattice.start] + scores == incoming[lattice.end]
        )
        best_edge = np.zeros(incoming.shape, np.intp)
        best_edge[lattice.end[edges], labels] = edges
        prev_label = (incoming[:, :, None] + self.transitions).argmax(axis=1)
        entities = []
        boundary = lattice.last
        first = lattice.first
        label = np.zeros_like(lattice.last)
        while (active := boundary > first).any():
            boundary, first, label = (
                boundary[active],
                first[active],
                prev_label[boundary[active], label[active]],
            )
            edge = best_edge[boundary, label]
            entities += zip(edge[label > 0].tolist(), label[label > 0].tolist())
            boundary = lattice.start[edge]
        return entities

    def expectations(
        self, lattice: Lattice, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return the (edge, label) marginals and expected transition counts."""
        alpha_in, alpha_out = _run_lattice_pass(
            lattice, scores, self.transitions, np.logaddexp
        )
        beta_in, beta_out = _run_lattice_pass(
            lattice, scores, self.transitions.T, np.logaddexp, backwards=True
        )
        log_z = alpha_out[lattice.last, 0][lattice.sequence_of_boundary, None]
        marginals = np.exp(
            (alpha_out - log_z)[lattice.start] + scores + beta_out[lattice.end]
        )
        return marginals, np.exp(
            (alpha_in - log_z)[:, :, None] + self.transitions + beta_in[:, None, :]
        ).sum(axis=0)


def fit_model(
    batches: Sequence[tuple[Lattice, np.ndarray]],
    labels: int,
    epochs: int = 4,
    learning_rate: float = 0.3,
) -> SemiMarkovModel:
    """Fit the model by maximising the conditional likelihood with AdaGrad.

    Each batch pairs a lattice with a gold label per edge, which is -1 for edges outside the gold segmentation.
    """
    model = SemiMarkovModel(
        np.zeros((1 << FEATURE_BITS, labels), np.float32), np.zeros((labels, labels))
    )
    accumulators = [
        np.full(param.shape, 0.1, param.dtype)
        for param in (model.weights, model.transitions)
    ]
    observed = [
        model.expectations(
            lattice, np.where(gold_labels[:, None] == np.arange(labels), 0, -np.inf)
        )
        for lattice, gold_labels in batches
    ]
    for (lattice, _), (gold_edges, gold_transitions) in (
        list(zip(batches, observed)) * epochs
    ):
        marginals, expected_transitions = model.expectations(
            lattice, model.scores(lattice)
        )
        residuals = np.repeat(
            (gold_edges - marginals)[: len(lattice.features)].T,
            lattice.features.shape[1],
            axis=1,
        )
        weight_gradient = np.column_stack(
            [
                np.bincount(lattice.features.ravel(), row, len(model.weights))
                for row in residuals
            ]
        )
        gradients = (
            weight_gradient.astype(np.float32),
            gold_transitions - expected_transitions,
        )
        for param, accumulator, gradient in zip(
            (model.weights, model.transitions), accumulators, gradients
        ):
            accumulator += gradient**2
            param += learning_rate * gradient / np.sqrt(accumulator)
    return model


def _run_lattice_pass(
    lattice: Lattice,
    scores: np.ndarray,
    transitions: np.ndarray,
    combine: np.ufunc,
    backwards: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined path scores per boundary, indexed by incoming label and by outgoing label."""
    origin, source, target = (
        (lattice.last, lattice.end, lattice.start)
        if backwards
        else (lattice.first, *lattice[2:4])
    )
    sequence_idx = lattice.sequence_of_boundary
    incoming, outgoing = np.full((2, len(sequence_idx), len(transitions)), -np.inf)
    incoming[origin, 0], outgoing[origin] = 0, transitions[0]

    distance = np.abs(target - origin[sequence_idx[target]])
    order = np.lexsort((target, distance))
    source = source[order]
    target = target[order]
    scores = scores[order]
    is_group_start = np.diff(target, prepend=-1) != 0
    for low, high in pairwise(
        [*np.flatnonzero(np.diff(distance[order], prepend=0)).tolist(), len(order)]
    ):
        group_starts = np.flatnonzero(is_group_start[low:high])
        step_targets = target[low:high][group_starts]
        incoming[step_targets] = combine.reduceat(
            outgoing[source[low:high]] + scores[low:high], group_starts
        )
        outgoing[step_targets] = combine.reduce(
            incoming[step_targets][:, :, None] + transitions, axis=1
        )
    return incoming, outgoing
