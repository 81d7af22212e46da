"""A semi-Markov conditional random field (Sarawagi and Cohen 2004) over hashed segment-level features.

A labelling splits a token sequence into typed segments of bounded length and single "outside" tokens, which score 0.
Its score is the sum of each segment's feature weights for its type, plus a transition weight for each pair of
adjacent segments.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

FEATURE_SLOTS = 1 << 17


@dataclass(frozen=True)
class Segments:
    """Candidate segments as parallel arrays: sequence id, start token, length and hashed feature indices."""

    sequence: np.ndarray
    start: np.ndarray
    length: np.ndarray
    features: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> Segments:
        return Segments(
            self.sequence[rows],
            self.start[rows],
            self.length[rows],
            self.features[rows],
        )


class SegmentCrf:
    """A semi-Markov CRF with ``n_types`` segment types. The model size is fixed by ``FEATURE_SLOTS``."""

    def __init__(self, n_types: int) -> None:
        self.weights = np.zeros((FEATURE_SLOTS, n_types), np.float32)
        self.transitions = np.zeros((n_types, n_types))

    def scores(self, segments: Segments) -> np.ndarray:
        """Return the score of each segment for each type."""
        return sum(self.weights[feature_ids] for feature_ids in segments.features.T)

    def promising(self, segments: Segments) -> list[tuple[int, int, int, float]]:
        """Prune to the (end, start, type, score) candidates that could outscore labelling their tokens as outside."""
        scores = self.scores(segments)
        positive_transitions = np.maximum(self.transitions, 0)
        rows, types = np.nonzero(
            scores + positive_transitions.max(axis=0) + positive_transitions.max(axis=1)
            > 0
        )
        columns = (
            segments.start[rows] + segments.length[rows],
            segments.start[rows],
            types,
            scores[rows, types],
        )
        return list(zip(*(column.tolist() for column in columns)))

    def best_labelling(
        self, candidates: list[tuple[int, int, int, float]]
    ) -> list[tuple[int, int, int]]:
        """Return the (type, start, end) segments of the highest-scoring labelling, using Viterbi over segment ends.

        Ties go to the labelling found first: no segment is preferred, then the earlier and shorter one.
        """
        candidates_by_start = defaultdict(list)
        paths_by_end = defaultdict(list)
        for end, start, label, score in sorted(candidates):
            candidates_by_start[start].append((end, label, score))
        best = (0.0, None)
        for pos in sorted(
            {*candidates_by_start, *(segment[0] for segment in candidates)}
        ):
            incoming_paths = paths_by_end.pop(pos, [])
            for end, label, score in candidates_by_start.get(pos, ()):
                adjacent_paths = (
                    (total + self.transitions[path[0][0], label], path)
                    for total, path in incoming_paths
                )
                total, path = max(
                    [best, *adjacent_paths], key=lambda scored_path: scored_path[0]
                )
                paths_by_end[end].append((total + score, ((label, pos, end), path)))
            best = max([best, *incoming_paths], key=lambda scored_path: scored_path[0])
        labelling, path = [], best[1]
        while path:
            segment, path = path
            labelling.append(segment)
        return labelling[::-1]

    def marginals(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Compute each typed segment's marginal probability and the expected transition counts by forward-backward.

        State 0 is "outside". The sums are not rescaled, so each sequence should contain only a few segments.
        """
        sequence = segments.sequence - segments.sequence.min()
        start = segments.start
        length = segments.length
        n_sequences = sequence.max() + 1
        n_tokens = (start + length).max()
        max_length = length.max()
        exp_transitions = np.exp(np.pad(self.transitions, (1, 0)))
        potentials = np.zeros((n_tokens, max_length, n_sequences, len(exp_transitions)))
        potentials[:, 0, :, 0] = 1
        potentials[start, length - 1, sequence, 1:] = exp_scores = np.exp(
            self.scores(segments), dtype=np.float64
        )

        alpha, beta, beta_start = np.zeros(
            (3, n_tokens + max_length, n_sequences, len(exp_transitions))
        )
        alpha[0, :, 0] = beta[n_tokens] = 1
        for pos in range(n_tokens):
            alpha[pos + 1 : pos + 1 + max_length] += potentials[pos] * (
                alpha[pos] @ exp_transitions
            )
        for pos in reversed(range(n_tokens)):
            beta_start[pos] = (
                potentials[pos] * beta[pos + 1 : pos + 1 + max_length]
            ).sum(axis=0)
            beta[pos] = beta_start[pos] @ exp_transitions.T
        alpha /= beta[0, :, :1]
        segment_probs = (
            (alpha @ exp_transitions)[start, sequence, 1:]
            * exp_scores
            * beta[start + length, sequence, 1:]
        )
        return (
            segment_probs,
            (np.tensordot(alpha, beta_start, ([0, 1], [0, 1])) * exp_transitions)[
                1:, 1:
            ],
        )

    def fit(
        self,
        segments: Segments,
        labels: np.ndarray,
        epochs: int = 5,
        batch_size: int = 50,
        learning_rate: float = 0.4,
    ) -> None:
        """Maximize the conditional likelihood with AdaGrad. ``labels`` holds each segment's type, or -1 for none.

        The segments must be sorted by sequence and start.
        """
        batch_starts = np.unique(segments.sequence // batch_size, return_index=True)[1]
        grad_sq_sum = np.ones_like(self.weights)
        transition_grad_sq_sum = np.ones_like(self.transitions)
        for rows in epochs * list(map(slice, batch_starts, [*batch_starts[1:], None])):
            batch, types = segments[rows], labels[rows]
            errors, transition_errors = self.marginals(batch)
            gold, types = batch[types >= 0], types[types >= 0]
            errors[labels[rows] >= 0, types] -= 1
            is_adjacent = (np.diff(gold.sequence) == 0) & (
                np.diff(gold.start) == gold.length[:-1]
            )
            np.subtract.at(
                transition_errors, (types[:-1][is_adjacent], types[1:][is_adjacent]), 1
            )

            has_error = np.abs(errors).max(axis=1) > 1e-4
            feature_ids, inverse = np.unique(
                batch.features[has_error], return_inverse=True
            )
            gradient = np.zeros((len(feature_ids), errors.shape[1]))
            np.add.at(
                gradient,
                inverse.reshape(-1, batch.features.shape[1]),
                errors[has_error, None],
            )
            grad_sq_sum[feature_ids] += gradient**2
            transition_grad_sq_sum += transition_errors**2
            self.weights[feature_ids] -= (
                learning_rate * gradient / np.sqrt(grad_sq_sum[feature_ids])
            )
            self.transitions -= (
                learning_rate * transition_errors / np.sqrt(transition_grad_sq_sum)
            )
