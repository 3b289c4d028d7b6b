"""A hidden Markov model over integer symbols, using the scaled forward-backward algorithm of Rabiner (1989)."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from colophon.llm.arrays import lengths_to_offsets, concat_ranges, slices

# Smooth each state's emissions with this many pseudocounts from the overall distribution to avoid zero probabilities.
_PRIOR_TOKENS = 1_000
_INITIAL_SELF_TRANSITION_PROBABILITY = 0.9
_TOKENS_PER_BATCH = 1 << 17
# A product of this many probabilities is still far from underflow.
_RESCALE_INTERVAL = 8


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with parameters ``initial[state]``, ``transitions[state, next state]`` and ``emissions[symbol, state]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(cls, symbol_counts: np.ndarray, states: int, seed: int) -> Self:
        """Initialize a model with high self-transition probabilities and randomly perturbed symbol frequencies."""
        noise = np.random.default_rng(seed).lognormal(size=(len(symbol_counts), states))
        emissions = (
            (symbol_counts[:, None] + 1) * noise / noise.sum(axis=1, keepdims=True)
        )
        transitions = (
            _INITIAL_SELF_TRANSITION_PROBABILITY * np.eye(states)
            + (1 - _INITIAL_SELF_TRANSITION_PROBABILITY) / states
        )
        return cls(
            np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Estimate a model from the sum of all ``expected_counts`` (the Baum-Welch M-step)."""
        states = counts.shape[1]
        transitions = counts[: states + 1] + 1 / states
        emission_counts = counts[states + 1 :]
        transitions /= transitions.sum(axis=1, keepdims=True)
        symbol_counts = emission_counts.sum(axis=1, keepdims=True) + 1
        emissions = (
            emission_counts + _PRIOR_TOKENS * symbol_counts / symbol_counts.sum()
        )
        return cls(transitions[0], transitions[1:], emissions / emissions.sum(axis=0))

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, segment_tokens: int = 256
    ) -> np.ndarray:
        """Compute the exact expected counts (the E-step) for concatenated, non-empty sequences.

        The result has one column per state. Row 0 holds the initial-state counts, the next rows the
        transition counts from each state, and the remaining rows the emission counts for each symbol.

        Sequences are processed in segments to bound memory regardless of their length. The forward and backward
        vectors are propagated across segment boundaries, so the counts do not depend on ``segment_tokens``.
        """
        num_segments = -(-lengths // segment_tokens)
        segment_indices = concat_ranges(0, num_segments)
        segment_lengths = np.minimum(
            np.repeat(lengths, num_segments) - segment_indices * segment_tokens,
            segment_tokens,
        )
        offsets = lengths_to_offsets(segment_lengths)
        batch_slices = list(slices(segment_lengths, _TOKENS_PER_BATCH))
        batch_steps = [
            _TimeSteps(
                symbols[offsets[batch.start] : offsets[batch.stop]],
                segment_lengths[batch],
            )
            for batch in batch_slices
        ]
        start_probs, suffix_probs = self._across_cuts(
            np.concatenate(list(map(self._transfers, batch_steps))), num_segments
        )
        is_first = segment_indices == 0
        is_last = np.roll(segment_indices, -1) == 0
        return sum(
            self._segment_counts(
                steps,
                *(
                    values[batch][steps.order]
                    for values in (start_probs, suffix_probs, is_first, is_last)
                ),
            )
            for batch, steps in zip(batch_slices, batch_steps)
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each of the concatenated, non-empty sequences."""
        steps = _TimeSteps(symbols, lengths)
        scales = self._forward(steps, self.initial[None, :])
        return np.add.reduceat(
            np.log10(scales)[steps.places], lengths_to_offsets(lengths)[:-1]
        )

    def _transfers(self, steps: "_TimeSteps") -> np.ndarray:
        """Return each segment's transfer matrix, P(symbols, next state | first state), up to a scale factor."""
        states = len(self.initial)
        products = np.repeat(np.eye(states)[:, None, :], len(steps.order), axis=1)
        for step, (start, stop) in enumerate(pairwise(steps.offsets), 1):
            active = products[:, : stop - start]
            np.matmul(
                active * self.emissions.take(steps.symbols[start:stop], axis=0),
                self.transitions,
                out=active,
            )
            if step % _RESCALE_INTERVAL == 0:
                active /= np.repeat(
                    active[0].sum(axis=1, keepdims=True), states, axis=1
                )
        return products.transpose(1, 0, 2)[np.argsort(steps.order)]

    def _across_cuts(
        self, transfers: np.ndarray, num_segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's first-state distribution and the scaled P(all later symbols | next state)."""
        start_probs = np.tile(self.initial, (len(transfers), 1))
        suffix_probs = np.ones(transfers.shape[:2])
        offsets = lengths_to_offsets(num_segments)
        for step in range(1, num_segments.max()):
            forward_idx = offsets[:-1][num_segments > step] + step
            backward_idx = offsets[1:][num_segments > step] - 1 - step
            start_probs[forward_idx] = _normalize_rows(
                np.einsum(
                    "si,sij->sj",
                    start_probs[forward_idx - 1],
                    transfers[forward_idx - 1],
                )
            )
            suffix_probs[backward_idx] = _normalize_rows(
                np.einsum(
                    "sij,sj->si",
                    transfers[backward_idx + 1],
                    suffix_probs[backward_idx + 1],
                )
            )
        return start_probs, suffix_probs

    def _segment_counts(
        self,
        steps: "_TimeSteps",
        start_probs: np.ndarray,
        suffix_probs: np.ndarray,
        is_first: np.ndarray,
        is_last: np.ndarray,
    ) -> np.ndarray:
        forward = np.empty((len(steps.symbols), len(self.initial)))
        scaled_emissions = (
            self.emissions[steps.symbols]
            / self._forward(steps, start_probs, forward)[:, None]
        )
        suffix_probs = suffix_probs / (
            forward[steps.ends] @ self.transitions * suffix_probs
        ).sum(axis=1, keepdims=True)
        backward = np.empty_like(forward)
        transition_weights = forward[steps.ends[~is_last]].T @ suffix_probs[~is_last]
        backward[steps.ends] = suffix_probs @ self.transitions.T
        for (prev_start, start), (_, stop) in reversed(
            list(pairwise(pairwise(steps.offsets)))
        ):
            prev_step = slice(prev_start, prev_start + stop - start)
            suffix_probs = scaled_emissions[start:stop] * backward[start:stop]
            transition_weights += forward[prev_step].T @ suffix_probs
            backward[prev_step] = suffix_probs @ self.transitions.T
        posterior = np.multiply(forward, backward, out=forward)
        emission_counts = [
            np.bincount(steps.symbols, weights, len(self.emissions))
            for weights in posterior.T
        ]
        return np.vstack(
            [
                is_first @ posterior[: len(is_first)],
                transition_weights * self.transitions,
                np.transpose(emission_counts),
            ]
        )

    def _forward(
        self,
        steps: "_TimeSteps",
        predicted: np.ndarray,
        history: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return P(symbol | preceding symbols) for each symbol, writing state distributions to ``history`` if given."""
        scales = np.empty(len(steps.symbols))
        ones = np.ones(len(self.initial))
        for start, stop in pairwise(steps.offsets):
            state_probs = self.emissions.take(steps.symbols[start:stop], axis=0)
            state_probs *= predicted[: stop - start]
            state_probs /= np.dot(state_probs, ones, out=scales[start:stop])[:, None]
            if history is not None:
                history[start:stop] = state_probs
            predicted = state_probs.dot(self.transitions)
        return scales


class _TimeSteps:
    """Sequences packed in time-major order, longest first, so that each time step is one contiguous slice.

    ``order`` holds the sequence indices by descending length, and ``ends`` the position of each one's last symbol.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        ranks = np.empty(len(lengths), np.int64)
        ranks[self.order] = np.arange(len(lengths))
        offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        self.offsets: list[int] = offsets.tolist()
        self.places = offsets[concat_ranges(0, lengths)] + np.repeat(ranks, lengths)
        self.symbols = np.empty(len(symbols), np.int64)
        self.symbols[self.places] = symbols
        self.ends = offsets[lengths[self.order] - 1] + np.arange(len(lengths))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
