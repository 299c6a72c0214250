"""Forward-backward recursions for a discrete hidden Markov model (Rabiner, 1989), vectorised across sequences.

Sequences are passed as one concatenated array of symbols and an array of lengths. Forward and backward values have
one row per sequence, so a symbol's emission probabilities can be read as a contiguous block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cargoloom.llm.workers import lengths_to_offsets

_STEPS_PER_BATCH = 2**18
_CACHE_BLOCK_ROWS = 2**10
_CACHE_BLOCK_STEPS = 8
_READ_AHEAD = 32
_INITIAL_SELF_TRANSITION_PROB = 0.9
_ROUNDING_TOLERANCE = 1e-12
# Row sums stay above this threshold, leaving half of a double's exponent range for the least likely states.
_RESCALE_THRESHOLD = 1e-150


class _Step(NamedTuple):
    """Observed symbols and values of the active sequences at one step. The `rescaled` rows were divided by `sums`."""

    seen: np.ndarray
    values: np.ndarray
    rescaled: slice | None
    sums: np.ndarray | None


@dataclass(frozen=True, eq=False)
class HiddenMarkovModel:
    """A discrete HMM with start, transition and emission probabilities, each indexed by state."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, symbol_counts: np.ndarray, states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialise a model with likely self-transitions and randomly perturbed symbol frequencies as emissions."""
        emission = symbol_counts * np.random.default_rng(seed).exponential(
            size=(states, len(symbol_counts))
        )
        transition = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
        )
        return cls.from_counts(np.column_stack([np.ones(states), transition, emission]))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Run the M-step on positive counts in the layout returned by `expected_counts`."""
        start, transition, emission = np.split(counts, [1, 1 + len(counts)], axis=1)
        return cls(
            *(
                part / part.sum(axis=-1, keepdims=True)
                for part in (start.ravel(), transition, emission)
            )
        )

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence, marginalised over all state paths."""
        order = np.argsort(-lengths, kind="stable")
        log_probs = np.zeros(len(lengths))
        for step in self._sweep(
            symbols,
            lengths_to_offsets(lengths)[order],
            lengths[order],
            self.start[None],
        ):
            if step.rescaled:
                log_probs[step.rescaled] += np.log10(step.sums)
        return log_probs[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, window: int
    ) -> tuple[np.ndarray, float]:
        """Run the E-step, returning per-state start, transition and emission counts, and the log10 likelihood.

        Sequences are processed in windows of `window` symbols to bound the memory used by the forward values kept for
        the backward pass. Both recursions propagate across window boundaries, so the counts match the full sequences.
        """
        offsets = lengths_to_offsets(lengths).tolist()
        starts = np.array(
            [
                pos
                for begin, end in zip(offsets, offsets[1:])
                for pos in range(begin, end, window)
            ],
            int,
        )
        lengths = np.diff(starts, append=len(symbols))
        is_first = np.isin(starts, offsets)
        has_next = ~np.isin(starts + lengths, offsets)
        boundary_alpha = self._carried(symbols, starts, lengths, has_next, direction=1)
        boundary_beta = self._carried(
            symbols, starts + lengths - 1, lengths, ~is_first, direction=-1
        )
        prior = np.where(
            is_first[:, None], self.start, boundary_alpha @ self.transition
        )
        counts = np.zeros((len(self.start), 1 + sum(self.emission.shape)))
        log_likelihood = 0.0
        for batch in _chunks(
            np.lexsort((~has_next, -lengths)), max(1, _STEPS_PER_BATCH // window)
        ):
            steps = list(
                self._sweep(symbols, starts[batch], lengths[batch], prior[batch])
            )
            log_likelihood += np.log10(
                np.concatenate([step.sums for step in steps if step.rescaled])
            ).sum()
            counts += self._backward(
                steps, boundary_beta[batch[has_next[batch]]], is_first[batch]
            )
        return counts, log_likelihood

    def _carried(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        has_next: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return the scaled forward values just before each window (direction 1), or the backward values after it (-1).

        Both include the emission probability of their own symbol. Windows are assigned round-robin to vectorised
        batches, so only the first batch starts from an initial guess. A window is recomputed whenever the boundary
        values from its neighbour change. Each sweep finalises at least one more window per sequence, and because the
        effect of the initial values decays quickly, few windows need recomputing.
        """
        transition, initial_prior = (
            (self.transition, self.start) if direction > 0 else (self.transition.T, 1.0)
        )
        boundary_values = np.ones((len(starts), len(self.start)))
        has_previous = np.roll(has_next, direction)
        is_stale = has_next.copy()
        while is_stale.any():
            stale_indices = np.flatnonzero(is_stale)[::direction]
            num_batches = math.ceil(len(stale_indices) / _CACHE_BLOCK_ROWS)
            for indices in (stale_indices[i::num_batches] for i in range(num_batches)):
                batch = indices[np.argsort(-lengths[indices], kind="stable")]
                values = boundary_values[batch]
                neighbours = batch + direction
                prior = np.where(
                    has_previous[batch, None], values @ transition, initial_prior
                )
                for step in self._sweep(
                    symbols, starts[batch], lengths[batch], prior, direction
                ):
                    if step.rescaled:
                        values[step.rescaled] = step.values[step.rescaled]
                converged = np.isclose(
                    values,
                    boundary_values[neighbours],
                    rtol=_ROUNDING_TOLERANCE,
                    atol=0,
                ).all(axis=1)
                boundary_values[neighbours], is_stale[batch] = values, False
                is_stale[neighbours] |= ~converged & has_next[neighbours]
        return boundary_values

    def _sweep(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        prior: np.ndarray,
        direction: int = 1,
    ) -> Iterator[_Step]:
        """Yield each step of the forward (direction 1) or backward (-1) recursion.

        Sequences must be sorted by descending length, so the active ones are always the leading rows. Rescaling costs
        more than the rest of a step, so a row is only rescaled at the end of its sequence or before it could underflow.
        """
        transition = self.transition if direction > 0 else self.transition.T.copy()
        emission_by_symbol = self.emission.T.copy()
        ones = np.ones(len(self.start))
        rescale_interval = self._safe_steps()
        for t, (num_active, num_continuing) in enumerate(
            pairwise(_active_sequence_counts(lengths))
        ):
            if t % _READ_AHEAD == 0:
                indices = starts[:num_active, None] + direction * np.arange(
                    t, t + _READ_AHEAD
                )
                prefetched = symbols.take(indices, mode="clip").T.astype(
                    np.intp, order="C"
                )
            observations = prefetched[t % _READ_AHEAD, :num_active]
            values = emission_by_symbol.take(observations, axis=0)
            rescaled = None
            sums = None
            values *= prior[:num_active]
            num_unscaled = num_continuing if (t + 1) % rescale_interval else 0
            if num_unscaled < num_active:
                rescaled = slice(num_unscaled, num_active)
                sums = values[num_unscaled:] @ ones
                values[rescaled] /= sums[:, None]
            prior = values @ transition
            yield _Step(observations, values, rescaled, sums)

    def _safe_steps(self) -> int:
        """Return how many steps can run without rescaling, assuming the least likely emission at every step."""
        return int(
            np.log(_RESCALE_THRESHOLD)
            / np.log(np.clip(self.emission.min(), _RESCALE_THRESHOLD, 0.5))
        )

    def _backward(
        self, steps: list[_Step], next_beta: np.ndarray, is_first: np.ndarray
    ) -> np.ndarray:
        """Run the backward pass and return the windows' expected counts. Overwrites the forward values in `steps`.

        `next_beta` holds the backward values just after each window whose sequence continues. Those windows must be
        the leading rows.
        """
        emission_by_symbol = self.emission.T.copy()
        transition_transposed = self.transition.T.copy()
        transition_sums = np.zeros(transition_transposed.shape)
        next_beta = next_beta / (
            steps[-1].values[: len(next_beta)] * (next_beta @ transition_transposed)
        ).sum(axis=1, keepdims=True)
        for observations, alpha, rescaled, sums in reversed(steps):
            num_continuing = len(next_beta)
            transition_sums += alpha[:num_continuing].T @ next_beta
            beta = next_beta @ transition_transposed
            next_beta = emission_by_symbol.take(observations, axis=0)
            alpha[:num_continuing] *= beta
            next_beta[:num_continuing] *= beta
            if rescaled:
                next_beta[rescaled] /= sums[:, None]
        start_counts = steps[0].values[is_first].sum(axis=0)
        return np.column_stack(
            [
                start_counts,
                transition_sums * self.transition,
                self._emission_counts(steps),
            ]
        )

    def _emission_counts(self, steps: list[_Step]) -> np.ndarray:
        """Sum the step values by state and symbol. `np.add.at` would be many times slower on unpickled arrays."""
        flat_indices = np.arange(self.emission.size).reshape(self.emission.T.shape)
        counts = np.zeros(flat_indices.size)
        for block in _chunks(steps, _CACHE_BLOCK_STEPS):
            bins = flat_indices.take(
                np.concatenate([step.seen for step in block]), axis=0
            )
            counts += np.bincount(
                bins.ravel(),
                np.concatenate([step.values for step in block]).ravel(),
                flat_indices.size,
            )
        return counts[flat_indices.T]


def _chunks(items: np.ndarray | list, size: int) -> Iterator[np.ndarray | list]:
    return (items[start : start + size] for start in range(0, len(items), size))


def _active_sequence_counts(lengths: np.ndarray) -> list[int]:
    """Return the number of active sequences at each step, plus a trailing zero. `lengths` must be sorted descending."""
    return np.searchsorted(-lengths, -np.arange(lengths[0] + 1)).tolist()
