"""A bidirectional GRU that classifies each byte of a window, and its training loop.

Both directions are computed together: arrays have the axes (gate, direction, window, unit), with gates ordered reset,
update, candidate.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from feedwright.execution import register_pickle_by_value

register_pickle_by_value(__name__)

PAD = 256

_SYMBOLS = 257
_ADAM_DECAYS = (0.9, 0.99)


class Step(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGru(NamedTuple):
    """A byte-level GRU. `inputs` maps each byte to its gate inputs, so no separate embedding or gate bias is needed."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, units: int, n_labels: int, rng: np.random.Generator) -> "ByteGru":
        inputs = rng.normal(0, 0.3, (3, 2 * _SYMBOLS, units))
        # Saturate the update gate so that padding leaves the hidden state unchanged.
        inputs[1, PAD::_SYMBOLS] = 50
        recurrent = rng.normal(0, 0.5 / units**0.5, (3, 2, units, units))
        output = rng.normal(0, 0.1, (2, n_labels, units))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, output, np.zeros((n_labels, 1)))
            )
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Map bytes shaped (position, window) to probabilities shaped (position, label, window), zero for padding."""
        return self._probabilities(
            (step.state for step in self._steps(windows)), windows
        )

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute the gradient of the mean cross-entropy over all positions using backpropagation through time."""
        steps = list(self._steps(windows))
        states = np.stack([step.state for step in steps])
        d_logits = self._probabilities(states, windows)
        d_logits[:, labels, np.arange(len(labels))] -= windows != PAD
        d_logits /= np.count_nonzero(windows != PAD)
        d_logits_by_direction = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states_from_output = d_logits_by_direction.mT @ self.output

        d_gates = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state_from_next = 0
        for position, step in reversed(list(enumerate(steps))):
            d_state = d_state_from_next + d_states_from_output[position]
            d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
            d_update = (
                d_state
                * (step.before - step.candidate)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_gates[position] = d_reset, d_update, d_candidate
            d_hidden_proj = np.stack([d_reset, d_update, d_candidate * step.reset])
            d_recurrent += step.before.mT @ d_hidden_proj
            d_state_from_next = d_state * step.update + (
                d_hidden_proj @ self.recurrent.mT
            ).sum(axis=0)

        units = states.shape[-1]
        index = (
            _bidirectional_indices(windows)[..., None] * units + np.arange(units)
        ).ravel()
        d_inputs = np.stack(
            [
                np.bincount(index, d_gates[:, gate].ravel(), 2 * _SYMBOLS * units)
                for gate in range(3)
            ]
        )
        d_output = (d_logits_by_direction @ states).sum(axis=0)
        return ByteGru(
            d_inputs.reshape(self.inputs.shape),
            d_recurrent,
            d_output,
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Update the weights in place with one Adam step per learning rate and (windows, labels) batch."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in _ADAM_DECAYS
        )
        beta1, beta2 = _ADAM_DECAYS
        for step, (learning_rate, batch) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            for weights, gradient, m, v in zip(
                self, self.gradient(*batch), first_moments, second_moments
            ):
                m += (1 - beta1) * (gradient - m)
                v += (1 - beta2) * (gradient**2 - v)
                weights -= (
                    learning_rate
                    * m
                    / (1 - beta1**step)
                    / (np.sqrt(v / (1 - beta2**step)) + 1e-7)
                )

    def _steps(self, windows: np.ndarray) -> Iterator[Step]:
        state = np.zeros(
            (2, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        for symbols in _bidirectional_indices(windows):
            gates = self.inputs.take(symbols, axis=1)
            hidden_proj = state @ self.recurrent
            # Compute the sigmoid via tanh, which is faster in numpy and does not overflow.
            sigmoid_gates, candidate = gates[:2], gates[2]
            sigmoid_gates += hidden_proj[:2]
            sigmoid_gates *= 0.5
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += sigmoid_gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = candidate + sigmoid_gates[1] * (state - candidate)
            yield Step(prev_state, *sigmoid_gates, hidden_proj[2], candidate, state)

    def _probabilities(
        self, states: Iterable[np.ndarray], windows: np.ndarray
    ) -> np.ndarray:
        logits_by_direction = np.stack([self.output @ state.mT for state in states])
        logits = logits_by_direction[:, 0] + logits_by_direction[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * (
            (windows != PAD)[:, None] / exp_logits.sum(axis=1, keepdims=True)
        )


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row indices into `ByteGru.inputs` for each time step and direction."""
    return np.stack([windows, windows[::-1] + _SYMBOLS], axis=1).astype(np.intp)
