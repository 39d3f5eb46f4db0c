"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

The gates use hard sigmoids and the candidate state uses softsign. Neither needs an exponential, which
would otherwise dominate the cost of inference over a corpus.
"""

from typing import NamedTuple

import numpy as np

from playtally.llm.adam import softmax

PAD = 256
_SYMBOLS = 257
_UPDATE, _RESET, _CANDIDATE = range(3)


class ByteGru(NamedTuple):
    """The GRU weights. Input windows are integer arrays of shape (position, window), padded with ``PAD``."""

    inputs: np.ndarray  # (gate, direction * symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label,)

    @classmethod
    def random(
        cls,
        units: int,
        num_labels: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteGru":
        """Create a randomly initialized network with ``units`` hidden units per direction."""
        inputs = rng.normal(0, 0.1, (3, 2, _SYMBOLS, units))
        inputs[_UPDATE] = inputs[_UPDATE] / 4 + np.linspace(0.1, 0.8, units)
        inputs[_RESET] += 0.7
        # An update gate saturated at zero has no gradient, so padding never changes the hidden state.
        inputs[_UPDATE, :, PAD] = -1e6
        weights = (
            inputs.reshape(3, -1, units),
            rng.normal(0, 0.1, (3, 2, units, units)),
            rng.normal(0, 0.5, (2, num_labels, units)),
            np.zeros(num_labels),
        )
        return cls(*(weight.astype(dtype) for weight in weights))

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (label, position, window), with zeros at padded positions."""
        return self._probabilities(self._run(_bidirectional_indices(windows))) * (
            windows != PAD
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Backpropagate the mean cross-entropy loss through time, using each window's label for all of its bytes."""
        symbols = _bidirectional_indices(windows)
        tape = []
        states = self._run(symbols, tape)
        valid_mask = windows != PAD
        d_logits = self._probabilities(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= valid_mask / max(valid_mask.sum(), 1)
        d_logits_stacked = np.stack((d_logits, d_logits[:, ::-1])).reshape(
            2, len(self.bias), -1
        )
        d_states = (d_logits_stacked.swapaxes(1, 2) @ self.outputs).reshape(
            states.shape
        )

        d_inputs = np.empty((3, len(windows), *states[:, 0].shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for position in reversed(range(len(windows))):
            prev_state, gates, hidden_proj, candidate = tape[position]
            d_state = d_state + d_states[:, position]
            d_gates = d_inputs[:, position]
            d_gates[_CANDIDATE] = (
                d_state * gates[_UPDATE] * (1 - np.abs(candidate)) ** 2
            )
            d_gates[_UPDATE] = d_state * (candidate - prev_state)
            d_gates[_RESET] = d_gates[_CANDIDATE] * hidden_proj
            d_gates[:_CANDIDATE] *= (gates > 0) & (gates < 1)
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[_CANDIDATE] *= gates[_RESET]
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * (1 - gates[_UPDATE]) + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(0)

        units = states.shape[-1]
        flat_indices = (symbols[..., None] * units + np.arange(units)).ravel()
        d_embeddings = np.stack(
            [
                np.bincount(flat_indices, gate.ravel(), self.inputs[0].size)
                for gate in d_inputs
            ]
        )
        d_outputs = d_logits_stacked @ states.reshape(2, -1, units)
        return ByteGru(
            d_embeddings.reshape(self.inputs.shape),
            d_recurrent,
            d_outputs,
            d_logits.sum((1, 2)),
        )

    def _run(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return hidden states of shape (direction, step, window, unit), saving activations to ``tape`` for backprop."""
        steps, _, batch_size = symbols.shape
        states = np.empty(
            (2, steps, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = np.zeros_like(states[:, 0])
        for step in range(steps):
            input_proj = self.inputs.take(symbols[step], axis=1)
            hidden_proj = state @ self.recurrent
            gates = input_proj[:_CANDIDATE]
            candidate = input_proj[_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            gates.clip(0, 1, out=gates)
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            candidate /= 1 + np.abs(candidate)
            if tape is not None:
                tape.append((state, gates, hidden_proj[_CANDIDATE], candidate))
            state = np.add(
                state, gates[_UPDATE] * (candidate - state), out=states[:, step]
            )
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        _, steps, batch_size, units = states.shape
        forward, backward = (
            self.outputs @ states.reshape(2, -1, units).swapaxes(1, 2)
        ).reshape(2, -1, steps, batch_size)
        return softmax(forward + backward[:, ::-1] + self.bias[:, None, None], axis=0)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return indices into the input embedding table, with shape (step, direction, window)."""
    return np.stack((windows, windows[::-1] + _SYMBOLS), axis=1, dtype=np.intp)
