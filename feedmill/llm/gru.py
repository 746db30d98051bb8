"""A NumPy GRU with a class-factored softmax, used by each task to train on and score its partition of a corpus.

It predicts a sequence of vocabulary units. Unit ``u`` is member ``u % members`` of class ``u // members``, and its
probability is P(class) * P(member | class), so a step costs ``classes + members`` logits rather than their product.
A sequence concatenates whole documents, each terminated by the ``end`` unit, which resets the hidden state to zero.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from feedmill.llm import arrays

_MAX_BATCH_SIZE = 512
_MIN_UPDATES = 64
_SCORING_BATCH_SIZE = 8192
_GRADIENT_NORM_LIMIT = 1.0


@dataclass(frozen=True)
class NetworkShape:
    hidden: int = 16
    classes: int = 32
    members: int = 32

    @property
    def units(self) -> int:
        return self.classes * self.members


class Network:
    """GRU weights, exposed as named views of one flat vector. Gates are stacked as reset, update, candidate."""

    def __init__(self, shape: NetworkShape, end: int, values: np.ndarray | None = None):
        hidden_size = shape.hidden
        layout = [
            (shape.units, hidden_size),
            (3, hidden_size, hidden_size),
            (3, hidden_size, hidden_size),
            (3, 1, hidden_size),
            (shape.classes, hidden_size + 1),
            (shape.classes, shape.members, hidden_size + 1),
        ]
        offsets = arrays.sizes_to_offsets(
            [math.prod(dimensions) for dimensions in layout]
        )
        self.shape, self.end = shape, end
        self.values = np.zeros(offsets[-1], np.float32) if values is None else values
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.to_class,
            self.to_member,
        ) = (
            self.values[start:stop].reshape(dimensions)
            for (start, stop), dimensions in zip(pairwise(offsets), layout)
        )

    def __reduce__(self):
        return Network, (self.shape, self.end, self.values)

    @classmethod
    def initial(
        cls, shape: NetworkShape, end: int, masses: np.ndarray, seed: int
    ) -> "Network":
        """Initialize a network that predicts each unit in proportion to its mass, regardless of context."""
        network = cls(shape, end)
        rng = np.random.default_rng(seed)
        for weights in (network.embedding, network.from_input, network.from_state):
            weights[:] = rng.normal(0, 0.5 / math.sqrt(shape.hidden), weights.shape)
        # Spread the update gate biases so initial memory timescales range from a couple of steps to dozens.
        network.gate_bias[1] = np.linspace(0, 4, shape.hidden)
        masses = np.maximum(masses, 1e-9).reshape(shape.classes, shape.members)
        network.to_class[:, -1] = np.log(masses.sum(1) / masses.sum())
        network.to_member[:, :, -1] = np.log(masses / masses.sum(1, keepdims=True))
        return network

    def log_likelihoods(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability, carrying its hidden state across windows."""
        lengths = np.diff(offsets)
        prev_units = np.roll(units, 1)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _MAX_BATCH_SIZE):
            batch = longest_first[batch_start : batch_start + _MAX_BATCH_SIZE]
            state, start = self.zero_state(len(batch)), 0
            while len(batch):
                steps = np.arange(
                    start,
                    min(start + _SCORING_BATCH_SIZE // len(batch), lengths[batch[0]]),
                )[:, None]
                indices = offsets[batch] + steps
                mask = steps < lengths[batch]
                states = _UnrolledWindow(
                    self, prev_units.take(indices, mode="clip"), state
                ).states
                softmax = _HierarchicalSoftmax(
                    self, states, units.take(indices, mode="clip"), mask
                )
                totals[batch] += np.bincount(
                    softmax.places % len(batch), softmax.log_probabilities(), len(batch)
                )
                start += len(steps)
                batch = batch[lengths[batch] > start]
                state = states[-1, : len(batch)]
        return totals

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's negative log-likelihood, truncated at its first step, and the final state.

        ``inputs``, ``targets`` and ``mask`` have shape (steps, batch); only targets where ``mask`` is true contribute.
        """
        grads = Network(self.shape, self.end, np.zeros_like(self.values))
        unrolled = _UnrolledWindow(self, inputs, state)
        unrolled.backward(
            _HierarchicalSoftmax(self, unrolled.states, targets, mask).backward(grads),
            grads,
        )
        return grads.values, unrolled.states[-1]

    def zero_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((batch_size, self.shape.hidden), self.values.dtype)


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, learning_rate: float, window: int):
        self.network = Network(network.shape, network.end, network.values.copy())
        self._rate = learning_rate
        self._window = window
        self._updates = 0
        self._mean = np.zeros_like(network.values)
        self._square = np.zeros_like(network.values)

    def learn(self, units: np.ndarray) -> None:
        """Train for one pass over a sequence, split into a batch of subsequences, with one update per window."""
        batch_size = int(
            np.clip(len(units) // (self._window * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
        )
        seq_len = math.ceil(len(units) / batch_size)
        prev_units = np.roll(units, 1)
        state = self.network.zero_state(batch_size)
        for start in range(0, seq_len, self._window):
            indices = np.arange(start, min(start + self._window, seq_len))[
                :, None
            ] + seq_len * np.arange(batch_size)
            inputs = prev_units.take(indices, mode="clip")
            targets = units.take(indices, mode="clip")
            grad, state = self.network.gradient(
                inputs, targets, indices < len(units), state
            )
            self._descend(grad / (batch_size * self._window))

    def _descend(self, grad: np.ndarray) -> None:
        grad /= max(1.0, float(np.linalg.norm(grad)) / _GRADIENT_NORM_LIMIT)
        self._updates += 1
        self._mean += 0.1 * (grad - self._mean)
        self._square += 0.01 * (grad * grad - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        )
        self.network.values -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


class _UnrolledWindow:
    """The GRU forward pass over one window, with activations cached for the backward pass."""

    def __init__(self, network: Network, inputs: np.ndarray, state: np.ndarray):
        self._network = network
        self._inputs = inputs.ravel()
        self._fresh = inputs == network.end
        self._embedded = network.embedding.take(self._inputs, axis=0)
        self._gates = (self._embedded @ network.from_input).reshape(
            3, *inputs.shape, -1
        )
        self._gates += np.repeat(network.gate_bias, len(state), axis=1)[:, None]
        self.states, self._before, self._recalled = np.empty_like(self._gates)

        for step, is_doc_start in enumerate(self._fresh):
            prev_state = self._before[step]
            gates = self._gates[:, step]
            prev_state[:] = state
            prev_state[is_doc_start] = 0
            state_proj = prev_state @ network.from_state
            gates[:2] = 0.5 + 0.5 * np.tanh(0.5 * (gates[:2] + state_proj[:2]))
            reset, update, candidate = gates
            np.tanh(candidate + reset * state_proj[2], out=candidate)
            state = np.add(
                candidate, update * (prev_state - candidate), out=self.states[step]
            )
            self._recalled[step] = state_proj[2]

    def backward(self, d_states: np.ndarray, grads: Network) -> None:
        hidden_size = self._network.shape.hidden
        recurrent_weights_t = self._network.from_state.transpose(0, 2, 1).copy()
        d_input_proj = np.empty_like(self._gates)
        d_state_proj = np.empty_like(self._gates)
        d_prev_state = np.zeros_like(self.states[0])

        for step in reversed(range(len(self.states))):
            reset, update, candidate = self._gates[:, step]
            d_state = d_prev_state + d_states[step]
            d_prev_direct = d_state * update
            d_candidate = d_state - d_prev_direct
            d_input_proj[2, step] = d_candidate * (1 - candidate * candidate)
            d_state_proj[2, step] = d_input_proj[2, step] * reset
            d_state_proj[1, step] = (
                d_candidate * update * (self._before[step] - candidate)
            )
            d_state_proj[0, step] = (
                d_state_proj[2, step] * self._recalled[step] * (1 - reset)
            )
            d_prev_state = d_prev_direct + (
                d_state_proj[:, step] @ recurrent_weights_t
            ).sum(0)
            d_prev_state[self._fresh[step]] = 0

        d_input_proj[:2] = d_state_proj[:2]
        d_input_proj = d_input_proj.reshape(3, -1, hidden_size)
        grads.from_state[:] = self._before.reshape(
            -1, hidden_size
        ).T @ d_state_proj.reshape(3, -1, hidden_size)
        grads.from_input[:] = self._embedded.T @ d_input_proj
        grads.gate_bias[:] = (
            np.ones((1, len(self._inputs)), d_input_proj.dtype) @ d_input_proj
        )
        d_embedded = (self._network.from_input @ d_input_proj.transpose(0, 2, 1)).sum(0)
        grads.embedding.T[:] = [
            np.bincount(self._inputs, grad, len(grads.embedding)) for grad in d_embedded
        ]


class _HierarchicalSoftmax:
    """Class and member softmaxes for a window's valid targets. ``places`` holds their flat indices, sorted by class."""

    def __init__(
        self,
        network: Network,
        states: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
    ):
        shape = network.shape
        self._network = network
        self._states_shape = states.shape
        self.places = np.flatnonzero(mask)[np.argsort(targets[mask], kind="stable")]
        self._classes, self._members = np.divmod(
            targets.ravel()[self.places], shape.members
        )
        class_offsets = np.searchsorted(self._classes, np.arange(shape.classes + 1))
        self._stretches = [slice(*bounds) for bounds in pairwise(class_offsets)]
        self._columns = np.arange(len(self.places))

        self._features = np.ones((len(self.places), shape.hidden + 1), states.dtype)
        self._features[:, :-1] = states.reshape(-1, shape.hidden).take(
            self.places, axis=0
        )
        logits = np.empty((shape.members, len(self.places)), states.dtype)
        for weights, class_slice in zip(network.to_member, self._stretches):
            np.matmul(
                weights, self._features[class_slice].T, out=logits[:, class_slice]
            )
        self._of_member = _softmax(logits)
        self._of_class = _softmax(network.to_class @ self._features.T)

    def log_probabilities(self) -> np.ndarray:
        target_probs = (
            self._of_class[self._classes, self._columns],
            self._of_member[self._members, self._columns],
        )
        return np.log(
            np.maximum(target_probs, np.finfo(np.float32).tiny), dtype=np.float64
        ).sum(0)

    def backward(self, grads: Network) -> np.ndarray:
        """Write output weight gradients to ``grads`` and return state gradients. Overwrites the probabilities."""
        self._of_class[self._classes, self._columns] -= 1
        self._of_member[self._members, self._columns] -= 1
        grads.to_class[:] = self._of_class @ self._features
        d_features = self._of_class.T @ self._network.to_class[:, :-1]
        for class_id, class_slice in enumerate(self._stretches):
            grads.to_member[class_id] = (
                self._of_member[:, class_slice] @ self._features[class_slice]
            )
            d_features[class_slice] += (
                self._of_member[:, class_slice].T
                @ self._network.to_member[class_id, :, :-1]
            )
        d_states = np.zeros(self._states_shape, d_features.dtype)
        d_states.reshape(-1, d_features.shape[1])[self.places] = d_features
        return d_states


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(0)
    return logits
