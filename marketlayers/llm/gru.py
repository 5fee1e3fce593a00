"""A GRU language model with a class-factored softmax that runs within a single task.

The probability of a symbol is that of its class times that of the symbol within the class
(Goodman, "Classes for Fast Maximum Entropy Training", 2001), so a step costs about twice the square
root of the vocabulary size. Texts are processed in batches. `END_SYMBOL` terminates a text, and as
an input it resets the hidden state to zero for the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marketlayers.llm.words import lengths_to_offsets

END_SYMBOL = 0

_WINDOW_SYMBOLS = 8192
_MIN_UPDATES = 32
_MOMENTUM, _SQUARE_DECAY = 0.8, 0.99


@dataclass(frozen=True)
class NetworkShape:
    hidden: int = 16
    classes: int = 40
    class_size: int = 40

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    def matrices(self) -> list[tuple[int, ...]]:
        """Return the shapes of the weight matrices.

        In order: embeddings; input, recurrent and bias gate weights; class and member outputs.
        """
        gate_dim = 3 * self.hidden
        augmented_dim = self.hidden + 1
        return [
            (self.symbols, self.hidden),
            (gate_dim, self.hidden),
            (gate_dim, self.hidden),
            (gate_dim, 1),
            (self.classes, augmented_dim),
            (self.classes, self.class_size, augmented_dim),
        ]


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return the target log-probability for each column of `logits`.

    `logits` is modified in place. With `compute_grad`, it holds the loss gradient on return.
    """
    target_idx = targets * logits.shape[1] + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(target_idx)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits /= sum_exp
        logits.reshape(-1)[target_idx] -= 1
    return target_logits - np.log(sum_exp)


class Network:
    """A GRU whose matrices are views into the flat vector `weights`, which defaults to zeros."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None):
        offsets = lengths_to_offsets([np.prod(dims) for dims in shape.matrices()])
        self.shape = shape
        self.weights = (
            np.zeros(offsets[-1], np.float32) if weights is None else weights.copy()
        )
        views = map(np.reshape, np.split(self.weights, offsets[1:-1]), shape.matrices())
        (
            self.embedding,
            self.entry,
            self.loop,
            self.bias,
            self.to_class,
            self.to_member,
        ) = views

    @classmethod
    def from_counts(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int = 0
    ) -> Network:
        """Create a randomly initialized network whose output biases match the unigram counts."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        for matrix in (network.embedding, network.entry, network.loop):
            matrix[:] = rng.normal(0, shape.hidden**-0.5, matrix.shape)
        # Initialize the update gate biases for memory timescales of about 2 to 50 steps.
        network.bias[shape.hidden : 2 * shape.hidden, 0] = np.linspace(
            0, 4, shape.hidden
        )
        by_class = counts.reshape(shape.classes, shape.class_size) + 1e-6
        network.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.to_member[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def _advance(
        self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Run the forward pass on `inputs` (step, batch); return states (step, hidden, batch)."""
        hidden = self.shape.hidden
        input_projs = self.entry @ self.embedding.take(inputs, axis=0).transpose(
            0, 2, 1
        )
        input_projs += self.bias
        state_mask = (inputs != END_SYMBOL).astype(state.dtype)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for step, x_proj in enumerate(input_projs):
            prev_state = state * state_mask[step]
            h_proj = self.loop @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (x_proj[: 2 * hidden] + h_proj[: 2 * hidden])
            )
            reset = gates[:hidden]
            update = gates[hidden:]
            recurrent = h_proj[2 * hidden :]
            candidate = np.tanh(x_proj[2 * hidden :] + reset * recurrent)
            state = np.add(
                candidate, update * (prev_state - candidate), out=states[step]
            )
            if tape is not None:
                tape.append(
                    (state_mask[step], prev_state, reset, update, recurrent, candidate)
                )
        return states

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Network | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log-probabilities and, if `gradient` is given, the state gradients.

        The gradients of the output layers are written to `gradient`.
        """
        classes, members = np.divmod(targets.ravel(), self.shape.class_size)
        order = np.argsort(classes, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        features = np.ones((*targets.shape, self.shape.hidden + 1), states.dtype)
        features[..., :-1] = states.transpose(0, 2, 1)
        features = features.reshape(len(order), -1).take(order, axis=0)
        offsets = lengths_to_offsets(np.bincount(classes)).tolist()
        groups = [
            (c, slice(a, b))
            for c, (a, b) in enumerate(zip(offsets, offsets[1:]))
            if a < b
        ]

        class_logits = self.to_class @ features.T
        member_logits = np.empty((self.shape.class_size, len(features)), features.dtype)
        for class_id, rows in groups:
            np.matmul(
                self.to_member[class_id], features[rows].T, out=member_logits[:, rows]
            )
        compute_grad = gradient is not None
        log_probs = _softmax(
            class_logits, classes[order].astype(np.int64), compute_grad
        )
        log_probs += _softmax(
            member_logits, members[order].astype(np.int64), compute_grad
        )
        log_probs = log_probs[inverse_order].reshape(targets.shape)
        if not compute_grad:
            return log_probs, None

        gradient.to_class[:] = class_logits @ features
        d_features = class_logits.T @ self.to_class
        for class_id, rows in groups:
            gradient.to_member[class_id] = member_logits[:, rows] @ features[rows]
            d_features[rows] += member_logits[:, rows].T @ self.to_member[class_id]
        d_features = d_features.take(inverse_order, axis=0).reshape(*targets.shape, -1)
        return log_probs, d_features[..., :-1].transpose(0, 2, 1)

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the total loss, truncated gradient and final hidden state for one window."""
        gradient = Network(self.shape, np.zeros_like(self.weights))
        tape = []
        states = self._advance(inputs, state, tape)
        log_probs, d_outputs = self._predict(states, targets, gradient)

        hidden = self.shape.hidden
        d_state = np.zeros_like(state)
        d_input_projs = np.empty(
            (len(inputs), 3 * hidden, inputs.shape[1]), state.dtype
        )
        for step in reversed(range(len(inputs))):
            state_mask, prev_state, reset, update, recurrent, candidate = tape[step]
            d_state += d_outputs[step]
            d_carry = d_state * update
            d_candidate = d_state - d_carry
            d_preactivation = d_candidate * (1 - candidate * candidate)
            d_recurrent = d_preactivation * reset
            d_gates = d_input_projs[step]
            d_gates[:hidden] = d_recurrent * recurrent * (1 - reset)
            d_gates[hidden : 2 * hidden] = (
                d_candidate * update * (prev_state - candidate)
            )
            d_gates[2 * hidden :] = d_recurrent
            gradient.loop += d_gates @ prev_state.T
            d_state = (d_carry + self.loop.T @ d_gates) * state_mask
            d_gates[2 * hidden :] = d_preactivation

        gradient.bias[:, 0] = d_input_projs.sum(axis=(0, 2))
        gradient.entry[:] = (d_input_projs @ self.embedding.take(inputs, axis=0)).sum(
            axis=0
        )
        d_embeddings = self.entry.T @ d_input_projs
        symbols = inputs.ravel().astype(np.int64)
        for unit in range(hidden):
            gradient.embedding[:, unit] = np.bincount(
                symbols, d_embeddings[:, unit].ravel(), self.shape.symbols
            )
        return -float(log_probs.sum()), gradient.weights, states[-1]

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each text.

        `symbols` holds the concatenated texts, each terminated by `END_SYMBOL`. Every text is a
        separate sequence in its batch, and its hidden state is carried across windows.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)
        totals = np.zeros(len(lengths))
        for batch in np.array_split(order, len(order) // 1024 + 1):
            state = np.zeros((self.shape.hidden, len(batch)), self.weights.dtype)
            offset = 0
            while len(batch):
                # End the window once a quarter of its sequences have ended, to limit padding.
                steps = min(
                    _WINDOW_SYMBOLS // len(batch),
                    lengths[batch[len(batch) * 3 // 4]] - offset,
                )
                positions = offset + np.arange(-1, steps)[:, None]
                window = symbols.take(starts[batch] + positions, mode="wrap")
                states = self._advance(window[:-1], state)
                log_probs, _ = self._predict(states, window[1:])
                totals[batch] += log_probs.sum(
                    axis=0, dtype=float, where=positions[1:] < lengths[batch]
                )
                offset += steps
                batch = batch[lengths[batch] > offset]
                state = states[-1, :, : len(batch)]
        return totals


class Trainer:
    """Trains a network with Adam and backpropagation through time, truncated after `steps`."""

    def __init__(self, network: Network, rate: float, steps: int):
        self.network = network
        self.rate = rate
        self.steps = steps
        self.lanes, self.updates = 1, 0
        self.mean = np.zeros_like(network.weights)
        self.square = np.zeros_like(network.weights)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated texts, wrapping around to fill the last window."""
        symbols_per_window = min(_WINDOW_SYMBOLS, len(symbols) // _MIN_UPDATES)
        # Never shrink the batch size, or a short final chunk would cause many noisy updates.
        batch_size = self.lanes = max(symbols_per_window // self.steps, self.lanes)
        seq_len = -(-len(symbols) // batch_size)
        state = np.zeros((self.network.shape.hidden, batch_size), np.float32)
        for offset in range(0, seq_len, self.steps):
            positions = (
                offset
                + np.arange(-1, self.steps)[:, None]
                + seq_len * np.arange(batch_size)
            )
            window = symbols.take(positions, mode="wrap")
            _, gradient, state = self.network.backpropagate(
                window[:-1], window[1:], state
            )
            self._update(gradient / window[1:].size)

    def _update(self, gradient: np.ndarray) -> None:
        self.updates += 1
        self.mean += (1 - _MOMENTUM) * (gradient - self.mean)
        self.square += (1 - _SQUARE_DECAY) * (gradient * gradient - self.square)
        rms = np.sqrt(self.square / (1 - _SQUARE_DECAY**self.updates)) + 1e-6
        self.network.weights -= self.rate * self.mean / rms
