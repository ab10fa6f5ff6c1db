"""A gated recurrent unit (GRU) language model in NumPy, with a class-factored softmax.

Symbols are numbered so that symbol s is member ``s % members`` of class ``s // members``, and

    update, reset = sigmoid(gates @ [state, input, 1])
    candidate     = tanh(candidate @ [input, 1, reset * state])
    next state    = update * state + (1 - update) * candidate
    P(s | state)  = softmax(class @ [state, 1])[class of s] * softmax(member @ [state, 1])[member of s]

Texts are packed into parallel *lanes* (the batch dimension) and processed one window at a time. The
hidden state carries across windows and resets after each `END`; gradients are truncated at window
boundaries.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np

from barsieve.llm.batches import find_segment_offsets

END = 0
WINDOW = 16

Weights = dict[str, np.ndarray]

# Large enough to amortize NumPy call overhead, and small enough for one step to fit in cache.
MOST_LANES = 464
_SCORED_AT_ONCE = 1 << 13
_PADDING = -1


def initialize_weights(prior: np.ndarray, hidden: int, seed: int) -> Weights:
    """Initialize the model to approximate ``prior``, the symbol probabilities by class and member."""
    rng = np.random.default_rng(seed)

    def init_layer(
        std: float, cols_before_bias: int, bias: np.ndarray, cols_after_bias: int = 0
    ) -> np.ndarray:
        weights = rng.normal(
            0, std, (*bias.shape, cols_before_bias + 1 + cols_after_bias)
        )
        weights[..., cols_before_bias] = bias
        return weights.astype(np.float32)

    # Initialize the update gates with time constants of 2 to 50 steps.
    gate_bias = np.concatenate([np.linspace(0, 4, hidden), np.zeros(hidden)])
    return {
        "embedding": rng.normal(0, 0.4, (hidden, prior.size)).astype(np.float32),
        "gates": init_layer((2 * hidden) ** -0.5, 2 * hidden, gate_bias),
        "candidate": init_layer((2 * hidden) ** -0.5, hidden, np.zeros(hidden), hidden),
        "class": init_layer(0.02, hidden, np.log(prior.sum(axis=1))),
        "member": init_layer(
            0.02, hidden, np.log(prior / prior.sum(axis=1, keepdims=True))
        ),
    }


class Recurrence:
    """The GRU forward and backward pass over one window. Arrays are indexed by step, unit and lane.

    Each step's *stack* concatenates the previous state, the input, a constant 1 for the bias and
    the reset-gated state, so that each of the two layers is one matrix product over contiguous rows.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, state: np.ndarray) -> None:
        self._weights, self._inputs, (hidden, lanes) = (
            weights,
            inputs.astype(np.intp),
            state.shape,
        )
        self._stacks, self._gates, self._candidates, self.states = (
            np.empty((len(inputs), rows, lanes), state.dtype)
            for rows in (3 * hidden + 1, 2 * hidden, hidden, hidden)
        )
        self._stacks[:, 2 * hidden] = 1
        self._starts = [is_start.nonzero()[0] for is_start in inputs == END]
        half_gate_weights = weights["gates"].reshape(2, hidden, -1) / 2
        for step, (stack, gates) in enumerate(
            zip(self._stacks, self._gates, strict=True)
        ):
            prev_state = stack[:hidden]
            candidate = self._candidates[step]
            prev_state[:] = state
            prev_state[:, self._starts[step]] = 0
            weights["embedding"].take(
                self._inputs[step], 1, stack[hidden : 2 * hidden], "wrap"
            )
            np.matmul(
                half_gate_weights, stack[:-hidden], out=gates.reshape(2, hidden, lanes)
            )
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            np.multiply(gates[hidden:], prev_state, out=stack[-hidden:])
            np.tanh(
                np.matmul(weights["candidate"], stack[hidden:], out=candidate),
                out=candidate,
            )
            state = np.subtract(prev_state, candidate, out=self.states[step])
            state *= gates[:hidden]
            state += candidate

    def gradients(self, grad_states: np.ndarray) -> Weights:
        """Backpropagate through the window, given the loss gradient with respect to each state.

        Products are computed per layer because BLAS multiplies small matrices without repacking.
        """
        weights, (steps, hidden, lanes) = self._weights, grad_states.shape
        # Pre-activation gradients for the update gate, reset gate and candidate layers.
        grad_update, grad_reset, grad_candidate = grad_layers = np.empty(
            (3, hidden, lanes), grad_states.dtype
        )
        grad_gates = grad_layers[:2].reshape(-1, lanes)
        w_gates_state = weights["gates"][:, :hidden].T.copy()
        w_candidate_state = weights["candidate"][:, -hidden:].T.copy()
        w_gates_input = weights["gates"][:, hidden:-1].T.copy()
        w_candidate_input = weights["candidate"][:, :hidden].T.copy()
        grad_w_state, grad_w_input = (
            np.zeros((3, hidden, n), grad_states.dtype) for n in (hidden, hidden + 1)
        )
        grad_input = np.empty((hidden, steps, lanes), grad_states.dtype)
        grad_carry = np.zeros_like(grad_update)
        for step in reversed(range(steps)):
            stack = self._stacks[step]
            gates = self._gates[step]
            candidate = self._candidates[step]
            grad_step = grad_carry + grad_states[step]
            np.multiply(grad_step, gates[:hidden], out=grad_carry)
            grad_step -= grad_carry
            np.subtract(self.states[step], candidate, out=grad_update)
            grad_update *= grad_step
            np.subtract(1, np.square(candidate, out=grad_candidate), out=grad_candidate)
            grad_candidate *= grad_step
            np.matmul(w_candidate_state, grad_candidate, out=grad_reset)
            grad_via_reset = np.multiply(grad_reset, gates[hidden:], out=grad_step)
            grad_reset -= grad_via_reset
            grad_reset *= stack[-hidden:]
            grad_carry += grad_via_reset
            grad_carry += w_gates_state @ grad_gates
            grad_carry[:, self._starts[step]] = 0
            np.add(
                w_gates_input @ grad_gates,
                w_candidate_input @ grad_candidate,
                grad_input[:, step],
            )
            grad_w_state[:2] += grad_layers[:2] @ stack[:hidden].T
            grad_w_state[2] += grad_candidate @ stack[-hidden:].T
            grad_w_input += grad_layers @ stack[hidden:-hidden].T

        symbols = self._inputs.ravel()
        embedding = weights["embedding"]
        grad_embedding = [
            np.bincount(symbols, grad_unit.ravel(), embedding.shape[1])
            for grad_unit in grad_input
        ]
        return {
            "embedding": np.array(grad_embedding, embedding.dtype),
            "gates": np.dstack([grad_w_state[:2], grad_w_input[:2]]).reshape(
                2 * hidden, -1
            ),
            "candidate": np.hstack([grad_w_input[2], grad_w_state[2]]),
        }


class Prediction:
    """The output layer for one window, giving each target's natural ``log_probability`` by step and lane.

    Targets are sorted by class, so that each class's softmax takes one matrix product.
    """

    def __init__(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> None:
        self._weights, symbols = weights, targets.ravel()
        self._order = np.argsort(symbols, kind="stable")[
            np.count_nonzero(symbols == _PADDING) :
        ]
        self._class, member_ids = np.divmod(
            symbols[self._order], weights["member"].shape[1]
        )
        states_with_bias = np.ones((*targets.shape, states.shape[1] + 1), states.dtype)
        states_with_bias[..., :-1] = states.mT
        self._states = states_with_bias.reshape(len(symbols), -1).take(
            self._order, axis=0
        )
        offsets = find_segment_offsets(self._class).tolist()
        self._runs = list(
            zip(self._class[offsets[:-1]].tolist(), starmap(slice, pairwise(offsets)))
        )

        class_logits = weights["class"] @ self._states.T
        member_logits = np.empty(
            (weights["member"].shape[1], len(self._order)), states.dtype
        )
        for class_id, run in self._runs:
            np.matmul(
                weights["member"][class_id],
                self._states[run].T,
                out=member_logits[:, run],
            )
        self._softmaxes = _Softmax(class_logits, self._class), _Softmax(
            member_logits, member_ids
        )
        self.log_probability = np.zeros(targets.shape, states.dtype)
        self.log_probability.ravel()[self._order] = sum(
            s.log_probability for s in self._softmaxes
        )

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """Return the negative log-likelihood gradients for the output weights and the states."""
        grad_class, grad_member = (softmax.gradient() for softmax in self._softmaxes)
        grad_weights = {
            "class": grad_class @ self._states,
            "member": np.zeros_like(self._weights["member"]),
        }
        grad_sorted = grad_class.T @ self._weights["class"][:, :-1]
        for class_id, run in self._runs:
            np.matmul(
                grad_member[:, run],
                self._states[run],
                out=grad_weights["member"][class_id],
            )
            grad_sorted[run] += (
                grad_member[:, run].T @ self._weights["member"][class_id, :, :-1]
            )
        grad_states = np.zeros(
            (self.log_probability.size, grad_sorted.shape[1]), grad_sorted.dtype
        )
        grad_states[self._order] = grad_sorted
        return grad_weights, grad_states.reshape(*self.log_probability.shape, -1).mT


class _Softmax:
    """A column-wise softmax giving each target's ``log_probability``. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray) -> None:
        self._chosen = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
        logits -= logits.max(axis=0)
        target_logits = logits.take(self._chosen)
        self._odds = np.exp(logits, out=logits)
        self._totals = np.ones(len(logits), logits.dtype) @ self._odds
        self.log_probability = target_logits - np.log(self._totals)

    def gradient(self) -> np.ndarray:
        self._odds *= 1 / self._totals
        self._odds.ravel()[self._chosen] -= 1
        return self._odds


class Trainer:
    """Trains a copy of ``weights`` using truncated backpropagation through time and RMSProp."""

    def __init__(self, weights: Weights, learning_rate: float) -> None:
        self.weights = {name: values.copy() for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._learning_rate = learning_rate
        self._updates = 0

    def learn(self, symbols: np.ndarray, lanes: int) -> None:
        """Train for one epoch on concatenated texts, decaying the learning rate linearly to zero."""
        padded = np.pad(symbols, (0, -len(symbols) % lanes), constant_values=_PADDING)
        batch = np.ascontiguousarray(padded.reshape(lanes, -1).T)
        peak_lr = self._learning_rate * float(lanes / MOST_LANES) ** 0.25
        for start, recurrence, prediction in _iter_windows(self.weights, batch):
            gradients, grad_states = prediction.gradients()
            self._update(
                gradients | recurrence.gradients(grad_states),
                peak_lr * (1 - start / len(batch)),
            )

    def _update(self, gradients: Weights, learning_rate: float) -> None:
        self._updates += 1
        ema_weight = max(1 / self._updates, 0.01)
        for name, gradient in gradients.items():
            mean_square = self._squares[name]
            mean_square *= 1 - ema_weight
            mean_square += ema_weight * gradient * gradient
            gradient *= learning_rate
            gradient /= np.sqrt(mean_square + 1e-4)
            self.weights[name] -= gradient


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each text's natural log-probability. Texts have the given ``lengths`` and end with `END`."""
    lanes = int(np.clip(len(symbols) // lengths.max(), 1, MOST_LANES))
    # Balance the lanes greedily: assign texts, longest first, to the currently shortest lane.
    lane_heap = [(0, lane) for lane in range(lanes)]
    positions = [None] * len(lengths)
    for text in np.argsort(-lengths, kind="stable").tolist():
        start, lane = heapq.heapreplace(
            lane_heap, (lane_heap[0][0] + int(lengths[text]), lane_heap[0][1])
        )
        positions[text] = lane, slice(start, start + lengths[text])
    batch = np.full((lanes, max(lane_heap)[0]), _PADDING, symbols.dtype)
    for position, text in zip(
        positions, np.split(symbols, np.cumsum(lengths)[:-1]), strict=True
    ):
        batch[position] = text

    log_probs = np.zeros(batch.shape, np.float32)
    for start, _, prediction in _iter_windows(
        weights, np.ascontiguousarray(batch.T), scoring=True
    ):
        log_probs[:, start : start + len(prediction.log_probability)] = (
            prediction.log_probability.T
        )
    return np.array(
        [log_probs[position].sum(dtype=np.float64) for position in positions]
    )


def _iter_windows(
    weights: Weights, batch: np.ndarray, scoring: bool = False
) -> Iterator[tuple]:
    """Yield the forward pass for each window of a ``(steps, lanes)`` batch.

    Scoring needs no gradients, so it uses longer windows.
    """
    lanes = batch.shape[1]
    steps = _SCORED_AT_ONCE // lanes if scoring else WINDOW
    inputs = np.maximum(np.pad(batch[:-1], ((1, 0), (0, 0)), constant_values=END), END)
    state = np.zeros((len(weights["embedding"]), lanes), weights["embedding"].dtype)
    for start in range(0, len(batch), steps):
        recurrence = Recurrence(weights, inputs[start : start + steps], state)
        yield start, recurrence, Prediction(
            weights, recurrence.states, batch[start : start + steps]
        )
        state = recurrence.states[-1]
