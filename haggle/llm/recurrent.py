"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Maps a batch of equal-length vector sequences to one logit per sequence. Arrays use the layout
(time, direction, feature, batch), so each time step is vectorized over both directions and the whole batch.
"""

from typing import NamedTuple

import numpy as np

from haggle.functions.expressions import register_pickle_by_value

register_pickle_by_value(__name__)

Weights = dict[str, np.ndarray]
# Adam epsilon. Smaller gradients are not scaled up to a full step, which prevents overfitting to rare inputs.
_SMALL_GRADIENT = 1e-3


class ForwardCache(NamedTuple):
    """Forward pass activations. ``steps`` holds (gates, candidate, candidate's recurrent term) for each time step."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    attention: np.ndarray
    votes: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(input_dim: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Rows are the update gate, reset gate and candidate; for ``head``, attention and logit."""
    shapes = {
        "input": (2, 3 * hidden_dim, input_dim),
        "state": (2, 3 * hidden_dim, hidden_dim),
        "head": (2, 2, hidden_dim),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * hidden_dim, 1)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _sum_bidirectional(values: np.ndarray) -> np.ndarray:
    return values[:, 0] + values[::-1, 1]


def forward(weights: Weights, sequences: np.ndarray) -> ForwardCache:
    """Run the forward pass on ``sequences`` of shape (time, batch, feature)."""
    hidden_dim = weights["state"].shape[-1]
    inputs = _stack_bidirectional(sequences).swapaxes(2, 3)
    states = np.zeros((len(inputs) + 1, 2, hidden_dim, inputs.shape[-1]), inputs.dtype)
    steps = []
    for step, prev_state in enumerate(states[:-1]):
        input_proj = weights["input"] @ inputs[step] + weights["gate_bias"]
        state_proj = weights["state"] @ prev_state
        gates = sigmoid(input_proj[:, :-hidden_dim] + state_proj[:, :-hidden_dim])
        candidate = np.tanh(
            input_proj[:, -hidden_dim:]
            + gates[:, hidden_dim:] * state_proj[:, -hidden_dim:]
        )
        states[step + 1] = candidate + gates[:, :hidden_dim] * (prev_state - candidate)
        steps.append((gates, candidate, state_proj[:, -hidden_dim:]))

    # The output layer is linear, so pooling the per-step logits is equivalent to applying it to the pooled states.
    scores, step_logits = _sum_bidirectional(weights["head"] @ states[1:]).swapaxes(
        0, 1
    )
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return ForwardCache(
        (attention * step_logits).sum(axis=0) + weights["bias"],
        inputs,
        states,
        steps,
        attention,
        step_logits,
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and input sequences."""
    hidden_dim = weights["state"].shape[-1]
    d_step_logits = d_logits * cache.attention
    d_scores = d_step_logits * (cache.votes - (cache.logits - weights["bias"]))
    d_head = _stack_bidirectional(np.stack([d_scores, d_step_logits], axis=1))
    d_state_from_head = weights["head"].swapaxes(1, 2) @ d_head

    d_input_proj = np.empty(
        (len(cache.steps), 2, 3 * hidden_dim, len(d_logits)), cache.states.dtype
    )
    d_state_proj = np.empty_like(d_input_proj)
    d_state = 0
    for step, (gates, candidate, state_proj) in reversed(list(enumerate(cache.steps))):
        update = gates[:, :hidden_dim]
        reset = gates[:, hidden_dim:]
        d_state = d_state + d_state_from_head[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = np.concatenate(
            [d_state * (cache.states[step] - candidate), d_candidate * state_proj],
            axis=1,
        )
        d_input_proj[step, :, :-hidden_dim] = d_state_proj[step, :, :-hidden_dim] = (
            d_gates * gates * (1 - gates)
        )
        d_input_proj[step, :, -hidden_dim:], d_state_proj[step, :, -hidden_dim:] = (
            d_candidate,
            d_candidate * reset,
        )
        d_state = (
            d_state * update + weights["state"].swapaxes(1, 2) @ d_state_proj[step]
        )

    gradients = {
        "input": (d_input_proj @ cache.inputs.swapaxes(2, 3)).sum(axis=0),
        "state": (d_state_proj @ cache.states[:-1].swapaxes(2, 3)).sum(axis=0),
        "head": (d_head @ cache.states[1:].swapaxes(2, 3)).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "bias": d_logits.sum(keepdims=True),
    }
    return gradients, _sum_bidirectional(d_input_proj.swapaxes(2, 3) @ weights["input"])


class Adam:
    """Adam optimizer with decoupled weight decay (AdamW)."""

    def __init__(self, weights: Weights, weight_decay: dict[str, float]):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Update the weights in place."""
        self._steps += 1
        corrected_rate = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] *= 1 - learning_rate * self._decay.get(name, 0)
            self._weights[name] -= (
                corrected_rate
                * first_moment
                / (np.sqrt(second_moment) + _SMALL_GRADIENT)
            )
