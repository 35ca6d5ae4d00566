"""A NumPy bidirectional GRU with attention pooling that outputs one logit per window of input vectors.

Windows are batched along the last array axis, and both directions are computed in the same loop.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations saved during the forward pass for backpropagation."""

    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    values: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise small random weights. Each direction's rows are ordered reset gate, update gate, candidate."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "attention": (2 * n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape)
        for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * n_hidden, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, training: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Compute logits for ``inputs`` (step, feature, window). Attention ignores steps where ``mask`` is false."""
    n_steps, _, n_windows = inputs.shape
    n_hidden = weights["recurrent"].shape[2]
    state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
    states = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
    steps = []
    for step in range(n_steps):
        step_inputs = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_inputs + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden])
        candidate = np.tanh(
            input_proj[:, 2 * n_hidden :]
            + gates[:, :n_hidden] * hidden_proj[:, 2 * n_hidden :]
        )
        if training:
            steps.append(
                (step_inputs, state, gates, hidden_proj[:, 2 * n_hidden :], candidate)
            )
        state = candidate + gates[:, n_hidden:] * (state - candidate)
        states[step, :n_hidden], states[-1 - step, n_hidden:] = state
    attn_scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(attn_scores - attn_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so it can be applied before the states are pooled.
    values = weights["output"] @ states
    return (attention * values).sum(axis=0) + weights["output_bias"], ForwardCache(
        steps, states, attention, values
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the weight gradients and input gradients."""
    n_hidden = weights["recurrent"].shape[2]
    d_values = cache.attention * d_logits
    d_attn_scores = d_values * (
        cache.values - (cache.attention * cache.values).sum(axis=0)
    )
    gradients = {
        name: np.zeros_like(weights[name]) for name in ("input", "recurrent", "bias")
    } | {
        "output": np.einsum("tfw,tw->f", cache.states, d_values),
        "attention": np.einsum("tfw,tw->f", cache.states, d_attn_scores),
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_states = (
        weights["output"][:, None] * d_values[:, None]
        + weights["attention"][:, None] * d_attn_scores[:, None]
    )
    d_inputs = np.zeros(
        (len(cache.steps), weights["input"].shape[2], len(d_logits)), d_states.dtype
    )
    d_state = 0
    for step in reversed(range(len(cache.steps))):
        step_inputs, prev_state, gates, hidden_proj, candidate = cache.steps[step]
        reset = gates[:, :n_hidden]
        update = gates[:, n_hidden:]
        d_state = d_state + np.stack(
            (d_states[step, :n_hidden], d_states[-1 - step, n_hidden:])
        )
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = np.concatenate(
            (d_candidate * hidden_proj, d_state * (prev_state - candidate)), axis=1
        )
        d_gates *= gates * (1 - gates)
        d_input_proj = np.concatenate((d_gates, d_candidate), axis=1)
        d_hidden_proj = np.concatenate((d_gates, d_candidate * reset), axis=1)
        gradients["input"] += d_input_proj @ step_inputs.mT
        gradients["recurrent"] += d_hidden_proj @ prev_state.mT
        gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_forward, d_reverse = weights["input"].mT @ d_input_proj
        d_inputs[step] += d_forward
        d_inputs[-1 - step] += d_reverse
        d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj
    return gradients, d_inputs


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015). ``lr_multipliers`` scales the learning rate by weight name."""

    def __init__(self, weights: Weights, lr_multipliers: dict[str, float]):
        self._weights = weights
        self._paces = lr_multipliers
        self._n_steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self._n_steps += 1
        learning_rate *= (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            mean, mean_square = self._moments[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            self._weights[name] -= (
                learning_rate
                * self._paces.get(name, 1)
                * mean
                / (np.sqrt(mean_square) + 1e-6)
            )
