"""A bidirectional GRU with attention pooling, implemented in NumPy.

The network takes a batch of equal-length windows and outputs one logit per window. Inputs have
shape ``[step, window, feature]``. Internally, the two directions are stacked and the batch axis
comes last, so that each gate is a contiguous block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
# Maps the logit gradients to the weight gradients and input gradients.
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. GRU rows are ordered: update gate, reset gate, candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_directions(forward_seq: np.ndarray, backward_seq: np.ndarray) -> np.ndarray:
    return np.stack((forward_seq, backward_seq[::-1]), axis=1)


def _gru_forward(
    weights: Weights, inputs: np.ndarray, cache: list | None
) -> np.ndarray:
    """Return each step's hidden state, saving activations in ``cache`` for the backward pass."""
    num_steps, _, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    states = np.zeros((num_steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    for step, h_prev in enumerate(states[:-1]):
        x_proj = weights["input"] @ inputs[step].mT + weights["gate_bias"]
        h_proj = weights["recurrent"] @ h_prev
        gates = sigmoid(x_proj[:, :-hidden_size] + h_proj[:, :-hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        h_candidate_proj = h_proj[:, -hidden_size:]
        candidate = np.tanh(x_proj[:, -hidden_size:] + reset * h_candidate_proj)
        np.add(h_prev, update * (candidate - h_prev), out=states[step + 1])
        if cache is not None:
            cache.append((h_prev, update, reset, h_candidate_proj, candidate))
    return states[1:]


def _gru_backward(
    weights: Weights, inputs: np.ndarray, cache: list, d_states: np.ndarray
):
    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    d_inputs, d_h_next = np.empty_like(inputs), 0
    for step, (h_prev, update, reset, h_candidate_proj, candidate) in reversed(
        list(enumerate(cache))
    ):
        d_state = d_states[step] + d_h_next
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - h_prev) * update * (1 - update)
        d_reset = d_candidate * h_candidate_proj * reset * (1 - reset)
        d_x_proj = np.concatenate((d_update, d_reset, d_candidate), axis=1)
        d_h_proj = np.concatenate((d_update, d_reset, d_candidate * reset), axis=1)
        gradients["input"] += d_x_proj @ inputs[step]
        gradients["recurrent"] += d_h_proj @ h_prev.mT
        gradients["gate_bias"] += d_x_proj.sum(axis=2, keepdims=True)
        d_inputs[step] = d_x_proj.mT @ weights["input"]
        d_h_next = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, training: bool = False
) -> tuple[np.ndarray, BackwardFn | None]:
    """Return each window's logit, plus the backward function if ``training`` is true.

    Attention covers only the steps where ``mask`` is true. Each window must have at least one.
    """
    num_steps, batch_size = mask.shape
    stacked = _stack_directions(inputs, inputs)
    cache = [] if training else None
    states = _gru_forward(weights, stacked, cache)
    aligned = _stack_directions(states[:, 0], states[:, 1]).reshape(
        num_steps, -1, batch_size
    )
    attention_scores = np.where(mask, weights["attention"] @ aligned, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ aligned
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = (attention * d_logits)[:, None]
        d_attention_scores = d_step_logits * (step_logits - pooled)[:, None]
        d_aligned = d_step_logits * weights["output"][:, None]
        d_aligned += d_attention_scores * weights["attention"][:, None]
        d_states = _stack_directions(*np.split(d_aligned, 2, axis=1))
        gradients, d_inputs = _gru_backward(weights, stacked, cache, d_states)
        gradients["attention"] = (d_attention_scores * aligned).sum(axis=(0, 2))
        gradients["output"] = (d_step_logits * aligned).sum(axis=(0, 2))
        gradients["bias"] = d_logits.sum(keepdims=True)
        return gradients, d_inputs

    return pooled + weights["bias"], backward if training else None


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one Adam update to each weight in ``gradients``."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._steps)
            rms = np.sqrt(self._squares[name] / (1 - 0.99**self._steps))
            self._weights[name] -= learning_rate * mean / (rms + 1e-6)
