"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as ``[time, direction, feature, window]``, so a single matrix multiplication
covers both directions and all windows in a batch.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights.

    Rows of ``input``, ``state`` and ``bias`` are ordered as update gate, reset gate, candidate.
    """

    def sample_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * shape[-1] ** -0.5).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * n_hidden, n_inputs),
        "state": sample_normal(2, 3 * n_hidden, n_hidden) / 2,
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        # Projects each hidden state to an attention score and a per-step logit.
        "read": sample_normal(2, 2 * n_hidden),
        "offset": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return one logit per window of ``inputs[time, feature, window]``, and a backward function.

    ``mask[time, window]`` is false for padding. The backward function takes the loss gradient with
    respect to the logits and returns the gradients with respect to the weights and the inputs.
    """
    n_steps, _, n_windows = inputs.shape
    n_hidden = weights["state"].shape[-1]
    bi_inputs = _stack_bidirectional(inputs)
    bi_mask = _stack_bidirectional(mask[:, None].astype(inputs.dtype))
    states = np.zeros((n_steps + 1, 2, n_hidden, n_windows), inputs.dtype)
    cache = []
    for t in range(n_steps):
        input_proj = weights["input"] @ bi_inputs[t] + weights["bias"]
        hidden_proj = weights["state"] @ states[t]
        gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
        update, reset = gates[:, :n_hidden] * bi_mask[t], gates[:, n_hidden:]
        candidate = np.tanh(
            input_proj[:, -n_hidden:] + reset * hidden_proj[:, -n_hidden:]
        )
        states[t + 1] = states[t] + update * (candidate - states[t])
        cache.append((update, reset, candidate, hidden_proj[:, -n_hidden:]))

    outputs = _reverse_backward_direction(states[1:]).reshape(
        n_steps, 2 * n_hidden, n_windows
    )
    attention_scores, step_logits = (weights["read"] @ outputs).swapaxes(0, 1)
    attention_scores = np.where(mask, attention_scores, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_readout = (
            np.stack([attention * (step_logits - pooled), attention], axis=1) * d_logits
        )
        d_states = _reverse_backward_direction(
            (weights["read"].T @ d_readout).reshape(states[1:].shape)
        )
        d_input_proj = np.empty((n_steps, 2, 3 * n_hidden, n_windows), inputs.dtype)
        d_hidden_proj = np.empty_like(d_input_proj)
        d_next = 0
        for t in reversed(range(n_steps)):
            update, reset, candidate, hidden_proj = cache[t]
            d_state = d_states[t] + d_next
            d_update = d_state * (candidate - states[t]) * update * (1 - update)
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj[t] = np.hstack([d_update, d_reset, d_candidate])
            d_hidden_proj[t] = np.hstack([d_update, d_reset, d_candidate * reset])
            d_next = d_state * (1 - update) + weights["state"].mT @ d_hidden_proj[t]
        gradients = {
            "input": (d_input_proj @ bi_inputs.mT).sum(axis=0),
            "state": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "read": (d_readout @ outputs.mT).sum(axis=0),
            "offset": d_logits.sum(keepdims=True),
        }
        return gradients, _reverse_backward_direction(
            weights["input"].mT @ d_input_proj
        ).sum(axis=1)

    return pooled + weights["offset"], backward


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _reverse_backward_direction(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence[:, 0], sequence[::-1, 1]], axis=1)
