"""A small bidirectional LSTM for sequence labelling, implemented in NumPy.

Sequences are concatenated into one matrix and delimited by offsets. Each time step processes all sequences in both
directions at once, without padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from millrace.llm.batches import sizes_to_offsets, expand_ranges

Weights = dict[str, np.ndarray]

_EMBEDDING = 32
_HIDDEN = 16
_DIRECTIONS = np.array([[0], [1]])


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

    gate_bias = np.zeros((2, 1, 4 * _HIDDEN), np.float32)
    gate_bias[..., _HIDDEN : 2 * _HIDDEN] = 1
    return {
        "embed": sample_normal(num_features, _EMBEDDING),
        "embed_bias": np.zeros(_EMBEDDING, np.float32),
        "gates": sample_normal(2, _EMBEDDING + _HIDDEN, 4 * _HIDDEN),
        "gate_bias": gate_bias,
        "output": sample_normal(2, _HIDDEN, 1),
        "output_bias": np.zeros(1, np.float32),
    }


def embed(weights: Weights, features: np.ndarray) -> np.ndarray:
    return np.maximum(features @ weights["embed"] + weights["embed_bias"], 0)


def compute_logits(
    weights: Weights,
    embedded: np.ndarray,
    offsets: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    """Return each element's positive-class logit. `tape` records per-step activations for `compute_gradients`."""
    logits = np.zeros((2, len(embedded)), embedded.dtype)
    hidden = cell = np.zeros((2, len(offsets) - 1, _HIDDEN), embedded.dtype)
    for rows in _steps(offsets):
        prev_cell = cell[:, : rows.shape[1]]
        inputs = np.concatenate([embedded[rows], hidden[:, : rows.shape[1]]], axis=2)
        activations = np.tanh(inputs @ weights["gates"] + weights["gate_bias"])
        in_gate, forget_gate, out_gate, candidate = _split_gates(activations)
        cell = forget_gate * prev_cell + in_gate * candidate
        cell_tanh = np.tanh(cell)
        hidden = out_gate * cell_tanh
        logits[_DIRECTIONS, rows] = (hidden @ weights["output"])[..., 0]
        if tape is not None:
            tape.append((rows, inputs, activations, prev_cell, cell_tanh, hidden))
    return logits.sum(axis=0) + weights["output_bias"]


def _steps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices for the forward and backward directions at each time step, longest sequence first."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    sizes = np.diff(offsets)[order]
    rows = np.stack([offsets[:-1][order], offsets[1:][order] - 1])
    for active in np.searchsorted(-sizes, -np.arange(sizes.max(initial=0))):
        yield rows[:, :active]
        rows = rows[:, :active] + 1 - 2 * _DIRECTIONS


def _split_gates(activations: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the input, forget and output gates (sigmoid as a rescaled tanh) and the candidate cell state."""
    gates = activations[..., :-_HIDDEN] * 0.5 + 0.5
    return (
        gates[..., :_HIDDEN],
        gates[..., _HIDDEN:-_HIDDEN],
        gates[..., -_HIDDEN:],
        activations[..., -_HIDDEN:],
    )


def compute_gradients(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate the summed cross-entropy through time. Elements labelled NaN provide context but add no loss."""
    tape, embedded = [], embed(weights, features)
    error = np.nan_to_num(
        np.tanh(compute_logits(weights, embedded, offsets, tape) / 2) / 2 + 0.5 - labels
    )
    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    d_embedded = np.zeros((2, *embedded.shape), embedded.dtype)
    d_hidden, d_cell = np.zeros((2, 2, len(offsets) - 1, _HIDDEN), embedded.dtype)
    for rows, inputs, activations, prev_cell, cell_tanh, hidden in reversed(tape):
        active = rows.shape[1]
        d_logits = error[rows][..., None]
        in_gate, forget_gate, out_gate, candidate = _split_gates(activations)
        dh_t = d_hidden[:, :active] + d_logits * weights["output"].swapaxes(1, 2)
        dc_t = d_cell[:, :active] + dh_t * out_gate * (1 - cell_tanh * cell_tanh)
        d_gates = np.concatenate(
            [dc_t * candidate, dc_t * prev_cell, dh_t * cell_tanh, 2 * dc_t * in_gate],
            axis=2,
        )
        d_gates *= (1 - activations * activations) / 2
        d_inputs = d_gates @ weights["gates"].swapaxes(1, 2)
        d_embedded[_DIRECTIONS, rows], d_hidden[:, :active] = (
            d_inputs[..., :_EMBEDDING],
            d_inputs[..., _EMBEDDING:],
        )
        d_cell[:, :active] = dc_t * forget_gate
        grads["output"] += hidden.swapaxes(1, 2) @ d_logits
        grads["gates"] += inputs.swapaxes(1, 2) @ d_gates
        grads["gate_bias"] += d_gates.sum(axis=1, keepdims=True)
    d_pre_relu = d_embedded.sum(axis=0) * (embedded > 0)
    return grads | {
        "embed": features.T @ d_pre_relu,
        "embed_bias": d_pre_relu.sum(axis=0),
        "output_bias": error.sum()[None],
    }


def fit(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    num_steps: int,
    seed: int,
) -> Weights:
    """Train on random mini-batches of whole sequences, using Adam with weight decay and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(features.shape[1], rng)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step in range(1, num_steps + 1):
        batch_idx = rng.integers(len(offsets) - 1, size=48)
        sizes = np.diff(offsets)[batch_idx]
        _, rows = expand_ranges(offsets[batch_idx], sizes)
        grads = compute_gradients(
            weights,
            np.float32(features[rows]),
            sizes_to_offsets(sizes),
            np.float32(labels[rows]),
        )
        learning_rate = 0.02 * (1 - step / (num_steps + 1))
        for name, grad in grads.items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * grad * grad
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6)
            )
            weights[name] -= learning_rate * (update + 0.05 * weights[name])
    return weights
