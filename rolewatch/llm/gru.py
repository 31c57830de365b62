"""A bidirectional GRU that classifies every byte of a sequence.

A batch is a (position, sequence) matrix of byte values, with one sequence per column, padded with ``PAD``.
Gates are ordered reset, update, candidate. They use the softsign activation, ``x / (1 + |x|)``, which is
several times cheaper than ``tanh`` on CPUs where NumPy has no optimized ``tanh``.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
DIRECTIONS = (slice(None), slice(None, None, -1))
MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """The network's weights, or their gradients, which have the same shapes."""

    inputs: np.ndarray  # Shape: (direction, gate, symbol, unit)
    recurrent: np.ndarray  # Shape: (direction, gate, unit, unit)
    output: np.ndarray  # Shape: (direction, class, unit)
    bias: np.ndarray  # Shape: (class, 1)


class _Step(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_network(units: int, n_classes: int, rng: np.random.Generator) -> Network:
    """Initialize random weights. ``PAD`` zeroes the update gate, so padding leaves the hidden state unchanged."""
    inputs = rng.normal(0, 0.5, (2, 3, PAD + 1, units))
    inputs[:, 1] -= np.linspace(0, 3, units)
    inputs[:, 1, PAD] = -1e12
    recurrent = rng.normal(0, units**-0.5, (2, 3, units, units))
    output = rng.normal(0, 0.1, (2, n_classes, units))
    return Network(
        *(
            weights.astype(np.float32)
            for weights in (inputs, recurrent, output, np.zeros((n_classes, 1)))
        )
    )


def _activate_in_place(values: np.ndarray) -> None:
    denominator = np.abs(values)
    denominator += 1
    values /= denominator


def _forward_pass(
    network: Network, direction: int, symbols: np.ndarray
) -> Iterator[_Step]:
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    state = np.zeros((symbols.shape[1], input_weights.shape[2]), input_weights.dtype)
    for step_symbols in symbols[DIRECTIONS[direction]]:
        gates = input_weights.take(step_symbols, axis=1)
        state_proj = state @ recurrent_weights
        sigmoid_gates, (reset, update, candidate) = gates[:2], gates
        sigmoid_gates += state_proj[:2]
        _activate_in_place(sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * state_proj[2]
        _activate_in_place(candidate)
        next_state = candidate - state
        next_state *= update
        next_state += state
        yield _Step(state, reset, update, state_proj[2], candidate, next_state)
        state = next_state


def _softmax(
    network: Network, symbols: np.ndarray, steps_by_direction: list
) -> np.ndarray:
    scores = np.tile(network.bias, (len(symbols), 1, symbols.shape[1]))
    for order, output_weights, steps in zip(
        DIRECTIONS, network.output, steps_by_direction, strict=True
    ):
        for position_scores, step in zip(scores[order], steps, strict=True):
            position_scores += output_weights @ step.after.T
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (symbols != PAD)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores


def predict_position_probabilities(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (position, class, sequence). Padded positions are zero."""
    return _softmax(
        network,
        symbols,
        [_forward_pass(network, direction, symbols) for direction in (0, 1)],
    )


def gradients(network: Network, symbols: np.ndarray, labels: np.ndarray) -> Network:
    """Backpropagate the mean per-position cross-entropy through time, given one label per sequence."""
    steps_by_direction = [
        list(_forward_pass(network, direction, symbols)) for direction in (0, 1)
    ]
    logit_grads = _softmax(network, symbols, steps_by_direction)
    logit_grads[:, labels, np.arange(len(labels))] -= symbols != PAD
    logit_grads /= np.count_nonzero(symbols != PAD)
    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = logit_grads.sum(axis=(0, 2))

    for direction, order in enumerate(DIRECTIONS):
        prev_state, reset, update, state_proj, candidate, next_state = map(
            np.stack, zip(*steps_by_direction[direction], strict=True)
        )
        # Partial derivatives of the next hidden state with respect to each gate's input and recurrent projections.
        d_candidate = update * (1 - np.abs(candidate)) ** 2
        d_reset = d_candidate * state_proj * 2 * np.minimum(reset, 1 - reset) ** 2
        d_update = (candidate - prev_state) * 2 * np.minimum(update, 1 - update) ** 2
        d_input = np.stack([d_reset, d_update, d_candidate])
        d_recurrent = np.stack([d_reset, d_update, d_candidate * reset])

        state_grads = logit_grads[order].transpose(0, 2, 1) @ network.output[direction]
        recurrent_transposed = network.recurrent[direction].transpose(0, 2, 1).copy()
        for step in range(len(symbols) - 1, 0, -1):
            grads_via_gates = (
                d_recurrent[:, step] * state_grads[step]
            ) @ recurrent_transposed
            state_grads[step - 1] += state_grads[step] * (
                1 - update[step]
            ) + grads_via_gates.sum(axis=0)

        gate_shape = (3, symbols.size, -1)
        one_hot = (np.arange(PAD + 1)[:, None] == symbols[order].ravel()).astype(
            logit_grads.dtype
        )
        grads.inputs[direction] = one_hot @ (d_input * state_grads).reshape(gate_shape)
        grads.recurrent[direction] = prev_state.reshape(symbols.size, -1).T @ (
            d_recurrent * state_grads
        ).reshape(gate_shape)
        grads.output[direction] = (logit_grads[order] @ next_state).sum(axis=0)
    return grads


def train(
    network: Network,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Train ``network`` in place using Adam, gradient clipping and linear learning rate decay to zero."""
    first_moments, second_moments = (
        list(map(np.zeros_like, network)) for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        grads = gradients(network, *next_batch())
        clip_scale = MAX_GRADIENT_NORM / max(
            MAX_GRADIENT_NORM, sum(float((grad**2).sum()) for grad in grads) ** 0.5
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad * clip_scale - first_moment)
            second_moment += 0.01 * ((grad * clip_scale) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
