"""A bidirectional gated recurrent network with attention pooling, which gives one logit per window of inputs.

Inputs have the shape (time, window, features) and masks (time, window); padding comes last. Inside,
both directions advance together, in arrays of the shape (time, direction, units, window).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(features: int, units: int, random: np.random.Generator) -> Weights:
    """Small random weights, except that the first input feature is already attended to and raises the logit."""
    weights = {
        "input": random.normal(0, 0.3 / np.sqrt(features), (2, 3 * units, features)),
        "recurrent": random.normal(0, 0.3 / np.sqrt(units), (2, 3 * units, units)),
        "bias": np.zeros((2, 3 * units, 1)),
        "attention": random.normal(0, 0.1, 2 * units),
        "output": random.normal(0, 0.1, 2 * units),
        "offset": np.array([-3.0]),
    }
    weights["input"][:, 2 * units, 0] = 1
    weights["bias"][:, units : 2 * units] = -1
    weights["attention"][::units] = weights["output"][::units] = 4
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass(frozen=True)
class ForwardPass:
    """A forward pass: its ``logits``, and what the backward pass needs."""

    logits: np.ndarray
    inputs: np.ndarray
    masks: np.ndarray
    states: np.ndarray
    attention: np.ndarray
    values: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, remember: bool = False
) -> ForwardPass:
    """Run the network. No window is empty. Only a pass made with ``remember`` can be differentiated."""
    length, windows, _ = inputs.shape
    units = weights["recurrent"].shape[2]
    inputs = np.stack([inputs, inputs[::-1]], axis=1).swapaxes(2, 3)
    masks = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    state = np.zeros((2, units, windows), inputs.dtype)
    states = np.empty((length, *state.shape), inputs.dtype)
    steps = []
    for time in range(length):
        fed = weights["input"] @ inputs[time]
        recurred = weights["recurrent"] @ state
        fed += weights["bias"]
        gates = sigmoid(fed[:, :-units] + recurred[:, :-units])
        reset = gates[:, :units]
        update = gates[:, units:]
        carried = recurred[:, -units:]
        proposal = np.tanh(fed[:, -units:] + reset * carried)
        if remember:
            steps.append((state, reset, update, carried, proposal))
        state = (proposal + update * (state - proposal)) * masks[time]
        states[time, 0], states[-1 - time, 1] = state
    states = states.reshape(length, 2 * units, windows)
    energies = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(energies - energies.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights["output"] @ states
    return ForwardPass(
        (attention * values).sum(axis=0) + weights["offset"],
        inputs,
        masks,
        states,
        attention,
        values,
        steps,
    )


def backward(
    weights: Weights, done: ForwardPass, by_logit: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """A loss's gradients by the weights and by the inputs, from those by the logits."""
    length, _, windows = done.states.shape
    by_value = by_logit * done.attention
    by_energy = by_value * (done.values - (done.logits - weights["offset"]))
    by_states = (
        weights["output"][:, None] * by_value[:, None]
        + weights["attention"][:, None] * by_energy[:, None]
    )
    by_states = by_states.reshape(length, 2, -1, windows)

    by_recurrent = np.zeros_like(weights["recurrent"])
    by_state = 0
    by_fed = [None] * length
    for time in reversed(range(length)):
        previous, reset, update, carried, proposal = done.steps[time]
        by_state = (
            by_state + np.stack([by_states[time, 0], by_states[-1 - time, 1]])
        ) * done.masks[time]
        by_proposal = by_state * (1 - update) * (1 - proposal**2)
        by_reset = by_proposal * carried * reset * (1 - reset)
        by_update = by_state * (previous - proposal) * update * (1 - update)
        by_fed[time] = np.concatenate([by_reset, by_update, by_proposal], axis=1)
        by_recurred = np.concatenate([by_reset, by_update, by_proposal * reset], axis=1)
        by_recurrent += by_recurred @ previous.swapaxes(1, 2)
        by_state = by_state * update + weights["recurrent"].swapaxes(1, 2) @ by_recurred

    by_fed = np.stack(by_fed)
    gradients = {
        "input": (by_fed @ done.inputs.swapaxes(2, 3)).sum(axis=0),
        "recurrent": by_recurrent,
        "bias": by_fed.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("tuw,tw->u", done.states, by_energy),
        "output": np.einsum("tuw,tw->u", done.states, by_value),
        "offset": by_logit.sum(keepdims=True),
    }
    by_inputs = by_fed.swapaxes(2, 3) @ weights["input"]
    return gradients, by_inputs[:, 0] + by_inputs[::-1, 1]
