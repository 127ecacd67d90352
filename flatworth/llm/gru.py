"""A bidirectional GRU with attention pooling that outputs one logit per window of feature vectors.

Windows are processed in batches: inputs have shape (steps, windows, features), hidden states (steps, units, windows).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(n_features: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights, stacked per direction as update gate, reset gate and candidate state."""
    weights = {
        "input": rng.normal(0, n_features**-0.5, (2, 3 * n_units, n_features)),
        "recurrent": rng.normal(0, 0.3 * n_units**-0.5, (2, 3 * n_units, n_units)),
        "gate_bias": np.zeros((2, 3 * n_units, 1)),
        "attention": np.zeros(2 * n_units),
        "output": rng.normal(0, 0.1, 2 * n_units),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """Computes `logits` for a batch of windows, attending only to the steps where `attention_mask` is true."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        attention_mask: np.ndarray,
        for_training: bool = False,
    ) -> None:
        self.weights = weights
        self.inputs = inputs
        self.steps = ([], [])
        n_steps, n_windows, _ = inputs.shape
        n_units = weights["recurrent"].shape[-1]
        self.states = np.empty((n_steps, 2 * n_units, n_windows), inputs.dtype)
        for direction, order in enumerate((range(n_steps), reversed(range(n_steps)))):
            state = np.zeros((n_units, n_windows), inputs.dtype)
            for step in order:
                input_proj = (
                    weights["input"][direction] @ inputs[step].T
                    + weights["gate_bias"][direction]
                )
                hidden_proj = weights["recurrent"][direction] @ state
                gates = sigmoid(input_proj[: 2 * n_units] + hidden_proj[: 2 * n_units])
                update, reset = gates[:n_units], gates[n_units:]
                candidate = np.tanh(
                    input_proj[2 * n_units :] + reset * hidden_proj[2 * n_units :]
                )
                if for_training:
                    self.steps[direction].append(
                        (
                            step,
                            state,
                            update,
                            reset,
                            candidate,
                            hidden_proj[2 * n_units :],
                        )
                    )
                state = state + update * (candidate - state)
                self.states[step, direction * n_units : (direction + 1) * n_units] = (
                    state
                )

        attention_scores = np.where(
            attention_mask,
            np.einsum("u,suw->sw", weights["attention"], self.states),
            -np.inf,
        )
        self.shares = np.exp(attention_scores - attention_scores.max(axis=0))
        self.shares /= self.shares.sum(axis=0)
        self.votes = np.einsum("u,suw->sw", weights["output"], self.states)
        self.logits = (self.shares * self.votes).sum(axis=0) + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `d_logits` and return the weight and input gradients. Requires `for_training=True`."""
        weights = self.weights
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        d_step_logits = self.shares * d_logits
        d_attention_scores = d_step_logits * (
            self.votes - (self.logits - weights["bias"])
        )
        grads["bias"] = d_logits.sum(keepdims=True)
        grads["output"] = np.einsum("sw,suw->u", d_step_logits, self.states)
        grads["attention"] = np.einsum("sw,suw->u", d_attention_scores, self.states)
        d_states = (
            d_step_logits[:, None] * weights["output"][:, None]
            + d_attention_scores[:, None] * weights["attention"][:, None]
        )

        d_inputs = np.zeros_like(self.inputs)
        for direction, d_direction_states in enumerate(np.split(d_states, 2, axis=1)):
            d_state = 0
            for step, prev_state, update, reset, candidate, hidden_proj in reversed(
                self.steps[direction]
            ):
                d_state = d_state + d_direction_states[step]
                d_candidate = d_state * update * (1 - candidate**2)
                d_update = d_state * (candidate - prev_state) * update * (1 - update)
                d_reset = d_candidate * hidden_proj * reset * (1 - reset)
                d_input_proj = np.concatenate([d_update, d_reset, d_candidate])
                d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
                grads["input"][direction] += d_input_proj @ self.inputs[step]
                grads["recurrent"][direction] += d_hidden_proj @ prev_state.T
                grads["gate_bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
                d_inputs[step] += d_input_proj.T @ weights["input"][direction]
                d_state = (
                    d_state * (1 - update)
                    + weights["recurrent"][direction].T @ d_hidden_proj
                )
        return grads, d_inputs


@dataclass
class Adam:
    """Adam optimizer (Kingma and Ba) with the paper's default decay rates."""

    steps: int = 0
    means: Weights = field(default_factory=dict)
    squares: Weights = field(default_factory=dict)

    def step(self, weights: Weights, gradients: Weights, learning_rate: float) -> None:
        """Update the weights in place."""
        self.steps += 1
        for name, gradient in gradients.items():
            first_moment = self.means[name] = (
                0.9 * self.means.get(name, 0) + 0.1 * gradient
            )
            second_moment = self.squares[name] = (
                0.999 * self.squares.get(name, 0) + 0.001 * gradient**2
            )
            weights[name] -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self.steps)
                / (np.sqrt(second_moment / (1 - 0.999**self.steps)) + 1e-6)
            )
