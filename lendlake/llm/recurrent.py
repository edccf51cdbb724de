"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

The network maps a window of input vectors to one logit. Arrays have shape (step, feature, window),
so that every operation in a time step is vectorized over contiguous rows of many windows.
"""

from collections.abc import Callable

import numpy as np

from lendlake.llm.training import sigmoid

Parameters = dict[str, np.ndarray]

# Time step order for each direction.
_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize parameters. Each direction's weight rows are update gate, reset gate, candidate."""
    shapes = {"attention": (2 * hidden_size,), "output": (2 * hidden_size,)}
    biases = {"output_bias": np.zeros(1)}
    for direction in _DIRECTIONS:
        shapes |= {
            f"{direction}_input": (3 * hidden_size, input_size),
            f"{direction}_state": (3 * hidden_size, hidden_size),
        }
        biases[f"{direction}_bias"] = np.zeros((3 * hidden_size, 1))
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {
        name: values.astype(np.float32) for name, values in (weights | biases).items()
    }


def _step(
    weights: Parameters, direction: str, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compute the update gate, reset gate, candidate state and the candidate's recurrent term."""
    hidden_size = len(state)
    input_proj = weights[f"{direction}_input"] @ inputs
    input_proj += weights[f"{direction}_bias"]
    state_proj = weights[f"{direction}_state"] @ state
    gates = sigmoid(input_proj[: 2 * hidden_size] + state_proj[: 2 * hidden_size])
    update = gates[:hidden_size]
    reset = gates[hidden_size:]
    recurrent_term = state_proj[2 * hidden_size :]
    return (
        update,
        reset,
        np.tanh(input_proj[2 * hidden_size :] + reset * recurrent_term),
        recurrent_term,
    )


def _compute_hidden_states(
    weights: Parameters, direction: str, inputs: np.ndarray, states: np.ndarray
) -> None:
    """Fill `states` in place with the hidden state after each time step."""
    state = np.zeros_like(states[0])
    for step, step_inputs in enumerate(inputs):
        update, _, candidate, _ = _step(weights, direction, step_inputs, state)
        state = np.add(state, update * (candidate - state), out=states[step])


def _backprop_through_time(
    weights: Parameters,
    direction: str,
    inputs: np.ndarray,
    states: np.ndarray,
    d_states: np.ndarray,
) -> tuple[Parameters, np.ndarray]:
    """Compute weight and input gradients for one direction. Gates are recomputed, not stored."""
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    d_input_proj = np.empty(
        (len(states), 3 * states.shape[1], states.shape[2]), states.dtype
    )
    d_state_proj = np.empty_like(d_input_proj)
    d_prev_state = 0
    for step in reversed(range(len(states))):
        update, reset, candidate, recurrent_term = _step(
            weights, direction, inputs[step], prev_states[step]
        )
        d_state = d_states[step] + d_prev_state
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_states[step]) * update * (1 - update)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        np.concatenate([d_update, d_reset, d_candidate], out=d_input_proj[step])
        np.concatenate([d_update, d_reset, d_candidate * reset], out=d_state_proj[step])
        d_prev_state = (
            d_state * (1 - update)
            + weights[f"{direction}_state"].T @ d_state_proj[step]
        )
    gradients = {
        f"{direction}_input": (d_input_proj @ inputs.mT).sum(axis=0),
        f"{direction}_state": (d_state_proj @ prev_states.mT).sum(axis=0),
        f"{direction}_bias": d_input_proj.sum(axis=(0, 2))[:, None],
    }
    return gradients, weights[f"{direction}_input"].T @ d_input_proj


def run(
    weights: Parameters, inputs: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Parameters, np.ndarray]]]:
    """Run the forward pass and return each window's logit along with a backward function.

    The backward function maps logit gradients to weight and input gradients. Only the steps where
    `attention_mask` is true are attended to, and each window must have at least one.
    """
    hidden_size = len(weights["output"]) // 2
    state_slices = dict(
        zip(_DIRECTIONS, (slice(hidden_size), slice(hidden_size, None)))
    )
    states = np.empty((len(inputs), 2 * hidden_size, inputs.shape[2]), inputs.dtype)
    for direction, order in _DIRECTIONS.items():
        _compute_hidden_states(
            weights, direction, inputs[order], states[order, state_slices[direction]]
        )

    attention_scores = np.where(attention_mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so it can be applied before pooling rather than after.
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        d_step_logits = (attention * d_logits)[:, None]
        d_attention_scores = d_step_logits * (step_logits - pooled)[:, None]
        gradients = {
            "attention": (d_attention_scores * states).sum(axis=(0, 2)),
            "output": (d_step_logits * states).sum(axis=(0, 2)),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_states = weights["attention"][:, None] * d_attention_scores
        d_states += weights["output"][:, None] * d_step_logits
        d_inputs = np.zeros_like(inputs)
        for direction, order in _DIRECTIONS.items():
            index = order, state_slices[direction]
            direction_gradients, d_direction_inputs = _backprop_through_time(
                weights, direction, inputs[order], states[index], d_states[index]
            )
            gradients |= direction_gradients
            d_inputs[order] += d_direction_inputs
        return gradients, d_inputs

    return pooled + weights["output_bias"], backward


class Adam:
    """Adam optimizer (Kingma and Ba) with decoupled weight decay. Updates the weights in place."""

    def __init__(self, weights: Parameters, learning_rate: float, weight_decay: float):
        self._weights = weights
        self._rate = learning_rate
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Parameters) -> None:
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            (first_moment, second_moment), weights = (
                self._moments[name],
                self._weights[name],
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            update = bias_correction * first_moment / (second_moment**0.5 + 1e-6)
            weights -= self._rate * (update + self._decay * weights)
