"""An LSTM layer with a dense head: the forward and backward passes that one task runs on one batch."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sensorloom.models.classifiers import softmax

# Maps a batch's outputs to the mean loss and its gradient with respect to those outputs.
Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Time steps are processed in chunks of about this many gate values, so that each chunk fits in the CPU cache.
_CACHED_GATES = 1 << 16
_CACHE_LINE_BYTES = 64


def squared_error(targets: np.ndarray) -> Loss:
    """Return a mean squared error loss function for ``targets``."""

    def loss_fn(outputs: np.ndarray) -> tuple[float, np.ndarray]:
        errors = outputs - targets
        return float(np.square(errors).mean()), 2 * errors / errors.size

    return loss_fn


def cross_entropy(labels: np.ndarray) -> Loss:
    """Return a loss function that computes the mean cross-entropy of logits against integer class labels."""

    def loss_fn(logits: np.ndarray) -> tuple[float, np.ndarray]:
        probs = softmax(logits)
        one_hot = np.eye(logits.shape[1])[labels]
        return float(-np.log((probs * one_hot).sum(axis=1) + 1e-12).mean()), (
            probs - one_hot
        ) / len(labels)

    return loss_fn


class Inputs(NamedTuple):
    """A batch of windows whose static features are stored and multiplied by their weights only once per window.

    ``first`` holds all features at each window's first time step. ``steps``, of shape (step, feature, window), holds
    the time-varying features selected by the ``varies`` mask.
    """

    first: np.ndarray
    varies: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, windows: np.ndarray | Inputs) -> Inputs:
        """Split a batch of shape (window, step, feature) into static and time-varying features."""
        if isinstance(windows, Inputs):
            return windows
        is_dynamic = (windows[:, 1:] != windows[:, :-1]).any(axis=0).any(axis=0)
        return cls(
            windows[:, 0],
            is_dynamic,
            windows.transpose(1, 2, 0).compress(is_dynamic, axis=1),
        )

    def with_constants(self, at: int, constants: np.ndarray) -> Inputs:
        """Return new inputs with static features, given as one row per window, inserted before feature ``at``."""
        first_step = np.hstack([self.first[:, :at], constants, self.first[:, at:]])
        return Inputs(
            first_step,
            np.insert(self.varies, at, np.zeros(constants.shape[1], bool)),
            self.steps,
        )


class _ForwardCache(NamedTuple):
    """Activations saved by the forward pass, with time steps on the first axis and windows on the last.

    ``sources`` holds each step's previous hidden state and time-varying inputs, and ``moving`` masks their weights.
    ``fixed`` holds the static inputs and a constant 1 for the bias. ``gates`` holds each step's output, input, forget
    and candidate activations, followed by the previous cell state. ``summaries`` holds the final hidden states, one
    row per window.
    """

    sources: np.ndarray
    fixed: np.ndarray
    moving: np.ndarray
    gates: np.ndarray
    summaries: np.ndarray


@dataclass(frozen=True)
class LstmNetwork:
    """An LSTM architecture. Weights are passed as one flat array so that Spark can average them."""

    features: int
    units: int
    outputs: int
    two_way: bool = False
    dropout: float = 0.0

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return Glorot-uniform weights with a forget gate bias of 1 and a zero-initialized head."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(
            sum(np.prod(shape) for shape in self._shapes()), dtype=np.float32
        )
        layer, _, _ = self._parts(weights)
        for matrix in (layer[..., : self.units], layer[..., self.units : -1]):
            matrix[:] = rng.uniform(-1, 1, matrix.shape) * np.sqrt(
                6 / (4 * self.units + matrix.shape[-1])
            )
        layer[2, :, :, -1] = 1
        return weights

    def predict(self, weights: np.ndarray, windows: np.ndarray | Inputs) -> np.ndarray:
        """Return one row of outputs per window for a batch of shape (window, step, feature)."""
        layer, head, head_bias = self._parts(weights)
        return (
            _forward(layer, Inputs.of(windows), keep_steps=False).summaries @ head
            + head_bias
        )

    def gradient(
        self,
        weights: np.ndarray,
        windows: np.ndarray | Inputs,
        loss_fn: Loss,
        rng: np.random.Generator,
    ) -> tuple[float, np.ndarray]:
        """Compute the batch loss with dropout applied, and its gradient by full backpropagation through time."""
        layer, head, head_bias = self._parts(weights)
        cache = _forward(layer, Inputs.of(windows), keep_steps=True)
        final_hidden = cache.summaries
        dropout_mask = (rng.random(final_hidden.shape) >= self.dropout) / (
            1 - self.dropout
        )
        loss, output_grad = loss_fn((final_hidden * dropout_mask) @ head + head_bias)

        final_hidden_grad = ((output_grad @ head.T) * dropout_mask).reshape(
            len(final_hidden), -1, self.units
        )
        layer_grad = _backward(layer, cache, final_hidden_grad.transpose(1, 2, 0))
        grads = [
            layer_grad,
            (final_hidden * dropout_mask).T @ output_grad,
            output_grad.sum(axis=0),
        ]
        return loss, np.concatenate(
            [grad.ravel() for grad in grads], dtype=weights.dtype
        )

    def _shapes(self) -> list[tuple[int, ...]]:
        """Return the shapes of the LSTM weights (gate, direction, unit, input), the head weights and the head bias."""
        directions = 1 + self.two_way
        layer_shape = (4, directions, self.units, self.units + self.features + 1)
        return [layer_shape, (directions * self.units, self.outputs), (self.outputs,)]

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes()
        params = np.split(flat, np.cumsum([np.prod(shape) for shape in shapes])[:-1])
        return [param.reshape(shape) for param, shape in zip(params, shapes)]


def _spans(num_steps: int, values_per_step: int) -> list[slice]:
    chunk_size = max(1, _CACHED_GATES // max(1, values_per_step))
    return [
        slice(start, min(start + chunk_size, num_steps))
        for start in range(0, num_steps, chunk_size)
    ]


def _allocate_aligned(
    shape: tuple[int, ...], dtype: np.dtype, content: np.ndarray | float | None = None
) -> np.ndarray:
    """Allocate a cache-line-aligned array so that SIMD loads and stores do not cross cache lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)
    if content is not None:
        aligned[...] = content
    return aligned


def _fuse_gates(by_gate: np.ndarray) -> np.ndarray:
    """View a unidirectional layer's gates as a single matrix, so they need one matmul instead of four."""
    *leading_dims, gates, directions, units, columns = by_gate.shape
    return (
        by_gate
        if directions > 1
        else by_gate.reshape(*leading_dims, 1, gates * units, columns)
    )


def _forward(layer: np.ndarray, inputs: Inputs, keep_steps: bool) -> _ForwardCache:
    """Run the forward pass in chunks of time steps, reusing the same buffers.

    ``keep_steps`` saves the activations of every step, which only the backward pass needs.
    """
    (seq_len, _, batch_size), (_, directions, units, _), dtype = (
        inputs.steps.shape,
        layer.shape,
        layer.dtype,
    )
    is_dynamic = np.concatenate([np.ones(units, bool), inputs.varies, [False]])
    static_inputs = np.vstack(
        [inputs.first[:, ~inputs.varies].T, np.ones(batch_size)]
    ).astype(dtype)

    # The first three gates are sigmoids, and sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so one tanh call covers all four.
    scaled_weights = np.concatenate([layer[:3] / 2, layer[3:]])
    half = np.array(0.5, dtype)
    step_weights = _fuse_gates(scaled_weights.compress(is_dynamic, axis=3))
    static_bias = _allocate_aligned(
        (4, directions, units, batch_size),
        dtype,
        scaled_weights[..., ~is_dynamic] @ static_inputs,
    )

    chunks = _spans(seq_len, static_bias.size)
    step_inputs = _allocate_aligned(
        (chunks[0].stop + 1, directions, is_dynamic.sum(), batch_size), dtype
    )
    gates = _allocate_aligned((len(step_inputs), 5, *static_bias.shape[1:]), dtype)
    input_term, forget_term = cell_terms = _allocate_aligned(
        static_bias[:2].shape, dtype
    )
    hidden_states = step_inputs[:, :, :units]
    cell_states = gates[:, 4]
    hidden_states[0], cell_states[0] = 0, 0
    gate_views = gates[:, :4], gates[:, :3], gates[:, 0], gates[:, 1:3], gates[:, 3:]
    steps = list(
        zip(
            step_inputs,
            _fuse_gates(gates[:, :4]),
            *gate_views,
            cell_states[1:],
            hidden_states[1:],
        )
    )
    all_inputs, all_gates = (
        np.empty((keep_steps * (seq_len + 1), *arr.shape[1:]), dtype)
        for arr in (step_inputs, gates)
    )
    add, multiply, tanh = np.add, np.multiply, np.tanh
    for chunk in chunks:
        size = chunk.stop - chunk.start
        for direction, sequence in enumerate(
            [inputs.steps, inputs.steps[::-1]][:directions]
        ):
            step_inputs[:size, direction, units:] = sequence[chunk]
        for (
            x,
            fused_gates,
            step_gates,
            sigmoids,
            out_gate,
            in_and_forget,
            candidate_and_cell,
            cell,
            hidden,
        ) in steps[:size]:
            np.matmul(step_weights, x, fused_gates)
            tanh(add(step_gates, static_bias, step_gates), step_gates)
            add(multiply(sigmoids, half, sigmoids), half, sigmoids)
            multiply(in_and_forget, candidate_and_cell, cell_terms)
            multiply(
                out_gate, tanh(add(forget_term, input_term, cell), input_term), hidden
            )
        if keep_steps:
            all_inputs[chunk], all_gates[chunk] = step_inputs[:size], gates[:size]
        hidden_states[0], cell_states[0] = hidden_states[size], cell_states[size]
    all_gates[seq_len:, 4] = cell_states[0]
    return _ForwardCache(
        all_inputs,
        static_inputs,
        is_dynamic,
        all_gates,
        hidden_states[0].reshape(directions * units, -1).T,
    )


def _backward(
    layer: np.ndarray, cache: _ForwardCache, final_hidden_grad: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the LSTM weights from the gradient of the final hidden states.

    Local derivatives do not depend on the next step's gradients, so they are computed for a whole chunk at once.
    """
    (directions, units, batch_size), input_size, dtype = (
        final_hidden_grad.shape,
        cache.moving.sum(),
        layer.dtype,
    )
    recurrent_weights = np.ascontiguousarray(layer[..., :units].swapaxes(2, 3))
    step_weights_grad, product = _allocate_aligned(
        (2, 4, directions, units, input_size), dtype, 0
    )
    gate_grads, bias_grad, hidden_terms = _allocate_aligned(
        (3, 4, directions, units, batch_size), dtype, 0
    )
    hidden_grad, cell_grad, scratch = _allocate_aligned(
        (3, directions, units, batch_size), dtype, 0
    )
    hidden_grad[:] = final_hidden_grad
    (out_grad, in_grad, forget_grad, candidate_grad), (out_term, *other_terms) = (
        gate_grads,
        hidden_terms,
    )

    chunks = _spans(len(cache.gates) - 1, gate_grads.size)
    step_inputs = _allocate_aligned(
        (chunks[0].stop, directions, input_size, batch_size), dtype
    )
    factors = _allocate_aligned(
        (11, len(step_inputs), directions, units, batch_size), dtype
    )
    steps = list(zip(step_inputs.swapaxes(2, 3), factors[0], factors[2], *factors[5:]))
    # Add an epsilon to keep vanishing gradients out of the subnormal range, which is very slow on many CPUs.
    eps = np.array(1e-20, dtype)
    one = np.array(1, dtype)
    add = np.add
    subtract = np.subtract
    multiply = np.multiply
    for chunk in reversed(chunks):
        size = chunk.stop - chunk.start
        chunk_factors = factors[:, :size]
        chunk_factors[:5], step_inputs[:size] = (
            cache.gates[chunk].swapaxes(0, 1),
            cache.sources[chunk],
        )
        (
            _,
            in_gate,
            _,
            candidate,
            prev_cell,
            _,
            d_in,
            d_forget,
            d_candidate,
            tanh_cells,
            d_tanh,
        ) = chunk_factors
        sigmoids = chunk_factors[:3]
        d_sigmoids = chunk_factors[5:8]
        subtract(sigmoids, multiply(sigmoids, sigmoids, d_sigmoids), d_sigmoids)
        d_in *= candidate
        d_forget *= prev_cell
        multiply(
            in_gate,
            subtract(one, multiply(candidate, candidate, candidate), candidate),
            d_candidate,
        )
        np.tanh(cache.gates[1:, 4][chunk], tanh_cells)
        subtract(one, multiply(tanh_cells, tanh_cells, d_tanh), d_tanh)
        for (
            x,
            out_gate,
            forget_gate,
            d_out,
            d_in,
            d_forget,
            d_candidate,
            tanh_cell,
            d_tanh,
        ) in reversed(steps[:size]):
            add(
                cell_grad,
                multiply(multiply(hidden_grad, out_gate, scratch), d_tanh, scratch),
                cell_grad,
            )
            multiply(d_out, multiply(tanh_cell, hidden_grad, scratch), out_grad)
            multiply(d_in, cell_grad, in_grad)
            multiply(d_forget, cell_grad, forget_grad)
            multiply(d_candidate, cell_grad, candidate_grad)
            multiply(cell_grad, forget_gate, cell_grad)
            add(bias_grad, gate_grads, bias_grad)
            np.matmul(recurrent_weights, gate_grads, hidden_terms)
            add(eps, out_term, hidden_grad)
            for term in other_terms:
                add(hidden_grad, term, hidden_grad)
            add(step_weights_grad, np.matmul(gate_grads, x, product), step_weights_grad)

    layer_grad = np.empty_like(layer)
    layer_grad[..., cache.moving], layer_grad[..., ~cache.moving] = (
        step_weights_grad,
        bias_grad @ cache.fixed.T,
    )
    return layer_grad


@dataclass(frozen=True)
class LstmClassifier:
    """A trained bidirectional LSTM that classifies windows."""

    classes: list[str]
    units: int
    weights: list[float]

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        network = LstmNetwork(
            windows.shape[2], self.units, len(self.classes), two_way=True
        )
        return softmax(
            network.predict(np.array(self.weights, dtype=np.float32), windows).astype(
                np.float64
            )
        )
