"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Mikolov et al., 2011).

Each document is a sequence of symbols terminated by `END_SYMBOL`. Documents are packed into parallel sequences
(lanes) that form the batch dimension, and processed one window of time steps at a time. The hidden state carries
over between windows and is reset only at document boundaries.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wardlens.llm.arrays import list_element_indices

END_SYMBOL = 0

_BPTT_STEPS = 16
_MIN_LANES, _MAX_LANES = 16, 512
# Short training inputs use fewer lanes so that they still produce this many weight updates.
_MIN_UPDATES = 64
# Added to the update gate so that an untrained network already retains most of its hidden state.
_UPDATE_GATE_BIAS = 2.0
# Hidden states lie in [-1, 1] and output weights are clipped so that no logit exceeds this, so exp never overflows.
_MAX_LOGIT = 48.0


class Weights(NamedTuple):
    """Trainable parameters of the network.

    `entry` (input-to-hidden) and `recurrence` (hidden-to-hidden) each stack the update gate, reset gate and candidate
    matrices. `output` has one row per class, followed by one row per symbol.
    """

    embedding: np.ndarray
    entry: np.ndarray
    recurrence: np.ndarray
    output: np.ndarray


class Network(NamedTuple):
    """A GRU that factors P(symbol | state) as P(class | state) * P(symbol | class, state), using two small softmaxes.

    The symbols of class `c` start at `class_bounds[c]`. `prior` holds relative corpus frequencies, which serve as
    fixed biases.
    """

    class_bounds: np.ndarray
    prior: np.ndarray
    weights: Weights

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, width: int, classes: int, seed: int = 0
    ) -> "Network":
        """Initialize a network that predicts the unigram distribution of `frequencies` regardless of context.

        `frequencies` must be positive. Frequent symbols are assigned to smaller classes.
        """
        cumulative_mass = np.cumsum(np.sqrt(frequencies))
        starts = np.unique(
            np.searchsorted(
                cumulative_mass, np.arange(classes) * cumulative_mass[-1] / classes
            )
        )
        bounds = np.append(starts, len(frequencies))
        totals = np.add.reduceat(frequencies, starts)
        prior = np.concatenate(
            (totals / totals.sum(), frequencies / np.repeat(totals, np.diff(bounds)))
        )
        rng = np.random.default_rng(seed)
        weights = Weights(
            embedding=rng.standard_normal((len(frequencies), width), np.float32) * 0.1,
            entry=rng.standard_normal((3, width, width), np.float32) * width**-0.5,
            recurrence=rng.standard_normal((3, width, width), np.float32)
            * 0.5
            * width**-0.5,
            output=np.zeros((len(prior), width), np.float32),
        )
        return cls(bounds, prior.astype(np.float32), weights)

    def log_likelihoods(
        self,
        symbols: np.ndarray,
        doc_lengths: np.ndarray,
        window: int = 4 * _BPTT_STEPS,
    ) -> np.ndarray:
        """Return the natural log-probability of each document. `doc_lengths` includes the trailing `END_SYMBOL`."""
        doc_lanes, start_steps = _assign_lanes(doc_lengths)
        doc_idx, offsets = list_element_indices(doc_lengths)
        packed_idx = start_steps[doc_idx] + offsets, doc_lanes[doc_idx]
        targets = np.full(
            (packed_idx[0].max() + 1, doc_lanes.max() + 1), END_SYMBOL, symbols.dtype
        )
        targets[packed_idx] = symbols
        inputs = np.roll(targets, 1, axis=0)

        scores = np.zeros(targets.shape, np.float32)
        state = self.blank_state(targets.shape[1])
        for start in range(0, len(targets), window):
            steps = slice(start, start + window)
            states = np.stack(
                [next_state for *_, next_state in self._read(inputs[steps], state)]
            )
            state = states[-1]
            order, softmax_groups = self._decisions(targets[steps].ravel())
            sorted_states = states.reshape(len(order), -1).take(order, axis=0)
            log_probs = np.zeros(len(order), np.float32)
            for rows, samples, labels in softmax_groups:
                exp_logits, normalizer = self._odds(rows, sorted_states[samples])
                log_probs[samples] += np.log(
                    exp_logits[labels, np.arange(len(labels))]
                    * self.prior[rows][labels]
                ) - np.log(normalizer)
            scores[steps].ravel()[order] = log_probs
        return np.bincount(doc_idx, scores[packed_idx], len(doc_lengths))

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of a window's mean loss, truncated at its first step, and the final hidden state."""
        embedding, w_input, w_hidden, w_output = self.weights
        activations = list(self._read(inputs, state))
        width = state.shape[1]
        order, softmax_groups = self._decisions(targets.ravel())
        sorted_states = np.concatenate(
            [next_state for *_, next_state in activations]
        ).take(order, axis=0)

        d_w_output = np.zeros_like(w_output)
        d_sorted_states = np.zeros_like(sorted_states)
        for rows, samples, labels in softmax_groups:
            # The logit gradient is prior * exp(logits) / normalizer, minus 1 at the labels. The prior is factored out
            # and applied to the smaller matrices.
            prior, (error, normalizer) = self.prior[rows, None], self._odds(
                rows, sorted_states[samples]
            )
            error *= 1 / normalizer
            error[labels, np.arange(len(labels))] -= 1 / prior[labels, 0]
            d_w_output[rows] = prior * (error @ sorted_states[samples])
            d_sorted_states[samples] += error.T @ (prior * w_output[rows])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        d_states = d_sorted_states.take(inverse_order, axis=0).reshape(
            *inputs.shape, width
        )

        d_w_hidden = np.zeros_like(w_hidden)
        d_state = np.zeros_like(state)
        d_input_proj = np.empty((3, *inputs.shape, width), state.dtype)
        for step in reversed(range(len(activations))):
            prev_state, update, reset, hidden_proj, candidate, _ = activations[step]
            d_state += d_states[step]
            d_candidate = d_state * (1 - update)
            d_preactivation = d_candidate * (1 - candidate * candidate)
            d_hidden_proj = d_preactivation * reset
            d_gates = np.stack(
                (
                    d_candidate * update * (prev_state - candidate),
                    d_hidden_proj * hidden_proj * (1 - reset),
                    d_hidden_proj,
                )
            )
            d_input_proj[:2, step], d_input_proj[2, step] = d_gates[:2], d_preactivation
            d_w_hidden += prev_state.T @ d_gates
            d_state = d_state * update + (d_gates @ w_hidden.mT).sum(axis=0)
            d_state[inputs[step] == END_SYMBOL] = 0

        input_ids = inputs.ravel().astype(np.intp)
        d_input_proj = d_input_proj.reshape(3, -1, width)
        d_embedded = (w_input @ d_input_proj.mT).sum(axis=0)
        d_embedding = np.stack(
            [np.bincount(input_ids, feature, len(embedding)) for feature in d_embedded],
            1,
            dtype=state.dtype,
        )
        grad_sums = (
            d_embedding,
            embedding[input_ids].T @ d_input_proj,
            d_w_hidden,
            d_w_output,
        )
        return (
            Weights(*(grad_sum / inputs.size for grad_sum in grad_sums)),
            activations[-1][-1],
        )

    def blank_state(self, num_lanes: int) -> np.ndarray:
        return np.zeros(
            (num_lanes, self.weights.output.shape[1]), self.weights.output.dtype
        )

    def _read(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the forward pass, yielding each step's previous state, intermediate activations and new state."""
        embedding, w_input, w_hidden, _ = self.weights
        for symbols in inputs:
            prev_state = state.copy()
            prev_state[symbols == END_SYMBOL] = 0
            input_proj = embedding.take(symbols, axis=0) @ w_input
            hidden_proj = prev_state @ w_hidden
            input_proj[0] += _UPDATE_GATE_BIAS
            update, reset = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[:2] + hidden_proj[:2])
            )
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            state = candidate + update * (prev_state - candidate)
            yield prev_state, update, reset, hidden_proj[2], candidate, state

    def _decisions(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[slice, slice, np.ndarray]]]:
        """Return the indices that sort `targets` by class, and the output rows, samples and labels of each softmax."""
        bounds = self.class_bounds.tolist()
        num_classes = len(self.class_bounds) - 1
        order = np.argsort(targets, kind="stable")
        sorted_targets = targets[order].astype(np.intp)
        offsets = np.searchsorted(sorted_targets, bounds).tolist()
        softmax_groups = [
            (
                slice(num_classes),
                slice(None),
                np.repeat(np.arange(num_classes), np.diff(offsets)),
            )
        ]
        for class_start, class_end, start, stop in zip(
            bounds, bounds[1:], offsets, offsets[1:]
        ):
            if stop > start and class_end - class_start > 1:
                softmax_groups.append(
                    (
                        slice(num_classes + class_start, num_classes + class_end),
                        slice(start, stop),
                        sorted_targets[start:stop] - class_start,
                    )
                )
        return order, softmax_groups

    def _odds(self, rows: slice, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return exp(logit) for each output row and state, and each state's prior-weighted softmax normalizer."""
        exp_logits = self.weights.output[rows] @ states.T
        np.exp(exp_logits, out=exp_logits)
        return exp_logits, self.prior[rows] @ exp_logits


class Trainer:
    """Trains a copy of a network by truncated backpropagation through time, with Adam updates."""

    def __init__(self, network: Network, learning_rate: float):
        self.network = network._replace(weights=Weights(*map(np.copy, network.weights)))
        self._rate = learning_rate
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in network.weights
        ]
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over complete documents, split into equal-length lanes and padded by wrapping around."""
        num_lanes = int(
            np.clip(
                len(symbols) // (_BPTT_STEPS * _MIN_UPDATES), _MIN_LANES, _MAX_LANES
            )
        )
        shape = num_lanes, -(-len(symbols) // num_lanes)
        inputs, targets = (
            np.resize(values, shape).T.copy()
            for values in (np.roll(symbols, 1), symbols)
        )
        state = self.network.blank_state(num_lanes)
        for start in range(0, len(inputs), _BPTT_STEPS):
            steps = slice(start, start + _BPTT_STEPS)
            gradients, state = self.network.gradients(
                inputs[steps], targets[steps], state
            )
            self._update(gradients, self._rate * (num_lanes / _MAX_LANES) ** 0.5)

    def _update(self, gradients: Weights, learning_rate: float) -> None:
        self._updates += 1
        learning_rate *= (1 - 0.99**self._updates) ** 0.5
        for param, gradient, (first_moment, second_moment) in zip(
            self.network.weights, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-5)
        w_output = self.network.weights.output
        w_output.clip(
            -_MAX_LOGIT / w_output.shape[1],
            _MAX_LOGIT / w_output.shape[1],
            out=w_output,
        )


def _assign_lanes(doc_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's lane and start step, greedily packing documents longest first into the shortest lane."""
    lane_heap = [
        (0, lane)
        for lane in range(
            min(_MAX_LANES, -(-int(doc_lengths.sum()) // int(doc_lengths.max())))
        )
    ]
    assignments = np.empty((2, len(doc_lengths)), np.int32)
    for doc_idx in np.argsort(-doc_lengths, kind="stable"):
        lane_length, lane = lane_heap[0]
        assignments[:, doc_idx] = lane, lane_length
        heapq.heapreplace(lane_heap, (lane_length + int(doc_lengths[doc_idx]), lane))
    return assignments[0], assignments[1]
