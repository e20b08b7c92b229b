"""A character-level BiLSTM-CRF tagger (Lample et al., 2016), small enough to run over a full corpus.

Characters are encoded as their first UTF-8 byte, with all digits normalised to "0". Tags follow the BIO scheme: tag 0
is *outside*, and each span kind has a *begin* and an *inside* tag. Scores are relative to the outside tag. Windows
are batched along the last array axis, and each step is vectorised over both windows and directions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import (
    NEWLINE,
    Texts,
    between,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
)

WINDOW, MARGIN = 256, 20

# Transition scores are clipped between this value and 0, which bounds what a tag can gain from its neighbours.
_MIN_TRANSITION_SCORE = -2.0
_LEARNING_RATE = 0.08
_WINDOWS_PER_BATCH = 768
_LENGTH_STEP = 64


class Network(NamedTuple):
    """Model weights. Per direction, ``gates`` maps [hidden, embedding, 1] to input, forget, output and cell gates."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_kinds: int,
        hidden_dim: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> "Network":
        """Create a randomly initialised network that predicts no spans."""
        gates = rng.normal(
            0,
            (hidden_dim + embedding_dim) ** -0.5,
            (2, 4 * hidden_dim, hidden_dim + embedding_dim + 1),
        )
        gates[:, hidden_dim : 2 * hidden_dim, -1] = np.linspace(0, 3, hidden_dim)
        embedding = rng.normal(0, 0.3, (embedding_dim, 256))
        output = rng.uniform(-1, 1, (2, 2 * num_kinds, hidden_dim)) / hidden_dim
        bias = np.full((2 * num_kinds, 1), -4.0)
        transitions = np.zeros((2 * num_kinds + 1, 2 * num_kinds + 1))
        return cls(
            *[
                param.astype(np.float32)
                for param in (embedding, gates, output, bias, transitions)
            ]
        )


def encode_characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded characters of all texts, including each trailing newline, and the texts' start offsets."""
    is_lead_byte = texts.data & 0xC0 != 0x80
    characters = texts.data[is_lead_byte]
    characters[between(characters, "1", "9")] = ord("0")
    return characters, counts_to_offsets(
        np.diff(texts.offsets) - texts.count(~is_lead_byte)
    )


def tag_scores(
    network: Network, windows: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Compute emission scores by (position, tag, window), omitting tag 0. ``cache`` saves activations for backprop."""
    hidden_dim = network.output.shape[2]
    batch_size = windows.shape[1]
    scores = np.empty(
        (2, len(windows), len(network.bias), batch_size), network.gates.dtype
    )
    inputs = np.ones((2, network.gates.shape[2], batch_size), scores.dtype)
    hidden = inputs[:, :hidden_dim]
    cell = np.zeros((2, hidden_dim, batch_size), scores.dtype)
    hidden[:] = 0
    embedded = network.embedding.take(windows, axis=1)
    for step in range(len(windows)):
        inputs[0, hidden_dim:-1], inputs[1, hidden_dim:-1] = (
            embedded[:, step],
            embedded[:, -1 - step],
        )
        gates = _softsign(network.gates @ inputs)
        gates[:, : 3 * hidden_dim] += 1
        gates[:, : 3 * hidden_dim] *= 0.5
        prev_cell = cell
        cell = gates[:, hidden_dim : 2 * hidden_dim] * cell
        cell += gates[:, :hidden_dim] * gates[:, 3 * hidden_dim :]
        cell_activation = _softsign(cell)
        if cache is not None:
            cache.append((inputs.copy(), gates, prev_cell, cell_activation))
        np.multiply(
            gates[:, 2 * hidden_dim : 3 * hidden_dim], cell_activation, out=hidden
        )
        np.matmul(network.output, hidden, out=scores[:, step])
    scores[0] += scores[1, ::-1]
    scores[0] += network.bias
    return scores[0]


def compute_gradients(
    network: Network, windows: np.ndarray, tags: np.ndarray
) -> Network:
    """Compute the gradient of the CRF negative log-likelihood of ``tags``, summed over the windows."""
    cache, hidden_dim = [], network.output.shape[2]
    d_scores, d_transitions = _crf_gradients(
        tag_scores(network, windows, cache), network.transitions, tags
    )
    d_gates = np.zeros_like(network.gates)
    d_output = np.zeros_like(network.output)
    d_embedded = np.zeros((len(network.embedding), *windows.shape), d_gates.dtype)
    d_hidden = d_cell = 0
    for step, (inputs, gates, prev_cell, cell_activation) in reversed(
        list(enumerate(cache))
    ):
        input_gate, forget_gate, output_gate, cell_gate = (
            gates[:, i * hidden_dim : (i + 1) * hidden_dim] for i in range(4)
        )
        d_step_scores = np.stack([d_scores[step], d_scores[-1 - step]])
        d_output += d_step_scores @ (output_gate * cell_activation).mT
        d_hidden = d_hidden + network.output.mT @ d_step_scores
        d_cell = d_cell + d_hidden * output_gate * _softsign_derivative(cell_activation)
        d_preactivation = np.concatenate(
            [
                d_cell * cell_gate,
                d_cell * prev_cell,
                d_hidden * cell_activation,
                d_cell * input_gate,
            ],
            axis=1,
        )
        d_preactivation[:, : 3 * hidden_dim] *= (
            _softsign_derivative(2 * gates[:, : 3 * hidden_dim] - 1) / 2
        )
        d_preactivation[:, 3 * hidden_dim :] *= _softsign_derivative(cell_gate)
        d_gates += d_preactivation @ inputs.mT
        d_inputs = network.gates.mT @ d_preactivation
        d_embedded[:, step] += d_inputs[0, hidden_dim:-1]
        d_embedded[:, -1 - step] += d_inputs[1, hidden_dim:-1]
        d_hidden = d_inputs[:, :hidden_dim]
        d_cell = d_cell * forget_gate
    d_embedding = np.stack(
        [np.bincount(windows.ravel(), row.ravel(), 256) for row in d_embedded]
    )
    return Network(
        d_embedding,
        d_gates,
        d_output,
        d_scores.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def train(
    network: Network,
    windows: np.ndarray,
    tags: np.ndarray,
    steps: int,
    rng: np.random.Generator,
    batch_size: int = 32,
) -> None:
    """Train the network in place using Adam, with a learning rate that decays to 0."""
    moments = [(np.zeros(param.shape), np.zeros(param.shape)) for param in network]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(windows.shape[1], size=batch_size)
        grads = compute_gradients(
            network, windows[:, batch_indices], tags[:, batch_indices]
        )
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads)) + 1e-9
        step_size = (
            _LEARNING_RATE
            * min(1, 2 * (1 - step / (steps + 1)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(network, grads, moments):
            first_moment += 0.1 * (grad / grad_norm - first_moment)
            second_moment += 0.01 * ((grad / grad_norm) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
        network.transitions.clip(_MIN_TRANSITION_SCORE, 0, out=network.transitions)


def find_spans(
    network: Network, texts: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, kind, start and exclusive end (in code points) of each predicted span.

    Texts are split into overlapping windows, and each character is scored by the window in which it is at least
    ``MARGIN`` from a split point. Decoding runs over the whole text, so spans are not truncated at window boundaries.
    Characters where the outside tag wins regardless of the neighbouring tags are pruned before decoding.
    """
    characters, offsets = encode_characters(texts)
    transitions = network.transitions
    max_gain = (transitions[:, 1:] - transitions[:, :1]).max(axis=0) + (
        transitions[1:] - transitions[:1]
    ).max(axis=1)
    positions = [np.empty(0, np.int64)]
    candidate_scores = [np.empty((0, len(network.bias)), np.float32)]
    for starts, windows, score_mask in _iter_window_batches(characters, offsets):
        scores = tag_scores(network, windows)
        steps, window_indices = np.nonzero(
            (scores >= -max_gain[:, None]).any(axis=1) & score_mask
        )
        positions.append(starts[window_indices] + steps)
        candidate_scores.append(scores[steps, :, window_indices])
    order = np.argsort(np.concatenate(positions))
    positions = np.concatenate(positions)[order]
    tags = viterbi_decode(
        np.concatenate(candidate_scores)[order],
        *find_runs(positions - np.arange(len(positions))),
        transitions
    )

    positions = positions[tags > 0]
    tags = tags[tags > 0]
    kinds, is_inside = np.divmod(tags - 1, 2)
    run_starts, lengths = find_runs(
        positions - np.arange(len(positions)), kinds, np.cumsum(is_inside == 0)
    )
    text_indices = np.searchsorted(offsets, positions[run_starts], "right") - 1
    return (
        text_indices,
        kinds[run_starts],
        positions[run_starts] - offsets[text_indices],
        positions[run_starts] + lengths - offsets[text_indices],
    )


def viterbi_decode(
    scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run batched Viterbi decoding on sequences that are each preceded and followed by an outside tag."""
    order = np.argsort(-lengths)
    starts = starts[order]
    steps = np.arange(lengths.max(initial=0))
    active_counts = np.searchsorted(-lengths[order], -steps)
    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.empty((len(scores), len(transitions)), np.uint8)
    tags = np.empty(len(scores), np.int64)
    for step, count in zip(steps, active_counts):
        path_scores = best_scores[:count, :, None] + transitions
        backpointers[starts[:count] + step], best_scores[:count] = path_scores.argmax(
            axis=1
        ), path_scores.max(axis=1)
        best_scores[:count, 1:] += scores[starts[:count] + step]
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step, count in zip(steps[::-1], active_counts[::-1]):
        tags[starts[:count] + step] = current_tags[:count]
        current_tags[:count] = backpointers[starts[:count] + step, current_tags[:count]]
    return tags


def _iter_window_batches(
    characters: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of equal-length windows as (start offsets, characters, mask of positions to score).

    The last window of a text is padded with newlines to a length that depends only on that text.
    """
    stride = WINDOW - 2 * MARGIN
    ends = offsets[1:] - 1
    counts = np.maximum(
        -((offsets[:-1] + 2 * MARGIN - ends) // stride), ends > offsets[:-1]
    )
    text_indices = counts_to_parent_indices(counts)
    window_numbers = concat_ranges(np.zeros_like(counts), counts)
    starts = offsets[text_indices] + window_numbers * stride
    remaining = ends[text_indices] - starts
    score_start = np.where(window_numbers > 0, MARGIN, 0)
    score_stop = np.where(remaining > WINDOW, WINDOW - MARGIN, remaining)
    lengths = np.minimum(-(-remaining // _LENGTH_STEP) * _LENGTH_STEP, WINDOW)
    views = np.lib.stride_tricks.sliding_window_view(
        np.append(characters, np.zeros(WINDOW, np.uint8)), WINDOW
    )
    for length in np.unique(lengths):
        length_bucket = np.flatnonzero(lengths == length)
        steps = np.arange(length)[:, None]
        for batch in np.array_split(
            length_bucket, -(-len(length_bucket) // _WINDOWS_PER_BATCH)
        ):
            windows = np.where(
                steps < remaining[batch],
                views[starts[batch], :length].T,
                np.uint8(NEWLINE),
            )
            yield starts[batch], windows, (steps >= score_start[batch]) & (
                steps < score_stop[batch]
            )


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts by forward-backward. Paths start and end at tag 0."""
    num_tags = len(transitions)
    batch_size = tags.shape[1]
    weights = np.ones((len(tags) + 1, num_tags, batch_size))
    transition_weights = np.exp(transitions, dtype=float)
    weights[:-1, 1:], weights[-1, 1:] = np.exp(scores, dtype=float), 0
    forward = np.empty((len(tags) + 2, num_tags, batch_size))
    backward = np.ones_like(weights)
    scales = []
    forward[0] = weights[-1]
    for step, weight in enumerate(weights):
        unscaled = transition_weights.T @ forward[step] * weight
        scales.append(unscaled.sum(axis=0))
        forward[step + 1] = unscaled / scales[-1]
    weights /= np.array(scales)[:, None]
    for step in range(len(tags), 0, -1):
        backward[step - 1] = transition_weights @ (weights[step] * backward[step])
    d_scores = (forward[1:-1] * backward[:-1])[:, 1:] - (
        tags[:, None] == np.arange(1, num_tags)[:, None]
    )
    path = np.pad(tags.astype(np.int64), ((1, 1), (0, 0)))
    observed = np.bincount(
        (path[:-1] * num_tags + path[1:]).ravel(), minlength=num_tags * num_tags
    ).reshape(num_tags, num_tags)
    return (
        d_scores.astype(scores.dtype),
        transition_weights * (forward[:-1] @ (weights * backward).mT).sum(axis=0)
        - observed,
    )


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply the softsign activation, which is similar to tanh but much cheaper to compute."""
    divisor = np.abs(values)
    divisor += 1
    return np.divide(values, divisor, out=divisor)


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activation))
