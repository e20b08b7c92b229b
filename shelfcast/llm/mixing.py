"""Bitwise logistic context mixing (Mahoney, 2005), computed within a single task.

An *event* is a byte together with the four preceding bytes. Each of its bits is predicted from hashed counts
for contexts of one to four bytes, and the log-odds are summed with weights selected by a gate. The phrase
table adds a prediction from a multi-word context. Log-odds are always expressed for the observed bit, so its
probability is the logistic of their sum.
"""

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    factorize,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from shelfcast.llm.contexts import SEGMENT_BYTES, TextSegment, iter_segments
from shelfcast.llm.phrases import PhraseTable, build_log_odds_table

ORDERS = (1, 2, 3, 4)

_BACK_OFF = np.float32(1.5)
_MAX_LOG_ODDS = 16
# The gate depends on the bit's position in its byte and the frequency of its longest context.
_CONFIDENCE_STEPS = (1, 4, 32, 512)
_INITIAL_WEIGHTS = (0.0, 0.1, 0.3, 0.6)

_TRAINING_RATE = 0.03
_TRAINING_BATCH = 256
_ADAPTATION_RATE = np.float32(0.002)
_ADAPTATION_BYTES = 256
_EVENTS_PER_BATCH = 1 << 12
_TEXTS_PER_BATCH = 32


def get_bit_count_indices(events: np.ndarray, table_bits: int) -> np.ndarray:
    """Return count table indices by order, event and bit. The opposite bit value is counted at ``index ^ 1``."""
    bit_prefixes = ((events >> 32 | 0x100)[:, None] >> np.arange(7, -1, -1)).astype(
        np.int32
    )
    contexts = [
        events >> 32 - 8 * order & (1 << 8 * order) - 1 | order << 56
        for order in ORDERS
    ]
    return (mix64(np.stack(contexts)) >> 64 - table_bits).astype(np.int32)[
        :, :, None
    ] ^ bit_prefixes


def initial_weights() -> np.ndarray:
    """Return the initial weights by gate and order, with higher weights for longer contexts."""
    return np.tile(
        np.array(_INITIAL_WEIGHTS, np.float32), (8 * (len(_CONFIDENCE_STEPS) + 1), 1)
    )


def train_weights(
    counts: np.ndarray, events: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Train the weights online with AdaGrad, visiting the events in a deterministic shuffled order.

    Predictions are leave-one-out: each event's own occurrence is subtracted from the counts to simulate unseen text.
    """
    weights = initial_weights()
    squared_grad_sum = np.full(weights.shape, 1e-9)
    permutation = np.argsort(mix64(events.view(np.uint64) + GOLDEN_RATIO_64))
    for batch in np.array_split(
        permutation, max(len(permutation) // _TRAINING_BATCH, 1)
    ):
        logits, gates = _predict(counts, events[batch], own_uses=1)
        errors = frequencies[batch, None] * (
            1 - _logistic((logits * weights.T[:, gates]).sum(axis=0))
        )
        grads = np.stack(
            [
                np.bincount(gates.ravel(), (errors * x).ravel(), len(weights))
                for x in logits
            ],
            axis=1,
        )
        squared_grad_sum += grads**2
        weights += _TRAINING_RATE * grads / np.sqrt(squared_grad_sum)
    return weights


@dataclass(frozen=True)
class ContextMixer:
    """Context mixing model. ``stretch_bytes``, a multiple of 256, bounds per-text memory without affecting results."""

    counts: np.ndarray
    weights: np.ndarray
    phrases: PhraseTable
    stretch_bytes: int = SEGMENT_BYTES

    def bits(self, texts: Texts) -> np.ndarray:
        """Return the code length of each text in bits, including its terminator.

        The weights adapt within a text, one block at a time and using only the preceding blocks. They are
        reset for each text, so scores are independent of the other texts in the batch.
        """
        bits = np.zeros(len(texts))
        context_gains = np.ones((len(texts), 8 * len(ORDERS), 1), np.float32)
        phrase_gains = np.ones((len(texts), 1, 1), np.float32)
        for segment in iter_segments(texts, self.stretch_bytes):
            bits[segment.members] += self._read(segment, context_gains, phrase_gains)
        return bits

    def _read(
        self, segment: TextSegment, context_gains: np.ndarray, phrase_gains: np.ndarray
    ) -> np.ndarray:
        """Return a segment's code length per text, updating ``context_gains`` and ``phrase_gains`` in place."""
        unique_events, codes = factorize(segment.events())
        context_table = self._votes(unique_events)
        phrase_table = build_log_odds_table()
        block_counts = -(-segment.sizes // _ADAPTATION_BYTES)
        block_offsets = counts_to_offsets(block_counts)
        positions = concat_ranges(block_offsets[:-1] * _ADAPTATION_BYTES, segment.sizes)
        event_codes = np.full(
            (block_offsets[-1], _ADAPTATION_BYTES), len(unique_events), np.int32
        )
        phrase_codes = np.zeros(event_codes.shape, np.uint16)
        event_codes.ravel()[positions], phrase_codes.ravel()[positions] = (
            codes,
            self.phrases.guesses(segment),
        )

        # Padding has zero log-odds, so each padded bit costs exactly one bit. Subtract that cost up front.
        bits = -8.0 * (block_counts * _ADAPTATION_BYTES - segment.sizes)
        bit_mask = np.tile(np.eye(8, dtype=np.float32), (len(ORDERS), 1))
        longest_first = np.argsort(-block_counts)
        for start in range(0, len(bits), _TEXTS_PER_BATCH):
            active = longest_first[start : start + _TEXTS_PER_BATCH]
            for step in range(block_counts[active[0]]):
                active = active[block_counts[active] > step]
                text_ids = segment.members[active]
                blocks = block_offsets[active] + step
                context_logits = context_table.take(event_codes[blocks], axis=0)
                phrase_logits = phrase_table.take(phrase_codes[blocks], axis=0)
                probs = _logistic(
                    context_logits @ (context_gains[text_ids] * bit_mask)
                    + phrase_logits * phrase_gains[text_ids]
                )
                # A product of eight probabilities cannot underflow a double and needs only one logarithm.
                bits[active] -= np.log2(
                    probs.reshape(len(active), 8, -1).prod(axis=1, dtype=float)
                ).sum(axis=1)
                errors = _ADAPTATION_RATE * (1 - probs)
                context_gains[text_ids] += (
                    context_logits.transpose(0, 2, 1) @ errors * bit_mask
                ).sum(axis=2, keepdims=True)
                phrase_gains[text_ids] += phrase_logits.reshape(
                    len(active), 1, -1
                ) @ errors.reshape(len(active), -1, 1)
        return bits

    def _votes(self, events: np.ndarray) -> np.ndarray:
        """Return the weighted log-odds of each event by order and bit, plus a final row of zeros for padding."""
        weighted = np.zeros((len(events) + 1, len(ORDERS), 8), np.float32)
        for start in range(0, len(events), _EVENTS_PER_BATCH):
            logits, gates = _predict(
                self.counts, events[start : start + _EVENTS_PER_BATCH]
            )
            weighted[start : start + len(gates)] = (
                logits * self.weights.T.take(gates, axis=1)
            ).transpose(1, 0, 2)
        return weighted.reshape(len(weighted), -1)


def _predict(
    counts: np.ndarray, events: np.ndarray, own_uses: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-odds by order, event and bit, and each bit's gate. Rare contexts back off to the next lower order."""
    indices = get_bit_count_indices(events, len(counts).bit_length() - 1)
    logits = np.empty(indices.shape, np.float32)
    p_same = p_other = np.float32(0.5)
    for i, order_indices in enumerate(indices):
        n_same = counts.take(order_indices) - np.float32(own_uses)
        n_other = counts.take(order_indices ^ 1)
        total = n_same + n_other
        p_same = (n_same + _BACK_OFF * p_same) / (total + _BACK_OFF)
        p_other = (n_other + _BACK_OFF * p_other) / (total + _BACK_OFF)
        logits[i] = np.log(p_same / p_other)
    confidence = sum(
        (total >= threshold).view(np.int8) for threshold in _CONFIDENCE_STEPS
    )
    return logits.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS), 8 * confidence + np.arange(8)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values.clip(-60, 60)))
