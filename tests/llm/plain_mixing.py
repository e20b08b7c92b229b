"""Pure-Python reference for the bit-level context-mixing language model, sharing no code with the library."""

import math
from collections import Counter, defaultdict

END = b"\xff"
BREAKS = b" \t\n\v\f\r\xff"
LEAD = 24


def splitmix64_finalize(value):
    """Apply the SplitMix64 finaliser."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def number(data):
    return int.from_bytes(data, "little")


def byte_contexts(text):
    """Return the preceding bytes and the four-byte lookahead at each position, including the end marker."""
    data = END * LEAD + (text or "").encode().lower() + END * 4
    return [
        (data[pos - LEAD : pos], data[pos : pos + 4])
        for pos in range(LEAD, len(data) - 3)
    ]


def phrase_context(history):
    value = 0
    for start in (0, 8, 16):
        value = splitmix64_finalize(
            (value + number(history[start : start + 8])) % 2**64
        )
    return value >> 32


class ReferenceModel:
    def __init__(self, texts, table_bits, phrase_bits):
        self.table_bits = table_bits
        self.counts = Counter()
        ngram_counts = Counter()
        continuations = defaultdict(Counter)
        for history, lookahead in (
            position for text in texts for position in byte_contexts(text)
        ):
            ngram_counts[history[-4:], lookahead[0]] += 1
            if history[-1] in BREAKS:
                continuations[phrase_context(history)][lookahead] += 1
        for (history, byte), count in ngram_counts.items():
            for slot in self.slots(history):
                for bit in range(8):
                    self.counts[slot ^ (256 + byte) >> 7 - bit] += count

        candidates_by_slot = defaultdict(list)
        for context, continuation_counts in continuations.items():
            for continuation, count in continuation_counts.items():
                quantized_logit = round(
                    4
                    * math.log(
                        (count - 0.5) / (continuation_counts.total() - count + 0.5)
                    )
                )
                if quantized_logit > 0:
                    candidates_by_slot[context >> 32 - phrase_bits].append(
                        (-count, context, continuation, min(quantized_logit / 4, 6))
                    )
        self.phrases = {
            context: prediction
            for _, context, *prediction in map(min, candidates_by_slot.values())
        }

    def slots(self, history):
        return [
            splitmix64_finalize(number(history[-order:]) + (order << 56))
            >> 64 - self.table_bits
            for order in (1, 2, 3, 4)
        ]

    def votes(self, history, byte, bit, weights):
        probability, logits = 0.5, []
        for slot in self.slots(history):
            index = slot ^ (256 + byte) >> 7 - bit
            context_count = self.counts[index] + self.counts[index ^ 1]
            probability = (self.counts[index] + 1.5 * probability) / (
                context_count + 1.5
            )
            logits.append(
                max(-16, min(16, math.log(probability / max(1 - probability, 1e-30))))
            )
        weight_set = (
            8 * sum(context_count >= threshold for threshold in (1, 4, 32, 512)) + bit
        )
        return [
            logit * float(weight) for logit, weight in zip(logits, weights[weight_set])
        ]

    def guess(self, contexts, pos, bit):
        for offset in range(min(pos, 3) + 1):
            history, lookahead = contexts[pos - offset]
            if history[-1] in BREAKS and (
                prediction := self.phrases.get(phrase_context(history))
            ):
                continuation, logit = prediction
                if continuation[:offset] == lookahead[:offset]:
                    expected = f"{continuation[offset]:08b}"
                    actual = f"{lookahead[offset]:08b}"
                    return (expected[:bit] == actual[:bit]) * (
                        logit if expected[bit] == actual[bit] else -logit
                    )
        return 0

    def bits(self, text, weights, rate=0.002):
        contexts, weight_deltas, pending_deltas, total_bits = (
            byte_contexts(text),
            Counter(),
            Counter(),
            0,
        )
        for pos, (history, lookahead) in enumerate(contexts):
            if pos % 256 == 0:
                weight_deltas = pending_deltas.copy()
            for bit in range(8):
                logits = {
                    (bit, index): logit
                    for index, logit in enumerate(
                        self.votes(history, lookahead[0], bit, weights)
                    )
                }
                logits["phrase"] = self.guess(contexts, pos, bit)
                probability = 1 / (
                    1
                    + math.exp(
                        -sum(
                            logit * (1 + weight_deltas[key])
                            for key, logit in logits.items()
                        )
                    )
                )
                total_bits -= math.log2(probability)
                pending_deltas.update(
                    {
                        key: rate * (1 - probability) * logit
                        for key, logit in logits.items()
                    }
                )
        return total_bits
