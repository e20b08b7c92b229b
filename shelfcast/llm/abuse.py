"""Dense feature extraction for toxicity classification, run locally within each task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    Texts,
    between,
    factorize,
    lookup_hashes,
    is_any,
    is_letter,
    mix64,
    sliding_uint64,
    find_runs,
)

# Common English insults, which are scored even when there is too little labelled data to learn them.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass fuck fucking garbage idiot idiots imbecile jerk
    loser losers moron morons pathetic scum scumbag shit stupid trash ugly useless vermin worthless
"""
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch tu toi ton vous votre tú usted ustedes"
# Leetspeak digits and symbols, and the letters they map to.
STAND_INS, STOOD_FOR = "013457@$!*", "oieastasiu"

STEM_BYTES = (4, 5, 6, 7, 8)
# Minimum evidence scores for a word to be a weak, moderate or strong toxicity signal.
EVIDENCE_TIERS = (3.0, 8.0, 20.0)
NEARBY_WORDS = 4

_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(STAND_INS.encode(), STOOD_FOR.encode()), np.uint8
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of words and stems, with a toxicity evidence score for each."""

    terms: np.ndarray
    evidence: np.ndarray


class NormalizedWords:
    """Lowercased words from a batch of texts, with leetspeak such as ``id1ot`` deobfuscated."""

    def __init__(self, column: pa.Array):
        self._written = Texts.of(column)
        lowercased = Texts.of(pc.utf8_lower(column))
        data = lowercased.data.copy()
        letter_mask = is_letter(lowercased.data)
        leet_positions = _find_leetspeak_positions(data, letter_mask)
        data[leet_positions], letter_mask[leet_positions] = (
            _DEOBFUSCATION_TABLE[data[leet_positions]],
            True,
        )
        self._disguises = np.diff(np.searchsorted(leet_positions, lowercased.offsets))

        self._words = words = Texts(data, lowercased.offsets).words(letter_mask)
        self._vocabulary, self._codes = factorize(words.hashes)
        word_indices = np.empty(len(self._vocabulary), int)
        word_indices[self._codes] = np.arange(len(self._codes))
        prefixes = sliding_uint64(data)[words.starts[word_indices]]
        lengths = words.lengths[word_indices]
        stems = [
            np.where(
                lengths >= size, mix64(prefixes << 64 - 8 * size), self._vocabulary
            )
            for size in STEM_BYTES
        ]
        self._terms = np.stack([self._vocabulary, *stems], axis=1)

    def terms_by_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of text indices and term hashes for each text's distinct words and stems."""
        terms, codes = factorize(self._terms.ravel())
        text_indices, word_codes = _distinct_pairs(self._words.owners, self._codes)
        text_indices, term_codes = _distinct_pairs(
            text_indices[:, None], codes.reshape(self._terms.shape)[word_codes]
        )
        return text_indices, terms[term_codes]

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Compute per-text features: lexicon densities, second-person proximity, capitals, punctuation, leetspeak."""
        words = self._words
        codes = self._codes
        raw_texts = self._written
        term_scores = np.append(lexicon.evidence, 0)[
            lookup_hashes(lexicon.terms, self._terms.ravel())
        ]
        word_scores = term_scores.reshape(self._terms.shape).max(axis=1)
        word_scores[self._among(INSULTS)] = EVIDENCE_TIERS[-1]
        hits = np.flatnonzero((word_scores >= EVIDENCE_TIERS[0])[codes])
        hit_scores = word_scores[codes[hits]]
        pronoun_positions = np.flatnonzero(self._among(SECOND_PERSON)[codes])

        def count_per_text(
            positions: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(words.owners[positions], weights, len(raw_texts))

        n_words = np.maximum(words.counts, 1)
        n_bytes = np.diff(raw_texts.offsets)
        features = []
        for tier_hits in (
            hits[hit_scores >= threshold] for threshold in EVIDENCE_TIERS
        ):
            text_indices, _ = _distinct_pairs(words.owners[tier_hits], codes[tier_hits])
            features += count_per_text(tier_hits) / n_words, np.bincount(
                text_indices, minlength=len(raw_texts)
            )
        total_score = count_per_text(
            hits, np.minimum(hit_scores, EVIDENCE_TIERS[-1]) ** 2
        )
        windows = (hits[:, None] + np.arange(-NEARBY_WORDS, NEARBY_WORDS + 1)).clip(
            0, len(codes) - 1
        )
        near_pronoun = (
            np.isin(windows, pronoun_positions)
            & (words.owners[windows] == words.owners[hits, None])
        ).any(axis=1)
        features += (
            total_score / n_words,
            total_score / np.sqrt(n_words),
            count_per_text(hits[near_pronoun]) / n_words,
            count_per_text(pronoun_positions) / n_words,
            raw_texts.count(between(raw_texts.data, "A", "Z")) / n_bytes,
            raw_texts.count(is_any(raw_texts.data, "!?")) / n_words,
            self._disguises / n_words,
        )
        return np.stack(features, axis=1)

    def _among(self, word_list: str) -> np.ndarray:
        return np.isin(self._vocabulary, Texts.of(pa.array([word_list])).words().hashes)


def _find_leetspeak_positions(data: np.ndarray, letter_mask: np.ndarray) -> np.ndarray:
    """Return the positions of leetspeak characters in runs of one or two with a letter on both sides."""
    positions = np.flatnonzero(is_any(data, STAND_INS))
    starts, lengths = find_runs(positions - np.arange(len(positions)))
    is_leetspeak = (
        (lengths <= 2)
        & letter_mask[positions[starts] - 1]
        & letter_mask[positions[starts] + lengths]
    )
    return positions[np.repeat(is_leetspeak, lengths)]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right, axis=None)
    pairs = pairs[find_runs(pairs)[0]]
    return pairs >> 32, pairs & 0xFFFFFFFF
