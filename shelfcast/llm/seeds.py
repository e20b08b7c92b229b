"""Select alignment seeds for each benchmark item: the rarest words and word pairs sufficient to detect any copy.

A *pair* is two words separated by at most one word, in both the item and the copy. A seed's *weight* is the maximum
score an alignment gains by matching the seed instead of skipping it. Subtracting these weights gives an upper *bound*
on the item's alignment score against any text. Seeds are added rarest first until the bound drops below the minimum
score for a copy. A text can then be a copy only if it contains seeds whose weights cover that shortfall.

This guarantee holds for any choice of seeds. Word counts only determine which seeds are cheap to search for, so a
leaked item is still detected even if it is copied often enough to skew the counts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import GOLDEN_RATIO_64, Texts, Words, between, is_letter

MATCH, MISMATCH, GAP = 2, -1, -1
COUNT_CELLS = 1 << 20

# Scripts written without spaces, and the Unicode ranges for their punctuation.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_WIDE_PUNCTUATION = (
    r"[\x{3000}-\x{303F}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF5B}-\x{FF65}]"
)

# Indexed by the distance between a seed's words. Skipping a word turns a match into a gap. Skipping a pair takes two
# gaps between its words, and a pair at distance 2 already pays for one of them.
_WEIGHTS = (MATCH - GAP, -2 * GAP, -GAP)
# Require a shortfall of this fraction of the minimum score, so a single chance hit does not trigger an alignment.
_SHORTFALL_SHARE = 1 / 6
# Words that co-occur in an item also co-occur in other texts far more often than by chance.
_PAIR_AFFINITY = 20
_LEVELS = 64


def tokenize_words(column: pa.Array) -> Words:
    """Split text into lowercase alphanumeric tokens. In scripts without spaces, each character is a token."""
    lowercased = pc.utf8_lower(column)
    texts = Texts.of(lowercased)
    if ((texts.data >= 0xE0) & (texts.data != 0xE2)).any():
        normalized = pc.replace_substring_regex(lowercased, _WIDE_PUNCTUATION, " ")
        texts = Texts.of(pc.replace_substring_regex(normalized, _UNSPACED, r" \0 "))
    return texts.words(is_letter(texts.data) | between(texts.data, "0", "9"))


def get_word_count_indices(words: Words) -> np.ndarray:
    """Return each word's slot in a hashed count table of size ``COUNT_CELLS``."""
    return (words.hashes % COUNT_CELLS).view(np.int64)


def seed_keys_at_distance(words: Words, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the last word's index and the key of each word (distance 0) or pair ``distance`` apart within a text."""
    if not distance:
        return np.arange(len(words.hashes)), words.hashes
    same_text = words.owners[:-distance] == words.owners[distance:]
    return (
        np.flatnonzero(same_text) + distance,
        (words.hashes[:-distance] * GOLDEN_RATIO_64 + words.hashes[distance:])[
            same_text
        ],
    )


def all_seed_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    positions, keys = zip(
        *[seed_keys_at_distance(words, distance) for distance in range(len(_WEIGHTS))]
    )
    return np.concatenate(positions), np.concatenate(keys)


def choose_seeds(
    items: Words, min_scores: np.ndarray, slot_freqs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each seed's item, key, weight and item shortfall, given the relative frequency of each count slot."""
    word_freqs = slot_freqs[get_word_count_indices(items)].astype(float)
    levels = np.full((len(_WEIGHTS), len(word_freqs)), _LEVELS)
    for distance in range(len(_WEIGHTS)):
        positions, _ = seed_keys_at_distance(items, distance)
        first_freqs = word_freqs[positions - distance]
        last_freqs = word_freqs[positions]
        seed_freqs = (
            np.minimum(first_freqs, last_freqs)
            * np.minimum(_PAIR_AFFINITY * np.maximum(first_freqs, last_freqs), 1)
            if distance
            else last_freqs
        )
        levels[distance, positions] = (_LEVELS - 1 + np.log2(seed_freqs)).clip(0)

    shortfalls = min_scores[:, None] - _compute_score_bounds(items, levels)
    cutoff_levels = (shortfalls >= _SHORTFALL_SHARE * min_scores[:, None]).argmax(
        axis=1
    )
    parts = []
    for distance, weight in enumerate(_WEIGHTS):
        positions, keys = seed_keys_at_distance(items, distance)
        is_seed = levels[distance, positions] <= cutoff_levels[items.owners[positions]]
        parts.append(
            (
                items.owners[positions[is_seed]],
                keys[is_seed],
                np.full(is_seed.sum(), weight),
            )
        )
    item_indices, keys, weights = map(np.concatenate, zip(*parts))
    return (
        item_indices,
        keys,
        weights,
        shortfalls[item_indices, cutoff_levels[item_indices]],
    )


def _compute_score_bounds(items: Words, levels: np.ndarray) -> np.ndarray:
    """Compute the best alignment score per item and level, net of the weights of matched seeds up to that level."""
    order = np.argsort(-items.counts)
    starts = items.offsets[order]
    steps = np.arange(items.counts.max(initial=0))
    bounds = np.zeros((len(order), _LEVELS), np.int32)
    # Best scores of alignments ending one, two, and three or more words back, including gap penalties up to this word.
    best_prev1 = best_prev2 = best_earlier = bounds.copy()
    for step, n_active in zip(steps, np.searchsorted(-items.counts[order], -steps)):
        is_seed = levels[:, starts[:n_active] + step, None] <= np.arange(_LEVELS)
        penalties = [weight * seed_mask for weight, seed_mask in zip(_WEIGHTS, is_seed)]
        prefix_scores = np.maximum(
            np.maximum(
                best_prev1[:n_active] - penalties[1],
                best_prev2[:n_active] - penalties[2],
            ),
            best_earlier[:n_active].clip(0),
        )
        best_prev1, best_prev2, best_earlier = (
            prefix_scores + MATCH - penalties[0],
            best_prev1[:n_active] + GAP,
            np.maximum(best_prev2[:n_active], best_earlier[:n_active]) + GAP,
        )
        np.maximum(bounds[:n_active], best_prev1, out=bounds[:n_active])
    return bounds[np.argsort(order)]
