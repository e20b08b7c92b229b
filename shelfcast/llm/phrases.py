"""The language model's long-context predictor: continuations of the 24 bytes that precede a word.

There are nearly as many such contexts as words, so counting bits for all of them would cause too many hash collisions.
Instead, phrases are first counted over the whole corpus, and each table cell stores the most frequent one that hashes
to it. Phrases seen only once are ignored, which also prevents a training text from predicting itself.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import Texts, find_runs
from shelfcast.llm.contexts import CONTINUATION_BYTES, TextSegment, iter_segments
from shelfcast.llm.corpus import store
from shelfcast.llm.tasks import (
    Columns,
    get_bucket_count,
    map_chunks,
    map_groups,
    pack_buckets,
    unpack_column,
)

_STEPS_PER_NAT = 4
_MAX_STRENGTH = 24
_PHRASES_PER_BUCKET = 1 << 20
_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class PhraseTable:
    """Hash table of phrases and their continuation ``strengths``: log-odds in quarter nats, or 0 for an empty cell."""

    phrases: np.ndarray
    strengths: np.ndarray

    def guesses(self, segment: TextSegment) -> np.ndarray:
        """Return each byte's ``build_log_odds_table`` row index, from the latest continuation that matches so far."""
        starts, actual = segment.phrases(carried_over=True)
        cells = _get_cell_indices(actual, len(self.phrases).bit_length() - 1)
        diffs = self.phrases[cells] ^ actual
        hits = np.flatnonzero(diffs >> 32 == 0)
        starts = starts[hits]
        diffs = diffs[hits]
        strengths = self.strengths[cells[hits]].astype(np.uint64)
        row_indices = np.zeros(len(segment.data), np.uint16)
        for offset in reversed(range(CONTINUATION_BYTES)):
            is_match = diffs & (1 << 8 * offset) - 1 == 0
            row_indices[starts[is_match] + offset] = (
                strengths[is_match] << 8 | diffs[is_match] >> 8 * offset & 0xFF
            )
        return row_indices[segment.places]


def build_log_odds_table() -> np.ndarray:
    """Return log-odds for the eight observed bits, by strength and error mask. Bits after the first mismatch get 0."""
    error_prefixes = np.arange(256)[:, None] >> np.arange(7, -1, -1)
    signs = (error_prefixes == 0).astype(np.float32) - (error_prefixes == 1)
    return (
        np.arange(_MAX_STRENGTH + 1, dtype=np.float32)[:, None, None]
        / _STEPS_PER_NAT
        * signs
    ).reshape(-1, 8)


def learn_phrases(texts_df: DataFrame, table_bits: int, num_tokens: int) -> PhraseTable:
    """Build a table of ``2 ** table_bits`` cells from a non-null ``text`` column of about ``num_tokens`` tokens.

    Phrase counts are pre-aggregated before the shuffle. Each cell belongs to a single bucket, so only the final
    table entries are collected to the driver.
    """
    num_buckets = get_bucket_count(
        texts_df.sparkSession, num_tokens, _PHRASES_PER_BUCKET
    )

    def count_phrases(chunk: pa.RecordBatch) -> Iterator[Columns]:
        for segment in iter_segments(Texts.of(pc.ascii_lower(chunk["text"]))):
            phrases, counts = np.unique(segment.phrases()[1], return_counts=True)
            yield pack_buckets(
                _get_cell_indices(phrases, table_bits) * num_buckets >> table_bits,
                phrases,
                counts.astype(np.int32),
            )

    def reduce_bucket(bucket: pa.Table) -> Columns:
        return _select_top_phrases(
            unpack_column(bucket["phrases"], np.uint64),
            unpack_column(bucket["uses"], np.int32),
            table_bits,
        )

    bucketed_df = map_chunks(
        texts_df,
        count_phrases,
        "bucket long, phrases binary, uses binary",
        _CHUNK_BYTES,
    )
    top_phrases = store(
        map_groups(bucketed_df, ["bucket"], reduce_bucket, "phrase long, strength byte")
    ).toArrow()
    table = PhraseTable(
        np.zeros(1 << table_bits, np.uint64), np.zeros(1 << table_bits, np.uint8)
    )
    phrases = top_phrases["phrase"].to_numpy().view(np.uint64)
    cells = _get_cell_indices(phrases, table_bits)
    table.phrases[cells], table.strengths[cells] = (
        phrases,
        top_phrases["strength"].to_numpy(),
    )
    return table


def _select_top_phrases(
    phrases: np.ndarray, counts: np.ndarray, table_bits: int
) -> Columns:
    """Select each cell's most frequent phrase that repeats and dominates its context. Ties go to the smallest value."""
    order = np.argsort(phrases)
    starts, _ = find_runs(phrases[order])
    phrases = phrases[order[starts]]
    counts = np.add.reduceat(counts[order], starts, dtype=np.int64)
    starts, sizes = find_runs(phrases >> 32)
    other_counts = np.repeat(np.add.reduceat(counts, starts), sizes) - counts
    # Leave-one-out Krichevsky-Trofimov odds.
    strengths = np.rint(
        _STEPS_PER_NAT * np.log((counts - 0.5) / (other_counts + 0.5))
    ).clip(0, _MAX_STRENGTH)
    candidates = np.flatnonzero(strengths)
    candidates = candidates[
        np.lexsort(
            (-counts[candidates], _get_cell_indices(phrases[candidates], table_bits))
        )
    ]
    selected = candidates[
        find_runs(_get_cell_indices(phrases[candidates], table_bits))[0]
    ]
    return phrases[selected].view(np.int64), strengths[selected].astype(np.int8)


def _get_cell_indices(phrases: np.ndarray, table_bits: int) -> np.ndarray:
    return (phrases >> 64 - table_bits).view(np.int64)
