"""Detect benchmark items in training documents, including edited or reworded copies.

Rare words and word pairs (``seeds``) are the join keys between passages and items, and a word-level Smith-Waterman
alignment verifies each candidate. The documents are scanned three times, regardless of benchmark size: to count words,
to find seed hits, and to fetch the few candidate texts. Only two tables are broadcast, both of bounded size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import Words, counts_to_offsets, concat_ranges, find_runs
from shelfcast.llm.corpus import store, exclude_ids
from shelfcast.llm.seeds import (
    COUNT_CELLS,
    GAP,
    MATCH,
    MISMATCH,
    all_seed_keys,
    choose_seeds,
    get_word_count_indices,
    tokenize_words,
)
from shelfcast.llm.tasks import (
    Columns,
    broadcasting,
    fold_chunks,
    map_chunks,
    valid_text,
)
from shelfcast.operators.frames import spread
from shelfcast.operators.keys import lookup_join, build_membership_filter

_CHANCE_WORDS = 8
_COUNT_SLICES = 64
_MOST_FILTER_WORDS = 1 << 22
# Each seed sets four bits in one Bloom filter word. The bit positions are read from these offsets in the seed key.
_FILTER_FIELDS = (40, 46, 52, 58)
_BLOCK_WORDS = 32
_ITEMS_AT_ONCE = 2048


class _Threshold(NamedTuple):
    min_similarity: float
    excerpt_words: int

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum alignment score required to match items with the given word counts."""
        required_words = np.minimum(self.min_similarity * sizes, self.excerpt_words)
        return MATCH * np.maximum(required_words, np.minimum(sizes, _CHANCE_WORDS))

    def reach(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum alignment span, in words, before gap penalties push the score below the minimum."""
        return sizes + ((MATCH * sizes - self.needed(sizes)).clip(0) // -GAP).astype(
            np.int64
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    excerpt_words: int = 20,
) -> DataFrame:
    """Return the best match of each item in each document containing it, equivalent to an all-pairs alignment.

    Returns ``doc_id``, ``item_id``, ``similarity``, and the zero-based ``first_word`` and exclusive ``end_word`` of
    the match. Words are case-insensitive runs of letters and digits, or single characters in scripts without spaces.
    ``similarity`` is the alignment score divided by that of an exact copy: 0.5 allows a third of the words to differ.
    An alignment must also score at least as much as eight matching words, so shorter items only match in full. Even
    a single-word item can match, so exclude bare answers from the benchmark. An alignment that scores as much as
    ``excerpt_words`` matching words is accepted regardless of similarity, so excerpts of long items are detected.

    Null and empty texts never match, and long texts are searched in full. Rows with the same id, including
    null, share one result per item, and ties go to the earliest match. Other columns are ignored, and no rows
    are returned if either input is empty.
    """
    threshold = _Threshold(min_similarity, excerpt_words)
    texts = docs.select(F.col("doc_id").cast("long"), valid_text().alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.md5("text")))
    distinct_items = benchmark.select("item_id", valid_text().alias("text")).distinct()
    items = store(distinct_items.withColumn("item", F.monotonically_increasing_id()))
    seeds = _build_seeds(items, _compute_word_frequencies(texts), threshold)
    hits = _find_seed_hits(texts, seeds)
    # Deduplicate by digest so each text is joined and aligned once, then join the document ids back.
    matches = _align_candidates(
        texts,
        _find_candidate_pairs(hits.drop("doc_id").distinct(), seeds),
        items,
        threshold,
    )
    doc_digests = hits.select("doc_id", "digest").distinct()
    doc_matches = lookup_join(doc_digests, matches, "digest", ["doc_id"]).where(
        F.col("similarity").isNotNull()
    )
    sort_key = F.struct(-F.col("similarity"), "first_word", "end_word", "similarity")
    best_matches = doc_matches.groupBy("doc_id", "item_id").agg(
        F.min(sort_key).alias("best")
    )
    return best_matches.select(
        "doc_id", "item_id", "best.similarity", "best.first_word", "best.end_word"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    Rows with the same id, including null, are kept or dropped together.
    """
    return exclude_ids(docs, find_contamination(docs, benchmark, min_similarity))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment score and the start and end of its earliest occurrence in ``passage``.

    Each DP cell packs its score into the high digits and its start into the low digits. Gaps along the passage are
    computed as a running maximum, so each row takes a few vectorized operations and only one row is kept.
    """
    base = len(passage) + 1
    positions = np.arange(base)
    initial_row = positions[::-1]
    gap_penalties = GAP * base * positions
    row, best = initial_row, initial_row.copy()
    for word in item:
        scores = np.maximum(initial_row, row + GAP * base)
        np.maximum(
            scores[1:],
            row[:-1] + np.where(passage == word, MATCH * base, MISMATCH * base),
            out=scores[1:],
        )
        row = np.maximum.accumulate(scores - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int(best.argmax())
    score, offset_from_end = divmod(int(best[end]), base)
    return score, len(passage) - offset_from_end, end


def _compute_word_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the relative word frequency of each hash bucket, summing per-task count tables slice by slice."""

    def count_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = np.zeros(COUNT_CELLS, np.int64)
        for chunk in chunks:
            np.add.at(table, get_word_count_indices(tokenize_words(chunk["text"])), 1)
        yield np.arange(_COUNT_SLICES), [
            part.tobytes() for part in np.split(table.astype(np.float32), _COUNT_SLICES)
        ]

    def merge_counts(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = {}
        for row in (row for chunk in chunks for row in chunk.to_pylist()):
            sums[row["slice"]] = sums.get(row["slice"], 0) + np.frombuffer(
                row["counts"], np.float32
            ).astype(float)
        yield list(sums), [part.tobytes() for part in sums.values()]

    partial_counts = spread(
        fold_chunks(texts.select("text"), count_words, "slice long, counts binary"),
        "slice",
    )
    counts = np.ones((_COUNT_SLICES, COUNT_CELLS // _COUNT_SLICES))
    for row in fold_chunks(
        partial_counts, merge_counts, "slice long, counts binary"
    ).collect():
        counts[row.slice] += np.frombuffer(row.counts)
    return (counts / counts.sum()).ravel().astype(np.float32)


def _build_seeds(
    items: DataFrame, word_freqs: np.ndarray, threshold: _Threshold
) -> DataFrame:
    with broadcasting(items.sparkSession, word_freqs) as freqs_bc:

        def select_seeds(chunk: pa.RecordBatch) -> Iterator[Columns]:
            words = tokenize_words(chunk["text"])
            row_ids, keys, weights, min_weights = choose_seeds(
                words, threshold.needed(words.counts), freqs_bc.value
            )
            span_blocks = -(-threshold.reach(words.counts) // _BLOCK_WORDS)
            yield keys.view(np.int64), chunk["item"].take(
                row_ids
            ), weights, min_weights, span_blocks[row_ids]

        return store(
            map_chunks(
                items,
                select_seeds,
                "seed long, item long, weight long, shortfall double, blocks long",
            )
        )


def _find_seed_hits(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each distinct ``seed`` in each ``block`` of a text, including a few Bloom filter false positives."""
    size = min(1 << seeds.count().bit_length(), _MOST_FILTER_WORDS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _FILTER_FIELDS
    )
    bitmasks = (
        seeds.groupBy(F.col("seed").bitwiseAND(size - 1))
        .agg(F.bit_or(F.expr(mask)))
        .toArrow()
    )
    bloom_filter = np.zeros(size, np.uint64)
    bloom_filter[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy().view(np.uint64)
    with broadcasting(texts.sparkSession, bloom_filter) as bloom_bc:

        def probe_filter(chunk: pa.RecordBatch) -> Iterator[Columns]:
            words = tokenize_words(chunk["text"])
            positions, keys = all_seed_keys(words)
            for shift in _FILTER_FIELDS:
                passed = np.flatnonzero(
                    bloom_bc.value[keys.view(np.int64) & size - 1]
                    >> (keys >> shift & 63)
                    & 1
                    != 0
                )
                positions, keys = positions[passed], keys[passed]
            row_ids = words.owners[positions]
            hits = np.stack(
                [
                    keys.view(np.int64),
                    (positions - words.offsets[row_ids]) // _BLOCK_WORDS,
                    row_ids,
                ]
            )
            hits = hits[:, np.lexsort(hits)]
            keys, blocks, row_ids = hits[:, find_runs(*hits)[0]]
            yield chunk["doc_id"].take(row_ids), chunk["digest"].take(
                row_ids
            ), blocks, keys

        return store(
            map_chunks(
                texts, probe_filter, "doc_id long, digest binary, block long, seed long"
            )
        )


def _find_candidate_pairs(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the text-item pairs whose shared ``seeds`` have a total weight of at least ``shortfall`` in one passage.

    Texts are split into buckets as long as the item's maximum alignment span, so any alignment fits in two
    adjacent buckets.
    """
    matched_seeds = lookup_join(hits, seeds, "seed", ["digest"]).where(
        F.col("item").isNotNull()
    )
    passage_window = (
        Window.partitionBy("digest", "item")
        .orderBy(F.expr("block div blocks"))
        .rangeBetween(0, 1)
    )
    flagged = matched_seeds.withColumn(
        "is_enough", F.sum("weight").over(passage_window) >= F.col("shortfall")
    )
    pairs = flagged.groupBy("digest", "item").agg(
        F.collect_set("seed").alias("seeds"), F.bool_or("is_enough").alias("is_enough")
    )
    return store(pairs.where("is_enough").drop("is_enough"))


def _align_candidates(
    texts: DataFrame, candidates: DataFrame, items: DataFrame, threshold: _Threshold
) -> DataFrame:
    """Align the candidate pairs. Each text is replicated once per ``_ITEMS_AT_ONCE`` candidate items."""
    batch_counts = store(
        candidates.groupBy("digest").agg(
            F.ceil(F.count("*") / _ITEMS_AT_ONCE).alias("parts")
        )
    )
    batches = (
        lookup_join(candidates.join(batch_counts, "digest"), items, "item", ["digest"])
        .groupBy("digest", F.pmod(F.xxhash64("item"), "parts"))
        .agg(F.collect_list(F.struct("item_id", "text", "seeds")).alias("items"))
        .select("digest", "items")
    )
    candidate_texts = (
        texts.where(build_membership_filter(batch_counts.select("digest")))
        .select("digest", "text")
        .distinct()
    )

    def align_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        flat_items, matches = chunk["items"].flatten(), []
        words = tokenize_words(chunk["text"])
        item_words = tokenize_words(flat_items.field("text"))
        row_ids = chunk["items"].value_parent_indices().to_numpy()
        min_scores = threshold.needed(item_words.counts)
        max_spans = threshold.reach(item_words.counts)
        for pair_id, positions in enumerate(
            _find_seed_positions(words, row_ids, flat_items.field("seeds"))
        ):
            text = _get_word_hashes(words, row_ids[pair_id])
            item = _get_word_hashes(item_words, pair_id)
            for low, high in _find_candidate_passages(
                text, item, positions, min_scores[pair_id], max_spans[pair_id]
            ):
                score, start, end = align(item, text[low:high])
                if score >= min_scores[pair_id]:
                    matches.append(
                        (pair_id, score / (MATCH * len(item)), low + start, low + end)
                    )
        if matches:
            pair_ids, *match_columns = map(np.array, zip(*matches))
            yield chunk["digest"].take(row_ids[pair_ids]), flat_items.field(
                "item_id"
            ).take(pair_ids), *match_columns

    item_id_type = dict(items.dtypes)["item_id"]
    schema = f"digest binary, item_id {item_id_type}, similarity double, first_word long, end_word long"
    return store(
        map_chunks(
            candidate_texts.join(batches.hint("merge"), "digest"), align_chunk, schema
        )
    )


def _get_word_hashes(words: Words, row_id: int) -> np.ndarray:
    return words.hashes[words.offsets[row_id] : words.offsets[row_id + 1]]


def _find_seed_positions(
    words: Words, row_ids: np.ndarray, seeds: pa.ListArray
) -> Iterator[np.ndarray]:
    """For each seed list, yield the sorted word positions where its seeds end in the corresponding text."""
    positions, keys = all_seed_keys(words)
    keys = keys.view(np.int64) ^ words.owners[positions]
    order = np.argsort(keys)
    positions, keys = positions[order], keys[order]
    for row_id, seed_list in zip(row_ids, seeds):
        low, high = (
            np.searchsorted(keys, seed_list.values.to_numpy() ^ row_id, side)
            for side in ("left", "right")
        )
        yield np.sort(positions[concat_ranges(low, high - low)]) - words.offsets[row_id]


def _find_candidate_passages(
    text: np.ndarray,
    item: np.ndarray,
    positions: np.ndarray,
    min_score: float,
    max_span: int,
) -> Iterator[tuple]:
    """Yield the ranges within ``max_span`` of a seed that could reach ``min_score`` if word order were ignored."""
    lows = np.maximum(positions + 1 - max_span, 0)
    highs = positions + max_span
    starts, counts = find_runs(np.cumsum(lows >= np.roll(highs, 1)))
    for low, high in zip(lows[starts], highs[starts + counts - 1]):
        prefix_sums = counts_to_offsets(
            np.where(np.isin(text[low:high], item), MATCH, max(MISMATCH, GAP))
        )
        if (prefix_sums - np.minimum.accumulate(prefix_sums)).max() >= min_score:
            yield low, high
