"""The document-shingle incidence matrix, pruned to the entries that can contribute to an overlap.

Shingles that occur in only one document are dropped. Shingles that occur in exactly the same documents are
merged into one weighted column, so a pair of near-duplicates shares one entry instead of hundreds. Shingles and
document sets are identified by their hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import GOLDEN_RATIO_64, Texts, lookup_hashes, mix64, find_runs
from shelfcast.llm.corpus import bottom_k, store
from shelfcast.llm.tasks import (
    Columns,
    add_columns,
    get_bucket_count,
    map_chunks,
    map_groups,
    pack_buckets,
    unpack_column,
)

_ENTRIES_PER_BUCKET = 1 << 19
_CHUNK_BYTES = 2 << 20

# Shingles that recur in a sample of the documents are treated as hot keys. This only affects partitioning.
_SAMPLE_ONE_IN = 128
_HOT_SAMPLE_COUNT = 4
_MAX_HOT_SHINGLES = 1 << 18

_SIGNATURE_BITS = 55


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles. A shorter text is a single shingle."""
    words = Texts.of(pc.ascii_lower(column)).words()
    starts, hashes = words.grams(size)
    sets = np.split(hashes, np.searchsorted(starts, words.offsets[1:-1]))
    for index in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        word_hashes = words.hashes[words.offsets[index] : words.offsets[index + 1]]
        sets[index] = mix64(
            word_hashes + GOLDEN_RATIO_64 * np.arange(len(word_hashes), dtype=np.uint64)
        ).sum(keepdims=True)
    for index, shingles in enumerate(sets):
        shingles.sort()
        if (shingles[1:] == shingles[:-1]).any():
            sets[index] = shingles[find_runs(shingles)[0]]
    return sets


def summarize_shingle_sets(texts: DataFrame, size: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and a 128-bit ``digest`` of each shingle set (null if the set is empty)."""

    def summarize(column: pa.Array) -> Columns:
        sets = shingle_sets(column, size)
        return [len(hashes) for hashes in sets], [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
        ]

    return add_columns(
        texts, F.col("text"), summarize, "n_shingles long, digest binary"
    ).drop("text")


def build_incidence_entries(
    texts: DataFrame, size: int, total_shingles: int
) -> DataFrame:
    """Return the matrix entries ``doc_id, column, weight`` and ``first_doc``, a low-id document containing the column.

    Columns with a lower document frequency sort first. Entries are bucketed by shingle, except for hot shingles:
    these are already known to be shared and need no co-location, so they are bucketed by document.
    """
    spark = texts.sparkSession
    hot = spark.sparkContext.broadcast(_find_hot_shingles(texts, size))
    num_buckets = get_bucket_count(spark, total_shingles, _ENTRIES_PER_BUCKET)

    def assign_buckets(chunk: pa.RecordBatch) -> Iterator[Columns]:
        shingles, docs = _entries(chunk, size)
        keys = np.where(
            lookup_hashes(hot.value[0], shingles) < 0, shingles, mix64(docs)
        )
        yield pack_buckets(keys % np.uint64(num_buckets), shingles, docs)

    def merge_bucket(bucket: pa.Table) -> Columns:
        return _merge_columns(
            unpack_column(bucket["shingles"], np.uint64),
            unpack_column(bucket["docs"], np.int64),
            *hot.value
        )

    bucketed = map_chunks(
        texts, assign_buckets, "bucket long, shingles binary, docs binary", _CHUNK_BYTES
    )
    partials = map_groups(
        bucketed,
        ["bucket"],
        merge_bucket,
        "doc_id long, column long, first_doc long, weight long",
    )
    return partials.groupBy("doc_id", "column").agg(
        F.min("first_doc").alias("first_doc"), F.sum("weight").alias("weight")
    )


def _entries(chunk: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    sets = shingle_sets(chunk["text"], size)
    return np.concatenate(sets), np.repeat(
        chunk["doc_id"].to_numpy(), [len(hashes) for hashes in sets]
    )


def _find_hot_shingles(
    texts: DataFrame, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hot shingles, each with its estimated document frequency and smallest sampled document id."""

    def extract_shingles(chunk: pa.RecordBatch) -> Iterator[Columns]:
        shingles, docs = _entries(chunk, size)
        yield shingles.view(np.int64), docs

    sample = map_chunks(
        texts.where(F.xxhash64("doc_id") % _SAMPLE_ONE_IN == 0),
        extract_shingles,
        "shingle long, doc_id long",
    )
    counts = sample.groupBy("shingle").agg(F.count("*").alias("docs"), F.min("doc_id"))
    hot = bottom_k(
        store(counts.where(F.col("docs") >= _HOT_SAMPLE_COUNT)),
        -F.col("docs"),
        _MAX_HOT_SHINGLES,
        "shingle",
    )
    shingles, doc_freqs, first_docs = (
        column.to_numpy() for column in hot.toArrow().columns
    )
    order = np.argsort(shingles.view(np.uint64))
    return (
        shingles.view(np.uint64)[order],
        doc_freqs[order] * _SAMPLE_ONE_IN,
        first_docs[order],
    )


def _merge_columns(
    shingles: np.ndarray,
    docs: np.ndarray,
    hot: np.ndarray,
    hot_doc_freqs: np.ndarray,
    hot_first_docs: np.ndarray,
) -> Columns:
    order = np.argsort(shingles)
    shingles, docs = shingles[order], docs[order]
    starts, sizes = find_runs(shingles)
    hot_idx = lookup_hashes(hot, shingles[starts])
    is_shared = (sizes > 1) | (hot_idx >= 0)
    docs = docs[np.repeat(is_shared, sizes)]
    sizes = sizes[is_shared]
    hot_idx = hot_idx[is_shared]

    starts = np.cumsum(sizes) - sizes
    signatures = np.add.reduceat(mix64(mix64(docs) + GOLDEN_RATIO_64), starts)
    first_docs = np.minimum.reduceat(docs, starts)
    doc_freqs, is_hot = sizes.copy(), hot_idx >= 0
    for values, hot_values in (
        (signatures, hot),
        (doc_freqs, hot_doc_freqs),
        (first_docs, hot_first_docs),
    ):
        values[is_hot] = hot_values[hot_idx[is_hot]]
    log_freqs = (4 * np.log2(doc_freqs)).astype(np.int64)
    columns = log_freqs << _SIGNATURE_BITS | (
        signatures >> 64 - _SIGNATURE_BITS
    ).astype(np.int64)

    columns = np.repeat(columns, sizes)
    first_docs = np.repeat(first_docs, sizes)
    order = np.lexsort((columns, docs))
    starts, weights = find_runs(docs[order], columns[order])
    unique_idx = order[starts]
    return docs[unique_idx], columns[unique_idx], first_docs[unique_idx], weights
