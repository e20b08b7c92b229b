"""Skew mitigation that keeps very frequent strings from being shuffled to a single task.

Sampling identifies hot anchors, whose windows are shuffled individually, and then the hot keys among those windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import Texts, lookup_hashes, mix64, find_runs
from shelfcast.llm.corpus import bottom_k, store
from shelfcast.llm.pieces import AnchorSplitter, Pieces
from shelfcast.llm.tasks import Columns, map_chunks
from shelfcast.sources.scratch import temporary

_SAMPLE_BYTES = 2048
_SAMPLE_ONE_IN = 128
_HOT_SAMPLE_COUNT = 32
_MAX_HOT_KEYS = 1 << 20
_PARTY_SIZE = 1 << 10


@dataclass(frozen=True)
class ShuffleEntries:
    """Parallel arrays with each shuffle entry's source piece index, bucket, document id and byte offset."""

    pieces: np.ndarray
    buckets: np.ndarray
    docs: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class HotKeys:
    """Broadcasts of the sorted hot anchor keys, and of the sorted hot window keys with their first sampled positions."""

    anchors: Broadcast
    windows: Broadcast

    def route(
        self, pieces: Pieces, keys: np.ndarray, ids: np.ndarray, buckets: int
    ) -> ShuffleEntries:
        """Assign buckets so that each window of a piece is co-located with an earlier occurrence, if one exists.

        Pieces are bucketed by key, except that identical single-window pieces form bounded groups that are salted
        across buckets. If the sample has an occurrence that precedes a group, it is copied to the group's bucket.
        Otherwise the group's earliest entry is also sent to the unsalted bucket, which is rare for hot windows.
        """
        docs = ids[pieces.owners]
        starts = pieces.starts
        bucket_ids = keys % np.uint64(buckets)
        singles = np.flatnonzero(pieces.windows == 0)
        singles = singles[np.lexsort((starts[singles], docs[singles], keys[singles]))]
        group_starts, group_sizes = find_runs(
            keys[singles], np.arange(len(singles)) // _PARTY_SIZE
        )
        heads = singles[group_starts]

        hot_keys, *sampled_pos = self.windows.value
        hot_idx = lookup_hashes(hot_keys, keys[heads])
        head_pos = np.stack([docs[heads], starts[heads]])
        first_pos = head_pos.copy()
        first_pos[:, hot_idx >= 0] = [
            column[hot_idx[hot_idx >= 0]] for column in sampled_pos
        ]
        has_prior = (first_pos[0] < head_pos[0]) | (first_pos[0] == head_pos[0]) & (
            first_pos[1] < head_pos[1]
        )

        salted_buckets = mix64(
            mix64(head_pos[0]) + head_pos[1].astype(np.uint64)
        ) % np.uint64(buckets)
        targets = np.where(
            has_prior | (group_sizes > 1), salted_buckets, bucket_ids[heads]
        )
        needs_copy = has_prior | (targets != bucket_ids[heads])
        copy_buckets = np.where(has_prior, targets, bucket_ids[heads])
        copy_pos = np.where(has_prior, first_pos, head_pos)
        bucket_ids[singles] = np.repeat(targets, group_sizes)
        return ShuffleEntries(
            np.append(np.arange(len(keys)), heads[needs_copy]),
            np.append(bucket_ids, copy_buckets[needs_copy]),
            np.append(docs, copy_pos[0, needs_copy]),
            np.append(starts, copy_pos[1, needs_copy]),
        )


def find_hot_keys(texts: DataFrame, splitter: AnchorSplitter) -> HotKeys:
    with temporary(_sample_segments(texts, splitter)) as sample:
        anchors, *_ = windows = _find_frequent_keys(
            sample, splitter, hot=np.zeros(0, np.uint64)
        )
        if len(anchors):
            windows = _find_frequent_keys(sample, splitter, anchors)
    return HotKeys(*map(texts.sparkSession.sparkContext.broadcast, (anchors, windows)))


def _sample_segments(texts: DataFrame, splitter: AnchorSplitter) -> DataFrame:
    """Sample text segments at a fixed stride, so that a long repetitive text is never missed."""
    content = F.col("text").cast("binary")
    offset = (F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_ONE_IN)) * _SAMPLE_BYTES).cast(
        "int"
    )
    segments = F.transform(
        F.sequence(offset, F.length(content), F.lit(_SAMPLE_BYTES * _SAMPLE_ONE_IN)),
        lambda start: F.struct(
            start, F.substring(content, start + 1, _SAMPLE_BYTES + splitter.window - 1)
        ),
    )
    return texts.where(offset < F.length(content)).select(
        "doc_id", F.inline(segments).alias("start", "text")
    )


def _find_frequent_keys(
    sample: DataFrame, splitter: AnchorSplitter, hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sample's most frequent piece keys, sorted, with the document id and offset of each first occurrence."""

    def extract_keys(chunk: pa.RecordBatch) -> Iterator[Columns]:
        docs = chunk["doc_id"].to_numpy()
        starts = chunk["start"].to_numpy()
        for pieces, keys in splitter.cut(Texts.of(chunk["text"]), hot):
            yield keys.view(np.int64), docs[pieces.owners], starts[
                pieces.owners
            ] + pieces.starts

    occurrences = map_chunks(sample, extract_keys, "key long, doc_id long, start long")
    counts = occurrences.groupBy("key").agg(
        F.count("*").alias("uses"), F.min(F.struct("doc_id", "start")).alias("first")
    )
    frequent = bottom_k(
        store(counts.where(F.col("uses") >= _HOT_SAMPLE_COUNT)),
        -F.col("uses"),
        _MAX_HOT_KEYS,
        "key",
    )
    keys, docs, starts = (
        column.to_numpy()
        for column in frequent.select("key", "first.*").toArrow().columns
    )
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], docs[order], starts[order]
