"""Exact substring deduplication with suffix arrays.

A corpus-wide suffix array does not fit in one task, so it is partitioned by content. Texts are split into pieces
such that equal substrings share a key. A first, key-only shuffle filters out pieces whose key is unique. Each
bucket of the remaining pieces then gets its own suffix array, which compares the actual bytes.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    Texts,
    hash_spans,
    to_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    is_duplicated,
    find_runs,
    slice_by_size,
)
from shelfcast.llm.corpus import get_texts_by_id, store, with_canonical_id, exclude_ids
from shelfcast.llm.hot_strings import HotKeys, find_hot_keys
from shelfcast.llm.pieces import BLOCK_BYTES, PIECES_PER_BATCH, AnchorSplitter, Pieces
from shelfcast.llm.suffixes import Repeats, find_maximal_repeats
from shelfcast.llm.tasks import (
    Columns,
    get_bucket_count,
    map_chunks,
    map_groups,
    pack_buckets,
    unpack_column,
    valid_text,
)
from shelfcast.operators.frames import spread
from shelfcast.operators.keys import salted_lookup

# Builds result columns from the repeats in a set of pieces, the piece bytes, and each suffix's document and position.
RepeatReporter = Callable[
    [Repeats, np.ndarray, np.ndarray, np.ndarray], Iterator[Columns]
]

_KEYS_PER_BUCKET = 1 << 19
_PIECES_PER_BUCKET = 1 << 15
_PIECES_PER_ARRAY = 1 << 12
_SPANS_PER_BATCH = 1 << 17
_NO_BYTE = -1


def find_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Find all occurrences of maximal repeats of at least ``min_bytes``, as ``repeat_id, doc_id, start, length``.

    A repeat is maximal if extending it in either direction loses an occurrence. Each is reported at full length,
    with its content hash as the id. Offsets and lengths are in bytes. Repeats may nest and overlap, so the row
    count for a periodic text is quadratic in its length. Nulls and duplicate ids are handled as in ``remove_repeats``.
    """
    texts = _prepare_texts(docs)
    schema = "repeat_id long, doc_id long, start long, length long"
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The scan returns fragments: repeats that are maximal within pieces. Full repeats start and end on their boundaries.
    fragments = _scan(
        texts, texts, total_bytes, AnchorSplitter(min_bytes), _all_occurrences, schema
    )
    spans = store(
        _build_candidate_spans(
            texts, _find_repeat_boundaries(texts, fragments, min_bytes), min_bytes
        )
    )
    maximal_flags = spans.groupBy("repeat_id").agg(
        (_varies_within_group("before") & _varies_within_group("after")).alias(
            "maximal"
        )
    )
    flagged_spans = salted_lookup(
        spans, maximal_flags.where("maximal"), "repeat_id", ["doc_id", "start"]
    )
    return flagged_spans.where("maximal").select(
        "repeat_id", "doc_id", "start", "length"
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also starts earlier in its document or in one with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` ranges (``start`` and exclusive ``end``) and the ``kept`` bytes,
    which may split a multi-byte character. Substrings are matched against the original input, may overlap, and never
    span documents. Null text is treated as empty, and long texts are searched in full. Rows with a null ``doc_id``
    are dropped, and rows sharing an id are deduplicated by keeping the greatest text. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = _prepare_texts(docs)
    n_bytes = F.octet_length("text").cast("long")
    digests = texts.where(n_bytes >= min_bytes).select(
        "doc_id", n_bytes, F.unhex(F.sha2("text", 256))
    )
    sizes = store(with_canonical_id(store(digests.toDF("doc_id", "n_bytes", "digest"))))
    # An exact duplicate of an earlier document is removed entirely and has no first occurrences, so skip searching it.
    duplicate_docs = sizes.where("doc_id != first_copy").selectExpr(
        "doc_id", "0L AS start", "n_bytes AS end"
    )
    total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0

    partitioned_texts = spread(texts, "doc_id")
    schema = "doc_id long, start long, end long"
    duplicate_spans = _scan(
        exclude_ids(texts, duplicate_docs),
        partitioned_texts,
        total_bytes,
        AnchorSplitter(min_bytes),
        _later_occurrences,
        schema,
    )
    spans = (
        duplicate_spans.union(duplicate_docs)
        .groupBy("doc_id")
        .agg(F.collect_set(F.shiftleft("start", 32) + F.col("end")))
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_chunks(
        partitioned_texts.join(spans.toDF("doc_id", "spans"), "doc_id", "left"),
        _remove_spans,
        schema,
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return get_texts_by_id(docs).withColumn("text", valid_text())


def _scan(
    search_texts: DataFrame,
    texts: DataFrame,
    total_bytes: int,
    splitter: AnchorSplitter,
    reporter: RepeatReporter,
    schema: str,
) -> DataFrame:
    """Apply ``reporter`` to the maximal repeats in ``search_texts``, reading their bytes from ``texts``."""
    hot_keys = find_hot_keys(search_texts, splitter)
    shared_positions = store(
        _find_shared_key_positions(search_texts, total_bytes, splitter, hot_keys)
    )
    n_buckets = get_bucket_count(
        texts.sparkSession,
        shared_positions.agg(F.sum(F.size("places"))).first()[0] or 0,
        _PIECES_PER_BUCKET,
    )
    empty_columns = [np.zeros(0, np.int64) for _ in schema.split(",")]

    def emit_pieces(chunk: pa.RecordBatch) -> Iterator[Columns]:
        batch = Texts.of(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        text_indices = chunk["places"].value_parent_indices().to_numpy()
        positions = chunk["places"].flatten().to_numpy()
        for offset in range(0, len(positions), PIECES_PER_BATCH):
            pieces = Pieces.at(
                text_indices[offset : offset + PIECES_PER_BATCH],
                positions[offset : offset + PIECES_PER_BATCH],
            )
            routed = hot_keys.route(
                pieces, splitter.keys(batch, pieces), doc_ids, n_buckets
            )
            rows, margins = splitter.aligned(batch, pieces)
            origins = (routed.starts - margins[routed.pieces]).astype(np.int32)
            yield pack_buckets(
                routed.buckets,
                routed.docs,
                origins,
                pieces.windows[routed.pieces] == 0,
                rows[routed.pieces],
            )

    def search_bucket(bucket: pa.Table) -> Columns:
        rows = unpack_column(bucket["rows"], np.uint8).reshape(-1, splitter.width)
        doc_ids = unpack_column(bucket["docs"], np.int64)
        origins = unpack_column(bucket["origins"], np.int32)
        keys = splitter.keys_of_aligned(rows, unpack_column(bucket["lone"], bool))
        order = np.argsort(keys)
        starts, sizes = find_runs(keys[order])
        results = [empty_columns]
        for run_slice in slice_by_size(sizes, _PIECES_PER_ARRAY):
            piece_indices = order[concat_ranges(starts[run_slice], sizes[run_slice])]
            repeats = find_maximal_repeats(
                rows[piece_indices], sizes[run_slice], splitter.window
            )
            suffix_pieces = piece_indices[repeats.rows]
            results += reporter(
                repeats,
                rows[piece_indices],
                doc_ids[suffix_pieces],
                origins[suffix_pieces] + repeats.columns,
            )
        return [np.concatenate(parts) for parts in zip(*results)]

    shuffle_schema = (
        "bucket long, docs binary, origins binary, lone binary, rows binary"
    )
    return map_groups(
        map_chunks(
            texts.join(shared_positions, "doc_id"),
            emit_pieces,
            shuffle_schema,
            BLOCK_BYTES,
        ),
        ["bucket"],
        search_bucket,
        schema,
    )


def _find_shared_key_positions(
    texts: DataFrame, total_bytes: int, splitter: AnchorSplitter, hot_keys: HotKeys
) -> DataFrame:
    """Return, per ``doc_id``, the positions (``places``) of the pieces that share a key with another piece."""
    n_buckets = get_bucket_count(
        texts.sparkSession,
        math.ceil(2 * total_bytes / (splitter.slack + 2)),
        _KEYS_PER_BUCKET,
    )

    def emit_keys(chunk: pa.RecordBatch) -> Iterator[Columns]:
        doc_ids = chunk["doc_id"].to_numpy()
        for pieces, keys in splitter.cut(
            Texts.of(chunk["text"]), hot_keys.anchors.value
        ):
            routed = hot_keys.route(pieces, keys, doc_ids, n_buckets)
            positions = pieces.places_at(routed.pieces, routed.starts)
            # The bucket id substitutes for the key's low bits. A collision only shuffles a piece unnecessarily.
            yield pack_buckets(
                routed.buckets,
                (keys[routed.pieces] >> 32).astype(np.uint32),
                routed.docs,
                positions,
            )

    def filter_shared_keys(bucket: pa.Table) -> Columns:
        is_shared = is_duplicated(unpack_column(bucket["keys"], np.uint32))
        return (
            unpack_column(bucket["docs"], np.int64)[is_shared],
            unpack_column(bucket["places"], np.int64)[is_shared],
        )

    bucketed_keys = map_chunks(
        texts,
        emit_keys,
        "bucket long, keys binary, docs binary, places binary",
        BLOCK_BYTES,
    )
    shared_positions = map_groups(
        bucketed_keys, ["bucket"], filter_shared_keys, "doc_id long, place long"
    )
    return shared_positions.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("place")).alias("places")
    )


def _all_occurrences(
    repeats: Repeats, rows: np.ndarray, docs: np.ndarray, positions: np.ndarray
) -> Iterator[Columns]:
    for suffixes, counts, lengths in repeats.occurrences():
        representatives = suffixes[counts_to_offsets(counts)[:-1]]
        repeat_ids = hash_spans(
            rows.ravel(),
            repeats.rows[representatives] * rows.shape[1]
            + repeats.columns[representatives],
            lengths,
        )
        yield np.repeat(repeat_ids.view(np.int64), counts), docs[suffixes], positions[
            suffixes
        ], np.repeat(lengths, counts)


def _find_repeat_boundaries(
    texts: DataFrame, fragments: DataFrame, min_bytes: int
) -> DataFrame:
    """Find each ``position`` where a maximal repeat may start (``opens``) or end, and its maximum length (``reach``).

    Two occurrences of a fragment must have different adjacent bytes at that boundary. For both, the repeat must
    fit within a region of the text in which every window of ``min_bytes`` is repeated.
    """

    def emit_boundaries(chunk: pa.RecordBatch) -> Iterator[Columns]:
        batch, text_indices, repeat_ids, starts, lengths = _entries(chunk)
        batch_starts = batch.offsets[text_indices] + starts
        _, region_starts, region_ends = _merge_spans(
            text_indices, batch_starts, batch_starts + lengths - (min_bytes - 1)
        )
        region_ends += min_bytes - 1
        region_indices = np.searchsorted(region_starts, batch_starts, "right") - 1
        before, after = _get_adjacent_bytes(
            batch, text_indices, batch_starts, batch_starts + lengths
        )
        doc_ids = chunk["doc_id"].take(text_indices)
        is_start = np.ones(len(text_indices), bool)
        yield repeat_ids, doc_ids, starts, is_start, before, region_ends[
            region_indices
        ] - batch_starts
        yield ~repeat_ids, doc_ids, starts + lengths, ~is_start, after, batch_starts + lengths - region_starts[
            region_indices
        ]

    schema = "edge long, doc_id long, position long, opens boolean, neighbour short, room long"
    edges = store(map_chunks(_with_entries(texts, fragments), emit_boundaries, schema))
    neighbour_limits = edges.groupBy("edge", "neighbour").agg(
        F.max("room").alias("room")
    )
    second_largest_limit = F.get(F.sort_array(F.collect_list("room"), asc=False), 1)
    text_boundary_limit = F.max(F.when(F.col("neighbour") == _NO_BYTE, F.col("room")))
    max_lengths = (
        neighbour_limits.groupBy("edge")
        .agg(F.greatest(second_largest_limit, text_boundary_limit).alias("reach"))
        .dropna()
    )
    candidates = salted_lookup(
        edges, max_lengths, "edge", ["doc_id", "position"]
    ).dropna()
    return candidates.groupBy("doc_id", "position", "opens").agg(
        F.max("reach").alias("reach")
    )


def _build_candidate_spans(
    texts: DataFrame, edges: DataFrame, min_bytes: int
) -> DataFrame:
    """Pair boundaries into spans within both length limits, with each span's hash and bytes ``before`` and ``after``."""

    def pair_boundaries(chunk: pa.RecordBatch) -> Iterator[Columns]:
        batch, text_indices, positions, is_start, max_lengths = _entries(chunk)
        batch_positions = batch.offsets[text_indices] + positions
        start_edges = np.flatnonzero(is_start)
        end_edges = np.flatnonzero(~is_start)
        max_ends = np.minimum(
            batch_positions + max_lengths, batch.offsets[text_indices + 1] - 1
        )
        first_end_indices = np.searchsorted(
            batch_positions[end_edges], batch_positions[start_edges] + min_bytes
        )
        counts = (
            np.searchsorted(batch_positions[end_edges], max_ends[start_edges], "right")
            - first_end_indices
        )
        for edge_slice in slice_by_size(counts, _SPANS_PER_BATCH):
            start_indices = start_edges[edge_slice][
                counts_to_parent_indices(counts[edge_slice])
            ]
            end_indices = end_edges[
                concat_ranges(first_end_indices[edge_slice], counts[edge_slice])
            ]
            lengths = batch_positions[end_indices] - batch_positions[start_indices]
            within_limit = lengths <= max_lengths[end_indices]
            start_indices = start_indices[within_limit]
            lengths = lengths[within_limit]
            for span_slice in slice_by_size(lengths, BLOCK_BYTES):
                indices = start_indices[span_slice]
                span_lengths = lengths[span_slice]
                repeat_ids = hash_spans(
                    batch.data, batch_positions[indices], span_lengths
                ).view(np.int64)
                adjacent_bytes = _get_adjacent_bytes(
                    batch,
                    text_indices[indices],
                    batch_positions[indices],
                    batch_positions[indices] + span_lengths,
                )
                yield repeat_ids, chunk["doc_id"].take(
                    text_indices[indices]
                ), positions[indices], span_lengths, *adjacent_bytes

    schema = "repeat_id long, doc_id long, start long, length long, before short, after short"
    return map_chunks(_with_entries(texts, edges), pair_boundaries, schema)


def _with_entries(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Inner join each text with its distinct ``rows``, collected into a sorted ``entries`` array."""
    entries = F.sort_array(F.collect_set(F.struct(*rows.drop("doc_id").columns)))
    return texts.join(
        spread(rows, "doc_id").groupBy("doc_id").agg(entries.alias("entries")), "doc_id"
    )


def _entries(chunk: pa.RecordBatch) -> tuple:
    """Unpack a chunk into its texts, the text index of each entry, and one array per field of ``entries``."""
    fields = (
        field.to_numpy(zero_copy_only=False)
        for field in chunk["entries"].flatten().flatten()
    )
    return (
        Texts.of(chunk["text"]),
        chunk["entries"].value_parent_indices().to_numpy(),
        *fields,
    )


def _get_adjacent_bytes(
    batch: Texts, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Return the byte before and the byte after each span in the batch, or ``_NO_BYTE`` at a text boundary."""
    before = np.where(
        starts > batch.offsets[text_indices],
        batch.data[starts - 1].astype(np.int16),
        _NO_BYTE,
    )
    return before, np.where(
        ends < batch.offsets[text_indices + 1] - 1,
        batch.data[ends].astype(np.int16),
        _NO_BYTE,
    )


def _varies_within_group(byte_col: str) -> Column:
    """Check whether any two rows in a group differ in ``byte_col``. A text boundary always counts as different."""
    return (F.count("*") > 1) & (
        (F.min(byte_col) == _NO_BYTE) | (F.min(byte_col) != F.max(byte_col))
    )


def _later_occurrences(
    repeats: Repeats, _: np.ndarray, docs: np.ndarray, positions: np.ndarray
) -> Iterator[Columns]:
    """Yield the merged spans covered by all but the first occurrence of each repeat."""
    sort_keys = np.unique(docs, return_inverse=True)[1] << 32 | positions
    max_lengths = np.zeros(len(docs), np.int64)
    for suffixes, counts, lengths in repeats.occurrences():
        first_keys = np.minimum.reduceat(
            sort_keys[suffixes], counts_to_offsets(counts)[:-1]
        )
        is_duplicate = sort_keys[suffixes] != np.repeat(first_keys, counts)
        np.maximum.at(
            max_lengths,
            suffixes[is_duplicate],
            np.repeat(lengths, counts)[is_duplicate],
        )
    is_covered = max_lengths > 0
    yield _merge_spans(
        docs[is_covered],
        positions[is_covered],
        positions[is_covered] + max_lengths[is_covered],
    )


def _merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group and return them in sorted order."""
    order = np.lexsort((starts, group_ids))
    group_ids = group_ids[order]
    starts = starts[order]
    ends = ends[order]
    group_offsets = np.repeat(*find_runs(group_ids)) << 32
    running_max_ends = np.maximum.accumulate(group_offsets + ends)
    run_starts = np.flatnonzero(
        group_offsets + starts > np.append(-1, running_max_ends)[:-1]
    )
    return (
        group_ids[run_starts],
        starts[run_starts],
        np.maximum.reduceat(ends, run_starts),
    )


def _remove_spans(chunk: pa.RecordBatch) -> Iterator[Columns]:
    spans = chunk["spans"].flatten().to_numpy()
    text_indices, starts, ends = _merge_spans(
        chunk["spans"].value_parent_indices().to_numpy(), *np.divmod(spans, 1 << 32)
    )
    counts = np.bincount(text_indices, minlength=len(chunk))
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    span_offsets = counts_to_offsets(counts)
    retained_bytes = [
        b"".join(
            text[begin:end]
            for begin, end in zip([0, *ends[first:last]], [*starts[first:last], None])
        )
        for text, first, last in zip(texts, span_offsets, span_offsets[1:])
    ]
    removed_spans = to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), counts
    )
    yield chunk["doc_id"], [len(text) for text in texts], removed_spans, retained_bytes
