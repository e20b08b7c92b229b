import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import hot_strings, pieces, repeats
from shelfcast.llm.arrays import Texts
from shelfcast.llm.pieces import AnchorSplitter
from shelfcast.llm.suffixes import find_maximal_repeats
from tests.llm.prose import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.settings import LARGE_TABLE_CONFIGS, spark_settings


def reference_remove_repeats(texts, size):
    """Map each document ID to its byte length, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in texts.items():
        content, spans = text.encode(), []
        for start in range(len(content) - size + 1):
            if content[start : start + size] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + size,
                    )
                )
            seen.add(content[start : start + size])
        bounds = [0, *(bound for span in spans for bound in span), None]
        results[doc_id] = (
            len(content),
            spans,
            b"".join(content[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
        )
    return results


def removed(spark, rows, size):
    actual = repeats.remove_repeats(
        documents(spark, rows, "kept", "places", "spans"), size
    ).collect()
    assert len(actual) == len(texts_by_id(rows))
    return {
        row.doc_id: (row.n_bytes, [tuple(span) for span in row.removed], row.kept)
        for row in actual
    }


def reference_maximal_repeats(texts, size):
    """Find the occurrences of each maximal repeat by extending every repeated window to the right."""
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    windows = defaultdict(list)
    groups = []
    for doc_id, content in contents.items():
        for start in range(len(content) - size + 1):
            windows[content[start : start + size]].append((doc_id, start))
    pending = [(occurrences, size) for occurrences in windows.values()]
    while pending:
        occurrences, length = pending.pop()
        if (
            len(
                {
                    contents[doc_id][start - 1] if start else (doc_id,)
                    for doc_id, start in occurrences
                }
            )
            > 1
        ):
            extensions = defaultdict(list)
            for doc_id, start in occurrences:
                extensions[
                    contents[doc_id][start + length : start + length + 1] or doc_id
                ].append((doc_id, start))
            if len(extensions) > 1:
                groups.append(
                    sorted((*occurrence, length) for occurrence in occurrences)
                )
            pending += [(group, length + 1) for group in extensions.values()]
    return sorted(groups)


def collect_repeat_groups(spark, rows, size):
    groups = defaultdict(list)
    for row in repeats.find_repeats(
        documents(spark, rows, "entries", "start"), size
    ).collect():
        groups[row.repeat_id].append(row[1:])
    return sorted(map(sorted, groups.values()))


@pytest.fixture(scope="module")
def rows():
    base = generate_text("base", 200, "ру")
    passage = generate_text("passage", 60)
    edge = generate_text("edge", 80)
    texts = [apply_random_edits(base, n, n % 7) for n in range(40)] + [
        f"{generate_text(n, n)} {passage} {generate_text(-n, 9)}" for n in range(60)
    ]
    texts += [
        f"<{edge[:100]}>",
        f"[{edge[:100]}]",
        f"<{edge[200:299]}>",
        f"[{edge[200:299]}]",
        edge[:100],
        edge[:99],
    ]
    texts += [
        "a" * 3000,
        "\x00" * 101,
        "ab " * 500,
        generate_text("twice", 30) * 2,
        passage[:60],
        passage[60:120],
    ]
    random.Random(0).shuffle(texts)
    return [(n - 20, text) for n, text in enumerate(texts)] + EDGE_CASE_ROWS


def test_removal_matches_reference_across_block_boundaries(spark, rows):
    filler = random.Random(1).randbytes(pieces.BLOCK_BYTES // 2 - 70).hex()
    rows = [*rows, (5000, f"{filler}{generate_text('passage', 60)}{filler[:150]}")]
    assert removed(spark, rows, 100) == reference_remove_repeats(texts_by_id(rows), 100)


@pytest.mark.parametrize("size", [100, 9])
def test_splitting_hot_anchors_and_windows_preserves_results(
    spark, rows, size, monkeypatch
):
    for name, value in {
        "_SAMPLE_ONE_IN": 2,
        "_HOT_SAMPLE_COUNT": 5,
        "_PARTY_SIZE": 4,
    }.items():
        monkeypatch.setattr(hot_strings, name, value)
    with spark_settings(spark, LARGE_TABLE_CONFIGS):
        assert removed(spark, rows, size) == reference_remove_repeats(
            texts_by_id(rows), size
        )


def test_hot_window_is_distributed_across_buckets(spark):
    splitter = AnchorSplitter(100)
    line = generate_text("line", 50)[:100]
    hot_keys = hot_strings.find_hot_keys(
        spark.range(10_000).toDF("doc_id").withColumn("text", F.lit(line)), splitter
    )
    ((chunks, keys),) = splitter.cut(
        Texts.of(pa.array([line] * 2)), hot_keys.anchors.value
    )
    buckets = np.concatenate(
        [
            hot_keys.route(chunks, keys, np.array([n, n + 1]), 100).buckets
            for n in range(0, 10_000, 2)
        ]
    )
    assert np.bincount(buckets.astype(int)).max() < 500


def test_repeat_groups_contain_identical_substrings_and_cover_all_occurrences(spark):
    passage = generate_text("passage", 30)[:100]
    texts = {
        n: f"{generate_text(n, 20 + n)}{n % 3}{passage}{n % 2}{generate_text(-n, 20)}"
        for n in range(1, 13)
    }
    substrings = defaultdict(set)
    docs_by_substring = defaultdict(set)
    for repeat_id, doc_id, start, length in repeats.find_repeats(
        documents(spark, list(texts.items()))
    ).collect():
        substrings[repeat_id].add(texts[doc_id][start : start + length])
        docs_by_substring[texts[doc_id][start : start + length]].add(doc_id)
    assert (
        all(len(group) == 1 for group in substrings.values())
        and len(substrings) == len(docs_by_substring) > 1
    )
    assert docs_by_substring[passage] == set(texts) and all(
        len(group) > 1 for group in docs_by_substring.values()
    )


def test_long_repeat_is_not_split_by_nested_repeat(spark):
    passage = generate_text("long passage", 400)[:1000]
    rows = [(1, f"<{passage}>"), (2, f"[[{passage}"), (3, f"{passage[300:700]})")]
    assert collect_repeat_groups(spark, rows, 100) == [
        [(1, 1, 1000), (2, 2, 1000)],
        [(1, 301, 400), (2, 302, 400), (3, 0, 400)],
    ]


@pytest.mark.parametrize("size, hot", [(100, False), (100, True), (9, True)])
def test_maximal_repeats_match_reference(spark, rows, size, hot, monkeypatch):
    if hot:
        for name, value in {
            "_SAMPLE_ONE_IN": 2,
            "_HOT_SAMPLE_COUNT": 5,
            "_PARTY_SIZE": 4,
        }.items():
            monkeypatch.setattr(hot_strings, name, value)
    # Truncate the texts: the number of occurrences in a single-character run is quadratic in its length.
    rows = [(doc_id, text and text[:450]) for doc_id, text in rows]
    with spark_settings(spark, LARGE_TABLE_CONFIGS):
        assert collect_repeat_groups(spark, rows, size) == reference_maximal_repeats(
            texts_by_id(rows), size
        )


def test_nested_intervals_are_reported_only_when_left_contexts_differ():
    texts = [b"xabcdeQ", b"yabcdeR", b"xabcdZZ"]
    actual = find_maximal_repeats(
        np.array([list(text) for text in texts], np.uint8), np.array([3]), min_length=3
    )
    groups = {}
    for start, size, length in zip(actual.firsts, actual.sizes, actual.lengths):
        groups[texts[actual.rows[start]][actual.columns[start] :][:length]] = set(
            actual.rows[start : start + size]
        )
    assert groups == {b"abcd": {0, 1, 2}, b"abcde": {0, 1}, b"xabcd": {0, 2}}


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=60), min_size=1, max_size=5), st.integers(8, 14))
def test_each_window_is_in_one_chunk_and_equal_windows_share_key_and_anchor(
    texts, size
):
    positions, anchors = [], defaultdict(set)
    for chunks, keys in AnchorSplitter(size).cut(
        Texts.of(pa.array(texts)), hot=np.zeros(0, np.uint64)
    ):
        for row, start, n_windows, anchor, key in zip(
            chunks.owners, chunks.starts, chunks.windows, chunks.leads, keys
        ):
            for offset in range(n_windows):
                positions.append((row, start + offset))
                anchors[texts[row][start + offset :][:size]].add((key, anchor - offset))
    assert positions == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - size + 1)
    ]
    assert all(len(group) == 1 for group in anchors.values())


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, [], 100) == {}
    assert collect_repeat_groups(spark, [], 100) == []
