import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.arrays import Texts, lookup_hashes, mix64, slice_by_size
from shelfcast.llm.tasks import pack_buckets, unpack_column


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab\x00é \n\x1c", max_size=40), min_size=1, max_size=8)
)
def test_words_match_builtin_split_and_hash_without_collisions(texts):
    actual = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [(text or "").encode().split() for text in texts]
    assert actual.counts.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


def test_word_hashes_depend_on_chunk_order_and_padding():
    variants = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "b" * 8 + "a" * 8 + "c" * 8,
        "a",
        "a\x00",
    ]
    assert len(set(Texts.of(pa.array(variants)).words().hashes)) == len(variants)


def test_lookup_hashes_returns_index_or_minus_one_if_missing():
    known_hashes = np.sort(mix64(np.arange(0, 1000, 2)))
    indices = lookup_hashes(known_hashes, mix64(np.arange(1000)))
    assert (known_hashes[indices[::2]] == mix64(np.arange(0, 1000, 2))).all() and (
        indices[1::2] == -1
    ).all()
    assert lookup_hashes(known_hashes[:0], known_hashes[:2]).tolist() == [-1, -1]


def test_slice_by_size_isolates_oversized_items():
    assert list(slice_by_size(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_pack_buckets_round_trip_preserves_order_within_bucket():
    buckets, values = pack_buckets(
        np.array([70_000, 2, 70_000]), np.array([[1, 2], [3, 4], [5, 6]], np.int32)
    )
    assert buckets.tolist() == [2, 70_000]
    assert unpack_column(values[1:], np.int32).tolist() == [1, 2, 5, 6]
