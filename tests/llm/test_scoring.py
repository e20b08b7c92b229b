import math
import pickle
import random
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import mixing
from shelfcast.llm.arrays import Texts
from shelfcast.llm.contexts import iter_segments, iter_word_segments
from shelfcast.llm.phrases import PhraseTable, build_log_odds_table
from shelfcast.llm.scoring import score_documents, train_language_model
from tests.llm.plain_mixing import ReferenceModel
from tests.llm.prose import EDGE_CASE_ROWS, documents, apply_random_edits, generate_text

TWICE = generate_text("twice", 200)
OFTEN = generate_text("often", 80)
REPEATED_TEXTS = [
    TWICE,
    TWICE,
    *(
        f"{generate_text(-n, 5)} {apply_random_edits(OFTEN, n, n % 3)}"
        for n in range(30)
    ),
]
TRAINING_ROWS = [
    *enumerate([generate_text(n, 300).title() for n in range(200)] + REPEATED_TEXTS),
    *EDGE_CASE_ROWS,
]
TABLE_SIZES = {"table_bits": 20, "phrase_bits": 11}


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


@pytest.fixture(scope="module")
def plain():
    return ReferenceModel([text for _, text in TRAINING_ROWS], **TABLE_SIZES)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, TRAINING_ROWS, "uses", "key"),
        broadcast_words=50,
        **TABLE_SIZES,
    )


@pytest.fixture(scope="module")
def mixer(model):
    return mixing.ContextMixer(
        model.bit_counts.value, model.weights, PhraseTable(**model.phrases.value)
    )


def test_unigram_baseline_matches_reference_for_broadcast_and_joined_words(
    spark, model
):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    assert model.tokens == counts.total() and 0 < len(model.common_words.value[0]) <= 50
    rows = [
        *TRAINING_ROWS[:5],
        (500, generate_text("new", 300_000)),
        (501, generate_text("new", 30, "br")),
        *EDGE_CASE_ROWS,
    ]
    scored = score_documents(
        documents(spark, rows, "score", "row", "others"), model
    ).collect()
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    expected = {}
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokens(text)]
        expected[doc_id, len(freqs), sum(map(bool, freqs))] = sum(
            math.log10((n + 0.1) / denominator) for n in freqs
        )
    assert {row[:3]: row.base_score for row in scored} == pytest.approx(
        expected, rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_counts_every_training_bit_for_each_context_order(mixer, plain):
    n_bytes = sum(len((text or "").encode()) + 1 for _, text in TRAINING_ROWS)
    assert mixer.counts.sum(dtype=float) == 8 * n_bytes * len(mixing.ORDERS)
    assert {
        slot: mixer.counts[slot] for slot in np.flatnonzero(mixer.counts).tolist()
    } == dict(plain.counts)


def test_each_slot_stores_its_most_frequent_repeated_phrase(mixer, plain):
    slots = zip(mixer.phrases.phrases.tolist(), mixer.phrases.strengths.tolist())
    actual = {
        phrase >> 32: [phrase.to_bytes(8, "little")[:4], strength / 4]
        for phrase, strength in slots
        if strength
    }
    assert actual == plain.phrases and len(actual) > 200


@pytest.mark.parametrize(
    "lead",
    ["kami", OFTEN[: OFTEN.index(" ", 60) + 1]],
    ids=["counts alone", "with a phrase"],
)
def test_next_byte_probabilities_sum_to_one(mixer, lead):
    (segment,) = iter_segments(
        Texts.of(pa.array([lead.encode() + bytes([byte]) for byte in range(256)]))
    )
    last_bytes = slice(len(lead), None, len(lead) + 2)
    phrase_logits = build_log_odds_table()[mixer.phrases.guesses(segment)[last_bytes]]
    logits = (
        mixer._votes(segment.events()[last_bytes])[:-1].reshape(256, -1, 8).sum(axis=1)
        + phrase_logits
    )
    assert phrase_logits.any() == (lead != "kami")
    assert mixing._logistic(logits).prod(axis=1).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("stretch_bytes", [256, 1 << 20])
def test_batched_scores_match_per_document_reference(mixer, plain, stretch_bytes):
    texts = [
        "",
        "k",
        *(generate_text(n, 3 * n) for n in range(40)),
        generate_text("foreign", 150, "br"),
    ]
    texts += [
        apply_random_edits(TWICE, 1, 9),
        OFTEN,
        TWICE[:255],
        TWICE[:256],
        "日本語" * 50,
        "a\0b  \t\r\n" * 40,
    ]
    batch_bits = replace(mixer, stretch_bytes=stretch_bytes).bits(
        Texts.of(pa.array([text.lower() for text in texts]))
    )
    for index in (0, 1, 20, *range(41, len(texts))):
        assert batch_bits[index] == pytest.approx(
            plain.bits(texts[index], mixer.weights), rel=1e-4
        )


def test_repeated_texts_have_fewer_bits_per_byte_than_unique_texts(spark, model):
    rows = [
        (-1, TWICE),
        (-2, OFTEN),
        (-3, apply_random_edits(TWICE, 0, 4)),
        *TRAINING_ROWS[:50],
    ]
    scored = score_documents(documents(spark, rows), model).collect()
    repeated, unique = (
        [row.bits_per_byte for row in scored if (row.doc_id < 0) == is_dup]
        for is_dup in (True, False)
    )
    assert max(repeated) < 0.8 * min(unique)


def test_word_splitting_is_independent_of_segment_size():
    texts = Texts.of(pa.array(["", generate_text(1, 40), None, "x" * 90, " a  b "]))
    for size in (1, 7, 64):
        for field in ("hashes", "owners"):
            arrays = [
                getattr(words, field) for words in iter_word_segments(texts, size)
            ]
            assert np.array_equal(np.concatenate(arrays), getattr(texts.words(), field))


def test_peak_memory_does_not_grow_with_text_length(mixer):
    def measure_peak_memory(copies):
        texts = Texts.of(pa.array([generate_text("long", 8000) * copies]))
        tracemalloc.start()
        replace(mixer, stretch_bytes=1 << 15).bits(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(20) < 1.2 * measure_peak_memory(2)


def test_training_and_online_adaptation_reduce_code_length_of_unseen_text(mixer, plain):
    fluent = generate_text("unseen", 1000)
    foreign = generate_text("unseen", 300, "br")
    scrambled = "".join(random.Random(0).sample(fluent, len(fluent)))
    texts = Texts.of(pa.array([fluent, scrambled, foreign]))
    bits = mixer.bits(texts)
    untrained_bits = replace(mixer, weights=mixing.initial_weights()).bits(texts)
    assert bits[0] < untrained_bits[0] < 2 * len(fluent) < bits[1] / 2
    assert bits[2] < 0.9 * plain.bits(foreign, mixer.weights, rate=0)


def test_pickled_broadcast_values_do_not_depend_on_package(model):
    assert b"shelfcast" not in pickle.dumps(
        [model.bit_counts.value, model.phrases.value, model.common_words.value]
    )


def test_empty_tables(spark, model):
    assert score_documents(documents(spark, []), model).collect() == []
    empty_model = train_language_model(
        documents(spark, []), table_bits=10, phrase_bits=10
    )
    (row,) = score_documents(documents(spark, [(1, "a b")]), empty_model).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, -32 * math.log10(2), 8))
