"""Score documents with a byte-level context-mixing language model and a word-frequency baseline."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import Texts, factorize, lookup_hashes, to_list_array
from shelfcast.llm.contexts import iter_segments, iter_word_segments
from shelfcast.llm.corpus import store
from shelfcast.llm.mixing import (
    ContextMixer,
    get_bit_count_indices,
    initial_weights,
    train_weights,
)
from shelfcast.llm.phrases import PhraseTable, learn_phrases
from shelfcast.llm.tasks import Columns, add_columns, map_chunks, map_groups, valid_text

SMOOTHING = 0.1

_KINDS = _EVENT, _WORD, _END = range(3)
_CHUNK_BYTES = 3 << 20
_EVENTS_PER_SHARD = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """A language model trained on a corpus. A token is a word or an end-of-text marker.

    Counts for the most frequent words are broadcast, while ``rare_words`` stays in a DataFrame. Broadcasts hold
    plain arrays so that executors can deserialize them without this package.
    """

    bit_counts: Broadcast
    weights: np.ndarray
    phrases: Broadcast
    common_words: Broadcast
    rare_words: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    table_bits: int = 23,
    phrase_bits: int = 22,
    broadcast_words: int = 1 << 18,
) -> LanguageModel:
    """Train on the full, ASCII-lowercased ``text`` of every row, including duplicates. Nulls are treated as empty.

    Bit counts are stored in a hash table of ``2 ** table_bits`` slots, and recurring phrases in another of
    ``2 ** phrase_bits`` slots. This bounds the model size regardless of corpus size; as the phrase table fills up, a
    phrase must be more frequent to keep its slot. Mixing weights are trained online on each shard of the distinct
    events and then averaged. ``broadcast_words`` does not affect the results. With empty input, the model predicts
    both bit values with equal probability.
    """
    texts = docs.select(valid_text().alias("text"))
    partial_counts = map_chunks(
        texts, _count, "kind byte, key long, uses long", _CHUNK_BYTES
    )
    counts = store(
        partial_counts.groupBy("kind", "key").agg(F.sum("uses").alias("uses"))
    )
    totals = {
        kind: stats
        for kind, *stats in counts.groupBy("kind")
        .agg(F.count("*"), F.sum("uses"))
        .collect()
    }
    (n_events, _), (distinct_words, total_words), (distinct_ends, total_ends) = (
        totals.get(kind, (0, 0)) for kind in _KINDS
    )
    events, words = (
        counts.where(F.col("kind") == kind).drop("kind") for kind in (_EVENT, _WORD)
    )

    sc = docs.sparkSession.sparkContext
    bit_counts = sc.broadcast(_bit_counts(events, table_bits))
    min_count = _min_count_for_top_k(words, broadcast_words)
    keys, word_counts = (
        column.to_numpy()
        for column in words.where(F.col("uses") >= min_count).toArrow().columns
    )
    order = np.argsort(keys.view(np.uint64))
    return LanguageModel(
        bit_counts,
        _mixing_weights(events, n_events, bit_counts),
        phrases=sc.broadcast(
            vars(learn_phrases(texts, phrase_bits, total_words + total_ends))
        ),
        common_words=sc.broadcast((keys.view(np.uint64)[order], word_counts[order])),
        rare_words=words.where(F.col("uses") < min_count),
        texts=total_ends,
        tokens=total_words + total_ends,
        distinct_tokens=distinct_words + distinct_ends,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full ``text`` of every row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (smoothed unigram log10
    probability of all tokens), ``score`` (context-mixing log10 probability of the text and its end marker) and
    ``bits_per_byte``. Null text is treated as empty and has only the end token. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows. Long texts are scored in segments that
    carry the updated weights forward, so they need little memory beyond their own bytes.
    """
    bit_counts = model.bit_counts
    weights = model.weights
    phrases = model.phrases
    common_words = model.common_words

    def score_chunk(column: pa.Array) -> Columns:
        texts = Texts.of(pc.ascii_lower(column))
        bits = ContextMixer(
            bit_counts.value, weights, PhraseTable(**phrases.value)
        ).bits(texts)
        return (
            *_look_up_words(texts, *common_words.value),
            -bits * math.log10(2),
            bits / np.diff(texts.offsets),
        )

    # ``gain`` is the log10 likelihood ratio of the words to the same number of unseen words.
    schema = "n_tokens long, known long, gain double, others array<long>, score double, bits_per_byte double"
    scored = add_columns(
        docs.select("doc_id", "text"), valid_text(), score_chunk, schema, _CHUNK_BYTES
    ).drop("text")
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()))

    # A rare word cannot be a hot join key, because every broadcast word is at least as frequent.
    rare_matches = scored.select("row", F.explode("others").alias("key")).join(
        model.rare_words, "key"
    )
    rare_gain = F.sum(F.log10(1 + F.col("uses") / SMOOTHING)).alias("rare_gain")
    rare_stats = rare_matches.groupBy("row").agg(
        F.count("*").alias("rare_known"), rare_gain
    )
    unseen_log_prob = math.log10(
        SMOOTHING / (model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    )
    gain = (
        F.col("gain")
        + F.zeroifnull("rare_gain")
        + math.log10(1 + model.texts / SMOOTHING)
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known") + int(model.texts > 0)).alias(
            "n_known"
        ),
        (F.col("n_tokens") * unseen_log_prob + gain).alias("base_score"),
        "score",
        "bits_per_byte",
    )


def _look_up_words(texts: Texts, keys: np.ndarray, word_counts: np.ndarray) -> Columns:
    """Return each text's token count, the count and gain of its words found in ``keys``, and the unmatched hashes."""
    n_matched, n_unmatched = np.zeros((2, len(texts)), np.int64)
    gain = np.zeros(len(texts))
    unmatched_hashes = [np.zeros(0, np.int64)]
    for words in iter_word_segments(texts):
        distinct_hashes, codes = factorize(words.hashes)
        frequencies = np.append(word_counts, 0)[lookup_hashes(keys, distinct_hashes)]
        unmatched_indices = np.flatnonzero((frequencies == 0)[codes])
        unmatched_counts = np.diff(np.searchsorted(unmatched_indices, words.offsets))
        n_matched += words.counts - unmatched_counts
        n_unmatched += unmatched_counts
        gain += words.total(np.log10(1 + frequencies / SMOOTHING)[codes])
        unmatched_hashes.append(words.hashes.view(np.int64)[unmatched_indices])
    return (
        n_matched + n_unmatched + 1,
        n_matched,
        gain,
        to_list_array(np.concatenate(unmatched_hashes), n_unmatched),
    )


def _count(chunk: pa.RecordBatch) -> Iterator[Columns]:
    def count_keys(kind: int, keys: np.ndarray) -> Columns:
        distinct_keys, counts = np.unique(keys, return_counts=True)
        return np.full(len(distinct_keys), kind, np.int8), distinct_keys, counts

    texts = Texts.of(pc.ascii_lower(chunk["text"]))
    for segment in iter_segments(texts):
        yield count_keys(_EVENT, segment.events())
    for words in iter_word_segments(texts, _CHUNK_BYTES):
        yield count_keys(_WORD, words.hashes.view(np.int64))
    yield count_keys(_END, np.zeros(len(texts), int))


def _bit_counts(events: DataFrame, table_bits: int) -> np.ndarray:
    def count_by_slot(batch: pa.RecordBatch) -> Iterator[Columns]:
        slots = get_bit_count_indices(batch["key"].to_numpy(), table_bits)
        distinct_slots, codes = factorize(slots.ravel())
        yield distinct_slots, np.bincount(
            codes,
            np.broadcast_to(batch["uses"].to_numpy()[:, None], slots.shape).ravel(),
        )

    partial_counts = map_chunks(events, count_by_slot, "cell int, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").cast("float")).toArrow()
    table = np.zeros(1 << table_bits, np.float32)
    table[totals[0].to_numpy()] = totals[1].to_numpy()
    return table


def _mixing_weights(
    events: DataFrame, n_events: int, bit_counts: Broadcast
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> Columns:
        flat_weights = train_weights(
            bit_counts.value, shard["key"].to_numpy(), shard["uses"].to_numpy()
        ).ravel()
        return np.arange(len(flat_weights)), flat_weights

    shards = events.withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.lit(n_events // _EVENTS_PER_SHARD + 1))
    )
    shard_weights = map_groups(
        shards, ["shard"], train_shard, "place long, weight float"
    )
    weights = initial_weights()
    for index, weight in shard_weights.groupBy("place").avg("weight").collect():
        weights.flat[index] = weight
    return weights


def _min_count_for_top_k(words: DataFrame, k: int) -> int:
    """Return the lowest count reached by at most ``k`` words. N tokens have fewer than sqrt(2N) distinct counts."""
    frequencies, n_words = (
        column.to_numpy() for column in words.groupBy("uses").count().toArrow().columns
    )
    order = np.argsort(-frequencies)
    return int(frequencies[order][np.cumsum(n_words[order]) > k].max(initial=0)) + 1
