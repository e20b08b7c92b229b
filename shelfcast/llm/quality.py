"""Quality filtering: two heuristic rules, followed by an isolation forest over the text statistics."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    NEWLINE,
    Texts,
    Words,
    between,
    hash_spans,
    is_any,
    mix64,
    is_duplicated,
)
from shelfcast.llm.corpus import hash_sample
from shelfcast.llm.isolation import IsolationForest
from shelfcast.llm.tasks import Columns, add_columns, valid_text
from shelfcast.sources.scratch import temporary

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

_SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest over each feature's deviation from its normal range, and the maximum accepted score."""

    forest: IsolationForest
    usual: tuple[np.ndarray | float, np.ndarray | float]
    threshold: float = 1.0

    def anomaly(self, rates: Column) -> Column:
        @F.arrow_udf("double")
        def score(rows: pa.Array) -> pa.Array:
            features = rows.flatten().to_numpy().reshape(len(rows), -1)
            return pa.array(self.forest.anomaly(features - features.clip(*self.usual)))

        return score(rates)


def with_quality_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over each row's full ``text``, and ``base_failed``.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    ``SYMBOLS``, ``n_capitals`` A to Z, and ``n_marks`` exclamation and question marks. ``n_lines`` counts
    non-blank lines and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    in trigrams that occur more than once in the text. ``base_failed`` flags texts with fewer than ``MIN_WORDS``
    words or more than ``MAX_REPEAT_PERCENT`` percent repeated words.

    A null or empty text gets all zeros and fails. Duplicate rows are preserved, other columns pass through
    unchanged, and existing columns with the output names are replaced.
    """
    stats_df = add_columns(
        docs, valid_text(), _count, ", ".join(f"{name} long" for name in STATISTICS)
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return stats_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def fit_quality_model(
    stats_df: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit on the documents that pass the heuristic rules and have a ``quality`` label, 1 for good and 0 for bad.

    The forest is trained on a sample of at most ``max_examples`` of them. The threshold minimizes
    misclassifications over all of them; with no bad examples, nothing is flagged as anomalous. Null ids and labels
    are ignored, and a document with several labels takes the lowest.
    """
    doc_labels_df = (
        labels_df.groupBy("doc_id")
        .agg((F.min(F.col("quality").cast("int")) > 0).alias("good"))
        .dropna()
    )
    passed_df = stats_df.where(~F.col("base_failed")).select(
        "doc_id", _rate_features().alias("rates")
    )
    with temporary(passed_df.join(doc_labels_df, "doc_id")) as examples_df:
        sample = hash_sample(examples_df.distinct(), max_examples).collect()
        if not sample:
            return QualityModel(IsolationForest.fit(np.zeros((1, 1))), usual=(0.0, 0.0))
        model = _fit_isolation_forest(
            np.array([row.rates for row in sample]),
            np.array([row.good for row in sample]),
        )
        score_bin = F.ceil(model.anomaly(F.col("rates")) * _SCORE_STEPS)
        histogram = (
            examples_df.select(score_bin.alias("step"), "good")
            .groupBy("step", "good")
            .count()
            .collect()
        )

    gains = np.zeros(_SCORE_STEPS + 1)
    for score_bin, is_good, count in histogram:
        gains[score_bin:] += count if is_good else -count
    best_bins = np.flatnonzero(gains == gains.max())
    # Break ties with the middle threshold, which leaves the widest margin on both sides.
    threshold_bin = (
        _SCORE_STEPS
        if best_bins[-1] == _SCORE_STEPS
        else best_bins[len(best_bins) // 2]
    )
    return replace(model, threshold=float(threshold_bin / _SCORE_STEPS))


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``anomaly`` and ``kept``, which is true if the rules pass and ``anomaly <= threshold``."""
    scored_df = stats_df.withColumn("anomaly", model.anomaly(_rate_features()))
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= model.threshold)
    )


def _rate_features() -> Column:
    """Build the feature vector. All features are ratios, so length alone does not make a document anomalous."""
    ratios = [
        ("word_chars", "n_words"),
        ("n_symbols", "n_words"),
        ("n_symbols", "word_chars"),
        ("n_marks", "n_words"),
        ("n_capitals", "word_chars"),
        ("n_repeat_words", "n_words"),
        ("n_dup_lines", "n_lines"),
    ]
    return F.array(
        *[
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in ratios
        ]
    )


def _fit_isolation_forest(features: np.ndarray, is_good: np.ndarray) -> QualityModel:
    """Fit a forest that ignores rare but harmless values, such as one duplicate line, that it would otherwise isolate.

    A feature's normal range is three times as wide as the central 98% interval of the good examples.
    """
    low, high = np.quantile(
        features[is_good] if is_good.any() else features, [0.01, 0.99], axis=0
    )
    normal_range = 2 * low - high, 2 * high - low
    return QualityModel(
        IsolationForest.fit(features - features.clip(*normal_range)), normal_range
    )


def _count(column: pa.Array) -> Columns:
    texts = Texts.of(column)
    data = texts.data
    words = texts.words()
    continuation_bytes = texts.count(data & 0xC0 == 0x80)
    n_lines, n_distinct_lines = _line_counts(texts, words)
    return (
        words.counts,
        words.total(words.lengths) - continuation_bytes,
        texts.count(is_any(data, SYMBOLS)),
        n_lines - n_distinct_lines,
        words.total(_in_repeated_ngram(words, 3)),
        n_lines,
        texts.count(between(data, "A", "Z")),
        texts.count(is_any(data, "!?")),
    )


def _line_counts(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    ends = np.flatnonzero(texts.data == NEWLINE)
    has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts = np.append(0, ends[:-1] + 1)[has_words]
    ends = ends[has_words]
    text_ids = np.searchsorted(texts.offsets, starts, "right") - 1
    _, unique_indices = np.unique(
        hash_spans(texts.data, starts, ends - starts) + mix64(text_ids),
        return_index=True,
    )
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        text_ids[unique_indices], minlength=len(texts)
    )


def _in_repeated_ngram(words: Words, size: int) -> np.ndarray:
    starts, hashes = words.grams(size)
    covered = np.zeros(len(words.hashes), bool)
    covered[
        starts[is_duplicated(hashes + mix64(words.owners[starts]))][:, None]
        + np.arange(size)
    ] = True
    return covered
