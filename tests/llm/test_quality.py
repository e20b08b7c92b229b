import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import quality
from shelfcast.llm.corpus import store
from shelfcast.llm.isolation import IsolationForest
from tests.llm.prose import EDGE_CASE_ROWS, documents, generate_text, words
from tests.made_up import create_df

# Transformations that turn a list of words into deliberately low-quality text.
TEXT_CORRUPTIONS = [
    lambda tokens: " | ".join(tokens),
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: " ".join(token * 4 for token in tokens),
]


def reference_statistics(text):
    tokens = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in quality.SYMBOLS for character in text)
    return (
        len(tokens),
        len(b"".join(tokens).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def fit_and_score_quality(spark, rows, labels):
    stats_df = quality.with_quality_statistics(
        documents(spark, rows, "n_words", "kept", "quality", "rates", "good")
    )
    labels_df = create_df(spark, "doc_id long, quality int", labels).withColumn(
        "rates", F.lit(0)
    )
    return quality.score_quality(
        stats_df, quality.fit_quality_model(stats_df, labels_df)
    ).collect()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aé#  \n\n\r\xa0", max_size=50), min_size=1, max_size=4))
def test_statistics_match_reference(texts):
    assert list(zip(*quality._count(pa.array(texts))[:5])) == [
        reference_statistics(text) for text in texts
    ]


def test_filters_unlabelled_corrupted_text_and_keeps_clean_text(spark):
    rows = [
        (
            n,
            (
                TEXT_CORRUPTIONS[n % 3](words(n, 120))
                if n % 7 == 0
                else generate_text(n, 60 + n)
            ),
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 7 > 0)) for n in range(300)] + [
        (None, 0),
        (301, None),
        (7, 1),
    ]
    scored = fit_and_score_quality(
        spark, [*rows, (601, generate_text("long", 20_000, "br"))], labels
    )
    assert {row.doc_id for row in scored if not row.kept and row.doc_id < 600} == set(
        range(0, 600, 7)
    )
    assert not any(row.base_failed for row in scored)


@pytest.mark.parametrize(
    "labels", [[], [(2, 1), (3, 1)]], ids=["no labels", "only good ones"]
)
def test_only_base_rules_apply_without_negative_labels(spark, labels):
    def unique_words(count):
        return " ".join(f"w{n}" for n in range(count))

    texts = [
        unique_words(49),
        unique_words(49) + " x" * 51,
        unique_words(50),
        unique_words(50) + " x" * 50,
        unique_words(300_000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    scored = fit_and_score_quality(spark, rows, labels)
    assert Counter(
        (row.doc_id, *[row[name] for name in quality.STATISTICS[:5]]) for row in scored
    ) == Counter((doc_id, *reference_statistics(text or "")) for doc_id, text in rows)
    assert sorted(row.doc_id for row in scored if row.kept) == [2, 3, 4]
    assert all(row.kept != row.base_failed for row in scored)


def test_empty_input_returns_no_rows(spark):
    assert fit_and_score_quality(spark, [], [(1, 0)]) == []


def test_anomaly_scores_match_recursive_path_lengths():
    points = np.random.default_rng(0).integers(0, 4, (40, 3)).astype(float)
    forest = IsolationForest.fit(points, trees=5)
    test_points = np.vstack([points, [[9, 9, 9], [1.5, 1.5, 1.5]]])

    def mean_depth(size):
        return (
            2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
            if size > 2
            else size - 1
        )

    def path_length(point, tree, node=1, samples=points):
        if node >= 64 or len(np.unique(samples, axis=0)) == 1:
            return mean_depth(len(samples))
        feature = forest.features[tree, node]
        threshold = forest.cuts[tree, node]
        assert samples[:, feature].min() <= threshold < samples[:, feature].max()
        is_right = point[feature] > threshold
        return 1 + path_length(
            point,
            tree,
            2 * node + is_right,
            samples[(samples[:, feature] > threshold) == is_right],
        )

    lengths = np.array(
        [
            np.mean([path_length(point, tree) for tree in range(5)])
            for point in test_points
        ]
    )
    assert forest.anomaly(test_points) == pytest.approx(
        2 ** (-lengths / mean_depth(40))
    )


def test_threshold_minimizes_errors_and_is_independent_of_partitioning(spark):
    rows = [
        (
            n,
            (
                TEXT_CORRUPTIONS[n % 3](words(n, 120))
                if n % 7 == 0
                else generate_text(n, 60 + n)
            ),
        )
        for n in range(300)
    ]
    labels = {n: (n % 7 > 0) != (n % 31 == 0) for n in range(300)}
    labels_df = create_df(
        spark,
        "doc_id long, quality int",
        [(n, int(label)) for n, label in labels.items()],
    )
    stats_df = store(quality.with_quality_statistics(documents(spark, rows)))
    model_a, model_b = (
        quality.fit_quality_model(stats_df.repartition(n), labels_df, 100)
        for n in (1, 16)
    )
    assert model_a.threshold == model_b.threshold and np.array_equal(
        model_a.forest.cuts, model_b.forest.cuts
    )
    scored = quality.score_quality(stats_df, model_a).collect()
    min_errors = min(
        sum((row.anomaly <= step / 1000) != labels[row.doc_id] for row in scored)
        for step in range(1001)
    )
    assert sum(row.kept != labels[row.doc_id] for row in scored) == min_errors > 0
