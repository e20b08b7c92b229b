"""Test toxicity scoring on synthetic text, with insults drawn from a list or built from an invented stem."""

import itertools
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from shelfcast.llm import toxicity
from shelfcast.llm.abuse import Lexicon, NormalizedWords
from shelfcast.llm.arrays import Texts
from shelfcast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.prose import EDGE_CASE_ROWS, documents, generate_text, words
from tests.made_up import create_df

CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "label",
    "toxic",
    "features",
    "probability",
    "prediction",
    "fold",
)
EMPTY_LEXICON = Lexicon(np.zeros(0, np.uint64), np.zeros(0))


def generate_toxic_text(seed, insults=None, count=80):
    rng = random.Random(seed)
    tokens = words(seed, count)
    for index in rng.sample(range(count), count // 20):
        tokens[index] = rng.choice(insults) if insults else f"grozz{tokens[index]}"
    return " ".join(tokens)


def train_model(spark, rows, labels):
    return train_toxicity_model(
        documents(spark, rows, *CONFLICTING_COLUMNS),
        create_df(spark, "doc_id long, toxic int", labels),
    )


def scores(spark, model, rows):
    return score_toxicity(documents(spark, rows, *CONFLICTING_COLUMNS), model).collect()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                generate_toxic_text(n, ["idiot", "moron"] * (n % 2))
                if n % 5 == 0
                else generate_text(n, 80)
            ),
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (5, 0),
        (None, 1),
        (9001, 0),
        (9002, None),
        (7777, 1),
    ]
    return train_model(spark, rows + rows[:9] + EDGE_CASE_ROWS, labels)


def test_flags_unseen_texts_with_learned_stems_or_obfuscated_insults(spark, model):
    toxic = [generate_toxic_text(n) for n in range(1000, 1020)]
    toxic += [
        generate_toxic_text(1, ["ID1OT", "m0r0n!", "stup!d"]),
        generate_toxic_text(2, count=200_000),
    ]
    clean = [generate_text(n, 40 + n % 200) for n in range(2000, 2060)] + [
        generate_text("long", 200_000)
    ]
    scored = scores(spark, model, list(enumerate(toxic + clean)))
    assert sorted(row.doc_id for row in scored if row.predicted) == list(
        range(len(toxic))
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )


def test_edge_case_rows_score_low_and_preserve_other_columns(spark, model):
    scored = scores(spark, model, EDGE_CASE_ROWS)
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.3 for row in scored
    )
    assert {(row.features, row.probability, row.prediction) for row in scored} == {
        ("junk",) * 3
    }
    assert scores(spark, model, []) == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(9004, 0)], 0.0), ([(9004, 1)], 1.0)]
)
def test_falls_back_to_class_prior_when_a_class_is_missing(spark, labels, score):
    assert {
        row.score
        for row in scores(
            spark, train_model(spark, EDGE_CASE_ROWS, labels), EDGE_CASE_ROWS
        )
    } == {score}


def test_targeted_insult_requires_nearby_pronoun_in_same_document():
    texts = ["You are an id1ot!", "you a b c d idiot", "said you", "idiot"]
    *_, targeted, pronouns, uppercase, punct, obfuscated = (
        NormalizedWords(pa.array(texts)).features(EMPTY_LEXICON).T
    )
    assert (
        targeted.tolist() == punct.tolist() == obfuscated.tolist() == [1 / 4, 0, 0, 0]
    )
    assert pronouns.tolist() == [1 / 4, 1 / 6, 1 / 2, 0] and uppercase.tolist() == [
        1 / 18,
        0,
        0,
        0,
    ]


def test_lexicon_retains_all_discriminative_terms(spark):
    toxic_terms = " ".join(
        map("".join, itertools.product(string.ascii_lowercase[:19], repeat=4))
    )
    rows = [
        (n, f"{generate_text(n, 20)} {toxic_terms if n < 3 else ''}") for n in range(12)
    ]
    assert (
        len(
            train_model(spark, rows, [(n, int(n < 3)) for n in range(12)]).lexicon.terms
        )
        >= 19**4
        > 100_000
    )


def test_lexicon_densities_match_reference():
    term_weights = {"meh": 2.9, "bad": 3.0, "vile": 9.0, "foul": 25.0}
    hashes = Texts.of(pa.array([" ".join(term_weights)])).words().hashes
    lexicon = Lexicon(
        np.sort(hashes), np.array(list(term_weights.values()))[np.argsort(hashes)]
    )
    token_lists = [
        random.Random(seed).choices([*term_weights, "fine", "jerk"], k=seed)
        for seed in range(20)
    ]
    for tokens, actual in zip(
        token_lists,
        NormalizedWords(pa.array(map(" ".join, token_lists))).features(lexicon),
    ):
        all_weights, n_tokens = term_weights | {"fine": 0, "jerk": 20}, max(
            len(tokens), 1
        )
        tiers = [
            [word for word in tokens if all_weights[word] >= threshold]
            for threshold in (3, 8, 20)
        ]
        sum_squares = sum(min(all_weights[word], 20) ** 2 for word in tiers[0])
        expected = [
            value for tier in tiers for value in (len(tier) / n_tokens, len(set(tier)))
        ]
        assert actual[:8] == pytest.approx(
            [*expected, sum_squares / n_tokens, sum_squares / n_tokens**0.5]
        )


def test_calibration_matches_isotonic_regression_max_min_formula(spark):
    rng = random.Random(0)
    rows = [
        (n, n % 5, int(rng.random() < n / 400), [n / 400, rng.random()])
        for n in range(400)
    ]
    features_df = create_df(
        spark, "doc_id long, fold long, label int, features array<double>", rows
    )
    classifier, calibrator = toxicity._fit_calibrated_classifier(features_df, trees=3)
    points = [
        (classifier.predictProbability(Vectors.dense(row[3]))[1], row[2])
        for row in rows[::5]
    ] + [(0, 0), (1, 1)]
    raw_scores = sorted({raw_score for raw_score, _ in points})

    def mean_label(low, high):
        return np.mean(
            [label for raw_score, label in points if low <= raw_score <= high]
        )

    for index, raw_score in enumerate(raw_scores):
        expected = max(
            min(mean_label(low, high) for high in raw_scores[index:])
            for low in raw_scores[: index + 1]
        )
        assert calibrator.predict(float(raw_score)) == pytest.approx(expected)


def test_toxicity_threshold_is_inclusive(spark):
    assert [
        scores(spark, ToxicityModel(prior), [(1, "x")])[0].predicted
        for prior in (0.7, 0.6999999)
    ] == [1, 0]
