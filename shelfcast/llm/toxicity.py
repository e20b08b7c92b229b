"""Toxicity scoring using gradient-boosted trees over dense text features, with isotonic calibration.

The lexicon is learned from the labelled data, so it covers any language found there. Training features use
out-of-fold lexicons; otherwise target leakage would make the trees rely too heavily on the lexicon.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.abuse import Lexicon, NormalizedWords
from shelfcast.llm.arrays import factorize, to_list_array
from shelfcast.llm.corpus import hash_sample, store
from shelfcast.llm.tasks import Columns, add_columns, map_chunks, valid_text
from shelfcast.operators.frames import create_literal_df
from shelfcast.sources.scratch import temporary

_FOLDS = 5
_CALIBRATION_FOLD = 0
_MIN_TOXIC_SHARE = 0.7
_MIN_TOXIC_TEXTS = 2
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If either class was missing in training, ``trees`` is None and all scores are ``toxic_share``."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, trees: int = 20
) -> ToxicityModel:
    """Train on a sample of at most ``max_examples`` labelled document IDs, where ``toxic`` is 1 or 0.

    Four folds train the trees and the fifth calibrates them; duplicate texts share a fold. The lexicon holds
    every word and stem in the sample that indicates toxicity. Null IDs and labels are ignored, and a document
    with multiple labels takes the maximum. Empty inputs produce a model that scores every text 0.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).cast("int").alias("label")
    )
    matched_labels = doc_labels.dropna().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    with temporary(
        hash_sample(store(matched_labels), max_examples, "doc_id")
    ) as sample:
        toxic_share = sample.agg(F.avg("label")).first()[0] or 0.0
        if toxic_share in (0.0, 1.0):
            return ToxicityModel(toxic_share)
        examples = docs.select("doc_id", valid_text().alias("text")).join(
            F.broadcast(sample), "doc_id"
        )
        examples = examples.withColumn(
            "fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS))
        )
        *out_of_fold_lexicons, lexicon = _learn_lexicons(examples, toxic_share)
        with temporary(
            _extract_features(examples, out_of_fold_lexicons).distinct()
        ) as features_df:
            return ToxicityModel(
                toxic_share, lexicon, *_fit_calibrated_classifier(features_df, trees)
            )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``predicted``, 1 if ``score >= threshold``.

    Null text is scored as an empty string. Duplicate rows are preserved, other columns pass through without
    affecting the score, and existing output columns are overwritten. Empty input produces empty output.
    """
    if model.trees is None:
        scored_df = docs.withColumn("score", F.lit(model.toxic_share))
    else:
        lexicon = model.lexicon

        def compute_features(texts: pa.Array) -> Columns:
            return [_to_list_array(NormalizedWords(texts).features(lexicon))]

        # Reuse the two output columns for intermediate values to avoid name collisions with other columns.
        features_df = add_columns(
            docs.drop("predicted"),
            valid_text(),
            compute_features,
            "score array<double>",
            _CHUNK_BYTES,
        )
        raw_scores_df = _with_raw_scores(
            model.trees, features_df, features="score", output="predicted"
        ).drop("score")
        params = {
            model.calibration.featuresCol: "predicted",
            model.calibration.predictionCol: "score",
        }
        scored_df = model.calibration.transform(raw_scores_df, params).drop("predicted")
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _learn_lexicons(examples: DataFrame, toxic_share: float) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all folds."""
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_FOLDS)
    ]

    def count_terms(chunk: pa.RecordBatch) -> Iterator[Columns]:
        text_indices, terms = NormalizedWords(chunk["text"]).terms_by_text()
        unique_terms, codes = factorize(terms)
        col_indices = (chunk["label"].to_numpy() * _FOLDS + chunk["fold"].to_numpy())[
            text_indices
        ]
        counts = np.bincount(
            col_indices * len(unique_terms) + codes,
            minlength=len(count_cols) * len(unique_terms),
        )
        yield unique_terms.view(np.int64), *counts.reshape(len(count_cols), -1)

    def compute_term_weight(holdout_fold: int) -> Column:
        """Return the log-likelihood ratio of a term's toxic share against the sample's, or 0 below the thresholds."""
        clean_count, toxic_count = (
            F.expr(
                " + ".join(
                    f"sum({label}_{fold})"
                    for fold in range(_FOLDS)
                    if fold != holdout_fold
                )
            )
            for label in ("clean", "toxic")
        )
        share = F.try_divide(toxic_count, toxic_count + clean_count)
        llr = toxic_count * F.log(share / toxic_share) + clean_count * F.zeroifnull(
            F.log((1 - share) / (1 - toxic_share))
        )
        is_toxic_term = (toxic_count >= _MIN_TOXIC_TEXTS) & (
            share >= max(_MIN_TOXIC_SHARE, toxic_share)
        )
        return F.when(is_toxic_term, llr).otherwise(0.0)

    term_counts = map_chunks(
        examples,
        count_terms,
        ", ".join(f"{name} long" for name in ("term", *count_cols)),
        _CHUNK_BYTES,
    )
    term_weights = term_counts.groupBy("term").agg(
        F.array(*map(compute_term_weight, range(_FOLDS + 1))).alias("evidence")
    )
    toxic_terms = term_weights.where(F.array_max("evidence") > 0).toArrow()
    hashes = toxic_terms["term"].to_numpy().view(np.uint64)
    weights = (
        toxic_terms["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _FOLDS + 1)
    )
    return [
        Lexicon(np.sort(hashes), fold_weights)
        for fold_weights in weights[np.argsort(hashes)].T
    ]


def _extract_features(
    examples: DataFrame, out_of_fold_lexicons: list[Lexicon]
) -> DataFrame:
    def compute_features(chunk: pa.RecordBatch) -> Iterator[Columns]:
        folds = chunk["fold"].to_numpy()
        for fold in np.unique(folds):
            rows = chunk.filter(folds == fold)
            features = NormalizedWords(rows["text"]).features(
                out_of_fold_lexicons[fold]
            )
            yield rows["doc_id"], rows["fold"], rows["label"], _to_list_array(features)

    return map_chunks(
        examples,
        compute_features,
        "doc_id long, fold long, label int, features array<double>",
        _CHUNK_BYTES,
    )


def _fit_calibrated_classifier(
    features_df: DataFrame, trees: int
) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
    # Sort the size-limited sample in a single partition so the model does not depend on the cluster configuration.
    sorted_df = features_df.coalesce(1).sortWithinPartitions("doc_id", "features")
    train_df = sorted_df.where(F.col("fold") != _CALIBRATION_FOLD)
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=2,
        stepSize=0.3,
        maxBins=128,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    model = gbt.fit(
        (sorted_df if train_df.isEmpty() else train_df).withColumn(
            "features", array_to_vector("features")
        )
    )

    holdout_df = _with_raw_scores(
        model,
        sorted_df.where(F.col("fold") == _CALIBRATION_FOLD),
        features="features",
        output="raw",
    )
    endpoints_df = create_literal_df(
        features_df.sparkSession, [(0.0, 0), (1.0, 1)], "raw double, label int"
    )
    return model, IsotonicRegression(featuresCol="raw").fit(
        holdout_df.select("raw", "label").union(endpoints_df)
    )


def _with_raw_scores(
    model: GBTClassificationModel, df: DataFrame, features: str, output: str
) -> DataFrame:
    disabled_outputs = {model.rawPredictionCol: "", model.predictionCol: ""}
    params = {
        model.featuresCol: features,
        model.probabilityCol: output,
        **disabled_outputs,
    }
    scored_df = model.transform(
        df.withColumn(features, array_to_vector(F.col(features))), params
    )
    return scored_df.withColumn(output, vector_to_array(F.col(output))[1])


def _to_list_array(features: np.ndarray) -> pa.ListArray:
    return to_list_array(features.ravel(), np.full(*features.shape))
