"""Evaluate a personal-data (PII) tagger on labelled texts, and save or load it for later runs."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.personal_data import SpanTagger, find_personal_data
from shelfcast.llm.tagger import Network
from shelfcast.llm.tasks import map_rows, valid_text

_COUNTS = (
    "n_labelled",
    "n_found",
    "n_exact",
    "n_exact_by_pattern",
    "labelled_chars",
    "exposed_chars",
)


def score_tagger(labelled: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Evaluate ``find_personal_data`` per ``kind`` on all labelled texts, given in the ``train_span_tagger`` schema.

    Returns counts of labelled spans, predicted spans, exact matches and exact matches from patterns alone; counts of
    labelled characters and of those that redaction would leave ``exposed``; and exact-match ``precision`` and
    ``recall``, which are null when their denominator is zero. Use texts that were held out from training.

    Null text is treated as empty, and long texts are processed in full. A null span list is treated as empty, spans
    with a null field are ignored, and duplicate spans count once. Duplicate rows are counted separately, other
    columns are ignored, and empty input returns no rows.
    """
    predictions = find_personal_data(
        labelled.select("text", F.col("spans").alias("wanted")), tagger
    )
    rows_with_spans = predictions.where((F.size("wanted") > 0) | (F.size("spans") > 0))
    eval_rows = rows_with_spans.select(
        F.length(valid_text()).alias("length"), "wanted", "spans"
    )
    counts = map_rows(
        eval_rows, _compare_spans, f"kind string, {' long, '.join(_COUNTS)} long"
    )
    totals = counts.groupBy("kind").agg(*[F.sum(name).alias(name) for name in _COUNTS])
    metrics = {
        "precision": F.try_divide("n_exact", "n_found"),
        "recall": F.try_divide("n_exact", "n_labelled"),
    }
    return totals.withColumns(metrics)


def save_tagger(spark: SparkSession, tagger: SpanTagger, path: str) -> None:
    """Write the tagger as a single Parquet row with its weights as plain arrays. Fails if ``path`` already exists."""
    weights = tagger.network._asdict()
    columns = {name: pa.array([tensor.ravel()]) for name, tensor in weights.items()}
    columns |= {
        f"{name}_shape": pa.array([tensor.shape]) for name, tensor in weights.items()
    }
    settings = {
        "kinds": pa.array([tagger.kinds], pa.list_(pa.string())),
        "min_chars": [tagger.min_chars],
    }
    spark.createDataFrame(pa.table(settings | columns)).write.parquet(path)


def load_tagger(spark: SparkSession, path: str) -> SpanTagger:
    """Load a tagger written by ``save_tagger``, restoring its weights exactly."""
    row = spark.read.parquet(path).toArrow()
    weights = [
        np.array(row[name][0].values).reshape(row[f"{name}_shape"][0].as_py())
        for name in Network._fields
    ]
    return SpanTagger(
        Network(*weights), tuple(row["kinds"][0].as_py()), row["min_chars"][0].as_py()
    )


def _compare_spans(texts: Iterator[dict]) -> Iterator[tuple]:
    for row in texts:
        expected, predicted = _to_span_set(row["wanted"] or []), _to_span_set(
            row["spans"]
        )
        pattern_spans = _to_span_set(
            [span for span in row["spans"] if span["by_pattern"]]
        )
        exposed_mask = ~_coverage_mask(predicted, row["length"])
        for kind in {span[0] for span in expected | predicted}:
            kind_expected, kind_predicted = (
                {span for span in spans if span[0] == kind}
                for spans in (expected, predicted)
            )
            labelled_mask = _coverage_mask(kind_expected, row["length"])
            span_counts = (
                len(kind_expected),
                len(kind_predicted),
                len(kind_expected & kind_predicted),
                len(kind_expected & pattern_spans),
            )
            yield kind, *span_counts, int(labelled_mask.sum()), int(
                (labelled_mask & exposed_mask).sum()
            )


def _to_span_set(spans: Sequence[dict | None]) -> set[tuple[str, int, int]]:
    span_tuples = {(span["kind"], span["start"], span["end"]) for span in spans if span}
    return {span for span in span_tuples if None not in span}


def _coverage_mask(spans: set[tuple[str, int, int]], length: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    for _, start, end in spans:
        mask[max(start, 0) : max(end, 0)] = True
    return mask
