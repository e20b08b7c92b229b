"""Test the corpus queries on the sample tables against reference implementations and held-out labels."""

import hashlib
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest
import tiktoken

from shelfcast.llm import bpe, quality, queries
from shelfcast.llm.corpus import in_fold, read_table, store
from tests.llm.test_jaccard import (
    reference_similar_pairs,
    reference_connected_components,
    shingles,
)
from tests.llm.test_repeats import reference_remove_repeats


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder):
    return column_by_id(folder, "documents", "text")


@pytest.fixture
def run(spark, folder):
    return lambda query: {
        row.doc_id: row for row in query(spark, str(folder)).collect()
    }


def column_by_id(folder, table, column):
    rows = pq.read_table(folder / f"{table}.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


def held_out(rows, fold, n_folds):
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % n_folds == fold)
        for doc_id, row in rows.items()
    )
    return {doc_id: row for doc_id, row in rows.items() if row.held_out}


def compute_accuracy(rows, prediction_col, labels):
    matches = [
        row[prediction_col] == labels[doc_id]
        for doc_id, row in rows.items()
        if doc_id in labels
    ]
    return sum(matches) / len(matches)


def precision_and_recall(pairs):
    """Compute precision and recall from ``(prediction, label)`` pairs."""
    true_positives = sum(bool(prediction and label) for prediction, label in pairs)
    return [true_positives / sum(values) for values in zip(*pairs)]


def test_tokens_match_tiktoken_and_round_trip(run, texts):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=bpe.read_ranks(),
        special_tokens={},
    )
    expected = {}
    for doc_id, text in texts.items():
        token_ids = encoding.encode_ordinary(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        expected[doc_id] = (
            doc_id,
            len(token_ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        )
    assert run(queries.token_round_trip) == expected


def test_language_detection_accuracy_on_held_out_documents(run, folder):
    rows = held_out(run(queries.document_languages), 0, 5)
    assert (
        compute_accuracy(rows, "lang_pred", column_by_id(folder, "documents", "lang"))
        > 0.97
    )


def test_flags_documents_containing_benchmark_items_as_contaminated(run, folder, texts):
    benchmark_items = pq.read_table(folder / "benchmark.parquet")["text"].to_pylist()
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    actual = run(queries.contaminated_documents)
    assert (
        expected_ids
        and expected_ids <= actual.keys()
        and len(actual) <= 1.2 * len(expected_ids)
    )


def test_near_duplicate_groups_match_all_pairs_reference(run, texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    actual = {
        doc_id: row.component_id
        for doc_id, row in run(queries.near_duplicate_groups).items()
    }
    assert actual == reference_connected_components(
        shingle_sets, reference_similar_pairs(shingle_sets)
    )


def test_quality_predictions_match_labels(run, folder):
    rows = {
        doc_id: row
        for doc_id, row in run(queries.document_quality).items()
        if not row.base_failed
    }
    assert (
        compute_accuracy(rows, "kept", column_by_id(folder, "labels", "quality")) > 0.98
    )


def test_detects_low_quality_documents_in_held_out_fold(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    stats_df = store(
        quality.with_quality_statistics(docs_df).drop("text").where("NOT base_failed")
    )
    model = quality.fit_quality_model(stats_df, labels_df.where(~in_fold(0, 2)))
    rows = (
        quality.score_quality(stats_df, model)
        .join(labels_df.where(in_fold(0, 2)), "doc_id")
        .collect()
    )
    assert (
        min(precision_and_recall([(not row.kept, not row.quality) for row in rows]))
        > 0.95
    )


def test_toxicity_metrics_on_held_out_documents(run, folder):
    rows = held_out(run(queries.document_toxicity), 1, 3)
    labels = column_by_id(folder, "labels", "toxic")
    assert compute_accuracy(rows, "predicted", labels) > 0.95
    assert (
        min(
            precision_and_recall(
                [(rows[n].predicted, labels[n]) for n in rows.keys() & labels.keys()]
            )
        )
        >= 0.8
    )


def test_language_model_trains_on_all_but_held_out_documents(run):
    rows = run(queries.document_likelihoods)
    unseen = held_out(rows, 0, 10)
    assert {row.train_tokens for row in rows.values()} == {
        sum(rows[n].n_tokens for n in rows.keys() - unseen.keys())
    }
    assert all(row.n_known == row.n_tokens for row in rows.values() if not row.held_out)
    assert sorted(row.bits_per_byte for row in unseen.values())[len(unseen) // 2] < 2.5


def test_repeated_passage_removal_matches_reference(run, texts):
    assert {
        doc_id: row[1:] for doc_id, row in run(queries.repeated_passage_removal).items()
    } == {
        doc_id: (
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (n_bytes, spans, deduplicated) in reference_remove_repeats(
            texts, 100
        ).items()
    }


def test_secret_scan_finds_tokens_passwords_and_access_keys(spark, data_dir):
    secret_pattern = re.compile(
        '(?<=token = ")[0-9a-f]{40}|(?<=password=)[0-9a-f]{18}|AKIA[0-9A-Z]{16}'
    )
    texts = column_by_id(data_dir / "sf0.1", "documents", "text")
    expected = {
        (doc_id, match.start())
        for doc_id, text in texts.items()
        for match in secret_pattern.finditer(text)
    }
    actual = {
        (row.doc_id, row.start)
        for row in queries.secret_findings(spark, str(data_dir / "sf0.1")).collect()
    }
    assert len(expected) > 100 and expected <= actual
    assert all(
        re.match("[0-9a-fA-F]{18}", texts[doc_id][start:])
        for doc_id, start in actual - expected
    )
