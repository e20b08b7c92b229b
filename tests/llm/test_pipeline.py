"""Test the pipeline end to end on a corpus that exercises every stage. The credential is a fake test value."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import bpe, corpus
from tests.llm.prose import EDGE_CASE_ROWS, apply_random_edits, generate_text
from tests.made_up import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 30)
SECRET = "9f3c1e7ab2d04c58e6f1a7b3c9d20e4f5a6b7c8d"
CLEAN_TEXTS = {n: generate_text(n, 150, ("ka", "br")[n % 2]) for n in range(40)} | {
    40: generate_text("long", 100_000, "ka")
}
CONFLICTING_COLUMNS = (
    "score",
    "rejected",
    "lang_pred",
    "document",
    "n_secrets",
    "component_id",
    "token_ids",
)


def write_corpus(spark, corpus_dir, rows):
    docs = create_df(spark, SCHEMA, rows).withColumns(
        {name: F.lit("junk") for name in CONFLICTING_COLUMNS}
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def stage_results(monkeypatch):
    results = []
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df: results.append(corpus.store(df)) or results[-1],
    )
    return results


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, stage_results):
    text_with_secret = f'{generate_text("leaky", 80)} token = "{SECRET}"'
    rows = [
        (n, text, ("ka", "br")[n % 2], "web", len(text))
        for n, text in CLEAN_TEXTS.items()
    ]
    dirty_texts = {
        100: None,
        101: "",
        102: "12 34",
        110: CLEAN_TEXTS[2],
        111: apply_random_edits(CLEAN_TEXTS[3], 0, 2),
    }
    dirty_texts |= {
        120: f"{generate_text(120, 90)} {BENCHMARK_ITEM}",
        130: text_with_secret,
        None: generate_text("no id", 80),
    }
    rows += rows[:2] + [
        (doc_id, text, None, None, None) for doc_id, text in dirty_texts.items()
    ]

    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))

    def collect_ids(docs):
        return sorted(
            -1 if row.doc_id is None else row.doc_id
            for row in docs.select("doc_id").collect()
        )

    identified_df, deduplicated_df, decontaminated_df, redacted_df, _ = stage_results
    assert collect_ids(identified_df) == sorted(
        [-1, 0, 1, *CLEAN_TEXTS, 110, 111, 120, 130]
    )
    assert collect_ids(deduplicated_df) == [-1, *CLEAN_TEXTS, 120, 130]
    assert (
        collect_ids(decontaminated_df)
        == collect_ids(redacted_df)
        == collect_ids(tokens_df)
        == [-1, *CLEAN_TEXTS, 130]
    )
    base_dtypes = [
        ("doc_id", "bigint"),
        *[(name, "string") for name in ("text", "lang", "source")],
        ("n_chars", "bigint"),
    ]
    assert all(
        docs.dtypes == base_dtypes + [(name, "string") for name in CONFLICTING_COLUMNS]
        for docs in stage_results[:-1]
    )

    redacted_text = text_with_secret.replace(SECRET, "[SECRET]")
    assert tuple(redacted_df.where("doc_id = 130").first()) == (
        130,
        redacted_text,
        "ka",
        None,
        len(redacted_text),
        *["junk"] * len(CONFLICTING_COLUMNS),
    )
    decoded = bpe.decode(tokens_df.where("round_trip"), bpe.read_ranks()).collect()
    assert {row.doc_id: row.decoded.decode() for row in decoded} == CLEAN_TEXTS | {
        130: redacted_text,
        None: dirty_texts[None],
    }


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("near_duplicates", [(9006, "said twice"), (9007, "one id")]),
        ("decontamination", []),
        ("secret_scan", []),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tmp_path, stage, dropped
):
    corpus_dir = write_corpus(
        spark, tmp_path, [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, corpus.read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert Counter(row[:2] for row in result_df.collect()) == Counter(
        EDGE_CASE_ROWS
    ) - Counter(dropped)
    assert corpus_pipeline.tokenize(spark, result_df, corpus_dir).where(
        "round_trip"
    ).count() == len(EDGE_CASE_ROWS) - len(dropped)


def test_unlabelled_corpus_is_retained_with_warning_or_classified_from_language_samples(
    spark, tmp_path
):
    texts = {
        0: CLEAN_TEXTS[0],
        1: CLEAN_TEXTS[1],
        2: generate_text(2, 150, "ру"),
        3: None,
    }
    corpus_dir = write_corpus(
        spark, tmp_path, [(n, text, None, None, None) for n, text in texts.items()]
    )

    def collect_languages():
        result_df = corpus_pipeline.keep_identified_languages(
            spark, corpus.read_table(spark, corpus_dir, "documents"), corpus_dir
        )
        return dict(result_df.select("doc_id", "lang").collect())

    with pytest.warns(UserWarning, match="language_samples"):
        assert collect_languages() == {0: None, 1: None, 2: None}
    samples = [(CLEAN_TEXTS[n], ("ka", "br")[n % 2]) for n in range(10, 30)]
    create_df(spark, "text string, lang string", samples).write.parquet(
        f"{corpus_dir}/language_samples.parquet"
    )
    assert collect_languages() == {0: "ka", 1: "br"}


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize("limit", [0, 10])
def test_exclude_ids_gives_same_result_for_broadcast_and_shuffle_joins(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", limit)
    docs, excluded_ids_df = (
        create_df(spark, "doc_id long", [(n,) for n in ids])
        for ids in ([1, 2, 2, 3, None], [2, None])
    )
    assert sorted(corpus.exclude_ids(docs, excluded_ids_df).collect()) == [(1,), (3,)]
