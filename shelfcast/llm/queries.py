"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text) as ``<name>.parquet``. The optional
``secret_findings`` (value, before, after, path, is_secret) and ``labelled_spans`` (text, spans) tables replace
the synthetic training examples when present.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    bpe,
    credentials,
    decontamination,
    jaccard,
    language,
    quality,
    repeats,
    scoring,
    toxicity,
)
from shelfcast.llm.corpus import in_fold, read_optional_table, read_table, store
from shelfcast.llm.personal_data import (
    KINDS,
    find_personal_data,
    format_spans,
    train_span_tagger,
)
from shelfcast.llm.starter_findings import load_labelled_findings
from shelfcast.llm.starter_spans import generate_synthetic_spans


def token_round_trip(
    spark: SparkSession, source: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and the digests of its ids and decoded bytes."""
    decoded_df = bpe.round_trip(
        read_table(spark, source, "documents"), bpe.read_ranks(rank_file)
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded_df.select("doc_id", "n_tokens", *digests)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document, holding out one fifth of them from dictionary training."""
    docs = read_table(spark, source, "documents").withColumn("held_out", in_fold(0, 5))
    dictionaries = language.learn_dictionaries(docs.where(~F.col("held_out")))
    return language.identify_language(docs, dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """List the exact and fuzzy matches of benchmark items in each document, with their positions."""
    docs = read_table(spark, source, "documents")
    benchmark_df = read_table(spark, source, "benchmark")
    return decontamination.find_contamination(docs, benchmark_df)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Label every document with the smallest id in its connected component of near-duplicates."""
    return jaccard.JaccardJoin(read_table(spark, source, "documents")).components()


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return every document's quality statistics and whether it passes the quality filter."""
    docs_with_stats = quality.with_quality_statistics(
        read_table(spark, source, "documents")
    )
    stats_df = store(
        docs_with_stats.select("doc_id", *quality.STATISTICS, "base_failed")
    )
    model = quality.fit_quality_model(stats_df, read_table(spark, source, "labels"))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.score_quality(stats_df, model).select(
        "doc_id", *stat_cols, "base_failed", "kept", "anomaly"
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of one third of them from training."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(1, 3)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, source, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a language model, holding out one tenth of them from training."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(0, 10)
    model = scoring.train_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    base_cols = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
    )
    return scoring.score_documents(docs, model).select(
        *base_cols, "base_score", "score", "bits_per_byte"
    )


def repeated_passage_removal(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate passages, keeping first occurrences, and return removal counts and a digest of the remaining text."""
    return repeats.remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Detect secrets in the documents using a forest classifier trained on labelled findings."""
    forest = credentials.train_secret_forest(load_labelled_findings(spark, source))
    return credentials.find_secrets(read_table(spark, source, "documents"), forest)


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return the counts and digest of every document's strict regex matches, and a list of all its PII spans."""
    docs = read_table(spark, source, "documents")
    labelled_df = read_optional_table(spark, source, "labelled_spans")
    tagger = train_span_tagger(
        generate_synthetic_spans(docs) if labelled_df is None else labelled_df
    )
    spans_df = find_personal_data(docs, tagger).withColumn(
        "strict", F.filter("spans", lambda span: span.by_pattern)
    )
    counts = [
        F.expr(f"bigint(size(filter(strict, own -> own.kind = '{kind}'))) AS n_{kind}")
        for kind in KINDS
    ]
    digest = F.sha2(format_spans(F.col("strict")), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )
