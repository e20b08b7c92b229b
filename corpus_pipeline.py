"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last preserve
the input columns. Each result is checkpointed as Parquet in the cluster's shared storage before the next stage
reads it, so losing an executor never requires recomputing more than one stage.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import bpe
from shelfcast.llm.corpus import read_optional_table, read_table, store
from shelfcast.llm.credentials import redact_secrets, train_secret_forest
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.jaccard import drop_near_duplicates
from shelfcast.llm.language import identify_language, learn_dictionaries
from shelfcast.llm.starter_findings import load_labelled_findings


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents without a confident prediction.

    Trains on the ``language_samples`` table (text, lang) if it exists in ``sf_dir``, which a raw crawl requires,
    and otherwise on the documents labelled with a ``lang``. Null labels are filled in. Without training data, the
    stage warns and skips language filtering. Null texts and texts without letters are always dropped.

    Duplicate rows and null ids get no special handling. Long texts are not truncated, extra columns are preserved,
    and empty input produces empty output.
    """
    samples_df = read_optional_table(spark, sf_dir, "language_samples")
    dictionaries = learn_dictionaries(docs if samples_df is None else samples_df)
    if not dictionaries:
        filtered_df = docs.where(F.col("text").rlike(r"\p{L}"))
        if not filtered_df.isEmpty():
            warnings.warn(
                f"no text has a lang to learn from, so none is identified; add language_samples to {sf_dir}"
            )
        return filtered_df
    nested_df = docs.select(F.struct("*").alias("document"), "text")
    filtered_df = identify_language(nested_df, dictionaries).where(~F.col("rejected"))
    return filtered_df.select(
        F.col("document").withField("lang", F.col("lang_pred")).alias("document")
    ).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster and one row per id.

    Rows with a null id or no words are not clustered and are retained. Long texts are not truncated, extra columns
    are preserved, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, along with any rows sharing their id.

    Null and empty texts, uncontaminated duplicate rows and extra columns are preserved. Long texts are searched in
    full, and empty input produces empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and recompute ``n_chars``. Rows without secrets pass through unchanged.

    All rows are retained, including null texts and duplicates, and extra columns are preserved. Long texts are
    scanned in full, and empty input produces empty output.
    """
    nested_df = docs.select(F.struct("*").alias("document"), "text", "source")
    redacted_df = redact_secrets(
        nested_df, train_secret_forest(load_labelled_findings(spark, sf_dir))
    )
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    updated_document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_document.alias("document")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids, with a ``round_trip`` flag for whether they decode to the original text.

    Null texts have no tokens. Duplicate rows are preserved, long texts are not truncated, extra columns are dropped,
    and empty input produces empty output.
    """
    decoded_df = bpe.round_trip(docs, bpe.read_ranks())
    round_trip = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. The result is valid until the application ends."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
