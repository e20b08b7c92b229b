"""Categorical encoding for any cardinality, with vocabularies held in DataFrames rather than driver memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.keys import lookup_join
from shelfcast.operators.ranking import with_row_number
from shelfcast.settings import SERIES_KEYS
from shelfcast.sources.scratch import materialize

ATTRIBUTE_LABELS = (
    "category",
    "subcategory",
    "demand_profile",
    "supplier_id",
    "city",
    "store_type",
)
IDENTITY_LABELS = ("product_id", "store_id")

UNKNOWN_CODE = -1


def get_distinct_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column, label`` for every distinct non-null value in the given string columns."""
    return (
        df.select(*columns)
        .distinct()
        .unpivot([], list(columns), "column", "label")
        .dropna()
        .distinct()
    )


def label_support(
    counts_df: DataFrame, columns: Sequence[str], min_leaf_rows: int
) -> DataFrame:
    """Return ``column, label, training_rows, can_split`` per non-null label, given ``rows`` per label combination.

    A tree can split on a one-hot feature only if the rows with and without the label both meet the minimum leaf
    size. Dropping the labels that cannot split therefore leaves the trees unchanged, however many are dropped.
    """
    total_rows = counts_df.agg(F.sum("rows")).scalar()
    label_rows = F.col("training_rows")
    labels = counts_df.unpivot(["rows"], list(columns), "column", "label").dropna()
    support_df = labels.groupBy("column", "label").agg(
        F.sum("rows").alias("training_rows")
    )
    return support_df.withColumn(
        "can_split", F.least(label_rows, total_rows - label_rows) >= min_leaf_rows
    )


def learn_vocabulary(training_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column, label, code, position`` for each label in the training data.

    ``code`` is the label's zero-based index in its column's sorted vocabulary, and ``position`` is its
    index when the vocabularies are concatenated in the order of ``columns``.
    """
    labels = get_distinct_labels(training_df, columns).withColumn(
        "column_index", F.array_position(F.lit(list(columns)), F.col("column"))
    )
    numbered_df = with_row_number(labels, ["column_index", "label"], "number")
    offsets = numbered_df.groupBy("column").agg(F.min("number").alias("first_number"))
    vocabulary = numbered_df.join(F.broadcast(offsets), "column").select(
        "column",
        "label",
        (F.col("number") - F.col("first_number")).cast("int").alias("code"),
        (F.col("number") - 1).alias("position"),
    )
    return materialize(vocabulary)


def encode_labels(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str], one_hot: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code`` for each column, and comma-separated ``one_hot_positions`` for the ``one_hot`` columns.

    Null and unseen labels get the code -1 and no position. Labels rarely vary within a series, so
    encode one row per series and join the result to the daily rows.
    """
    encoded_df = df
    for column in columns:
        lookup_df = vocabulary.where(F.col("column") == column).select(
            F.col("label").alias(column),
            F.struct("code", "position").alias(f"{column}_entry"),
        )
        encoded_df = lookup_join(
            encoded_df, lookup_df, column, SERIES_KEYS, keys_from=df
        )
    codes = [
        F.coalesce(f"{column}_entry.code", F.lit(UNKNOWN_CODE)).alias(f"{column}_code")
        for column in columns
    ]
    positions = F.concat_ws(",", *[f"{column}_entry.position" for column in one_hot])
    return encoded_df.select(*df.columns, *codes, positions.alias("one_hot_positions"))
