"""Key-based deduplication, and joins that guard against fan-out and data skew."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.frames import get_shuffle_partitions
from shelfcast.settings import GRAIN, SERIES_KEYS
from shelfcast.sources.scratch import materialize

_MIN_SALTS = 256
_MIN_FILTER_WORDS = 1 << 10
_MAX_FILTER_WORDS = 1 << 22


def deduplicate(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return one row per key, with any ``extra_aggs``. Assumes rows sharing a key are exact duplicates.

    Map-side aggregation removes duplicates before the shuffle, so even heavily duplicated rows add no
    shuffle cost. Unlike ``distinct``, this preserves column pruning and leaves the result
    partitioned by ``keys`` for downstream joins.
    """
    aggregates = [
        F.expr(f"max(`{name}`) AS `{name}`") for name in df.columns if name not in keys
    ] + list(extra_aggs)
    return df.groupBy(*keys).agg(*aggregates) if aggregates else df.distinct()


def deduplicate_strict(
    df: DataFrame, keys: Sequence[str], table_name: str, *extra_aggs: Column
) -> DataFrame:
    """Apply ``deduplicate`` and, in the same pass, fail the job if rows sharing a key conflict."""
    row_hash = _row_hash(df, keys)
    deduped_df = deduplicate(
        df, keys, *extra_aggs, (F.min(row_hash) == F.max(row_hash)).alias("_sound")
    )
    return _assert_valid_rows(
        deduped_df, keys, f"differing rows of {table_name} share the key "
    )


def deduplicate_stored(
    df: DataFrame, keys: Sequence[str], verify_as: str | None = None
) -> DataFrame:
    """Deduplicate a stored table and add each key's row count as ``copies``. Only duplicate candidates are shuffled.

    If ``verify_as`` is set, conflicting rows for a key fail the job, and the error uses it as the table name.
    """
    (unique_df, candidates_df), row_count = split_duplicate_candidates(
        df, keys
    ), F.count("*").alias("copies")
    if verify_as:
        deduped_df = deduplicate_strict(candidates_df, keys, verify_as, row_count)
    else:
        deduped_df = deduplicate(candidates_df, keys, row_count)
    return deduped_df.unionByName(unique_df.withColumn("copies", F.lit(1).cast("long")))


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a stored table into rows known to be unique and duplicate candidates.

    Each series' dates are grouped into 32-day bitmap buckets, so only one small row per bucket is shuffled. A bucket
    has duplicates only if it has more rows than set bits. If ``keys`` is not the daily grain, all rows are candidates.
    """
    if set(keys) != set(GRAIN):
        return df.limit(0), df
    daily_df = df.withColumn("_stretch", F.shiftright(F.unix_date("date"), 5))
    bucket_keys = ["_stretch", *SERIES_KEYS]
    is_unique = F.expr(
        "count(*) <=> bit_count(bit_or(shiftleft(1L, unix_date(date) & 31))) AS is_clean"
    )
    is_candidate = build_membership_filter(
        materialize(
            daily_df.groupBy(bucket_keys)
            .agg(is_unique)
            .where("NOT is_clean")
            .select(bucket_keys)
        )
    )
    return daily_df.where(~is_candidate).drop("_stretch"), daily_df.where(
        is_candidate
    ).drop("_stretch")


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Return the input rows and, in the same pass, fail the job on any duplicate key."""
    flagged_df = deduplicate(df, keys, (F.count("*") == 1).alias("_sound"))
    return _assert_valid_rows(
        flagged_df, keys, f"{table_name} repeats the key "
    ).select(df.columns)


def checked_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    cardinality: Literal["many_to_one", "one_to_one"] = "many_to_one",
) -> DataFrame:
    """Left-join two DataFrames, failing the job if duplicate join keys violate ``cardinality``."""
    if cardinality not in ("many_to_one", "one_to_one"):
        raise ValueError(f"unknown cardinality {cardinality!r}")
    if cardinality == "one_to_one":
        left = require_unique(left, on, "the left side")
    return left.join(require_unique(right, on, "the right side"), list(on), "left")


def join_daily(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two daily tables on date, store and product.

    Daily tables compress so well that Spark may underestimate their size and broadcast one. A sort-merge
    join is safe at any size and reuses the deduplication shuffle.
    """
    return left.join(right.hint("merge"), GRAIN, how)


def join_daily_by_series(
    left: DataFrame,
    right: DataFrame,
    table_names: tuple[str, str],
    right_cols: Sequence[str],
) -> DataFrame:
    """Left-join two stored daily tables in a single shuffle by series, adding ``right_cols`` to ``left``.

    Downstream per-series windows need no further shuffle. Map-side ``collect_set`` removes exact duplicates
    before the shuffle, so each set holds at most two rows per day of history. Conflicting rows for a key
    fail the job, and the error identifies the table using ``table_names``.
    """
    other_cols_hash = _row_hash(
        right.withColumn("_side", F.lit(1)), [*GRAIN, *right_cols]
    ).alias("_rest")
    unioned_df = left.withColumn("_side", F.lit(0)).unionByName(
        right.select(*GRAIN, *right_cols, F.lit(1).alias("_side"), other_cols_hash),
        allowMissingColumns=True,
    )
    record = F.struct(
        "date",
        "_side",
        *[column for column in unioned_df.columns if column not in (*GRAIN, "_side")],
    )
    # The generator emits each struct in binary form. Built inside the aggregate, it would be hashed field by field.
    records_df = unioned_df.select(
        *SERIES_KEYS, F.explode(F.array(record)).alias("day")
    )
    grouped_df = records_df.groupBy(*SERIES_KEYS).agg(
        F.sort_array(F.collect_set("day")).alias("day")
    )
    # Sorting by date and side puts a row's join match, or a conflicting duplicate, directly after it.
    next_records = F.slice("day", 2, F.size("day")).alias("next")
    pairs_df = grouped_df.select(
        *SERIES_KEYS, F.inline_outer(F.arrays_zip("day", next_records))
    )
    row = F.col("day")
    next_row = F.when(F.col("next.date").eqNullSafe(F.col("day.date")), F.col("next"))
    is_dup = next_row["_side"].eqNullSafe(row["_side"])
    key = F.concat_ws("|", row["date"], *SERIES_KEYS)
    message = F.format_string(
        "differing rows of %s share the key %s",
        F.lit(list(table_names))[row["_side"]],
        key,
    )
    is_left = F.when(is_dup & (row != next_row), F.raise_error(message)).otherwise(
        (row["_side"] == 0) & ~is_dup
    )
    left_cols = [
        column if column in SERIES_KEYS else row[column].alias(column)
        for column in left.columns
    ]
    return pairs_df.where(is_left).select(
        *left_cols, *[next_row[column].alias(column) for column in right_cols]
    )


def join_master(
    daily_df: DataFrame,
    dim_df: DataFrame,
    how: str = "left",
    series: DataFrame | None = None,
) -> DataFrame:
    """Join daily rows to a product or store dimension table whose first column is the join key.

    A small dimension table is broadcast. Shuffling daily rows by its key would cause skew on high-volume
    stores or products, so a large one is first joined to the distinct series, then to the daily rows on
    the series keys, which matches their window partitioning. ``series`` is an optional table
    with the same series that is cheaper to scan than ``daily_df``.
    """
    join_key = dim_df.columns[0]
    if _fits_broadcast(dim_df):
        return daily_df.join(F.broadcast(dim_df), join_key, how)
    series_dim_df = (
        (daily_df if series is None else series)
        .select(*SERIES_KEYS)
        .distinct()
        .join(dim_df, join_key)
    )
    return daily_df.join(series_dim_df, SERIES_KEYS, how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join on a possibly skewed or null-heavy key. Broadcasts ``lookup_df`` if small, otherwise salts the key."""
    if _fits_broadcast(lookup_df):
        joined_df = df.join(F.broadcast(lookup_df), join_key, "left")
    else:
        joined_df = salted_lookup(df, lookup_df, join_key, salt_cols, keys_from)
    return joined_df.select(
        *df.columns, *[column for column in lookup_df.columns if column != join_key]
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup_df``, which should have few rows per key, salting the join key to avoid skew.

    The salt is a hash of ``salt_cols``, and each lookup row is replicated only for the salts in use.
    ``keys_from`` is an optional table with the same join keys and salt columns that is cheaper to scan than ``df``.
    """
    num_salts = max(get_shuffle_partitions(df.sparkSession), _MIN_SALTS)
    salt = F.pmod(F.xxhash64(*salt_cols), F.lit(num_salts)).alias("_salt")
    replicated_df = (
        (df if keys_from is None else keys_from)
        .select(join_key, salt)
        .distinct()
        .join(lookup_df, join_key)
    )
    return (
        df.select("*", salt)
        .join(replicated_df, [join_key, "_salt"], "left")
        .drop("_salt")
    )


def build_membership_filter(keys_df: DataFrame) -> Column:
    """Build a single-hash Bloom filter predicate that matches every key in the stored table ``keys_df``.

    The bitset has a bounded size, so it can be tested in a scan, before any shuffle. Follow it with an exact
    join to remove false positives.
    """
    num_keys = keys_df.count()
    if not num_keys:
        return F.lit(False)
    num_words = min(max(num_keys, _MIN_FILTER_WORDS), _MAX_FILTER_WORDS)
    bit_index = F.pmod(F.xxhash64(*keys_df.columns), F.lit(64 * num_words))
    word = F.shiftright(bit_index, 6)
    bit = (bit_index % 64).cast("int")
    masks_df = keys_df.select(
        word.alias("id"),
        F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"),
    )
    padded_df = masks_df.union(
        keys_df.sparkSession.range(num_words).withColumn("bits", F.lit(0))
    )
    words_df = padded_df.groupBy("id").agg(F.bit_or("bits").alias("bits"))
    bitset = words_df.agg(
        F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
    ).scalar()
    return F.bit_get(bitset[word], bit) == 1


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate (the actual size for stored tables) is within the broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _row_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    values = [F.col(column) for column in df.columns if column not in keys]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(*values, *[value.isNull() for value in values])


def _assert_valid_rows(
    df: DataFrame, keys: Sequence[str], error_prefix: str
) -> DataFrame:
    message = F.concat(F.lit(error_prefix), F.concat_ws("|", *keys))
    return df.where(F.assert_true("_sound", message).isNull()).drop("_sound")
