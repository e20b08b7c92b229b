"""DataFrame utilities shared by the corpus operators."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.keys import salted_lookup
from shelfcast.sources.scratch import materialize

MAX_BROADCAST_IDS = 2_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STEPS_PER_E = 16

_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_optional_table(
    spark: SparkSession, source: str, name: str
) -> DataFrame | None:
    try:
        return read_table(spark, source, name)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage, letting Spark clean up the shuffle files immediately."""
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def bottom_k(
    rows: DataFrame, metric: Column, count: int, *ties: Column | str
) -> DataFrame:
    """Return the ``count`` rows with the lowest ``metric``, in ascending order. The input is scanned twice.

    A plain sort and limit would send ``count`` rows from every task to a single node. A log-scale histogram
    finds the cutoff first, so only slightly more than ``count`` rows are sent in total, apart from ties.
    """
    bucket = F.floor(F.asinh(metric) * _STEPS_PER_E)
    cutoff_bucket, cumulative_count = 0, 0
    for cutoff_bucket, bucket_size in sorted(
        rows.groupBy(bucket).count().dropna().collect()
    ):
        cumulative_count += bucket_size
        if cumulative_count >= count:
            break
    return rows.where(bucket <= cutoff_bucket).orderBy(metric, *ties).limit(count)


def hash_sample(rows: DataFrame, count: int, *columns: Column | str) -> DataFrame:
    """Sample up to ``count`` rows ordered by a hash of ``columns`` (default: all), independent of partitioning."""
    return bottom_k(
        rows, F.shiftrightunsigned(F.xxhash64(*(columns or rows.columns)), 1), count
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``; true for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    The ids are scanned first to avoid shuffling the texts when there are no duplicates.
    """
    non_null_docs = docs.where(F.col("doc_id").isNotNull())
    if non_null_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return non_null_docs
    rows = non_null_docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduplicated = rows.groupBy("doc_id").agg(
        F.max_by("row", F.struct("text", F.to_json("row"))).alias("row")
    )
    return deduplicated.select("row.*")


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated with ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, treating null ids as equal.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling the texts; larger sets use a shuffle join.
    """
    ids = store(excluded.select(F.col("doc_id").cast("long")))
    n_ids, n_non_null = ids.agg(F.count("*"), F.count("doc_id")).first()
    if n_non_null < n_ids:
        docs = docs.where(F.col("doc_id").isNotNull())
    return docs.join(
        F.broadcast(ids) if n_ids <= MAX_BROADCAST_IDS else ids,
        docs.doc_id == ids.doc_id,
        "left_anti",
    )


def with_canonical_id(digests: DataFrame) -> DataFrame:
    """Replace ``digest`` with ``first_copy``, the smallest ``doc_id`` with that digest. Null digests never match."""
    canonical = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_copy"), F.count("digest").alias("copies")
    )
    non_null_digests = digests.where(F.col("digest").isNotNull())
    joined = salted_lookup(
        non_null_digests,
        canonical.where("copies > 1").drop("copies"),
        "digest",
        ["doc_id"],
    )
    combined = joined.unionByName(
        digests.where(F.col("digest").isNull()), allowMissingColumns=True
    )
    return combined.withColumn("first_copy", F.coalesce("first_copy", "doc_id")).drop(
        "digest"
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last thread exits, unless the session configures it explicitly."""
    with _cleanup_lock:
        manages_conf = (
            spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if manages_conf:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if manages_conf:
            with _cleanup_lock:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP)
