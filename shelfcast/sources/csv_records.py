"""Reassemble multiline CSV records without shuffling the whole file.

A line break is inside a quoted value if an odd number of quotes precede it in the file. Per-split quote counts
tell each task whether its split starts inside a value. Each task then concatenates its lines locally, and only
the fragments of records that cross a split boundary are shuffled.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize
from shelfcast.sources.table_files import SOURCE_FILE_COLUMN

# Maximum size of a single Spark string value.
_MAX_VALUE_BYTES = 2**31 - 16
_SPLIT_KEYS = [SOURCE_FILE_COLUMN, "block"]


def quote_parity() -> Column:
    """Return 1 if ``text`` has an odd number of quotes (it opens or closes a multiline value), else 0."""
    return (F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))) % 2


def join_quoted_lines(
    lines_df: DataFrame, max_record_bytes: int | None = None
) -> DataFrame:
    """Merge lines into complete records, keyed by the source file, ``block`` and ``line`` of their first line.

    ``lines_df`` must come directly from a scan of files with balanced quotes. Two stray quotes far apart look
    like one huge value; ``max_record_bytes`` fails the job before any task assembles it across splits.
    """
    lines_df = with_fixed_splits(lines_df)
    preceding_window = (
        Window.partitionBy(SOURCE_FILE_COLUMN)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = materialize(
        lines_df.groupBy(*_SPLIT_KEYS)
        .agg(F.sum(quote_parity()).alias("own"))
        .withColumn("before", F.coalesce(F.sum("own").over(preceding_window), F.lit(0)))
    )
    complete_df = (
        _get_record_fragments(lines_df, splits_df)
        .where(F.col("open_record").isNull())
        .select(lines_df.columns)
    )
    fragmented_splits_df = splits_df.where(
        (F.col("before") % 2 == 1) | (F.col("own") % 2 == 1)
    )
    if fragmented_splits_df.isEmpty():
        return complete_df

    grouped_fragments = materialize(
        _get_record_fragments(lines_df, fragmented_splits_df).where(
            F.col("open_record").isNotNull()
        )
    ).groupBy(SOURCE_FILE_COLUMN, "open_record")
    limit = _MAX_VALUE_BYTES if max_record_bytes is None else max_record_bytes
    if (
        oversized := grouped_fragments.agg(F.sum(F.octet_length("text")).alias("size"))
        .where(F.col("size") > limit)
        .first()
    ):
        raise ValueError(
            f"unreadable record in {oversized[SOURCE_FILE_COLUMN]}: a quote stays open for over {limit} bytes"
        )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    merged_df = grouped_fragments.agg(
        sorted_fragments[0].alias("first"),
        F.array_join(sorted_fragments.text, "\n").alias("text"),
    )
    return complete_df.unionByName(
        merged_df.select(SOURCE_FILE_COLUMN, "first.block", "first.line", "text")
    )


def with_line_numbers(records_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Replace ``block`` and ``line`` with the 1-based ``line_number`` at which each record starts in its file.

    The records must derive from ``lines_df``, whose splits must be fixed. Only one count per split is shuffled.
    """
    preceding_window = (
        Window.partitionBy(SOURCE_FILE_COLUMN)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        F.min("line").alias("first"), F.count("*").alias("lines")
    )
    offsets_df = counts_df.select(
        *_SPLIT_KEYS,
        (
            F.zeroifnull(F.sum("lines").over(preceding_window)) - F.col("first") + 1
        ).alias("shift"),
    )
    # Safe to broadcast: one small row per split is less than the split metadata Spark already holds.
    joined_df = records_df.join(F.broadcast(materialize(offsets_df)), _SPLIT_KEYS)
    return joined_df.withColumn("line_number", F.col("line") + F.col("shift")).drop(
        "block", "line", "shift"
    )


def with_fixed_splits(lines_df: DataFrame) -> DataFrame:
    """Plan the scan once to pin its splits. Spark sizes them by available cores, which may change between passes."""
    spark = lines_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            lines_df._jdf.javaRDD(), lines_df._jdf.schema()
        ),
        spark,
    )


def _get_record_fragments(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return one fragment per record and split. ``open_record`` identifies the record, or is null if complete."""

    def merge_lines(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        def get_split_start_mask(table: pa.Table) -> np.ndarray:
            key_changes = [
                pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
                for name in _SPLIT_KEYS
            ]
            return np.concatenate([[True], np.logical_or(*key_changes)])

        def build_fragments(table: pa.Table) -> list:
            quotes_before = table["before"].to_numpy()
            parity = table["unpaired"].to_numpy()
            starts = np.flatnonzero(
                get_split_start_mask(table) | (quotes_before % 2 == 0)
            )
            offsets = np.append(starts, len(table))
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, table["text"].combine_chunks()), "\n"
            )
            is_complete = (quotes_before[starts] % 2 == 0) & (
                (quotes_before + parity)[offsets[1:] - 1] % 2 == 0
            )
            fragments = (
                table.select([*_SPLIT_KEYS, "line"])
                .take(starts)
                .append_column("text", texts)
            )
            return fragments.append_column(
                "open_record", pa.array(quotes_before[starts] // 2, mask=is_complete)
            ).to_batches()

        buffered, last_split, carried_quotes = [], None, 0
        for table in (
            pa.Table.from_batches([batch]) for batch in batches if len(batch)
        ):
            # Count the unpaired quotes before each line, continuing from the previous batch.
            parity, is_split_start = table["unpaired"].to_numpy(), get_split_start_mask(
                table
            )
            batch_quotes = np.cumsum(parity, dtype=np.int64) - parity
            split_quotes = batch_quotes - np.maximum.accumulate(
                np.where(is_split_start, batch_quotes, 0)
            )
            if [table[name][0] for name in _SPLIT_KEYS] == last_split:
                split_quotes[np.cumsum(is_split_start) == 1] += carried_quotes
                is_split_start[0] = False
            last_split = [table[name][-1] for name in _SPLIT_KEYS]
            carried_quotes = split_quotes[-1] + parity[-1]
            quotes_before = table["before"].to_numpy() + split_quotes
            table = table.drop_columns("before").append_column(
                "before", pa.array(quotes_before)
            )

            # Buffer the last fragment, since it may continue in the next batch.
            starts = np.flatnonzero(is_split_start | (quotes_before % 2 == 0))
            if len(starts) and (buffered or starts[-1]):
                yield from build_fragments(
                    pa.concat_tables([*buffered, table[: starts[-1]]])
                )
                buffered, table = [], table[starts[-1] :]
            buffered.append(table)
        if buffered:
            yield from build_fragments(pa.concat_tables(buffered))

    # Safe to broadcast: one small row per split is less than the split metadata Spark already holds.
    joined_df = lines_df.withColumn("unpaired", quote_parity()).join(
        F.broadcast(splits_df.drop("own")), _SPLIT_KEYS
    )
    return joined_df.mapInArrow(
        merge_lines,
        f"{SOURCE_FILE_COLUMN} string, block long, line long, text string, open_record long",
    )
