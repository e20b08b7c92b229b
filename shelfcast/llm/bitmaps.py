"""Rank rows by id within each group using a bitmap index instead of a sort (succinct rank; Jacobson, 1989).

Each task sets the bits for the ids it reads, and the partial bitmaps are merged with bitwise OR. A *block* covers
4,096 ids and stores only its non-zero 64-bit words, a presence mask identifying them, and a rank directory of the set
bits before each word. Empty blocks are omitted, so ids can be arbitrarily sparse. No step collects more than 4,096
entries, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.corpus import store
from shelfcast.operators.keys import lookup_join
from shelfcast.operators.ranking import with_row_number

_WORD_BITS = 6
_BLOCK_BITS = 2 * _WORD_BITS
_FAN_OUT_BITS = 12


def with_rank(df: DataFrame, tiebreakers: Sequence[Column | str]) -> DataFrame:
    """Add each row's zero-based ``rank`` by its long ``key`` within its ``group``, along with ``group_size``.

    ``key`` and ``group`` must be non-null. Only rows with duplicate keys are sorted, using ``tiebreakers``.
    """
    input_df = store(df.withColumn("_row", F.monotonically_increasing_id()))
    blocks_df = store(_build_bitmap_blocks(input_df))
    has_ties_expr = F.bool_or(F.col("size") > F.element_at("directory", -1))
    min_node, max_node, has_ties = blocks_df.agg(
        F.min("node"), F.max("node"), has_ties_expr
    ).first()
    index_df = _with_offsets(blocks_df, min_node or 0, max_node or 0)
    ranked_df = (
        _rank_with_ties(input_df, index_df, tiebreakers)
        if has_ties
        else _rank_unique_keys(input_df, index_df)
    )
    return ranked_df.select(*df.columns, "rank", "group_size")


def _build_bitmap_blocks(df: DataFrame) -> DataFrame:
    """Build one block per ``group`` and ``node``: ``present`` mask, ``words``, ``directory`` and ``size`` in rows."""
    words_df = df.groupBy("group", F.shiftright("key", _WORD_BITS).alias("word")).agg(
        F.bit_or(_bit_mask(F.col("key"))).alias("bits"), F.count("*").alias("size")
    )
    blocks_df = words_df.groupBy(
        "group", F.shiftright("word", _WORD_BITS).alias("node")
    ).agg(
        F.bit_or(_bit_mask(F.col("word"))).alias("present"),
        F.map_from_entries(
            F.collect_list(F.struct(_bit_index(F.col("word")), "bits"))
        ).alias("words"),
        F.sum("size").alias("size"),
    )
    ordered_words = F.array_compact(
        F.transform(
            F.sequence(F.lit(0), F.lit(63)), lambda i: F.try_element_at("words", i)
        )
    )
    directory = F.aggregate(
        "words",
        F.array(F.lit(0)),
        lambda acc, bits: F.array_append(
            acc, F.element_at(acc, -1) + F.bit_count(bits)
        ),
    )
    return blocks_df.withColumn("words", ordered_words).withColumn(
        "directory", directory
    )


def _with_offsets(nodes_df: DataFrame, min_node: int, max_node: int) -> DataFrame:
    """Add each node's row ``offset`` and ``group_size``, using as many prefix-sum levels as the id range requires."""
    is_top_level = max_node - min_node < 1 << _FAN_OUT_BITS
    children_df = nodes_df.withColumn(
        "parent", F.lit(0) if is_top_level else F.shiftright("node", _FAN_OUT_BITS)
    )
    sibling_window = Window.partitionBy("group", "parent").orderBy("node")
    local_offset = F.zeroifnull(
        F.sum("size").over(sibling_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    if is_top_level:
        full_window = sibling_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return children_df.withColumns(
            {"offset": local_offset, "group_size": F.sum("size").over(full_window)}
        )
    parents_df = children_df.groupBy("group", F.col("parent").alias("node")).agg(
        F.sum("size").alias("size")
    )
    offsets_df = _with_offsets(
        parents_df, min_node >> _FAN_OUT_BITS, max_node >> _FAN_OUT_BITS
    )
    parent_offsets_df = offsets_df.select(
        "group",
        F.col("node").alias("parent"),
        F.col("offset").alias("above"),
        "group_size",
    )
    return children_df.join(parent_offsets_df, ["group", "parent"]).withColumn(
        "offset", F.col("above") + local_offset
    )


def _rank_unique_keys(keys_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Compute rank as the block offset plus the popcounts of preceding words and of lower bits in the key's word."""
    word_index = F.bit_count(
        _bits_below(F.col("present"), F.shiftright("key", _WORD_BITS))
    )
    rank = (
        F.col("offset")
        + F.col("directory")[word_index]
        + F.bit_count(_bits_below(F.col("words")[word_index], F.col("key")))
    )
    joined_df = keys_df.withColumn("node", F.shiftright("key", _BLOCK_BITS)).join(
        index_df, ["group", "node"]
    )
    return joined_df.select(*keys_df.columns, "node", rank.alias("rank"), "group_size")


def _rank_with_ties(
    df: DataFrame, index_df: DataFrame, tiebreakers: Sequence[Column | str]
) -> DataFrame:
    """Rank any number of rows per key. The bitmap counts each key once, so a block's earlier duplicates are added."""
    join_key = F.struct("group", "key").alias("_pair")
    preceding_window = (
        Window.partitionBy("group", "node")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_rank = F.col("rank") + F.zeroifnull(
        F.sum(F.col("count") - 1).over(preceding_window)
    )
    start_ranks_df = _rank_unique_keys(
        df.groupBy("group", "key").count(), index_df
    ).select(join_key, "count", start_rank.alias("rank"), "group_size")
    ranked_df = store(
        lookup_join(df.select("*", join_key), store(start_ranks_df), "_pair", ["_row"])
    )
    ties_df = store(
        with_row_number(
            ranked_df.where("count > 1"), ["_pair", *tiebreakers, "_row"], "_number"
        )
    )
    min_row_numbers_df = store(
        ties_df.groupBy("_pair").agg(F.min("_number").alias("_first"))
    )
    resolved_ties_df = lookup_join(
        ties_df, min_row_numbers_df, "_pair", ["_row"]
    ).withColumn("rank", F.expr("rank + _number - _first"))
    return ranked_df.where("count = 1").unionByName(
        resolved_ties_df.select(ranked_df.columns)
    )


def _bit_index(value: Column) -> Column:
    return value.bitwiseAND(63).cast("int")


def _bit_mask(value: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), _bit_index(value))


def _bits_below(word: Column, value: Column) -> Column:
    """Mask ``word`` to the bits below the bit index of ``value``."""
    return word.bitwiseAND(
        F.bitwise_not(
            F.call_function("shiftleft", F.lit(-1).cast("long"), _bit_index(value))
        )
    )
