"""An exact Jaccard self-join on word shingles, computed as a blocked product of the incidence matrix with itself.

Rows are blocked with their most similar documents, and a *tile* is the product of two blocks. Prefix and
positional filtering determine which rows a tile needs: two sets can reach the threshold only if they share one
of their rarest columns, and the later that column appears in one set, the smaller the other must be. Common
phrases therefore generate no candidate pairs, and most tiles are never materialized.
"""

from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.corpus import (
    get_texts_by_id,
    deduplicate_by_id,
    store,
    with_canonical_id,
    exclude_ids,
)
from shelfcast.llm.incidence import summarize_shingle_sets, build_incidence_entries
from shelfcast.llm.overlaps import Block, compute_overlaps, label_components
from shelfcast.llm.tasks import Columns, map_groups
from shelfcast.operators.keys import salted_lookup

_ROW = ("doc_id", "n_shingles", "columns", "weights")
_PARTNERS_PER_SALT = 64
_DEALING_STEPS = 1 << 30


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A shingle is ``shingle_words``
    consecutive words, or the whole text if it is shorter. Texts are never truncated. Null texts and texts without
    words match nothing, not even their duplicates. Rows with a null ``doc_id`` are dropped, and rows that share
    an id are deduplicated by keeping the maximum text. Other columns are ignored, and empty input gives empty
    output. A block holds about ``block_rows`` rows or ``block_entries`` entries, which bounds task memory
    without affecting the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        block_rows: int = 512,
        block_entries: int = 500_000,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._texts = get_texts_by_id(docs)
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._shingle_words = shingle_words
        self._block_rows = block_rows
        self._block_entries = block_entries

    @cached_property
    def members(self) -> DataFrame:
        """``doc_id``, ``n_shingles`` and the canonical id ``first_copy``, the smallest id with the same shingle set."""
        return store(
            with_canonical_id(
                store(summarize_shingle_sets(self._texts, self._shingle_words))
            )
        )

    def links(self) -> DataFrame:
        """Return all matching canonical pairs as ``doc_id``, a smaller ``other_id``, ``overlap`` and ``similarity``.

        The output is quadratic in the size of a near-duplicate cluster; ``components`` avoids enumerating the pairs.
        """
        threshold = self._threshold

        def score_pairs(tile: pa.Table) -> Columns:
            ids = tile["doc_id"].to_numpy()
            sizes = tile["n_shingles"].to_numpy()
            left, right, overlap = _find_similar_pairs(tile, threshold)
            low_ids, high_ids = np.sort([ids[left], ids[right]], axis=0)
            return (
                high_ids,
                low_ids,
                overlap,
                overlap / (sizes[left] + sizes[right] - overlap),
            )

        tiles = _replicate_to_tiles(self._blocked(self._rows))
        return map_groups(
            tiles,
            ["tile"],
            score_pairs,
            "doc_id long, other_id long, overlap long, similarity double",
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component.

        The first pass compares each block only with itself and its anchor. Rows connected to their anchor are
        marked ``settled`` and are not compared with each other again, which avoids quadratic cost on large
        near-duplicate clusters. The second pass processes the remaining tiles.
        """
        blocked = self._blocked(self._rows)
        anchors = (
            blocked.select("block")
            .distinct()
            .join(self._rows, F.expr("block.group.anchor = doc_id"))
        )
        with_anchors = blocked.where("doc_id != anchor").unionByName(anchors)
        diagonal = with_anchors.select(
            F.col("block").alias("tile"), F.lit(0).alias("side"), *_ROW
        )
        local_edges = store(self._spanning_edges(diagonal))

        anchor_roots = local_edges.where("high = tile.group.anchor").select(
            "tile", "low"
        )
        connected = local_edges.join(anchor_roots, ["tile", "low"]).select(
            F.col("high").alias("doc_id"), "tile.group.anchor"
        )
        flags = connected.distinct().withColumn("reached", F.lit(True))
        flagged = self._rows.join(flags, ["doc_id", "anchor"], "left")
        regrouped = self._blocked(
            flagged.withColumn("settled", F.col("reached").isNotNull()).drop("reached")
        )
        remaining_edges = self._spanning_edges(_replicate_to_tiles(regrouped))

        edges = (
            local_edges.select("high", "low")
            .union(remaining_edges.select("high", "low"))
            .where("high != low")
        )
        roots = connected_components(edges).withColumnRenamed("node", "first_copy")
        with_roots = salted_lookup(self.members, roots, "first_copy", ["doc_id"])
        return with_roots.select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "first_copy").alias("component_id"),
        )

    @cached_property
    def _rows(self) -> DataFrame:
        """Matrix rows of the canonical documents that have enough shared shingles to possibly match.

        At threshold t, sets of sizes n and m need an overlap of at least t*n and t/(1+t)*(n+m). That much weight must
        remain from their first common column onward. ``rooms`` holds the largest feasible m for each prefix column
        that could be that column. ``anchor`` is the ``first_doc`` with which the row shares the most weight.
        """
        t = self._threshold
        doc_window = Window.partitionBy("doc_id")
        sizes = self.members.where("doc_id = first_copy").drop("first_copy")
        total_shingles = sizes.agg(F.sum("n_shingles")).first()[0] or 0
        distinct_texts = exclude_ids(
            self._texts, self.members.where("doc_id != first_copy")
        )
        in_prefix = (
            F.col("remaining") * t.denominator >= F.col("n_shingles") * t.numerator
        )
        max_other_size = F.expr(
            f"remaining * {t.denominator + t.numerator} div {t.numerator} - n_shingles"
        )

        entries = (
            build_incidence_entries(distinct_texts, self._shingle_words, total_shingles)
            .join(sizes, "doc_id")
            .withColumn(
                "remaining", F.sum("weight").over(doc_window.orderBy(F.desc("column")))
            )
            .withColumn(
                "affinity",
                F.sum("weight").over(Window.partitionBy("doc_id", "first_doc")),
            )
        )
        rows = entries.groupBy("doc_id", "n_shingles").agg(
            F.sort_array(F.collect_list(F.struct("column", "weight"))).alias("entries"),
            F.sort_array(
                F.collect_list(F.when(in_prefix, max_other_size)), asc=False
            ).alias("rooms"),
            F.min(F.struct(-F.col("affinity"), "first_doc"))["first_doc"].alias(
                "anchor"
            ),
        )
        new_columns = {
            "columns": F.col("entries.column"),
            "weights": F.col("entries.weight"),
            "settled": F.lit(False),
        }
        return store(
            rows.where(F.size("rooms") > 0).withColumns(new_columns).drop("entries")
        )

    def _blocked(self, rows: DataFrame) -> DataFrame:
        """Add a ``block`` column by grouping rows on ``anchor`` and ``settled`` and slicing each group by set size.

        Slice boundaries come from a size histogram, so no group is sorted. Rows of equal size are distributed by hash.
        """
        load = F.greatest(
            F.count("*") / self._block_rows,
            F.sum(F.size("columns")) / self._block_entries,
        )
        keyed = rows.withColumn("kind", F.struct("anchor", "settled", "n_shingles"))
        size_window = Window.partitionBy("kind.anchor", "kind.settled").orderBy(
            "kind.n_shingles"
        )
        histogram = (
            keyed.groupBy("kind")
            .agg(load.alias("load"))
            .withColumn("filled", F.sum("load").over(size_window))
        )
        with_loads = salted_lookup(
            keyed, store(histogram.where("filled > 1")), "kind", ["doc_id"]
        )
        hash_fraction = (
            F.pmod(F.xxhash64("doc_id", "anchor"), F.lit(_DEALING_STEPS)) + 0.5
        ) / _DEALING_STEPS
        slice_id = F.zeroifnull(
            F.floor(F.col("filled") - hash_fraction * F.col("load"))
        )
        block = F.struct(
            F.struct("anchor", "settled").alias("group"), slice_id.alias("slice")
        )
        return store(with_loads.select(*rows.columns, block.alias("block")))

    def _spanning_edges(self, tiles: DataFrame) -> DataFrame:
        """Return an edge from each document (``high``) to the smallest id (``low``) in its component of each ``tile``."""
        threshold = self._threshold

        def build_edges(tile: pa.Table) -> Columns:
            tile = tile.sort_by("doc_id")
            ids = tile["doc_id"].to_numpy()
            left, right, _ = _find_similar_pairs(tile, threshold)
            return (
                tile["tile"].combine_chunks(),
                ids,
                ids[label_components(len(ids), left, right)],
            )

        return map_groups(
            tiles,
            ["tile"],
            build_edges,
            f"tile {dict(tiles.dtypes)['tile']}, high long, low long",
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all its columns.

    Rows that share an id are deduplicated by keeping the one with the maximum text. Rows with a null id and
    texts without words cannot be compared and are kept.
    """
    unique_docs = deduplicate_by_id(docs)
    duplicates = (
        JaccardJoin(unique_docs, threshold, shingle_words)
        .components()
        .where("doc_id != component_id")
    )
    return exclude_ids(unique_docs, duplicates).unionByName(
        docs.where(F.col("doc_id").isNull())
    )


def _replicate_to_tiles(blocked: DataFrame) -> DataFrame:
    """Replicate each row to every tile where it may have a match. ``side`` is -1 or 1, or 0 on the diagonal."""
    prefix = F.inline(
        F.arrays_zip(F.slice("columns", 1, F.size("rooms")), "rooms")
    ).alias("col", "room")
    probes = blocked.select("doc_id", "n_shingles", "block", prefix)
    postings = probes.groupBy("col", "block").agg(
        F.min("n_shingles").alias("n_shingles"), F.max("room").alias("room")
    )
    size_filter = "n_shingles <= other_room AND other_shingles <= room"
    candidates = (
        _find_candidate_block_pairs(store(postings))
        .where(size_filter)
        .drop("n_shingles", "room")
    )
    target_blocks = (
        probes.join(candidates, ["col", "block"])
        .where(size_filter)
        .select("doc_id", "other")
        .distinct()
    )
    replicas = blocked.join(target_blocks, "doc_id")
    tile = F.struct(
        F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"),
    )
    return replicas.select(
        tile.alias("tile"),
        F.expr("int(block > other) - int(block < other) AS side"),
        *_ROW,
    )


def _find_candidate_block_pairs(postings: DataFrame) -> DataFrame:
    """Pair each block with every ``other`` that shares a prefix column, adding its minimum size and maximum ``room``.

    Blocks are joined to whole groups first, so a large settled group generates no internal pairs. Columns shared
    by many blocks are salted according to the number of pairs they generate.
    """
    grouped = postings.withColumn("group", F.col("block.group"))
    skipped_pairs = F.sum(
        F.when(F.col("group.settled"), F.col("count") * F.col("count")).otherwise(0)
    )
    num_salts = F.ceil(
        (F.sum("count") - skipped_pairs / F.sum("count")) / _PARTNERS_PER_SALT
    ).alias("salts")
    skewed_keys = (
        grouped.groupBy("col", "group")
        .count()
        .groupBy("col")
        .agg(num_salts)
        .where("salts > 1")
    )
    salted = store(
        salted_lookup(grouped, skewed_keys, "col", ["block"]).fillna({"salts": 1})
    )

    left = salted.select(
        *postings.columns, F.pmod(F.xxhash64("block"), "salts").alias("salt")
    )
    aliases = ("block AS other", "n_shingles AS other_shingles", "room AS other_room")
    right = salted.selectExpr(
        "col", "group", *aliases, "explode(sequence(0, salts - 1)) AS salt"
    )
    block_group_pairs = left.join(
        right.select("col", "salt", "group").distinct(), ["col", "salt"]
    )
    return block_group_pairs.where("block.group != group OR NOT group.settled").join(
        right, ["col", "salt", "group"]
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and overlaps of the tile's pairs that meet the similarity threshold."""
    sides = tile["side"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    overlaps = compute_overlaps(_block(tile.take(left)), _block(tile.take(right)))
    is_match = (
        overlaps * threshold.denominator
        >= (sizes[left, None] + sizes[right] - overlaps) * threshold.numerator
    )
    left_idx, right_idx = np.nonzero(is_match if sides.any() else np.triu(is_match, 1))
    return left[left_idx], right[right_idx], overlaps[left_idx, right_idx]


def _block(rows: pa.Table) -> Block:
    columns = rows["columns"].combine_chunks()
    weights = rows["weights"].combine_chunks()
    entries = columns.value_parent_indices(), columns.flatten(), weights.flatten()
    return Block(len(rows), *(values.to_numpy() for values in entries))
