"""A Merkle manifest: a root digest for the whole dataset and a short inclusion proof for each document.

Each group of documents has its own tree, and a top-level tree combines their subroots. A bitmap index assigns each
leaf a rank, which determines its shuffle key and its slot among its neighbours. Each shuffle reduces a *tier* of
three levels, so a group of any size is distributed across tasks in subtrees of a few hundred nodes. Proofs are
expanded from the top tier down and are never shuffled at leaf granularity.

Digests are lower-case hexadecimal SHA-256. A parent's digest is the hash of its children's concatenated hex digests.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.bitmaps import with_rank
from shelfcast.llm.corpus import store
from shelfcast.operators.ranking import with_row_number

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 8

_LEVELS_PER_TIER = 3


def build_manifest(
    docs: DataFrame,
    group_col: str = "lang",
    fields: Sequence[str] = FIELDS,
    arity: int = ARITY,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf``, ``position`` within its group, ``subroot``, ``root`` and ``proof``.

    Leaves are sorted by ``doc_id`` within each group. Consecutive nodes are hashed in batches of ``arity`` (the last
    may be smaller) until one remains. Subroots are reduced the same way, ordered bytewise by group. A proof lists the
    ``left`` and ``right`` siblings at each level from the leaf up. The columns in ``carry`` are passed through.

    Every row becomes a leaf, regardless of text length. Null and empty fields hash differently, and null groups and
    ids sort first. Rows that share an id, including exact duplicates, are ordered by leaf digest.
    Other columns are ignored regardless of their names. Empty input gives no rows and therefore no root.
    """
    if arity < 2:
        raise ValueError("a tree needs an arity of at least 2")
    doc_id = F.col("doc_id").cast("long")
    leaves = docs.select(
        F.coalesce(
            F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit("")
        ).alias("group"),
        F.coalesce(doc_id, F.lit(-(2**63))).alias("key"),
        leaf_digest(fields).alias("digest"),
        F.struct(doc_id.alias("doc_id"), *carry).alias("payload"),
    )
    group_tiers = _build_tiers(with_rank(leaves, ["payload.doc_id", "digest"]), arity)

    subroots = with_row_number(
        group_tiers[-1].select("group", "digest"), ["group"], "number"
    ).select(
        F.lit("").alias("group"),
        F.lit(group_tiers[-1].count()).cast("long").alias("group_size"),
        (F.col("number") - 1).alias("rank"),
        "digest",
        F.col("group").alias("payload"),
    )
    top_tiers = _build_tiers(subroots, arity)
    empty_proof = F.array().cast("array<struct<left: string, right: string>>")
    root = top_tiers[-1].select(
        "group", "rank", empty_proof.alias("proof"), F.col("digest").alias("root")
    )
    group_roots = _expand_tiers(top_tiers, root, arity).selectExpr(
        "payload AS group", "0L AS rank", "proof", "root", "digest AS subroot"
    )
    return _expand_tiers(group_tiers, group_roots, arity).selectExpr(
        "payload.*", "digest AS leaf", "rank AS position", "subroot", "root", "proof"
    )


def audit_manifest(docs: DataFrame, received: Mapping[str, str]) -> DataFrame:
    """Build the manifest of ``docs`` and verify a recipient's copy of each row against it.

    ``received`` maps field names to the columns with the recipient's values. Returns ``doc_id, leaf, subroot, root``,
    ``proof_sha256`` (the digest of all siblings), ``folded_root`` (the root recomputed from the received row) and
    ``verified`` (whether the roots match). Edge cases are handled as in ``build_manifest``.
    """
    received_leaf = leaf_digest([received.get(name, name) for name in FIELDS]).alias(
        "received_leaf"
    )
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["left"], step["right"])), ""
    )
    recomputed = build_manifest(docs, carry=[received_leaf]).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        compute_root_from_proof(F.col("received_leaf"), F.col("proof")).alias(
            "folded_root"
        ),
    )
    return recomputed.withColumn("verified", F.col("folded_root") == F.col("root"))


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<text>``, or as ``-`` if null."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*[F.coalesce(value, F.lit("-")) for value in length_prefixed]), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if neither was modified."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _build_tiers(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """Build and materialize tiers bottom-up from ranked nodes until a tier has one row per group.

    Each row is a subtree, with per-level digest arrays (``level_0`` and up) and its own ``rank`` and ``digest``.
    """
    width, tiers = arity**_LEVELS_PER_TIER, []
    while not tiers or not tiers[-1].where("rank > 0").isEmpty():
        entry = F.struct(
            (F.col("rank") % width).cast("int"), F.struct("digest", "payload")
        )
        grouped = nodes.groupBy(
            "group", "group_size", F.expr(f"rank div {width} AS rank")
        ).agg(F.map_from_entries(F.collect_list(entry)).alias("slots"))
        slots = F.transform(
            F.sequence(F.lit(0), F.size("slots") - 1), lambda slot: F.col("slots")[slot]
        )
        tier = grouped.withColumn("slots", slots).selectExpr(
            "group",
            "group_size",
            "rank",
            "slots.payload AS payloads",
            "slots.digest AS level_0",
        )
        for depth in range(_LEVELS_PER_TIER):
            children = F.col(f"level_{depth}")
            parents = F.when(
                _has_parents(len(tiers), depth, arity),
                _hash_parent_level(children, arity),
            ).otherwise(children)
            tier = tier.withColumn(f"level_{depth + 1}", parents)
        top_level_col = f"level_{_LEVELS_PER_TIER}"
        tiers.append(
            store(
                tier.withColumn("digest", F.col(top_level_col)[0]).drop(top_level_col)
            )
        )
        nodes = tiers[-1].withColumn("payload", F.lit(""))
    return tiers


def _expand_tiers(
    tiers: Sequence[DataFrame], roots: DataFrame, arity: int
) -> DataFrame:
    """Expand tiers top-down into leaves, each with its ``digest``, ``payload`` and the columns of its group's root."""
    nodes, slot = roots, F.col("slot")
    for tier_idx, tier in reversed(list(enumerate(tiers))):
        nodes = tier.join(nodes.select(roots.columns), ["group", "rank"])
        for depth in reversed(range(_LEVELS_PER_TIER)):
            level_col = f"level_{depth}"
            left, right = (
                F.array_join(F.slice(level_col, *span), "")
                for span in ((1, slot), (slot + 2, arity))
            )
            extended_proof = F.array_prepend(
                "proof", F.struct(left.alias("left"), right.alias("right"))
            )
            slice_sizes = {"payloads": arity**depth} | {
                f"level_{lower}": arity ** (depth - lower) for lower in range(depth)
            }
            child_cols = {
                name: F.slice(name, slot * size + 1, size)
                for name, size in slice_sizes.items()
            }
            child_cols["rank"] = F.col("rank") * arity + slot
            child_cols["proof"] = F.when(
                _has_parents(tier_idx, depth, arity), extended_proof
            ).otherwise(F.col("proof"))
            children = nodes.drop("digest").select(
                "*", F.posexplode(level_col).alias("slot", "digest")
            )
            nodes = children.withColumns(child_cols).drop(level_col, "slot")
    return nodes.withColumn("payload", F.col("payloads")[0])


def _hash_parent_level(level: Column, arity: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(level), F.lit(arity))
    return F.transform(
        starts,
        lambda start: F.sha2(F.array_join(F.slice(level, start, arity), ""), 256),
    )


def _has_parents(tier_idx: int, depth: int, arity: int) -> Column:
    """Check whether a group still has multiple nodes at this level. If not, its single node is promoted unchanged."""
    return F.col("group_size") > arity ** (tier_idx * _LEVELS_PER_TIER + depth)
