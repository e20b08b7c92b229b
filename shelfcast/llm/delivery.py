"""Verify a delivered dataset against its manifest when only the Merkle root is trusted.

An inclusion proof shows that a row belongs to the dataset, but cannot detect a row omitted along with its manifest
entry. Taken together, however, the proofs establish completeness. If every node splits its weight equally among its
children, a leaf's weight is one over the product of the fan-outs along its proof path, and the weights of distinct
leaves sum to one only if all are present (Kraft, 1949). The tree is therefore never rebuilt, and texts are hashed
without being shuffled.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import store
from shelfcast.llm.manifest import FIELDS, compute_root_from_proof, leaf_digest
from shelfcast.operators.frames import union_all

_DIGEST_CHARS = 64
_COUNTS = ("n_delivered", "n_listed", "n_forged")


class Delivery:
    """Reconcile delivered ``docs`` with their ``manifest`` and a trusted Merkle ``root``.

    The manifest holds the ``doc_id, leaf, proof`` rows produced by ``build_manifest``. Each copy of a duplicate row
    needs its own leaf in the tree, while duplicate manifest entries count once. Null ids are treated as equal, a null
    field differs from an empty one, and texts of any length are hashed in full. Other columns are ignored. If both
    inputs are empty, there are no findings and the delivery is incomplete, since a root represents at least one row.
    """

    def __init__(
        self,
        docs: DataFrame,
        manifest: DataFrame,
        root: str,
        fields: Sequence[str] = FIELDS,
    ):
        doc_id = F.col("doc_id").cast("long")
        is_valid = compute_root_from_proof(F.col("leaf"), F.col("proof")) == root
        leaf_path = F.transform(
            "proof", lambda step: _count_digests(step["left"]).cast("int")
        )
        fanout_product = F.aggregate(
            "proof",
            F.lit(1).cast("long"),
            lambda acc, step: acc * (_count_digests(step["left"], step["right"]) + 1),
        )
        entries = manifest.select(
            doc_id,
            "leaf",
            leaf_path.alias("place"),
            F.when(is_valid, fanout_product).alias("parts"),
        )
        self._entries = store(entries.distinct().drop("place"))

        delivered = docs.select(
            doc_id,
            leaf_digest(fields).alias("leaf"),
            F.lit("n_delivered").alias("counts_as"),
        )
        listed = self._entries.withColumn(
            "counts_as", F.nvl2("parts", F.lit("n_listed"), F.lit("n_forged"))
        )
        counts = [
            F.count_if(F.col("counts_as") == name).alias(name) for name in _COUNTS
        ]
        by_leaf = union_all([delivered, listed]).groupBy("doc_id", "leaf").agg(*counts)
        n_verified = F.sum(F.least("n_delivered", "n_listed")).alias("n_verified")
        self._by_id = store(
            by_leaf.groupBy("doc_id").agg(
                *[F.sum(name).alias(name) for name in _COUNTS], n_verified
            )
        )

    def findings(self) -> DataFrame:
        """Return the counts of delivered rows and of valid and forged manifest entries per ``doc_id``, with a status.

        ``status`` is ``forged`` if any proof fails to match the root. Otherwise it is ``missing`` if a listed row was
        not delivered, ``surplus`` if an unlisted row was, ``changed`` if both apply, and ``verified`` if neither does.
        """
        has_missing, has_surplus = (
            F.col(name) > F.col("n_verified") for name in ("n_listed", "n_delivered")
        )
        status = F.when(F.col("n_forged") > 0, "forged").when(
            has_missing & has_surplus, "changed"
        )
        status = (
            status.when(has_missing, "missing")
            .when(has_surplus, "surplus")
            .otherwise("verified")
        )
        return self._by_id.withColumn("status", status)

    def is_whole(self) -> bool:
        """Return whether the documents exactly match the dataset represented by the Merkle root.

        Only the last node of each level can have a smaller fan-out, so there are few distinct leaf weights, and they
        are summed as exact fractions.
        """
        if not self.findings().where("status != 'verified'").isEmpty():
            return False
        return (
            sum(
                Fraction(n_leaves, denom)
                for denom, n_leaves in self._entries.groupBy("parts").count().collect()
            )
            == 1
        )


def _count_digests(*digest_cols: Column) -> Column:
    return F.floor(F.length(F.concat(*digest_cols)) / _DIGEST_CHARS)
