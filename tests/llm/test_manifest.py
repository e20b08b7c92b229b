"""Test the manifest against an in-memory reference Merkle tree. The tampered texts are synthetic."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import manifest
from shelfcast.llm.bitmaps import with_rank
from shelfcast.llm.delivery import Delivery
from shelfcast.llm.manifest import (
    FIELDS,
    audit_manifest,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)
from tests.llm.prose import EDGE_CASE_ROWS
from tests.made_up import create_df
from tests.settings import LARGE_TABLE_CONFIGS, spark_settings
from tests.shuffles import collect_shuffle_metrics

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string"
CONFLICTING_COLUMNS = (
    "group",
    "key",
    "digest",
    "payload",
    "rank",
    "leaf",
    "root",
    "proof",
    "received_leaf",
    "verified",
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc):
    return digest(
        *[
            "-" if doc[name] is None else f"{len(str(doc[name]).encode())}:{doc[name]}"
            for name in FIELDS
        ]
    )


def tree(nodes, arity):
    """Return the Merkle root and each leaf's inclusion proof (left and right sibling hashes per level)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for index, proof in enumerate(proofs):
            group_index, offset = divmod(index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def entries(docs, arity=8):
    langs = sorted(
        {doc["lang"] for doc in docs},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_docs = sorted(
        docs,
        key=lambda doc: (
            doc["doc_id"] is not None,
            doc["doc_id"],
            reference_leaf_hash(doc),
        ),
    )
    groups = [[doc for doc in sorted_docs if doc["lang"] == lang] for lang in langs]
    trees = [
        tree([reference_leaf_hash(doc) for doc in group], arity) for group in groups
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in trees], arity)
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for position, (doc, proof) in enumerate(zip(group, proofs)):
            yield doc, position, subroot, root, proof + subroot_proof


def reference_audit(docs):
    for doc, _, subroot, root, proof in entries(docs):
        node = reference_leaf_hash(doc | {"text": doc["received"]})
        for left, right in proof:
            node = digest(left, node, right)
        yield doc["doc_id"], reference_leaf_hash(doc), subroot, root, digest(
            *map("".join, proof)
        ), node, node == root


def make_doc(doc_id, lang, text="Text", **overrides):
    return {
        "doc_id": doc_id,
        "source": "web",
        "lang": lang,
        "n_chars": 4,
        "text": text,
        "received": text,
    } | overrides


def table(spark, docs):
    df = create_df(spark, SCHEMA, [tuple(doc.values()) for doc in docs])
    return df.repartition(3).withColumns(
        {name: F.lit("junk") for name in CONFLICTING_COLUMNS}
    )


def test_audit_matches_reference_at_boundary_group_sizes(spark):
    sizes = {
        None: 1,
        "": 2,
        "Z": 7,
        "a": 8,
        "é": 9,
        "￿": 64,
        "\U0001f600": 65,
        "b": 512,
        "c": 513,
        "d": 4100,
    }
    rng = random.Random(0)
    docs = [
        make_doc(n, lang)
        for lang, size in sizes.items()
        for n in rng.sample(range(-9000, 9000), size)
    ]
    docs = [
        doc | {"received": "text"} if doc["doc_id"] % 3 == 0 else doc for doc in docs
    ]
    actual = audit_manifest(table(spark, docs), {"text": "received"}).collect()
    assert sorted(actual) == sorted(reference_audit(docs))
    assert all(row.verified == (row.doc_id % 3 != 0) for row in actual)


def test_every_edge_case_row_becomes_a_leaf(spark):
    docs = [
        make_doc(doc_id, lang, text, source=None, n_chars=None)
        for doc_id, text in EDGE_CASE_ROWS
        for lang in ("en", None)
    ]
    docs += [
        make_doc(-(2**63), "en"),
        make_doc(2**63 - 1, "en", "long " * 500_000),
        make_doc(9010, "en", received=None),
    ]
    docs += [make_doc(9005, "en", f"hot id {n % 300}") for n in range(600)]
    assert Counter(
        audit_manifest(table(spark, docs), {"text": "received"}).collect()
    ) == Counter(reference_audit(docs))


def test_single_leaf_is_root_and_empty_input_returns_empty_manifest(spark):
    leaf = digest("1:7", "3:web", "-", "1:4", "2:é")
    assert build_manifest(table(spark, [make_doc(7, None, "é")])).collect() == [
        (7, leaf, 0, leaf, leaf, [])
    ]
    assert build_manifest(table(spark, [])).collect() == []


def test_persisted_binary_tree_manifest_verifies_documents_across_many_groups(
    spark, tmp_path
):
    docs = [make_doc(n, f"l{min(n, 20)}") for n in range(100)]
    build_manifest(table(spark, docs), arity=2).write.parquet(
        str(tmp_path / "manifest")
    )
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    assert sorted(manifest_df.collect()) == sorted(
        (doc["doc_id"], reference_leaf_hash(doc), *rest)
        for doc, *rest in entries(docs, 2)
    )

    received_df = table(
        spark,
        [doc | {"source": "forged"} if doc["doc_id"] == 42 else doc for doc in docs],
    )
    failed_df = (
        received_df.select(*FIELDS)
        .join(manifest_df, "doc_id")
        .where(
            compute_root_from_proof(leaf_digest(), manifest_df.proof)
            != manifest_df.root
        )
    )
    assert [row.doc_id for row in failed_df.collect()] == [42]


def test_ranks_match_sort_order_for_dense_and_sparse_ids(spark):
    rng = random.Random(1)
    keys = sorted(
        {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (7, 14, 30, 45, 63)
            for _ in range(400)
        }
    )
    ranked_df = with_rank(
        create_df(
            spark, "group string, key long", [("g", key) for key in keys]
        ).repartition(5),
        [],
    )
    assert sorted(ranked_df.collect()) == [
        ("g", key, rank, len(keys)) for rank, key in enumerate(keys)
    ]


def test_dominant_group_does_not_cause_shuffle_skew(spark, monkeypatch):
    shuffle_metrics = []
    original_store = manifest.store
    monkeypatch.setattr(
        manifest,
        "store",
        lambda df: shuffle_metrics.extend(collect_shuffle_metrics(df))
        or original_store(df),
    )
    docs = spark.range(100_000).selectExpr("id AS doc_id", "'en' AS lang")
    with spark_settings(
        spark, LARGE_TABLE_CONFIGS | {"spark.sql.shuffle.partitions": 16}
    ):
        build_manifest(docs, fields=["doc_id"])
    large_shuffles = [
        shuffle.bytes_per_task
        for shuffle in shuffle_metrics
        if sum(shuffle.bytes_per_task) > 32 * 100_000
    ]
    assert len(large_shuffles) == 2 and all(
        max(sizes) < 0.25 * sum(sizes) for sizes in large_shuffles
    )


@pytest.fixture(scope="module")
def published(spark):
    docs = [make_doc(n, "en" if n < 70 else None) for n in range(75)]
    docs += [
        make_doc(5, "en"),
        make_doc(None, "de", None),
        make_doc(80, "de", ""),
        make_doc(81, "de", "long " * 200_000),
    ]
    rows = [
        (doc["doc_id"], reference_leaf_hash(doc), proof)
        for doc, *_, proof in entries(docs)
    ]
    schema = (
        "doc_id long, leaf string, proof array<struct<left: string, right: string>>"
    )
    return docs, create_df(spark, schema, rows), next(entries(docs))[3]


def collect_verification_failures(delivery):
    return {
        row.doc_id: row.status
        for row in delivery.findings().collect()
        if row.status != "verified"
    }


def test_unmodified_delivery_verifies_only_against_its_own_root(spark, published):
    docs, _, root = published
    delivery = Delivery(table(spark, docs), build_manifest(table(spark, docs)), root)
    assert collect_verification_failures(delivery) == {} and delivery.is_whole()
    wrong_root_delivery = Delivery(
        table(spark, docs), published[1], digest("another dataset")
    )
    assert (
        set(collect_verification_failures(wrong_root_delivery).values()) == {"forged"}
        and not wrong_root_delivery.is_whole()
    )


def test_reports_status_for_each_tampering_type(spark, published):
    docs, manifest_df, root = published
    forged_doc = make_doc(4, "en", "Rewritten")
    received = [doc for doc in docs if doc["doc_id"] not in (1, 2, 4, 5, None)]
    received += [
        make_doc(2, "en", "text"),
        make_doc(3, "en"),
        forged_doc,
        make_doc(5, "en"),
        make_doc(99, "en"),
    ]
    tampered_manifest_df = manifest_df.withColumn(
        "leaf",
        F.when(F.col("doc_id") == 4, reference_leaf_hash(forged_doc)).otherwise(
            F.col("leaf")
        ),
    )
    delivery = Delivery(
        table(spark, received),
        tampered_manifest_df.union(manifest_df.where("doc_id = 3")),
        root,
    )
    expected = {
        None: "missing",
        1: "missing",
        2: "changed",
        3: "surplus",
        4: "forged",
        5: "missing",
        99: "surplus",
    }
    assert (
        collect_verification_failures(delivery) == expected and not delivery.is_whole()
    )


def test_detects_rows_removed_from_both_data_and_manifest(spark, published):
    docs, manifest_df, root = published
    for condition in ("NOT doc_id <=> 69", "false"):
        delivery = Delivery(
            table(spark, docs).where(condition), manifest_df.where(condition), root
        )
        assert collect_verification_failures(delivery) == {} and not delivery.is_whole()


def test_rejects_arity_below_two(spark):
    with pytest.raises(ValueError, match="arity"):
        build_manifest(table(spark, []), arity=1)
