import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import incidence, jaccard
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard import JaccardJoin
from shelfcast.llm.overlaps import Block, compute_overlaps, label_components
from tests.llm.prose import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.made_up import create_df
from tests.settings import LARGE_TABLE_CONFIGS, spark_settings


def shingles(text):
    tokens = text.encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def reference_similar_pairs(sets):
    pairs = (
        (high, low, len(sets[low] & sets[high]))
        for low, high in combinations(sorted(sets), 2)
    )
    return {
        (high, low): overlap
        for high, low, overlap in pairs
        if overlap and 4 * overlap >= 3 * len(sets[low] | sets[high])
    }


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.fixture(scope="module")
def rows():
    base = generate_text("base", 120)
    passage = generate_text("passage", 80)
    texts = [apply_random_edits(base, n, n % 9) for n in range(120)]
    texts += [f"{passage} {generate_text(n, n % 30)}" for n in range(90)]
    texts += [numbered_words(1000 + 10 * n, 1100 + 10 * n) for n in range(25)]
    texts += [base.upper().replace(" ", "\n\t")] * 40 + [
        generate_text(n, 60) for n in range(30)
    ]
    # Sharing 75 of 100 shingles meets the threshold; 74 does not. Texts shorter than a shingle match only if equal.
    texts += [
        numbered_words(0, 104),
        numbered_words(0, 79),
        numbered_words(200, 304),
        numbered_words(200, 278),
        "a b",
        "A  b",
        "b a",
        "É",
        "é",
    ]
    texts += [
        generate_text("long", 150_000),
        apply_random_edits(generate_text("long", 150_000), 0, 50),
    ]
    random.Random(0).shuffle(texts)
    return [(n - 50, text) for n, text in enumerate(texts)] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def sets(rows):
    return {doc_id: shingles(text) for doc_id, text in texts_by_id(rows).items()}


@pytest.mark.parametrize(
    "crowded", [False, True], ids=["default", "tiny blocks and hot shingles"]
)
def test_components_and_links_match_brute_force(
    spark, rows, sets, crowded, monkeypatch
):
    if crowded:
        monkeypatch.setattr(incidence, "_SAMPLE_ONE_IN", 3)
        monkeypatch.setattr(jaccard, "_PARTNERS_PER_SALT", 2)
    join = JaccardJoin(
        documents(spark, rows, "n_shingles", "anchor", "digest"),
        block_rows=7 if crowded else 512,
    )
    with spark_settings(spark, LARGE_TABLE_CONFIGS if crowded else {}):
        components = join.components().collect()
        actual_links = join.links().collect()

    similar_pairs = reference_similar_pairs(sets)
    assert sorted(components) == [
        (n, len(sets[n]), root)
        for n, root in reference_connected_components(sets, similar_pairs).items()
    ]
    duplicate_ids = {high for high, low in similar_pairs if sets[high] == sets[low]}
    expected_links = [
        (*pair, overlap)
        for pair, overlap in similar_pairs.items()
        if duplicate_ids.isdisjoint(pair)
    ]
    assert sorted(row[:3] for row in actual_links) == sorted(expected_links)
    assert min(row.similarity for row in actual_links) == 0.75


def test_blocking_on_boilerplate_preserves_links_and_applies_size_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_PARTNERS_PER_SALT", 3)
    rng = random.Random(0)
    boilerplate = [generate_text(f"stock {n}", 20 + 9 * n) for n in range(9)]
    rows = [
        (n, " ".join(rng.sample(boilerplate, rng.randint(1, 8)))) for n in range(300)
    ]
    join = JaccardJoin(documents(spark, rows), block_rows=6)
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    distinct_sets = {
        min(n for n in sets if sets[n] == shingle_set): shingle_set
        for shingle_set in sets.values()
    }
    assert {
        (row.doc_id, row.other_id): row.overlap for row in join.links().collect()
    } == reference_similar_pairs(distinct_sets)

    blocked_df = join._blocked(join._rows)
    sizes_by_block = dict(
        blocked_df.groupBy("block").agg(F.collect_list("n_shingles")).collect()
    )
    assert max(map(len, sizes_by_block.values())) <= 3 * 6
    for (first, second), side, _, size, *_ in jaccard._replicate_to_tiles(
        blocked_df
    ).collect():
        candidate_sizes = sizes_by_block[first if side > 0 else second]
        assert 3 * min(candidate_sizes) <= 4 * size and 3 * size <= 4 * max(
            candidate_sizes
        )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_connected_components_labels_path_and_star_graphs_with_min_node_id(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, n) for n in range(100, 300))]
    components_df = connected_components(
        create_df(
            spark, "high long, low long", [(max(edge), min(edge)) for edge in edges]
        )
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | dict.fromkeys([*range(101, 300), 500], 100)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_label_components_matches_reference(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert label_components(20, src, dst).tolist() == list(
        reference_connected_components(range(20), edges).values()
    )


def test_block_overlaps_match_dense_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 9, 3000)
    density = rng.choice([0.02, 0.6], 3000)
    left, right = (rng.random((num_rows, 3000)) < density for num_rows in (60, 90))
    blocks = [
        Block(len(matrix), *matrix.nonzero(), weights[matrix.nonzero()[1]])
        for matrix in (left, right)
    ]
    assert (compute_overlaps(*blocks) == (left * weights) @ right.T).all()
