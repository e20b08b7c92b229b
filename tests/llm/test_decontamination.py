import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import decontamination, seeds
from shelfcast.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    find_contamination,
)
from tests.llm.prose import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from tests.made_up import create_df
from tests.settings import LARGE_TABLE_CONFIGS, spark_settings
from tests.shuffles import count_spark_jobs

STOCK_PHRASE = "as we all know"
BENCHMARK_ITEMS = [
    (0, f"{STOCK_PHRASE} {generate_text('item', 36)}"),
    (1, generate_text("other item", 20, "br")),
    (2, "one two three four"),
]


def reference_alignment_score(item, passage):
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, left in enumerate(item):
        for j, right in enumerate(passage):
            diagonal = scores[i][j] + (MATCH if left == right else MISMATCH)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
            )
    return max(map(max, scores))


def collect_matches(spark, rows, items=BENCHMARK_ITEMS):
    benchmark = create_df(spark, "item_id long, text string", items).withColumns(
        {"item": F.lit(1), "doc_id": F.lit(1)}
    )
    matches = find_contamination(
        documents(spark, rows, "item_id", "words", "passage"), benchmark
    ).collect()
    assert len({row[:2] for row in matches}) == len(matches)
    return {row[:2]: row[2:] for row in matches}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_alignment_score_and_span_match_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_edited_copy_detection_matches_brute_force(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {apply_random_edits(BENCHMARK_ITEMS[n % 2][1], n, n // 3)} {generate_text(-n, 30)}",
        )
        for n in range(90)
    ]
    rows += [(n, f"{STOCK_PHRASE} {generate_text(n, 40)}") for n in range(100, 300)]
    expected = {
        (doc_id, item_id): similarity
        for doc_id, text in rows
        for item_id, item in BENCHMARK_ITEMS[:2]
        if (
            similarity := reference_alignment_score(item.split(), text.split())
            / MATCH
            / len(item.split())
        )
        >= 0.5
    }
    with spark_settings(spark, LARGE_TABLE_CONFIGS):
        assert {
            pair: match[0] for pair, match in collect_matches(spark, rows).items()
        } == expected
    assert 40 < len(expected) < 90


def test_detects_reformatted_reworded_embedded_and_duplicated_items_among_edge_cases(
    spark,
):
    reworded = " ".join(
        "changed" if n % 4 == 3 else word
        for n, word in enumerate(BENCHMARK_ITEMS[0][1].split())
    )
    rows = [
        (1, "“" + ",\n".join(words("other item", 20, "br")).upper() + "”!"),
        (2, reworded),
        (
            3,
            f"{generate_text('long', 250_000, 'ру')} {BENCHMARK_ITEMS[1][1]} and again {BENCHMARK_ITEMS[1][1]}",
        ),
        (4, "count one two three four"),
        (4, "count one two three four"),
        (5, "count one two three five"),
        (None, BENCHMARK_ITEMS[1][1]),
        *[(n, BENCHMARK_ITEMS[0][1]) for n in range(100, 400)],
        *EDGE_CASE_ROWS,
    ]
    edge_case_items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[2],
        (7, None),
        (8, ""),
        (9, "said twice"),
        (None, "no id at all"),
    ]
    assert collect_matches(spark, rows, edge_case_items) == {
        (1, 1): (1.0, 0, 20),
        (2, 0): ((30 * MATCH + 9 * MISMATCH) / (40 * MATCH), 0, 39),
        (3, 1): (1.0, 250_000, 250_020),
        (4, 2): (1.0, 1, 5),
        (9006, 9): (1.0, 0, 2),
        (None, 1): (1.0, 0, 20),
        (None, None): (1.0, 0, 4),
        **{(n, 0): (1.0, 0, 40) for n in range(100, 400)},
    }


def test_detects_edited_leak_regardless_of_frequency(spark):
    items, rows, expected = [], [], {}
    for offset in range(4):
        item = words(f"leak {offset}", 40)
        # Synthetic leak: replacing every fourth word preserves less than a quarter of the item's trigrams.
        leak = [
            "changed" if n % 4 == offset or n == 0 else word
            for n, word in enumerate(item)
        ]
        similarity = reference_alignment_score(item, leak) / (MATCH * len(item))
        items.append((offset, " ".join(item)))
        for n in range(1000 * offset, 1000 * offset + 1000):
            rows.append(
                (n, " ".join([*words(n, 10, "br"), *leak, *words(-n, 10, "br")]))
            )
            expected[n, offset] = similarity
    actual = {
        pair: match[0] for pair, match in collect_matches(spark, rows, items).items()
    }
    assert len(actual) == 4000
    assert actual == expected


def test_small_batch_search_matches_brute_force(spark, monkeypatch):
    for name, value in {"_ITEMS_AT_ONCE": 2, "_MOST_FILTER_WORDS": 2}.items():
        monkeypatch.setattr(decontamination, name, value)
    items = [
        (n, f"{STOCK_PHRASE} {generate_text(f'item {n}', 14 + 2 * n)}")
        for n in range(12)
    ]
    rows = [
        (
            n,
            f"{STOCK_PHRASE} {generate_text(n, 4 * n)} {apply_random_edits(items[n % 12][1], n, n % 7)}",
        )
        for n in range(60)
    ]
    rows.append((60, " ".join(item for _, item in items)))
    assert {
        pair: match[0] for pair, match in collect_matches(spark, rows, items).items()
    } == {
        (doc_id, item_id): similarity
        for doc_id, text in rows
        for item_id, item in items
        if (
            similarity := reference_alignment_score(item.split(), text.split())
            / MATCH
            / len(item.split())
        )
        >= 0.5
    }


def test_long_item_matches_excerpt_but_not_short_phrase(spark):
    article = words("article", 400)
    reworded = [
        "changed" if n % 8 == 4 else word for n, word in enumerate(article[300:340])
    ]
    excerpts = {1: article[100:120], 2: reworded, 3: article[200:215]}
    rows = [
        (n, " ".join([*words(n, 50, "br"), *excerpt, *words(-n, 50, "br")]))
        for n, excerpt in excerpts.items()
    ]
    assert collect_matches(spark, rows, [(0, " ".join(article))]) == {
        (1, 0): (20 / 400, 50, 70),
        (2, 0): ((35 * MATCH + 5 * MISMATCH) / (400 * MATCH), 50, 90),
    }


def test_drops_document_containing_just_under_half_of_an_item(spark):
    question = words("question", 59)
    article = words("article", 400)
    benchmark = create_df(
        spark,
        "item_id long, text string",
        [(0, " ".join(question)), (1, " ".join(article))],
    )
    excerpts = {1: question[15:44], 2: article[100:299], 3: question[15:30]}
    docs = documents(
        spark,
        [
            (n, " ".join([*words(n, 50, "br"), *excerpt]))
            for n, excerpt in excerpts.items()
        ],
    )
    assert [
        row.doc_id
        for row in decontamination.drop_contaminated(docs, benchmark).collect()
    ] == [3]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from("abcdef"), min_size=1, max_size=25),
        min_size=2,
        max_size=4,
    ),
    st.integers(0),
)
def test_seed_filter_has_no_false_negatives_for_any_word_frequencies(
    texts, random_seed
):
    text, *items = texts
    item_words, text_words = (
        seeds.tokenize_words(pa.array(map(" ".join, batch)))
        for batch in (items, [text])
    )
    frequencies = np.empty(seeds.COUNT_CELLS, np.float32)
    frequencies[seeds.get_word_count_indices(item_words)] = 10 ** np.random.default_rng(
        random_seed
    ).uniform(-7, 0, len(item_words.hashes))
    scores = np.array([reference_alignment_score(item, text) for item in items])
    item_indices, keys, weights, required_weights = seeds.choose_seeds(
        item_words, scores.clip(1), frequencies
    )
    in_text = np.isin(keys, seeds.all_seed_keys(text_words)[1])
    for item in np.flatnonzero(scores):
        assert (
            weights[in_text & (item_indices == item)].sum()
            >= required_weights[item_indices == item][0]
            > 0
        )


def test_detection_without_shared_trigrams_matches_brute_force(spark, data_dir):
    items = [
        row["text"]
        for row in pq.read_table(data_dir / "sf0.01/benchmark.parquet").to_pylist()
    ]
    items = [re.findall(r"[^\W_]+", item.lower()) for item in items]
    edits = [
        lambda n, word: [word, "added"] if n % 2 else [word],
        lambda n, word: [word, "added"],
        lambda n, word: ["changed"] if n % 3 == 2 else [word],
        lambda n, word: [] if n % 3 == 2 else [word],
    ]
    copies = [
        [token for n, word in enumerate(item) for token in edit(n, word)]
        for edit in edits
        for item in items
    ]
    expected = {
        (doc_id, item_id): score / (MATCH * len(item))
        for doc_id, copy in enumerate(copies)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, copy)) >= min(len(item), 40)
    }
    matches = collect_matches(
        spark,
        list(enumerate(map(" ".join, copies))),
        list(enumerate(map(" ".join, items))),
    )
    assert {pair: match[0] for pair, match in matches.items()} == expected and len(
        expected
    ) == len(copies)


def test_detects_maximally_gapped_copy_at_every_offset(spark):
    item = [f"word{n}" for n in range(32)]
    single_gap = [*item[:16], *["gap"] * 32, *item[16:]]
    interleaved = [token for word in item for token in (word, "gap")]
    rows = [
        (2 * n + variant, " ".join(["ahead"] * n + tokens))
        for n in range(130)
        for variant, tokens in enumerate((single_gap, interleaved))
    ]
    actual = {
        doc_id: match[0]
        for (doc_id, _), match in collect_matches(
            spark, rows, [(0, " ".join(item))]
        ).items()
    }
    assert actual == {
        doc_id: reference_alignment_score(item, (single_gap, interleaved)[doc_id % 2])
        / 64
        for doc_id, _ in rows
    }


def test_matches_short_items_in_full_and_unspaced_scripts_by_character(spark):
    items = [
        (0, "水在标准大气压下的沸点是多少摄氏度？"),
        (1, "Zymurgy"),
        (2, "ประเทศไทยมีกี่จังหวัด"),
    ]
    rows = [
        (1, "问：水在标准大气压下的沸点是多少摄氏度？答案"),
        (2, "水在标准气压下，沸点为多少摄氏度"),
        (3, "今天的水很冷"),
    ]
    rows += [(4, "on ZYMURGY."), (5, "ถามว่าประเทศไทยมีกี่จังหวัดครับ")]
    matches = collect_matches(spark, rows, items)
    assert matches.keys() == {(1, 0), (2, 0), (4, 1), (5, 2)} and matches[1, 0] == (
        1.0,
        1,
        18,
    )


def test_job_count_is_independent_of_benchmark_size(spark):
    def count_jobs(num_items):
        text_expr = "array_join(transform(sequence(1, 30), n -> hex(xxhash64(id, n))), ' ') AS text"
        benchmark = spark.range(num_items).selectExpr("id AS item_id", text_expr)
        docs = benchmark.where("item_id < 5").selectExpr("item_id AS doc_id", "text")
        matches = []
        num_jobs = count_spark_jobs(
            spark, lambda: matches.extend(find_contamination(docs, benchmark).collect())
        )
        assert sorted(matches) == [(n, n, 1.0, 0, 30) for n in range(5)]
        return num_jobs

    with spark_settings(spark, LARGE_TABLE_CONFIGS):
        assert count_jobs(20_000) == count_jobs(10)


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert (
        collect_matches(spark, [])
        == collect_matches(spark, EDGE_CASE_ROWS, items=[])
        == {}
    )
