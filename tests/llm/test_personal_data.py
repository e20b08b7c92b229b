"""Test the PII tagger and regexes against naive reference implementations. All addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import queries, tagger
from shelfcast.llm.arrays import Texts
from shelfcast.llm.corpus import read_table
from shelfcast.llm.personal_data import (
    find_personal_data,
    pattern_spans,
    redact_personal_data,
    train_span_tagger,
)
from shelfcast.llm.span_models import load_tagger, save_tagger, score_tagger
from shelfcast.llm.starter_spans import (
    generate_labelled_passages,
    generate_synthetic_spans,
)
from shelfcast.llm.tagger import MARGIN, WINDOW, Network
from tests.llm.prose import EDGE_CASE_ROWS, documents, generate_text
from tests.made_up import create_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            valid = {
                "email": True,
                "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if (
                max(map(int, match[0].split("."))) <= 255
                if kind == "ip"
                else valid[kind]
            ):
                yield kind, *match.span()


def random_network(seed, kinds=2, bias=0.0):
    rng = np.random.default_rng(seed)
    params = [
        rng.normal(0, 1, param.shape) for param in Network.untrained(kinds, 3, 2, rng)
    ]
    return Network(
        3 * params[0],
        params[1],
        4 * params[2],
        params[3] + bias,
        rng.uniform(-2, 0, params[4].shape),
    )


def reference_scores(network, characters):
    """Compute emission scores one character and direction at a time. The outside (O) tag scores 0."""
    scores = np.tile(np.append(0, network.bias), (len(characters), 1))
    for direction, positions in enumerate(
        [range(len(characters)), reversed(range(len(characters)))]
    ):
        hidden = cell = np.zeros(3)
        for position in positions:
            preactivations = network.gates[direction] @ np.concatenate(
                [hidden, network.embedding[:, characters[position]], [1]]
            )
            input_gate, forget_gate, output_gate, candidate = np.split(
                preactivations / (1 + abs(preactivations)), 4
            )
            cell = (1 + forget_gate) / 2 * cell + (1 + input_gate) / 2 * candidate
            hidden = (1 + output_gate) / 2 * cell / (1 + abs(cell))
            scores[position, 1:] += network.output[direction] @ hidden
    return scores


def path_score(network, scores, tags):
    transition_score = sum(
        network.transitions[pair] for pair in itertools.pairwise([0, *tags, 0])
    )
    return transition_score + sum(
        emissions[tag] for emissions, tag in zip(scores, tags)
    )


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    return train_span_tagger(
        generate_synthetic_spans(
            read_table(spark, str(data_dir / "sf0.001"), "documents")
        )
    )


def test_gradients_match_finite_differences_of_brute_force_loss():
    network = random_network(0, kinds=1)
    windows = np.array([[1, 2, 3, 1], [0, 0, 2, 3]])
    tags = [[0, 1, 2, 0], [1, 2, 2, 1]]

    def compute_loss():
        total = 0
        for characters, true_tags in zip(windows, tags):
            scores = reference_scores(network, characters)
            path_scores = [
                path_score(network, scores, path)
                for path in itertools.product(range(3), repeat=4)
            ]
            total += np.logaddexp.reduce(path_scores) - path_score(
                network, scores, true_tags
            )
        return total

    for param, gradient in zip(
        network, tagger.compute_gradients(network, windows.T, np.array(tags).T)
    ):
        direction = np.random.default_rng(1).normal(0, 1, param.shape)
        initial_loss = compute_loss()
        param += 1e-7 * direction
        assert (compute_loss() - initial_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


@pytest.mark.parametrize("bias", [0, -2, -4])
def test_spans_match_full_text_viterbi_decoding(bias):
    network = random_network(2, bias=bias)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab0 .é限\n", k=size))
        for size in (0, 1, 64, 255, 256, 257, 472, 473, 700, 0, 3)
    ]
    expected = []
    for text_index, text in enumerate(texts):
        characters = [char.encode()[0] for char in text]
        scores = []
        start = 0
        while len(scores) < len(text):
            window = characters[start : start + WINDOW]
            stop = len(window) if start + WINDOW >= len(text) else WINDOW - MARGIN
            scores += list(
                reference_scores(network, window + [10] * (-len(window) % 64))[
                    len(scores) - start : stop
                ]
            )
            start += WINDOW - 2 * MARGIN
        paths = [(0, "0")]
        for emissions in [*scores, [0]]:
            paths = [
                max(
                    (
                        total + network.transitions[int(path[-1]), tag] + score,
                        f"{path}{tag}",
                    )
                    for total, path in paths
                )
                for tag, score in enumerate(emissions)
            ]
        spans = re.finditer("[12]2*|[34]4*", paths[0][1][1:])
        expected += [(text_index, int(span[0] >= "3"), *span.span()) for span in spans]
    assert (
        expected
        and list(zip(*tagger.find_spans(network, Texts.of(pa.array(texts)))))
        == expected
    )


def test_patterns_match_reference_and_run_in_linear_time():
    rng = random.Random(0)
    fragments = [
        *"@@..--++  ()_aZé٣0019",
        "a@b.c",
        "255.",
        "0256.",
        "1.2.3",
        "4111 1111-1111 1111",
        "+1 (555) 010",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(4000)]
    expected = [list(reference_spans(text)) for text in texts]
    assert [[span[:3] for span in pattern_spans(text)] for text in texts] == expected
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_PATTERNS)
    assert pattern_spans("a" * 10**6 + " " + "7" * 10**6 + ".1.1.1 @a.b" * 10**4) == []


def test_redacts_alternative_formats_and_preserves_non_pii_numbers(spark, trained):
    cases = {
        "Write to maria.lopez [at] example [dot] org, please.": "Write to [EMAIL], please.",
        "Ünï 限定 \U0001f600 call (415) 555-0132 or 212-555-0198.": "Ünï 限定 \U0001f600 call [PHONE] or [PHONE].",
        "The host 2001:db8:85a3::8a2e:7334 sits behind 192.0.2.7 now": "The host [IP] sits behind [IP] now",
        "Charge 3782 822463 10005 and mail bo@example.com": "Charge [CARD] and mail [EMAIL]",
    }
    non_pii_text = "On 2024-03-15 at 10:30 we sold 1,250 units at $19.99 (order 1234567890123456), see www.example.com."
    cases[non_pii_text] = non_pii_text
    redacted_df = redact_personal_data(
        documents(spark, list(enumerate(cases)), "redacted"), trained
    )
    assert dict(redacted_df.select("text", "redacted").collect()) == cases


def test_exact_span_precision_and_recall_on_unseen_corpus(trained):
    held_out = [
        passage
        for seed in range(100)
        for passage in generate_labelled_passages(generate_text(seed, 60, "br"), 20)
    ]
    expected = {
        (text_index, *span[:3])
        for text_index, (_, spans) in enumerate(held_out)
        for span in spans
    }
    spans = zip(
        *tagger.find_spans(
            trained.network, Texts.of(pa.array([text for text, _ in held_out]))
        )
    )
    actual = {
        (text_index, trained.kinds[kind], start, end)
        for text_index, kind, start, end in spans
    }
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_detects_full_span_across_window_boundaries(spark, trained):
    phone = "(415) 555-0132"
    filler = generate_text("filler", 200_000)
    rows = [
        (start, f"{filler[: start - 1]} {phone} {filler[:300]}")
        for start in [*range(200, 270), 1_000_000]
    ]
    actual = (
        find_personal_data(documents(spark, rows), trained)
        .select("doc_id", "spans")
        .collect()
    )
    assert dict(actual) == {
        start: [("phone", start, start + len(phone), False)] for start, _ in rows
    }


def test_edge_case_rows_are_preserved_with_no_spans(spark, trained):
    actual = find_personal_data(
        documents(spark, EDGE_CASE_ROWS, "spans", "kind"), trained
    ).collect()
    assert [(row.spans, row.kind) for row in actual] == [([], "junk")] * len(
        EDGE_CASE_ROWS
    )
    assert find_personal_data(documents(spark, []), trained).collect() == []
    assert (
        generate_synthetic_spans(documents(spark, EDGE_CASE_ROWS, "spans"), 100).count()
        > 0
    )


def test_tagger_save_load_round_trip_is_exact(spark, trained, tmp_path):
    save_tagger(spark, trained, str(tmp_path / "tagger"))
    loaded = load_tagger(spark, str(tmp_path / "tagger"))
    assert (loaded.kinds, loaded.min_chars) == (trained.kinds, trained.min_chars)
    for actual, expected in zip(loaded.network, trained.network, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_metrics_count_exact_matches_and_unredacted_characters(spark, trained):
    def make_spans(*spans):
        return [dict(zip(("kind", "start", "end"), span)) for span in spans]

    rows = [
        (
            "é mail bo@example.com or call (415) 555-0132 today",
            make_spans(("email", 7, 21), ("phone", 30, 44)),
        ),
        (
            "to Bo bo@example.com",
            make_spans(
                ("email", 3, 20), ("email", 3, 20), ("name", 3, 5), (None, 0, 1)
            ),
        ),
        ("see 192.0.2.7 now", None),
        (None, None),
    ]
    labelled_df = create_df(spark, LABELLED_SCHEMA, rows + rows[:1]).selectExpr(
        "*", "1 AS kind", "2 AS wanted"
    )
    assert sorted(score_tagger(labelled_df, trained).collect()) == [
        ("email", 3, 3, 2, 2, 45, 3, 2 / 3, 2 / 3),
        ("ip", 0, 1, 0, 0, 0, 0, 0.0, None),
        ("name", 1, 0, 0, 0, 2, 2, None, 0.0),
        ("phone", 2, 2, 2, 0, 28, 0, 1.0, 1.0),
    ]
    assert score_tagger(labelled_df.limit(0), trained).collect() == []


def test_empty_training_set_yields_only_regex_matches(spark):
    untrained = train_span_tagger(generate_synthetic_spans(documents(spark, [])))
    (row,) = find_personal_data(
        documents(spark, [(1, "é a@b.org (415) 555-0132")]), untrained
    ).collect()
    assert row.spans == [("email", 2, 9, True)]


def test_learns_custom_entity_types_from_labelled_spans(spark):
    def make_example(seed):
        prefix = generate_text(seed, seed % 30) + " "
        badge = f"EMP-{random.Random(seed).randrange(10**5):05d}"
        span = {"kind": "badge", "start": len(prefix), "end": len(prefix) + 9}
        return f"{prefix}{badge} in {1900 + seed % 100} {generate_text(-seed, 4)}", [
            span,
            span | {"kind": "ignored"},
        ]

    labelled_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [*map(make_example, range(300)), (None, None), ("none here", None)],
    )
    held_out = {seed: make_example(seed) for seed in range(300, 330)}
    docs = documents(spark, [(seed, text) for seed, (text, _) in held_out.items()])
    spans_df = find_personal_data(
        docs, train_span_tagger(labelled_df, ["badge"], steps=120)
    ).select("doc_id", "spans")
    assert dict(spans_df.collect()) == {
        seed: [(*spans[0].values(), False)] for seed, (_, spans) in held_out.items()
    }


def test_query_reports_reference_matches_with_few_extra_detections(
    spark, data_dir, trained, monkeypatch
):
    monkeypatch.setattr(queries, "train_span_tagger", lambda _: trained)
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    }
    rows = queries.personal_data_spans(spark, str(data_dir / "sf0.01")).collect()
    for row in rows:
        spans = list(reference_spans(texts[row.doc_id]))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
    assert (
        len(rows) == len(texts)
        and sum(bool(row.spans) and not any(row[1:5]) for row in rows) <= 5
    )
