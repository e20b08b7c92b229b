"""Tests for chat formatting, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from shelfcast.llm import chat
from tests.made_up import create_df
from tests.settings import LARGE_TABLE_CONFIGS, spark_settings
from tests.shuffles import collect_shuffle_metrics

FRAGMENTS = [
    chat.ROLE,
    chat.TEXT,
    chat.NEXT,
    chat.END,
    "</s>",
    "[INST]",
    *"<[\\|>\n$é\U0001f600",
    "s>",
    "end|>",
    "hi",
]


def turns(spark, rows):
    dummy_columns = {
        name: F.lit("junk") for name in ("part", "turns", "formatted", "stretch")
    }
    return (
        create_df(spark, "conv_id long, turn long, role string, text string", rows)
        .repartition(3)
        .withColumns(dummy_columns)
    )


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "a </s>"),
        (1, 0, "user", "x < [y]"),
        (1, 1, "user", None),
        (1, 3, "assistant", "b"),
    ]
    (row,) = chat.format_conversations(turns(spark, rows)).collect()
    assert row.formatted == (
        "<|role|>user<|text|>x < [y]<|next|><|end|>\n<|role|>assistant<|text|>a <\\/s><|next|>b<|end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["a <\\/s>", "b"]
    assert chat.audit_formatting(turns(spark, rows)).first().formatted_chars == len(
        row.formatted
    )


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    rng = random.Random(0)

    def generate_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    rows = [
        (
            rng.choice([None, *range(200)]),
            rng.choice([None, -300, -1, 0, 1, 2, 3, 700]),
            rng.choice([None, "user", "assistant", "assistant", generate_text()]),
            rng.choice([None, generate_text(), generate_text(), generate_text()]),
        )
        for _ in range(2000)
    ]
    rows += rows[:50] + [(500, 0, "assistant", "long <|end|> " * 200_000)]
    rows += [(501, n // 700, "assistant", str(n)) for n in range(2000)]

    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    expected = {}
    for conv_id, conv_turns in turns_by_conv_id.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        expected[conv_id] = (
            len(conv_turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )
    assert {
        row.conv_id: row[1:5]
        for row in chat.audit_formatting(turns(spark, rows)).collect()
    } == expected


def test_splits_long_conversation_into_bounded_parts_despite_tied_turn_numbers(spark):
    rows = [(1, min(n, 50), "user", f"{n:03d}") for n in range(100)]
    parts_df = chat.format_conversations(turns(spark, rows), turns_per_part=8).orderBy(
        "part"
    )
    texts = [
        [turn.text for turn in part_turns]
        for (part_turns,) in parts_df.select(
            chat.parse_turns(F.col("formatted"))
        ).collect()
    ]
    assert max(map(len, texts)) == 8 and sum(texts, []) == [row[3] for row in rows]
    assert parts_df.select("n_parts").distinct().collect() == [(len(texts),)]


def test_audit_avoids_skew_and_shuffles_short_conversations_once(spark):
    def get_large_shuffles(conv_id, turn):
        text = F.concat(
            *[F.sha2(F.concat("id", F.lit(f"-{n}")), 512) for n in range(8)]
        )
        turns_df = (
            spark.range(8192)
            .select(conv_id, turn, F.lit("user"), text)
            .toDF("conv_id", "turn", "role", "text")
        )
        with spark_settings(
            spark, LARGE_TABLE_CONFIGS | {"spark.sql.shuffle.partitions": 16}
        ):
            shuffle_sizes = [
                shuffle.bytes_per_task
                for shuffle in collect_shuffle_metrics(chat.audit_formatting(turns_df))
            ]
        return [
            task_bytes for task_bytes in shuffle_sizes if sum(task_bytes) > 3_000_000
        ]

    assert len(get_large_shuffles(F.expr("id div 4"), F.expr("id % 4"))) == 1
    _, formatting_task_bytes = get_large_shuffles(F.lit(1), F.col("id"))
    assert max(formatting_task_bytes) < 0.3 * sum(formatting_task_bytes)


def test_audit_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    assert chat.audit_formatting(turns(spark, [])).collect() == []
    chat.audit_formatting(turns(spark, [(1, 0, "user", "hi")])).explain()
    assert "Python" not in capsys.readouterr().out
