"""Test conversation repair against a best-first search over edit sequences. All turns are synthetic."""

import hashlib
import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.edit_paths import EditCosts, EditPaths
from shelfcast.llm.repair import (
    DEFAULT_COSTS,
    repair_conversations,
    repair_report,
    repaired_turns,
)
from tests.made_up import create_df
from tests.shuffles import collect_shuffle_metrics

SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = (
    "conversation",
    "piece",
    "place",
    "copy",
    "rows",
    "edits",
    "answer",
    "cost",
    "audit",
    "fault",
)
CHEAP_INSERTS = EditCosts(rerole=2, delete=3, insert=1, truncation=1)


def search(rows, rerole=1, delete=2, insert=5, truncation=5):
    """Return the cost, edits and lines of the optimal repair of ``(role, text, fault)`` rows by best-first search."""
    queue, seen = [(0, "", 0, "", ())], {}
    while True:
        cost, audit, position, initials, lines = heapq.heappop(queue)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        # Keep the cheapest path to each state, breaking ties between equal-length paths lexicographically.
        state = (position, initials[-1:])
        if (
            seen.setdefault(state, cost) < cost
            or seen.setdefault((state, len(audit)), audit) != audit
        ):
            continue
        transitions = [("I", insert, 0, role, "") for role in ("user", "assistant")]
        if position < len(rows):
            role, text, fault = rows[position]
            transitions.append(("D", delete, 1, None, None))
            if fault in (None, "truncated"):
                penalty = truncation if fault else 0
                transitions.append(("K", penalty, 1, role, text))
                transitions += [
                    ("R", rerole + penalty, 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for op, edit_cost, consumed, role, text in transitions:
            prefix, new_lines = (
                (initials, ())
                if role is None
                else (initials + (role[:1] or "?"), (f"{role}:{text}",))
            )
            if re.fullmatch("s?(ua)*u?", prefix):
                heapq.heappush(
                    queue,
                    (
                        cost + edit_cost,
                        audit + op,
                        position + consumed,
                        prefix,
                        lines + new_lines,
                    ),
                )


def reference_report(conv_id, turns, costs=()):
    conv_turns = [
        (turn, *[" " if x is None else x for x in rest])
        for key, turn, *rest in turns
        if key == conv_id
    ]
    rows = []
    for _, role, text in sorted(
        conv_turns, key=lambda row: (row[0] is not None, row[0] or 0, row[1:])
    ):
        stripped = re.sub(r"[ \t-\r]", "", text)
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in [row[:2] for row in rows],
        }
        checks["truncated"] = stripped[-1:] not in (".", "!", "?")
        rows.append(
            (
                role,
                text,
                next((fault for fault, detected in checks.items() if detected), None),
            )
        )
    turn_numbers = {row[0] for row in conv_turns} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(row[2] == fault for row in rows)
        for fault in ("blank", "duplicate", "truncated")
    ]
    n_invalid = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in itertools.pairwise(rows)
    )
    cost, audit, lines = search(rows, *costs)
    return (
        conv_id,
        n_gaps,
        *fault_counts,
        n_invalid,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def random_turns(conv_id, count):
    rng = random.Random(f"{conv_id} {count}")
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    edge_cases = [
        None,
        "",
        " \t\x0b\r\n",
        "Again.",
        "Again.",
        "cut of",
        "Done? \n",
        "\xa0",
        "終。",
    ]
    turn_numbers = [
        rng.choice([turn] * 8 + [None, turn - 1, turn + 3]) for turn in range(count)
    ]
    texts = [rng.choice([f"Line {n}."] * 12 + edge_cases) for n in range(count)]
    return [
        (conv_id, turn, rng.choice(roles), text)
        for turn, text in zip(turn_numbers, texts)
    ]


def table(spark, turns):
    return (
        create_df(spark, SCHEMA, turns)
        .repartition(3)
        .withColumns({name: F.lit("junk") for name in CONFLICTING_COLUMNS})
    )


@pytest.mark.parametrize("costs", [DEFAULT_COSTS, CHEAP_INSERTS])
def test_minimum_cost_repair_matches_reference_for_all_short_conversations(costs):
    paths = EditPaths(costs)
    for codes in (
        codes for size in range(6) for codes in itertools.product("suaA-", repeat=size)
    ):
        rows = [
            (code.lower(), "", {"-": "blank", "A": "truncated"}.get(code))
            for code in codes
        ]
        edits = list(paths.cheapest("".join(codes)))
        assert (
            sum(edit.cost for edit in edits),
            "".join(edit.letter for edit in edits),
        ) == search(rows, *costs)[:2]


@pytest.mark.parametrize(
    ("costs", "piece_size"),
    [(DEFAULT_COSTS, 4096), (DEFAULT_COSTS, 3), (CHEAP_INSERTS, 3)],
)
def test_report_matches_reference_regardless_of_chunk_size(spark, costs, piece_size):
    sizes = {conv_id: conv_id % 12 for conv_id in range(120)} | {None: 30, 500: 150}
    turns = [
        row for conv_id, count in sizes.items() for row in random_turns(conv_id, count)
    ]
    turns += [(1, 5, "user", "Said over and over.")] * 40
    expected_ids_df = create_df(
        spark, "conv_id long", [(conv_id,) for conv_id in sizes] * 2
    )
    actual = repair_report(
        table(spark, turns), expected_ids_df, costs, piece_size
    ).collect()
    assert len(actual) == len(sizes) and set(actual) == {
        reference_report(conv_id, turns, costs) for conv_id in sizes
    }
    assert any("I" in row.audit for row in actual) == (costs == CHEAP_INSERTS)


def test_repaired_turn_numbers_are_contiguous_across_chunks_and_insertions(spark):
    sizes = {None: 30, 1: 1, 2: 5, 3: 45}
    turns = [
        row for conv_id, count in sizes.items() for row in random_turns(conv_id, count)
    ] + [(4, 0, "user", None)]
    rows = sorted(
        repaired_turns(table(spark, turns), CHEAP_INSERTS, piece_size=6).collect(),
        key=lambda row: row.turn,
    )
    for conv_id in [*sizes, 4]:
        conv_turns = [row for row in rows if row.conv_id == conv_id]
        transcript = "\n".join(f"{row.role}:{row.text}" for row in conv_turns)
        assert [row.turn for row in conv_turns] == list(range(len(conv_turns)))
        assert (
            hashlib.sha256(transcript.encode()).hexdigest()
            == reference_report(conv_id, turns, CHEAP_INSERTS)[-1]
        )
    assert any(row.text == "" for row in rows)
    assert repaired_turns(table(spark, [])).collect() == []


def test_edits_include_repaired_rows(spark):
    roles = ["system", "user", "assistant", "user", *["user", "assistant"] * 4]
    turns = [(1, 2 * n, role, f"Line {n}.") for n, role in enumerate(roles)] + [
        (1, 3, "user", "Line 1.")
    ]
    turns += [
        (2, 0, "user", "x" * 5_000_000 + "?"),
        (2, 1, "user", "x" * 5_000_000 + "!"),
    ]
    edits = (
        repair_conversations(table(spark, turns))
        .orderBy("conv_id", "piece", "step")
        .collect()
    )
    assert "".join(row.edit for row in edits) == "KKDKDKKKKKKKK" + "KR"
    assert edits[2][3:] == ("D", 2, "user", "Line 1.", 3, "user", "duplicate")
    assert (
        edits[-1][3:] == ("R", 1, "assistant", turns[-1][3], 1, "user", None)
        and edits[-2].piece < edits[-1].piece
    )


def test_inserts_missing_assistant_turn_when_insert_cost_is_low(spark):
    edits = (
        repair_conversations(table(spark, [(1, 0, "user", "Anybody?")]), CHEAP_INSERTS)
        .orderBy("step")
        .collect()
    )
    assert [row.edit for row in edits] == ["K", "I"] and edits[1][4:] == (
        1,
        "assistant",
        "",
        None,
        None,
        None,
    )
    with pytest.raises(ValueError, match="free"):
        EditPaths(EditCosts(insert=0))


def test_skewed_conversation_is_split_into_sqrt_sized_chunks(spark):
    role = "if(id % 2 = 0, 'user', 'assistant') AS role"
    df = (
        spark.range(40_000)
        .where("id != 20001")
        .selectExpr("1 AS conv_id", "id AS turn", role, "id || '.' AS text")
    )
    edits_df = repair_conversations(df, piece_size=10)
    chunks = (
        edits_df.groupBy("piece")
        .agg(F.count_if(F.col("edit") != "I"), F.sum("cost"))
        .collect()
    )
    assert (
        len(chunks),
        max(row[1] for row in chunks),
        sum(row[2] for row in chunks),
    ) == (201, 199, 2)


def test_short_conversations_require_one_shuffle(spark):
    assert (
        len(
            collect_shuffle_metrics(
                repair_report(
                    create_df(spark, SCHEMA, random_turns(1, 9) + random_turns(2, 9))
                )
            )
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        repair_report(table(spark, [])).collect()
        == repair_conversations(table(spark, [])).collect()
        == []
    )
