"""Repair conversations so that user and assistant roles alternate after an optional system turn.

Each row gets the first fault that applies: *blank* if it contains only ASCII whitespace, *duplicate* if its role and
text appeared earlier in the conversation, or *truncated* if it does not end in ``.``, ``!`` or ``?``. Blank and
duplicate rows are always deleted. ``edit_paths`` finds the minimum-cost edits. Roles are compared by first letter.

Most conversations fit in one *piece* and need a single shuffle. Longer ones are split into pieces across tasks: each
piece is reduced to a small cost matrix, the matrices determine each piece's end checkpoint and entry state, and all
pieces then emit their edits in parallel. The result does not depend on the piece boundaries.
"""

import hashlib
import json
import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.corpus import store
from shelfcast.llm.edit_paths import EditCosts, EditPaths, entry_states
from shelfcast.llm.tasks import Columns, add_columns, map_groups, map_rows
from shelfcast.operators.frames import spread, union_all
from shelfcast.operators.keys import build_membership_filter
from shelfcast.operators.ranking import with_running_total

FAULTS = ("blank", "duplicate", "truncated")
LEGAL_PAIRS = ("su", "ua", "au")
DEFAULT_COSTS = EditCosts()

# Each row adds 1 to the size of its piece, plus 1 per KiB of text.
PIECE_SIZE = 4096

_PIECE_KEYS = ["conversation", "piece"]
_COUNTS = ("gaps", *FAULTS, "illegal", "cost")
_SPACE = " \t\n\x0b\x0c\r"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS, piece_size: int = PIECE_SIZE
) -> DataFrame:
    """Return one row per edit, sequenced by ``conv_id, piece, step``. Non-``D`` edits form the repaired conversation.

    ``edit`` is the first letter of Delete, Insert, Keep or Rerole. Ties between equal-cost repairs go to the
    lexicographically smallest edit sequence. Each edit has its ``cost``, the resulting ``role`` and ``text``, and the
    source row's ``turn``, ``original_role`` and ``fault``. Inserted rows have empty text and nulls for the last three.

    Rows are ordered by ``turn`` (nulls first), then by role, text prefix and text hash. A null role or text is treated
    as a single space, and rows with a null ``conv_id`` form one conversation. Repeated rows count as duplicates, and
    texts are compared in full regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    pieces = union_all(_compute_piece_edits(turns, EditPaths(costs), piece_size))
    edits = pieces.select(
        "conversation.conv_id", "piece", F.posexplode("edits").alias("step", "own")
    )
    return edits.select("conv_id", "piece", "step", "own.*")


def repaired_turns(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS, piece_size: int = PIECE_SIZE
) -> DataFrame:
    """Return the non-deleted rows of ``repair_conversations`` as ``conv_id, turn, role, text``, ready for formatting.

    Turns are renumbered consecutively from 0, so inserted rows and rows with a null or tied ``turn`` keep their order.
    A fully deleted conversation has no rows. To renumber a long one, only its piece sizes are sent to a single task.
    """
    retained_edits = F.filter("edits", lambda entry: entry.edit != "D")
    single_piece, *multi_piece = (
        pieces.withColumn("edits", retained_edits)
        for pieces in _compute_piece_edits(turns, EditPaths(costs), piece_size)
    )
    preceding_window = (
        Window.partitionBy("conversation")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pieces_with_offsets = [single_piece.withColumn("before", F.lit(0).cast("long"))]
    for pieces in map(store, multi_piece):
        sizes = pieces.select(*_PIECE_KEYS, F.size("edits").alias("size"))
        offsets = sizes.select(
            *_PIECE_KEYS,
            F.zeroifnull(F.sum("size").over(preceding_window)).alias("before"),
        )
        pieces_with_offsets.append(pieces.join(store(offsets), _PIECE_KEYS))
    rows = union_all(pieces_with_offsets).select(
        "conversation.conv_id", "before", F.posexplode("edits").alias("step", "own")
    )
    return rows.select(
        "conv_id",
        (F.col("before") + F.col("step")).alias("turn"),
        "own.role",
        "own.text",
    )


def repair_report(
    turns: DataFrame,
    expected: DataFrame | None = None,
    costs: EditCosts = DEFAULT_COSTS,
    piece_size: int = PIECE_SIZE,
) -> DataFrame:
    """Summarize the faults found and the edits made by ``repair_conversations`` for each ``conv_id``.

    Counts the missing turn numbers between the first and last turn (``gaps``), the rows with each fault, and the
    ``illegal`` pairs of adjacent roles. Also returns the repair ``cost``, the edit sequence as ``audit``, and a digest
    of the repaired ``role:text`` lines. An id in ``expected`` with no rows gets zeros, no edits and the digest of the
    empty string. SHA-256 is sequential, so a conversation's pieces are streamed through a single task for hashing.
    """
    single_piece, *multi_piece = (
        pieces.select(_piece_metrics())
        for pieces in _compute_piece_edits(turns, EditPaths(costs), piece_size)
    )
    sorted_metrics = [
        single_piece,
        *[
            spread(pieces, "conv_id").sortWithinPartitions("conv_id", "piece")
            for pieces in multi_piece
        ],
    ]
    schema = f"conv_id long, {' long, '.join(_COUNTS)} long, audit string, repaired_sha256 string"
    report = union_all(
        map_rows(pieces, _aggregate_piece_metrics, schema) for pieces in sorted_metrics
    )
    if expected is None:
        return report
    defaults = {name: F.lit(0) for name in _COUNTS} | {
        "audit": F.lit(""),
        "repaired_sha256": F.sha2(F.lit(""), 256),
    }
    combined = union_all(
        [report, expected.select(F.col("conv_id").cast("long")).distinct()]
    )
    return combined.groupBy("conv_id").agg(
        *[
            F.coalesce(F.max(name), default).alias(name)
            for name, default in defaults.items()
        ]
    )


def _compute_piece_edits(
    turns: DataFrame, paths: EditPaths, piece_size: int
) -> list[DataFrame]:
    """Compute ``edits`` per piece: one DataFrame for single-piece conversations, and a second for any longer ones."""
    rows = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        F.col("turn").cast("long"),
        *[
            F.expr(f"make_valid_utf8(coalesce(string({name}), ' ')) AS {name}")
            for name in ("role", "text")
        ],
    )
    row_size = 1 + F.shiftright(F.octet_length("text"), 10)
    long_conversations = store(
        rows.groupBy("conversation")
        .agg(F.sum(row_size).alias("size"))
        .where(F.col("size") > piece_size)
    )
    max_size = long_conversations.agg(F.max("size")).first()[0]
    # False positives are harmless: those few short conversations just take the multi-piece path.
    is_long = (
        build_membership_filter(long_conversations.select("conversation"))
        if max_size
        else F.lit(False)
    )
    short_rows = spread(rows.where(~is_long), "conversation").withColumn(
        "piece", F.lit(0).cast("long")
    )
    pieces = [_with_edits(_group_by_piece(short_rows), paths)]
    if max_size:
        long_rows = rows.where(is_long).withColumns(
            {"place": _turn_sort_key(), "copy": F.monotonically_increasing_id()}
        )
        rows_with_totals = with_running_total(
            long_rows, ["conversation", "place", "copy"], row_size, "through"
        )
        piece_id = F.call_function(
            "div",
            F.col("through") - row_size,
            F.lit(max(piece_size, math.isqrt(max_size))),
        )
        pieces_with_state = _propagate_boundary_state(
            store(
                _group_by_piece(
                    spread(rows_with_totals.withColumn("piece", piece_id), *_PIECE_KEYS)
                )
            ),
            paths,
        )
        pieces.append(_with_edits(pieces_with_state, paths, "state", "after"))
    return pieces


def _turn_sort_key() -> Column:
    """Build a row's sort key within its conversation. It is kept small as Spark samples it for range partitioning."""
    return F.struct(
        "turn",
        "role",
        F.left("text", F.lit(64)).alias("opening"),
        F.xxhash64("text").alias("hash"),
    )


def _group_by_piece(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per piece, with its sorted ``turns`` and the ``faults`` detectable within that piece.

    Input that is already partitioned by piece is not shuffled again.
    """
    last_char = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy(*_PIECE_KEYS, "role", "text").orderBy("turn")
        )
        > 1
    )
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    row = F.struct(
        _turn_sort_key(),
        "is_repeat",
        F.struct("turn", "role", "text").alias("turn"),
        fault.alias("fault"),
    )
    flagged = rows.withColumn("is_repeat", is_duplicate)
    pieces = flagged.groupBy(*_PIECE_KEYS).agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    return pieces.select(
        *_PIECE_KEYS,
        F.col("rows.turn").alias("turns"),
        F.col("rows.fault").alias("faults"),
    )


def _propagate_boundary_state(pieces: DataFrame, paths: EditPaths) -> DataFrame:
    """Flag duplicates across materialized pieces, and add each one's remaining costs (``after``) and entry ``state``."""
    rows = pieces.select(
        *_PIECE_KEYS,
        F.posexplode(F.arrays_zip("turns", "faults")).alias("place", "row"),
    )
    role = F.col("row.turns.role")
    fault = F.col("row.faults")
    # Each piece has at most one retainable row per content hash, so every window partition is bounded by either the
    # piece size or the number of pieces.
    dedup_key = F.sha2(F.concat_ws(":", F.length(role), role, "row.turns.text"), 256)
    dedup_key = F.when(_must_delete(fault), F.col("piece").cast("string")).otherwise(
        dedup_key
    )
    is_duplicate = F.col("piece") > F.min("piece").over(
        Window.partitionBy("conversation", "content")
    )
    flagged = rows.select(
        *_PIECE_KEYS, "place", role, fault.alias("fault"), dedup_key.alias("content")
    ).withColumn("fault", F.when(is_duplicate, "duplicate").otherwise(F.col("fault")))
    sorted_rows = F.sort_array(F.collect_list(F.struct("place", "role", "fault")))
    encoded = store(
        flagged.groupBy(*_PIECE_KEYS).agg(
            sorted_rows.fault.alias("faults"),
            _codes(sorted_rows.role, sorted_rows.fault).alias("rows"),
        )
    )

    transfer_costs = _solve(
        encoded, paths.transfer_costs, "array<array<double>>", "rows"
    )
    checkpoints = store(
        encoded.join(
            _scan_pieces(transfer_costs, paths.checkpoints, "after array<double>"),
            _PIECE_KEYS,
        )
    )
    states = _scan_pieces(
        _solve(checkpoints, paths.exit_states, "array<int>", "rows", "after"),
        entry_states,
        "state int",
    )
    return pieces.drop("faults").join(
        store(checkpoints.join(states, _PIECE_KEYS)), _PIECE_KEYS
    )


def _with_edits(pieces: DataFrame, paths: EditPaths, *boundary_cols: str) -> DataFrame:
    def compute_edits(**solver_args: object) -> list[tuple]:
        edits, row_index = [], 0
        for edit in paths.cheapest(**solver_args):
            edits.append(
                (
                    edit.letter,
                    edit.cost,
                    edit.role,
                    None if edit.letter == "I" else row_index,
                )
            )
            row_index += edit.letter != "I"
        return edits

    def build_edit_struct(edit: Column) -> Column:
        row = F.get("turns", edit.place)
        return F.struct(
            edit.letter.alias("edit"),
            edit.cost.alias("cost"),
            F.coalesce(edit.role, row.role).alias("role"),
            F.coalesce(row.text, F.lit("")).alias("text"),
            row.turn.alias("turn"),
            row.role.alias("original_role"),
            F.get("faults", edit.place).alias("fault"),
        )

    encoded = pieces.withColumn("rows", _codes(F.col("turns.role"), F.col("faults")))
    return_type = "array<struct<letter: string, cost: long, role: string, place: int>>"
    solved = _solve(encoded, compute_edits, return_type, "rows", *boundary_cols)
    return solved.select(
        *_PIECE_KEYS, F.transform("answer", build_edit_struct).alias("edits")
    )


def _solve(
    pieces: DataFrame, solver: Callable[..., object], return_type: str, *input_cols: str
) -> DataFrame:
    """Add each piece's ``answer``. Only ``input_cols`` are sent to Python; equal inputs are solved once per chunk."""

    def solve_chunk(payloads: pa.Array) -> Columns:
        solutions = {
            payload: solver(**json.loads(payload))
            for payload in payloads.unique().to_pylist()
        }
        return [[solutions[payload] for payload in payloads.to_pylist()]]

    return add_columns(
        pieces, F.to_json(F.struct(*input_cols)), solve_chunk, f"answer {return_type}"
    )


def _scan_pieces(
    pieces: DataFrame, scan: Callable[[list], list], result_field: str
) -> DataFrame:
    """Apply ``scan`` to each conversation's answers in piece order. There are at most about sqrt(size) pieces."""

    def scan_group(group: pa.Table) -> Columns:
        ordered = group.sort_by("piece").to_pydict()
        return ordered["conv_id"], ordered["piece"], scan(ordered["answer"])

    answers = pieces.select("conversation.conv_id", "piece", "answer")
    scanned = map_groups(
        answers, ["conv_id"], scan_group, f"conv_id long, piece long, {result_field}"
    )
    return scanned.withColumn("conversation", F.struct("conv_id")).drop("conv_id")


def _codes(roles: Column, faults: Column) -> Column:
    def encode_turn(role: Column, fault: Column) -> Column:
        initial = _role_initial(role)
        return (
            F.when(_must_delete(fault), "-")
            .when(fault == "truncated", F.upper(initial))
            .otherwise(initial)
        )

    return F.array_join(F.zip_with(roles, faults, encode_turn), "")


def _role_initial(role: Column) -> Column:
    initial = F.left(role, F.lit(1))
    return F.when(initial.isin(*"sua"), initial).otherwise("o")


def _must_delete(fault: Column) -> Column:
    return fault.isin("blank", "duplicate")


def _piece_metrics() -> list[Column | str]:
    source_rows = F.filter("edits", lambda entry: entry.edit != "I")
    retained_edits = F.filter("edits", lambda entry: entry.edit != "D")
    lines = F.transform(
        retained_edits, lambda entry: F.concat_ws(":", entry.role, entry.text)
    )
    return [
        "conversation.conv_id",
        "piece",
        F.array_compact("edits.turn").alias("numbers"),
        F.array_join(F.transform(source_rows.original_role, _role_initial), "").alias(
            "initials"
        ),
        F.array_compact("edits.fault").alias("faults"),
        F.col("edits.cost").alias("costs"),
        F.array_join("edits.edit", "").alias("audit"),
        F.array_join(lines, "\n").cast("binary").alias("lines"),
    ]


def _aggregate_piece_metrics(pieces: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, conv_pieces in groupby(pieces, lambda piece: piece["conv_id"]):
        counts, audits, digest = Counter(), [], hashlib.sha256()
        last_turn, last_initial, separator = [], "", b""
        for piece in conv_pieces:
            turn_numbers, initials = (
                last_turn + piece["numbers"],
                last_initial + piece["initials"],
            )
            counts.update(piece["faults"])
            counts["gaps"] += sum(
                max(current - previous - 1, 0)
                for previous, current in pairwise(turn_numbers)
            )
            counts["illegal"] += sum(
                first + second not in LEGAL_PAIRS
                for first, second in pairwise(initials)
            )
            counts["cost"] += sum(piece["costs"])
            audits.append(piece["audit"])
            if piece["lines"]:
                digest.update(separator + piece["lines"])
                separator = b"\n"
            last_turn = turn_numbers[-1:]
            last_initial = initials[-1:]
        yield conv_id, *[min(counts[name], 2**63 - 1) for name in _COUNTS], "".join(
            audits
        ), digest.hexdigest()
