"""Minimum-cost edits that make a conversation's roles match the pattern ``(system? (user assistant)+)?``.

Each row is encoded as one character: ``s``, ``u``, ``a`` or ``o`` (other) for its role, upper case if its text is
truncated, or ``-`` if it must be deleted. A *cost vector* holds the minimum cost of the remaining rows for each state
of the role pattern. An edit is *optimal* if it achieves that cost. Transitions are deterministic, so choosing the
alphabetically first optimal edit at each step yields the lexicographically smallest minimum-cost repair.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Transition tables indexed by state: the expected role and the resulting state.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

Vector = Sequence[float]


class EditCosts(NamedTuple):
    """Integer edit costs. Keeping a row is free, but a truncated row incurs a ``truncation`` penalty unless deleted.

    One or two deletions can always replace an insertion, so insertions are chosen only if cheaper than the default.
    """

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncation: int = 5


class Edit(NamedTuple):
    """One edit. ``letter`` is the initial of Delete, Insert, Keep or Rerole; ``role`` is the assigned role, if any."""

    letter: str
    cost: int
    role: str | None
    state: int


class EditPaths:
    """Dynamic programming solver for a given set of costs, applied to a whole conversation or to its chunks."""

    def __init__(self, costs: EditCosts):
        if costs.insert < 1 or min(costs) < 0:
            raise ValueError(
                f"no cost may be negative, and inserting may not be free: {costs}"
            )
        self._costs = costs
        self._at_end = (0, 2 * costs.insert, costs.insert, 0)
        self._options = {
            row: [list(self._edits(row, state)) for state in STATES]
            for row in "-suaoSUAO"
        }

    def cheapest(
        self, rows: str, state: int = START, suffix_costs: Vector | None = None
    ) -> Iterator[Edit]:
        """Yield the minimum-cost edits for ``rows``, starting in ``state``.

        ``suffix_costs`` is the cost vector after ``rows``, or None if they end the conversation. The backward pass
        checkpoints a vector every sqrt(n) rows. The forward pass recomputes each block's vectors from its checkpoint.
        """
        block_size = math.isqrt(len(rows)) + 1
        blocks = [
            rows[start : start + block_size]
            for start in range(0, len(rows), block_size)
        ]
        checkpoints = [self._at_end if suffix_costs is None else suffix_costs]
        for block in reversed(blocks[1:]):
            checkpoints.append(self._before(block, checkpoints[-1]))

        for block in blocks:
            vectors = [checkpoints.pop()]
            for row in reversed(block):
                vectors.append(self._before(row, vectors[-1]))
            for row in block:
                costs, next_costs, letter = vectors.pop(), vectors[-1], "I"
                while letter == "I":
                    edit = next(
                        option
                        for option in self._options[row][state]
                        if option.cost
                        + (costs if option.letter == "I" else next_costs)[option.state]
                        == costs[state]
                    )
                    letter, state = edit.letter, edit.state
                    yield edit
        while suffix_costs is None and self._at_end[state]:
            yield self._insertion(state)
            state = _NEXT_STATE[state]

    def transfer_costs(self, rows: str) -> list[Vector]:
        """Return the minimum cost of ``rows`` for each pair of states, indexed as ``[exit_state][entry_state]``."""
        return [
            self._before(rows, [0 if state == end else math.inf for state in STATES])
            for end in STATES
        ]

    def checkpoints(self, transfers: Sequence[Sequence[Vector]]) -> list[Vector | None]:
        """Return the cost vector after each chunk (None for the last), given the chunks' ``transfer_costs``."""
        vectors = [self._at_end]
        for transfer in reversed(transfers[1:]):
            vectors.append(
                [
                    min(transfer[end][start] + vectors[-1][end] for end in STATES)
                    for start in STATES
                ]
            )
        return [*reversed(vectors[1:]), None]

    def exit_states(self, rows: str, suffix_costs: Vector | None = None) -> list[int]:
        """Return the state reached by the minimum-cost edits of ``rows`` from each entry state."""
        return [
            list(self.cheapest(rows, state, suffix_costs))[-1].state for state in STATES
        ]

    def _before(self, rows: str, vector: Vector) -> Vector:
        for row in reversed(rows):
            options = self._options[row]
            vector = [
                min(
                    edit.cost + vector[edit.state]
                    for edit in edits
                    if edit.letter != "I"
                )
                for edits in options
            ]
            # Two passes suffice: a third consecutive insertion would return to the state reached by the first.
            for _ in range(2):
                vector = [
                    min(vector[state], self._costs.insert + vector[_NEXT_STATE[state]])
                    for state in STATES
                ]
        return vector

    def _edits(self, row: str, state: int) -> Iterator[Edit]:
        yield Edit("D", self._costs.delete, None, state)
        yield self._insertion(state)
        if row != "-":
            penalty = self._costs.truncation if row.isupper() else 0
            if row.lower() == _EXPECTED_ROLE[state][0]:
                yield Edit("K", penalty, None, _NEXT_STATE[state])
            elif row.lower() == "s" and state == START:
                yield Edit("K", penalty, None, AFTER_SYSTEM)
            yield Edit(
                "R",
                self._costs.rerole + penalty,
                _EXPECTED_ROLE[state],
                _NEXT_STATE[state],
            )

    def _insertion(self, state: int) -> Edit:
        return Edit("I", self._costs.insert, _EXPECTED_ROLE[state], _NEXT_STATE[state])


def entry_states(exits: Sequence[Sequence[int]]) -> list[int]:
    """Return the entry state of each chunk of a conversation, given the chunks' ``exit_states``."""
    states = [START]
    for transitions in exits[:-1]:
        states.append(transitions[states[-1]])
    return states
