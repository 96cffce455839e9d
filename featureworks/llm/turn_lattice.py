"""Viterbi lattice for repairing one chunk of a conversation.

A well-formed conversation is either empty or an optional system turn followed by user-assistant pairs. A state tracks
the position of the repaired turns in that pattern. Each row is encoded as a symbol: ``s``, ``u``, ``a`` or ``o``
(other) for its role, upper case if it is truncated, or ``x`` if it must be deleted. A cost vector holds the minimum
cost of repairing the remaining turns from each state.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

# Delete, insert, keep and reassign role, in tie-breaking order.
EDIT_COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATION_COST = 5
MUST_DELETE = "x"

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = STATES = range(4)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)
_MISSING_TURNS = (0, 2, 1, 0)
FINAL_COSTS = tuple(missing * EDIT_COSTS["I"] for missing in _MISSING_TURNS)
# Exceeds any cost difference between two states, since they are only a few insertions apart.
_UNREACHABLE_COST = 20 * EDIT_COSTS["I"]

Costs = tuple[int, ...]


class _LatticeColumn(NamedTuple):
    """Costs before a row, normalised by subtracting their minimum (``offset``), and the best transition per state."""

    costs: Costs
    offset: int
    moves: list[tuple[str, int]]


def _iter_transitions(state: int, symbol: str) -> Iterator[tuple[str, int]]:
    yield "D", state
    if symbol != MUST_DELETE:
        yield "K" if symbol.lower() == _EXPECTED_ROLE[state][0] else "R", _NEXT_STATE[
            state
        ]
        if state == START and symbol.lower() == "s":
            yield "K", _AFTER_SYSTEM


def _column(symbol: str, after: Costs) -> _LatticeColumn:
    def get_edit_cost(edit: str) -> int:
        return EDIT_COSTS[edit] + TRUNCATION_COST * (symbol.isupper() and edit != "D")

    best = [
        min(
            (get_edit_cost(edit) + after[next_state], edit, next_state)
            for edit, next_state in _iter_transitions(state, symbol)
        )
        for state in STATES
    ]
    for _ in range(max(_MISSING_TURNS)):
        best = [
            min(move, (EDIT_COSTS["I"] + best[next_state][0], "I", next_state))
            for move, next_state in zip(best, _NEXT_STATE)
        ]
    offset = min(best)[0]
    return _LatticeColumn(
        tuple(move[0] - offset for move in best), offset, [move[1:] for move in best]
    )


class TurnLattice:
    """Lattice that normalises cost vectors to a minimum of zero, so vectors that differ by a constant are equal.

    There are few distinct normalised vectors, so each lattice column is computed once and cached.
    """

    def __init__(self):
        self._column = cache(_column)

    def costs_before(self, symbols: str, after: Costs) -> Costs:
        return self._columns(symbols, after)[0].costs

    def fixed_up(
        self, symbols: str, after: Costs, old_after: Costs, old_before: Costs
    ) -> Costs:
        """Recompute ``costs_before``, stopping early on convergence with the previous run from ``old_after``."""
        for symbol in reversed(symbols):
            if after == old_after:
                return old_before
            after = self._column(symbol, after).costs
            old_after = self._column(symbol, old_after).costs
        return after

    def costs_between(self, symbols: str) -> list[list[int]]:
        """Return the chunk's cost matrix: ``[i][j]`` starts in state ``i`` and penalises every exit state but ``j``."""
        runs = [
            self._columns(
                symbols,
                tuple(_UNREACHABLE_COST * (state != exit_state) for state in STATES),
            )
            for exit_state in STATES
        ]
        offsets = [sum(column.offset for column in run) for run in runs]
        return [
            [run[0].costs[state] + offset for run, offset in zip(runs, offsets)]
            for state in STATES
        ]

    def exits(self, symbols: str, after: Costs) -> list[int]:
        """Return the exit state of the best path through the chunk for each entry state."""
        states = list(STATES)
        for column in self._columns(symbols, after):
            states = [_trace_row_edits(column, state)[-1][2] for state in states]
        return states

    def trace(
        self, symbols: str, after: Costs, state: int, is_last: bool
    ) -> list[tuple[int | None, str, str | None]]:
        """Return minimum-cost edits as (row index or None, edit, new role or None), breaking ties alphabetically."""
        edits = []
        for row_index, column in enumerate(self._columns(symbols, after)):
            for edit, role, state in _trace_row_edits(column, state):
                edits.append(
                    (
                        None if edit == "I" else row_index,
                        edit,
                        role if edit in "IR" else None,
                    )
                )
        for _ in range(_MISSING_TURNS[state] if is_last else 0):
            edits.append((None, "I", _EXPECTED_ROLE[state]))
            state = _NEXT_STATE[state]
        return edits

    def _columns(self, symbols: str, after: Costs) -> list[_LatticeColumn]:
        columns = []
        for symbol in reversed(symbols):
            columns.append(self._column(symbol, after))
            after = columns[-1].costs
        return columns[::-1]


def _trace_row_edits(column: _LatticeColumn, state: int) -> list[tuple[str, str, int]]:
    """Return any insertions before a row, followed by the row's edit, each as (edit, expected role, next state)."""
    edit, next_state = column.moves[state]
    return [
        (edit, _EXPECTED_ROLE[state], next_state),
        *(_trace_row_edits(column, next_state) if edit == "I" else []),
    ]
