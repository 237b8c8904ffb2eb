"""Find the minimum-cost edits that fix the role order of a message segment, using run-length dynamic programming.

A valid conversation is empty, or an optional system message followed by user/assistant pairs. A four-state machine
tracks progress through that pattern, so each message has a 4 x 4 transition cost matrix, and a segment's matrix is the
min-plus product of its messages' matrices. Runs of identical symbols are handled by repeated squaring.

Each message is encoded as one symbol: its role's initial (``s``, ``u``, ``a``, or ``o`` for other), uppercased if its
text is truncated, or ``x`` if it must be deleted. An audit string has one letter per edit: Delete, Insert, Keep, Rerole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache, reduce
from itertools import count, groupby
from operator import add
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
OTHER_ROLE, MUST_GO = "o", "x"

# Indexed by state: the expected role, the state it leads to, and the inserts needed to end the conversation validly.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
INSERTS_TO_END = (0, 2, 1, 0)

# The minimum remaining cost from each state. Only the differences between states affect which edits are chosen.
CostToGo = Sequence[float]
CostMatrix = Sequence[Sequence[float]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping is free, and ``truncated`` is a penalty for each truncated message not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "No edit may have a negative cost, and an insert must cost something"
            )


class Repair(NamedTuple):
    """A segment's edits. Each output message has a source index (None if inserted) and a role (None if unchanged)."""

    cost: int
    audit: str
    sources: list[int | None]
    roles: list[str | None]


class RoleEditor:
    """Finds minimum-cost edits, breaking ties by the smallest audit string. Instantiate in the process that uses it."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._steps, self._power, self._unroll = map(
            cache, (self._steps, self._power, self._unroll)
        )

    def transition(self, symbols: str) -> CostMatrix:
        """Return the minimum cost from each entry state to each exit state for a non-empty segment."""
        return reduce(
            _min_plus_product,
            (self._power(*block) for block in _power_of_two_blocks(symbols)),
        )

    def exits(self, symbols: str, cost_to_go: CostToGo | None) -> list[int]:
        """Return the exit state of the segment's optimal repair for each entry state."""
        return [
            self._choose(
                symbols, state, cost_to_go or terminal_cost_to_go(self._costs)
            )[2]
            for state in STATES
        ]

    def repair(
        self, symbols: str, state: int = START, cost_to_go: CostToGo | None = None
    ) -> Repair:
        """Repair a segment starting from ``state``. Without ``cost_to_go``, the segment ends the conversation."""
        audit, cost, exit_state = self._choose(
            symbols, state, cost_to_go or terminal_cost_to_go(self._costs)
        )
        trailing_inserts = 0 if cost_to_go else INSERTS_TO_END[exit_state]
        repair = Repair(
            cost + trailing_inserts * self._costs.insert,
            audit + "I" * trailing_inserts,
            [],
            [],
        )
        indices = count()
        for op in repair.audit:
            index = None if op == "I" else next(indices)
            if op != "D":
                repair.sources.append(index)
                repair.roles.append(None if op == "K" else EXPECTED_ROLE[state])
                state = (
                    _next_state_if_kept(state, symbols[index])
                    if op == "K"
                    else NEXT_STATE[state]
                )
        return repair

    def _choose(
        self, symbols: str, state: int, cost_to_go: CostToGo
    ) -> tuple[str, int, int]:
        """Return the optimal audit string, its cost and the exit state.

        A backward pass computes each block's cost-to-go, then a forward pass selects its edits.
        """
        blocks = list(_power_of_two_blocks(symbols))
        costs_to_go = [tuple(cost_to_go)]
        for block in reversed(blocks[1:]):
            costs_to_go.append(
                propagate_cost_to_go(self._power(*block), costs_to_go[-1])
            )
        audit, total_cost = [], 0
        for block, block_cost_to_go in zip(blocks, reversed(costs_to_go)):
            ops, cost, state = self._unroll(*block, state, block_cost_to_go)
            audit.append(ops)
            total_cost += cost
        return "".join(audit), total_cost, state

    def _unroll(
        self, symbol: str, exponent: int, state: int, cost_to_go: CostToGo
    ) -> tuple[str, int, int]:
        """Compute :meth:`_choose` for ``2**exponent`` identical symbols by recursing on each half."""
        if not exponent:
            return min(
                self._steps(symbol, state),
                key=lambda step: (step[1] + cost_to_go[step[2]], step[0]),
            )
        mid_cost_to_go = propagate_cost_to_go(
            self._power(symbol, exponent - 1), cost_to_go
        )
        left_ops, left_cost, state = self._unroll(
            symbol, exponent - 1, state, mid_cost_to_go
        )
        right_ops, right_cost, state = self._unroll(
            symbol, exponent - 1, state, cost_to_go
        )
        return left_ops + right_ops, left_cost + right_cost, state

    def _power(self, symbol: str, exponent: int) -> CostMatrix:
        """Return the transition cost matrix for ``2**exponent`` identical symbols."""
        if exponent:
            half = self._power(symbol, exponent - 1)
            return _min_plus_product(half, half)
        steps_by_state = [self._steps(symbol, state) for state in STATES]
        return [
            [
                min((cost for _, cost, dst in steps if dst == end), default=math.inf)
                for end in STATES
            ]
            for steps in steps_by_state
        ]

    def _steps(self, symbol: str, state: int) -> list[tuple[str, int, int]]:
        """List the (edits, cost, next state) options for one message. A third insert would only revisit a state."""
        costs, steps = self._costs, []
        for num_inserts in range(3):
            prefix = "I" * num_inserts
            base_cost = costs.insert * num_inserts
            steps.append((prefix + "D", base_cost + costs.delete, state))
            if symbol != MUST_GO:
                base_cost += costs.truncated * symbol.isupper()
                steps.append(
                    (prefix + "R", base_cost + costs.rerole, NEXT_STATE[state])
                )
                if (next_state := _next_state_if_kept(state, symbol)) is not None:
                    steps.append((prefix + "K", base_cost, next_state))
            state = NEXT_STATE[state]
        return steps


def terminal_cost_to_go(costs: EditCosts) -> CostToGo:
    """Return the cost-to-go after the last message of a conversation."""
    return tuple(num_inserts * costs.insert for num_inserts in INSERTS_TO_END)


def propagate_cost_to_go(transition: CostMatrix, cost_to_go: CostToGo) -> CostToGo:
    """Propagate the cost-to-go backward through a segment. Its minimum is shifted to 0, so few distinct values occur."""
    costs = [min(map(add, row, cost_to_go)) for row in transition]
    min_cost = min(costs)
    return tuple(cost - min_cost for cost in costs)


def _next_state_if_kept(state: int, symbol: str) -> int | None:
    if (state, symbol.lower()) == (START, "s"):
        return AFTER_SYSTEM
    return NEXT_STATE[state] if symbol.lower() == EXPECTED_ROLE[state][0] else None


def _power_of_two_blocks(symbols: str) -> Iterator[tuple[str, int]]:
    """Split each run of identical symbols into (symbol, exponent) blocks, one per set bit of the run length."""
    for symbol, run in groupby(symbols):
        length = len(list(run))
        yield from (
            (symbol, exponent)
            for exponent in range(length.bit_length())
            if length >> exponent & 1
        )


def _min_plus_product(first: CostMatrix, second: CostMatrix) -> CostMatrix:
    return [[min(map(add, row, column)) for column in zip(*second)] for row in first]
