"""Minimum-cost edits that make conversation roles alternate, using dynamic programming over run-length encoded roles.

Each row is encoded as one symbol: ``s``, ``u``, ``a`` or ``o`` for a system, user, assistant or other role, uppercase
if its text is truncated, and ``-`` if it must be deleted. ``$`` ends the conversation. Each symbol is a min-plus
transition matrix over the four states of ``(s?(ua)+)?``, so a run of n equal symbols needs only the O(log n) cached
matrix powers whose exponents sum to n.

Edit codes are ``K`` (keep), ``D`` (delete), ``u`` and ``a`` (reassign to that role), ``U`` and ``A`` (insert a turn
with that role).
"""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache
from math import inf
from operator import add

START, INSTRUCTED, ASKED, ANSWERED = STATES = range(4)
MUST_GO, END = "-", "$"

CostVector = tuple[float, ...]
PartTransitions = Sequence[Sequence[tuple[int, int]]]

_AUDIT_INITIALS = str.maketrans("uaUA", "RRII")
_RUN_PATTERN = re.compile(r"(.)\1*+")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a row is free; ``truncated`` is added for each truncated row that is retained."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError("No cost may be negative, and inserting may not be free.")


def audit(edits: str) -> str:
    """Convert edit codes to an audit string of K (keep), R (rerole), D (delete) and I (insert)."""
    return edits.translate(_AUDIT_INITIALS)


@lru_cache(maxsize=1024)
def cheapest_edits(
    costs: EditCosts, symbols: str, entry: int = START, leave: int = START
) -> tuple[float, str]:
    """Return the minimum cost from state ``entry`` to state ``leave``, and the edits that achieve it.

    Ties go to the lexicographically smallest audit string. ``END`` transitions back to ``START``. The cost is infinite
    if no path exists.
    """
    cost_to_go = tuple(0 if state == leave else inf for state in STATES)
    segments = []
    for run in _RUN_PATTERN.finditer(symbols[::-1]):
        for exponent in (
            bit for bit in range(len(run[0]).bit_length()) if len(run[0]) >> bit & 1
        ):
            segments.append((run[1], exponent, cost_to_go))
            cost_to_go = _min_plus_multiply(
                _min_plus_power(costs, run[1], exponent), cost_to_go
            )
    if cost_to_go[entry] == inf:
        return inf, ""
    state, edits = entry, []
    for symbol, exponent, suffix_costs in reversed(segments):
        segment_edits, state = _backtrack_run(
            costs, symbol, exponent, state, _normalize_costs(suffix_costs)
        )
        edits.append(segment_edits)
    return cost_to_go[entry], "".join(edits)


def crossings(costs: EditCosts, symbols: str) -> PartTransitions:
    """Return the reachable (exit state, cost) pairs for each entry state of a part, sorted by audit string."""

    def list_exits(entry: int) -> list[tuple[int, int]]:
        paths = (
            (leave, *cheapest_edits(costs, symbols, entry, leave)) for leave in STATES
        )
        return [
            (leave, cost)
            for leave, cost, _ in sorted(paths, key=lambda path: audit(path[2]))
            if cost < inf
        ]

    return list(map(list_exits, STATES))


def find_boundary_states(parts: Sequence[PartTransitions]) -> list[int]:
    """Return the states before, between and after a conversation's parts on its minimum-cost path.

    Ties go to the smallest audit string.
    """
    cost_to_go = [[0 if state == START else inf for state in STATES]]
    for part in reversed(parts[1:]):
        cost_to_go.append(
            [
                min(
                    (cost + cost_to_go[-1][leave] for leave, cost in exits), default=inf
                )
                for exits in part
            ]
        )
    states = [START]
    for part, suffix_costs in zip(parts, reversed(cost_to_go)):
        totals = [cost + suffix_costs[leave] for leave, cost in part[states[-1]]]
        states.append(part[states[-1]][totals.index(min(totals))][0])
    return states


@lru_cache(maxsize=1024)
def _list_transitions(
    costs: EditCosts, symbol: str, state: int
) -> list[tuple[str, int, int]]:
    """Return (edits, cost, next state) for each transition that consumes one symbol, sorted by audit string.

    At most two insertions are considered, since a third would form a cycle.
    """
    transitions = []
    inserted = ""
    role = symbol.lower()
    for insert_cost in (0, costs.insert, 2 * costs.insert):
        expected_role, next_state = ("a", ANSWERED) if state == ASKED else ("u", ASKED)
        if symbol != END:
            transitions.append((inserted + "D", insert_cost + costs.delete, state))
        elif state in (START, ANSWERED):
            transitions.append((inserted, insert_cost, START))
        if symbol not in (END, MUST_GO):
            keep_cost = insert_cost + costs.truncated * symbol.isupper()
            if role == expected_role:
                transitions.append((inserted + "K", keep_cost, next_state))
            else:
                transitions.append(
                    (inserted + expected_role, keep_cost + costs.rerole, next_state)
                )
            if role == "s" and state == START:
                transitions.append(("K", keep_cost, INSTRUCTED))
        inserted = inserted + expected_role.upper()
        state = next_state
    return sorted(transitions, key=lambda transition: audit(transition[0]))


@lru_cache(maxsize=1024)
def _min_plus_power(
    costs: EditCosts, symbol: str, exponent: int
) -> tuple[CostVector, ...]:
    """Return the matrix of minimum state-to-state costs over a run of ``2 ** exponent`` equal symbols."""
    if exponent:
        half = _min_plus_power(costs, symbol, exponent - 1)
        return tuple(zip(*(_min_plus_multiply(half, column) for column in zip(*half))))

    def min_cost(entry: int, leave: int) -> float:
        return min(
            (
                cost
                for _, cost, state in _list_transitions(costs, symbol, entry)
                if state == leave
            ),
            default=inf,
        )

    return tuple(tuple(min_cost(entry, leave) for leave in STATES) for entry in STATES)


@lru_cache(maxsize=4096)
def _backtrack_run(
    costs: EditCosts, symbol: str, exponent: int, state: int, ahead: CostVector
) -> tuple[str, int]:
    """Return the edits for a run of ``2 ** exponent`` equal symbols and the resulting state.

    ``ahead`` holds the cost-to-go from each state at the end of the run.
    """
    if not exponent:
        edits, _, state = min(
            _list_transitions(costs, symbol, state),
            key=lambda step: step[1] + ahead[step[2]],
        )
        return edits, state
    midpoint_costs = _normalize_costs(
        _min_plus_multiply(_min_plus_power(costs, symbol, exponent - 1), ahead)
    )
    left_edits, state = _backtrack_run(
        costs, symbol, exponent - 1, state, midpoint_costs
    )
    right_edits, state = _backtrack_run(costs, symbol, exponent - 1, state, ahead)
    return left_edits + right_edits, state


def _min_plus_multiply(
    matrix: tuple[CostVector, ...], vector: CostVector
) -> CostVector:
    return tuple(min(map(add, row, vector)) for row in matrix)


def _normalize_costs(costs: CostVector) -> CostVector:
    """Subtract the minimum cost from each entry.

    Only relative costs affect a choice, and they repeat along a run, so backtracking its halves can hit the cache.
    """
    return tuple(cost - min(costs) for cost in costs)
