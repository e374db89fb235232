"""State machine for valid turn orders, and minimum-cost repair of conversations that violate it.

A state is the role of the current message. Each turn maps to a matrix of minimum repair costs
between states, so repair is a shortest-path problem over a chain of matrices, and consecutive
turns can be combined with a min-plus product.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from math import inf
from typing import NamedTuple

import numpy as np

STATES = ("user", "assistant", "tool", "system", "start")
ALLOWED_TRANSITIONS = {
    "start": ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", "end"),
    "tool": ("assistant", "tool"),
    "end": (),
}
# Alternative role names used in public chat datasets.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
    "developer": "system",
}
START_STATE = STATES.index("start")
# Sentinel that selects the lowest-cost final state, including the cost of ending the conversation.
END = -1


class Repair(NamedTuple):
    """The edits for one turn: empty messages inserted before it, and any merge or relabel."""

    cost: float
    inserted: tuple[str, ...] = ()
    merged: bool = False
    relabelled: bool = False


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit operation.

    By default, a merge costs less than an insertion, and a relabel costs less than two merges.
    ``label`` is the cost of assigning a role to a turn whose role is missing or unknown.
    """

    merge: float = 3
    insert: float = 4
    relabel: float = 5
    label: float = 1


def normalize_role(role: str | None) -> str | None:
    """Return the canonical role, ignoring case and surrounding whitespace, or None if unknown."""
    name = (role or "").strip().lower()
    return name if name in STATES[:START_STATE] else ROLE_ALIASES.get(name)


@cache
def insertions(state: str, goal: str) -> tuple[str, ...] | None:
    """Return the fewest roles to insert between ``state`` and ``goal``, or None if unreachable."""
    paths = [(state,)]
    for path in paths:
        if goal in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, role) for role in ALLOWED_TRANSITIONS[path[-1]] if role not in path
        ]
    return None


@cache
def cheapest_repair(
    costs: RepairCosts, role: str | None, before: str, after: str
) -> Repair:
    """Return the minimum-cost repair for a ``role`` turn from state ``before`` to ``after``."""
    label_cost = 0 if role == after else costs.relabel if role else costs.label
    candidates = [Repair(inf)]
    if (path := insertions(before, after)) is not None:
        candidates.append(
            Repair(label_cost + costs.insert * len(path), path, False, role != after)
        )
    if before == after != "start":
        candidates.append(Repair(label_cost + costs.merge, (), True, role != after))
    return min(candidates)


@cache
def turn_matrix(costs: RepairCosts, role: str | None) -> np.ndarray:
    """Return the matrix of `cheapest_repair` costs between all pairs of states."""
    return np.array(
        [[cheapest_repair(costs, role, a, b).cost for b in STATES] for a in STATES]
    )


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum cost between all pairs of states, applying the matrices in order."""
    return reduce(lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices)


def find_min_cost_path(
    costs: RepairCosts, matrices: Sequence[np.ndarray], start_state: int, end_state: int
) -> list[int]:
    """Return the states on the minimum-cost path through the matrices, including both endpoints."""
    min_costs = np.where(np.arange(len(STATES)) == start_state, 0, inf)
    backpointers = []
    for matrix in matrices:
        path_costs = min_costs[:, None] + matrix
        backpointers.append(path_costs.argmin(axis=0))
        min_costs = path_costs.min(axis=0)
    if end_state == END:
        end_costs = [costs.insert * len(insertions(state, "end")) for state in STATES]
        end_state = np.argmin(min_costs + end_costs)
    states = [int(end_state)]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]
