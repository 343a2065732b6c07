"""Viterbi search over four states for the minimum-cost edits that make a sequence of turns match ``(s?(ua)+)?``.

Costs are computed backwards from the end of a segment, and a cost vector holds the remaining cost from each state.
Only relative costs affect the choice of edit, so vectors are normalized to a minimum of zero. Few distinct normalized
vectors can occur, and each step is memoized.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

# A turn is encoded as the 1-based index of its role's initial in this string (0 for other roles), plus its flag bits.
ROLE_INITIALS = "sua"
INITIAL_MASK, TRUNCATED, MUST_GO = 3, 4, 8

CostVector = tuple[int, ...]

_STATES = START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)

# The expected role and the next state, indexed by state. A role's code equals the state that follows it.
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
_NEXT_STATES = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)

# A third consecutive insertion would only return to the state reached after the first.
_MAX_INSERTS = 2


class EditCosts(NamedTuple):
    """The cost of each edit and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Transition(NamedTuple):
    """The result for one turn: its one-letter edit codes, their cost, the next state and each edit's new role."""

    edits: str
    cost: int
    state: int
    roles: tuple[str | None, ...]


def _normalize_costs(costs: list[int]) -> CostVector:
    return tuple(cost - min(costs) for cost in costs)


class TurnGrammar:
    def __init__(self, costs: EditCosts):
        if min(costs) < 0 or not costs.insert:
            raise ValueError(
                f"no cost may be negative, and an insertion may not be free: {costs}"
            )
        self._costs = costs
        self._steps: dict[
            tuple[int, CostVector], tuple[CostVector, list[Transition]]
        ] = {}
        self.ending = _normalize_costs(
            [self.closed(Transition("", 0, state, ())).cost for state in _STATES]
        )

    def _with_due_role(
        self, transition: Transition, edit: str, cost: int
    ) -> Transition:
        return Transition(
            transition.edits + edit,
            transition.cost + cost,
            _NEXT_STATES[transition.state],
            (*transition.roles, _EXPECTED_ROLES[transition.state]),
        )

    def closed(self, transition: Transition) -> Transition:
        """Extend a conversation's final transition with the insertions needed to complete its last exchange."""
        while transition.state not in (START, _AFTER_ASSISTANT):
            transition = self._with_due_role(transition, "I", self._costs.insert)
        return transition

    def _moves(self, code: int, state: int) -> list[Transition]:
        costs = self._costs
        role_code = code & INITIAL_MASK
        transitions = []
        penalty = costs.truncated * bool(code & TRUNCATED)
        prefix = Transition("", 0, state, ())
        for _ in range(_MAX_INSERTS + 1):
            transitions.append(
                Transition(
                    prefix.edits + "D",
                    prefix.cost + costs.delete,
                    prefix.state,
                    (*prefix.roles, None),
                )
            )
            if not code & MUST_GO:
                transitions.append(
                    self._with_due_role(prefix, "R", costs.rerole + penalty)
                )
                if role_code == _NEXT_STATES[prefix.state] or (
                    prefix.state,
                    role_code,
                ) == (START, _AFTER_SYSTEM):
                    transitions.append(
                        Transition(
                            prefix.edits + "K",
                            prefix.cost + penalty,
                            role_code,
                            (*prefix.roles, None),
                        )
                    )
            prefix = self._with_due_role(prefix, "I", costs.insert)
        return transitions

    def _step(
        self, code: int, remaining_costs: CostVector
    ) -> tuple[CostVector, list[Transition]]:
        """Return the cost vector before a turn and the minimum-cost transition from each state.

        Ties go to the lexicographically smallest edits. These are prefix-free, so the full audit is the smallest too.
        """
        if (code, remaining_costs) not in self._steps:
            best = [
                min(
                    (transition.cost + remaining_costs[transition.state], transition)
                    for transition in self._moves(code, state)
                )
                for state in _STATES
            ]
            self._steps[code, remaining_costs] = _normalize_costs(
                [total for total, _ in best]
            ), [transition for _, transition in best]
        return self._steps[code, remaining_costs]

    def costs_before(
        self, codes: Sequence[int], remaining_costs: CostVector
    ) -> CostVector:
        """Return the cost vector at the start of a segment, given the vector at its end."""
        for code in reversed(codes):
            remaining_costs, _ = self._step(code, remaining_costs)
        return remaining_costs

    def trace(
        self, codes: Sequence[int], remaining_costs: CostVector, state: int
    ) -> list[Transition]:
        """Return the best transition per turn of a segment, given its initial ``state`` and its final cost vector."""
        choices, path = [], []
        for code in reversed(codes):
            remaining_costs, best_by_state = self._step(code, remaining_costs)
            choices.append(best_by_state)
        for best_by_state in reversed(choices):
            path.append(best_by_state[state])
            state = path[-1].state
        return path
