"""Minimum-cost repair of a turn sequence, as a lightest derivation in a weighted hypergraph.

See Knuth, "A generalization of Dijkstra's algorithm" (1977). A conversation is well formed if its
role initials match ``(s?(ua)+)?``, and a *state* tracks a repair's progress through that pattern.

An item ``(n, state)`` means that the first n parts of a sequence can be repaired to end in that
state. A deduction combines an item with an outgoing transition (`Way`) to produce the next item. A
transition is either an axiom (a single edit) or an item finalised for a shorter sequence. Weights
are ``(cost, audit)`` pairs, and a deduction adds the costs and concatenates the audits, so the
weight never decreases. Deduction is also monotone: competing audits of equal cost cover the same
turns, so neither is a prefix of the other, and appending to both preserves their order. The first
weight popped for an item is therefore final.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, GOAL = range(5)

# The role that leads into each state, and each state's successor on its expected role.
ROLE_BY_STATE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
_NEXT_STATE = {
    START: AFTER_USER,
    AFTER_SYSTEM: AFTER_USER,
    AFTER_USER: AFTER_ASSISTANT,
    AFTER_ASSISTANT: AFTER_USER,
}


class EditCosts(NamedTuple):
    """The cost of each edit type, and the penalty for a truncated turn that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Way(NamedTuple):
    """A weighted state transition that repairs one part and outputs ``n_turns`` turns."""

    entry: int
    exit: int
    cost: int
    audit: str
    n_turns: int


# The end-of-conversation part, appended after the last turn.
END_TRANSITIONS = (Way(START, GOAL, 0, "", 0), Way(AFTER_ASSISTANT, GOAL, 0, "", 0))


def turn_edit_axioms(
    role_initial: str, must_delete: bool, is_truncated: bool, costs: EditCosts
) -> list[Way]:
    """Return one turn's axioms: delete (D) and, unless ``must_delete``, keep (K) or rerole (R)."""
    transitions = [Way(state, state, costs.delete, "D", 0) for state in _NEXT_STATE]
    if must_delete:
        return transitions
    penalty = costs.truncated * is_truncated
    for state, next_state in _NEXT_STATE.items():
        role_matches = ROLE_BY_STATE[next_state][0] == role_initial
        transitions.append(
            Way(
                state,
                next_state,
                penalty + costs.rerole * (not role_matches),
                "K" if role_matches else "R",
                1,
            )
        )
    return transitions + [Way(START, AFTER_SYSTEM, penalty, "K", 1)] * (
        role_initial == "s"
    )


def insertion_axioms(costs: EditCosts) -> list[Way]:
    """Return the axioms that insert (I) a turn with the expected role."""
    return [
        Way(state, next_state, costs.insert, "I", 1)
        for state, next_state in _NEXT_STATE.items()
    ]


def lightest_derivation(
    parts: Sequence[Sequence[Way]],
    entry_state: int,
    exit_state: int,
    insertions: Sequence[Way] = (),
) -> list[Way]:
    """Return the transitions of the minimum-cost repair. ``insertions`` may precede any part."""
    return next(
        path
        for combined, path in _iter_finalised_items(parts, entry_state, insertions)
        if combined.exit == exit_state
    )


def summarise_transitions(
    parts: Sequence[Sequence[Way]], insertions: Sequence[Way] = ()
) -> list[Way]:
    """Collapse a sequence into its minimum-cost transition for each reachable pair of states.

    The result can be used as one part of a longer sequence. Only the relative order of competing
    audits matters there, so each audit is replaced by its single-digit rank.
    """
    summary = []
    for entry_state in _NEXT_STATE:
        candidates = [
            combined
            for combined, _ in _iter_finalised_items(parts, entry_state, insertions)
        ]
        audits = sorted(transition.audit for transition in candidates)
        summary += [
            transition._replace(audit=str(audits.index(transition.audit)))
            for transition in candidates
        ]
    return summary


def _iter_finalised_items(
    parts: Sequence[Sequence[Way]], entry_state: int, insertions: Sequence[Way]
) -> Iterator[tuple[Way, list[Way]]]:
    """Yield each item that covers all parts, with its derivation, in order of increasing weight."""
    heap = [(0, "", (0, entry_state), None)]
    backpointers = {}
    while heap:
        cost, audit, item, backpointer = heappop(heap)
        if item in backpointers:
            continue
        backpointers[item] = backpointer
        n_consumed, state = item
        if n_consumed == len(parts):
            transitions = _backtrack(backpointers, item)
            yield Way(
                entry_state,
                state,
                cost,
                audit,
                sum(transition.n_turns for transition in transitions),
            ), transitions
            continue
        for next_consumed, transitions in (
            (n_consumed, insertions),
            (n_consumed + 1, parts[n_consumed]),
        ):
            for transition in transitions:
                if (
                    transition.entry == state
                    and (next_item := (next_consumed, transition.exit))
                    not in backpointers
                ):
                    heappush(
                        heap,
                        (
                            cost + transition.cost,
                            audit + transition.audit,
                            next_item,
                            (item, transition),
                        ),
                    )


def _backtrack(backpointers: dict, item: tuple[int, int]) -> list[Way]:
    path = []
    while backpointers[item]:
        item, transition = backpointers[item]
        path.append(transition)
    return path[::-1]
