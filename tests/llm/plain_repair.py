"""Reference implementation of conversation repair using exhaustive search over edit sequences."""

import re
from functools import cache
from hashlib import sha256

WHITE_SPACE = " \t\n\x0b\x0c\r"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def sort_turns(turns):
    return sorted(turns, key=lambda row: [(value is not None, value) for value in row])


def find_faults(turns):
    faults, seen = [], set()
    for _, role, text in turns:
        if not (stripped := (text or "").strip(WHITE_SPACE)):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def find_min_cost_repair(turns, rerole=3, delete=4, insert=3, truncated=3):
    """Return the minimum cost, its audit string and the repaired ``(role, text)`` pairs.

    ``turns`` must be a sorted list of ``(turn, role, text)`` tuples.
    """
    faults = find_faults(turns)

    @cache
    def search(position, role_prefix, n_inserted):
        if not VALID_ROLE_PREFIX.fullmatch(role_prefix):
            return None
        edits = [
            (insert, "I", [(role, "")])
            for role in ("user", "assistant")
            if n_inserted < 3
        ]
        if position < len(turns):
            (_, original_role, text), penalty = turns[position], truncated * (
                faults[position] == "truncated"
            )
            edits.append((delete, "D", []))
            if faults[position] not in ("blank", "duplicate"):
                edits.append((penalty, "K", [(original_role, text)]))
                edits += [
                    (penalty + rerole, "R", [(role, text)])
                    for role in ("user", "assistant")
                ]
        repairs = (
            [(0, "", [])]
            if position == len(turns) and VALID_ROLE_SEQUENCE.fullmatch(role_prefix)
            else []
        )
        for cost, edit_code, output_turns in edits:
            next_prefix = role_prefix + "".join(
                (role or "?")[0] for role, _ in output_turns
            )
            # Collapse earlier exchanges, since their count does not affect which roles may follow.
            next_prefix = next_prefix.replace("uaua", "ua")
            is_insert = edit_code == "I"
            if rest := search(
                position + (not is_insert), next_prefix, (n_inserted + 1) * is_insert
            ):
                repairs.append(
                    (cost + rest[0], edit_code + rest[1], output_turns + rest[2])
                )
        return min(repairs, default=None)

    return search(0, "", 0)


def build_expected_report(turns, **costs):
    """Return one conversation's gap and fault counts, repair cost, audit string and digest."""
    turns = sort_turns(turns)
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    role_codes = [(role or "?")[0] for _, role, _ in turns]
    cost, audit, repaired = find_min_cost_repair(turns, **costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(
            a + b not in ("su", "ua", "au") for a, b in zip(role_codes, role_codes[1:])
        ),
        cost,
        audit,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
