"""Tests for conversation repair, validated against exhaustive search. All turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm import plain_repair
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text
from tests.support import assert_same_rows, rows, make_df
from waystation.llm.conversation_repair import (
    plan_repairs,
    build_repair_report,
    apply_repairs,
    transcript_digests,
)
from waystation.llm.derivations import EditCosts
from waystation.sources.scratch import materialize

EDGE_CASE_ROLES = ["user", "assistant", "system", "tool", "agent", "", None]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b\n",
    "Same again.",
    "Same again.",
    "cut off",
    "Done! \r\n",
    " ",
]


def generate_conversations(seed):
    rng, conversations = random.Random(seed), {}
    for conv_id in [None, *range(150)]:
        conversations[conv_id] = turns = []
        for turn in range(rng.choice([1, 2, 3, 4, 6, 9, 30])):
            turn_number = (
                rng.choice([turn, turn, 2 * turn, None])
                if conv_id in (3, 4, 5)
                else turn
            )
            role = (
                rng.choice(EDGE_CASE_ROLES)
                if rng.random() < 0.35
                else EDGE_CASE_ROLES[turn % 2]
            )
            text = (
                rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.3 else f"Turn {turn}?"
            )
            turns += [(turn_number, role, text)] * rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
    long_text = generate_text(1, 40_000)
    conversations[200] = [
        (0, "user", f"{long_text} a."),
        (1, "assistant", "Yes."),
        (2, "user", f"{long_text} b."),
    ]
    conversations[201] = [(7, "user", "Hello?")] * 40
    return {conv_id: turns for conv_id, turns in conversations.items() if turns}


def make_turns_df(spark, conversations):
    records = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = make_df(
        spark, "conv_id bigint, turn int, role string, text string", records
    )
    extra_columns = [
        *CONFLICTING_COLUMNS,
        "conv",
        "position",
        "part",
        "edit",
        "cost",
        "fault",
        "n_turns",
    ]
    return turns_df.repartition(3).withColumns(
        dict.fromkeys(extra_columns, lit("extra"))
    )


@pytest.mark.parametrize(
    ("segment_turns", "costs"),
    [(256, EditCosts()), (3, EditCosts()), (4, EditCosts(2, 9, 1, 0))],
)
def test_repairs_have_minimum_cost_for_any_segment_size(spark, segment_turns, costs):
    conversations = generate_conversations(segment_turns)
    edits_df = materialize(
        plan_repairs(make_turns_df(spark, conversations), costs, segment_turns)
    )
    expected_reports, expected_turns = {}, []
    for conv_id, turns in conversations.items():
        expected_reports[conv_id] = plain_repair.build_expected_report(
            turns, **costs._asdict()
        )
        _, _, repaired_turns = plain_repair.find_min_cost_repair(
            plain_repair.sort_turns(turns), *costs
        )
        expected_turns += [
            (conv_id, turn_number, *turn)
            for turn_number, turn in enumerate(repaired_turns)
        ]
    assert_same_rows(
        build_repair_report(edits_df),
        [(key, *report[:-1]) for key, report in expected_reports.items()],
    )
    assert_same_rows(apply_repairs(edits_df), expected_turns)
    assert_same_rows(
        transcript_digests(apply_repairs(edits_df)),
        [
            (conv_id, expected_reports[conv_id][-1])
            for conv_id in {row[0] for row in expected_turns}
        ],
    )


def test_plans_expected_edits_for_example_conversation(spark):
    turns = [
        (0, "system", "Be brief."),
        (2, "assistant", "Hello."),
        (3, "user", " "),
        (4, "user", "Is it far?"),
        (5, "user", "No, it is not"),
    ]
    edits_df = plan_repairs(make_turns_df(spark, {1: turns})).orderBy(
        "position", "step"
    )
    assert rows(
        edits_df.select("edit", "cost", "turn", "fault", "new_turn", "role")
    ) == [
        ("K", 0, 0, None, 0, "system"),
        ("I", 3, None, None, 1, "user"),
        ("K", 0, 2, None, 2, "assistant"),
        ("D", 4, 3, "blank", None, "user"),
        ("K", 0, 4, None, 3, "user"),
        ("R", 6, 5, "truncated", 4, "assistant"),
    ]


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    edits_df = plan_repairs(make_turns_df(spark, {}))
    assert (
        rows(build_repair_report(edits_df))
        == rows(transcript_digests(apply_repairs(edits_df)))
        == []
    )
    with pytest.raises(ValueError, match="inserting must cost"):
        plan_repairs(make_turns_df(spark, {}), EditCosts(insert=0))
