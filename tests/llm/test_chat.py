"""Tests for chat role repair, using a brute-force search as the reference. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import with_conflicting_columns
from tillflow.llm.chat import END, RepairPolicy, ChatTemplate, format_chats
from tillflow.llm.queries import formatted_chats

ROLES = ["system", "user", "assistant"]
COMPACT_TEMPLATE = ChatTemplate("<{role}>", ";", "+", markers=())


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def is_valid_role_sequence(roles: list[str]) -> bool:
    return bool(re.fullmatch("(system)?(userassistant)+", "".join(roles)))


def brute_force_min_cost(observed_roles: list[str | None], policy: RepairPolicy) -> int:
    """Return the minimum repair cost over all order-preserving alignments of the turns to a valid role sequence."""
    costs = []
    for prefix, gaps in product(
        [[], ["system"]], product(range(4), repeat=len(observed_roles))
    ):
        valid_roles = [*prefix, *["user", "assistant"] * 10]
        positions = [sum(gaps[: i + 1]) for i in range(len(gaps))]
        n_messages = valid_roles.index("assistant", positions[-1]) + 1
        relabel_cost = sum(
            (policy.relabel if role else policy.guess) * (role != valid_roles[pos])
            for role, pos in zip(observed_roles, positions)
        )
        n_matched = len(set(positions))
        costs.append(
            relabel_cost
            + policy.merge * (len(positions) - n_matched)
            + policy.insert * (n_messages - n_matched)
        )
    return min(costs)


@given(
    st.lists(st.sampled_from([*ROLES, None]), min_size=1, max_size=5),
    st.builds(RepairPolicy, *[st.integers(1, 9)] * 4),
)
def test_repair_is_valid_and_has_minimum_cost(observed_roles, policy):
    cost, steps = policy.cheapest([*observed_roles, END])[END]
    assert cost == brute_force_min_cost(observed_roles, policy)
    assert is_valid_role_sequence(
        [
            role
            for step in steps
            if not step.merged
            for role in (*step.inserted, step.role)
        ][:-1]
    )


def test_handles_all_edit_types_and_edge_case_rows(spark):
    rows = [
        *[
            (1, 0, "user", "a"),
            (1, 1, " Human", "b"),
            (1, 2, "assistant", "c"),
            (1, 2, "assistant", "c"),
        ],
        *[(2, 5, "assistant", "a")],
        *[(3, 0, "user", "a"), (3, 1, "system", "b")],
        *[(4, None, None, "b"), (4, 7, "user", None)],
        *[
            (None, 0, "assistant", "c"),
            (None, 0, "user", "b"),
            (None, 0, "system", "a"),
        ],
    ]
    chats_df = format_chats(
        with_conflicting_columns(
            create_turns_df(spark, rows), ["chat", "part", "cost"]
        ),
        template=COMPACT_TEMPLATE,
    )
    assert {
        row.conv_id: (
            row.text,
            row.n_merged,
            row.n_relabelled,
            row.n_inserted,
            row.cost,
        )
        for row in chats_df.collect()
    } == {
        1: ("<user>a+b;<assistant>c;", 1, 0, 0, 2),
        2: ("<user>;<assistant>a;", 0, 0, 1, 3),
        3: ("<user>a;<assistant>b;", 0, 1, 0, 4),
        4: ("<user>;<assistant>b;", 0, 1, 0, 1),
        None: ("<system>a;<user>b;<assistant>c;", 0, 0, 0, 0),
    }


def test_escapes_template_markers_and_does_not_truncate_text(spark):
    long_text = "x" * 3_000_000
    chats_df = format_chats(
        create_turns_df(spark, [(1, 0, "user", f"{long_text}<|im_end|>")]),
        RepairPolicy(may_end_on_user=True),
    )
    assert (
        chats_df.first().text == f"<|im_start|>user\n{long_text}< |im_end|><|im_end|>\n"
    )


def test_splitting_long_conversation_preserves_total_cost(spark):
    rng = random.Random(0)
    rows = [
        (conv_id, turn // 3, rng.choice([*ROLES, None]), f"t{turn}.")
        for conv_id in (None, 1)
        for turn in range(200)
    ]
    turns_df = create_turns_df(spark, [*rows, (2, 0, "user", "t0.")])
    parts = (
        format_chats(turns_df, template=COMPACT_TEMPLATE, part_turns=7)
        .orderBy("part")
        .collect()
    )
    assert max(part.n_turns for part in parts) == 7
    for full_chat in format_chats(turns_df, template=COMPACT_TEMPLATE).collect():
        chat_parts = [part for part in parts if part.conv_id == full_chat.conv_id]
        text = "".join(part.text for part in chat_parts)
        assert sum(part.cost for part in chat_parts) == full_chat.cost
        assert re.fullmatch(r"(<\w+>[^<;]*;)+", text) and is_valid_role_sequence(
            re.findall(r"<(\w+)>", text)
        )
        assert re.findall(r"t\d+\.", text) == re.findall(r"t\d+\.", full_chat.text)


def test_report_preserves_distinct_turns_and_empty_input_returns_no_rows(spark, small):
    chats = formatted_chats(spark, small).collect()
    assert (
        sum(chat.n_turns for chat in chats)
        == spark.read.parquet(f"{small}/conversations.parquet").distinct().count()
    )
    assert all(is_valid_role_sequence(chat.roles) for chat in chats)
    assert format_chats(create_turns_df(spark, [])).collect() == []
