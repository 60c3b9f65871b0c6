"""Render conversations for training, applying the minimum-cost repair that makes their role sequence valid.

A valid conversation is an optional system message followed by alternating user and assistant messages. Dynamic
programming over this state machine decides whether each turn starts a message, is merged into the previous one, or
follows an inserted empty message, and whether it is relabelled. Conversations too long for one row are split into parts.
Each part yields a state-to-state cost table, and the shortest path through these tables is a globally optimal repair.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import configure_text_session
from tillflow.operators.lookup import lookup_join
from tillflow.operators.ranking import with_rank_and_running_weight
from tillflow.session import materialize

Move = TypeVar("Move")

START = "start"
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
END = "end"

# Valid next roles for each state.
ROLE_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

# Maps role names found in chat exports to the three canonical roles.
ROLE_ALIASES = {
    "system": SYSTEM,
    "developer": SYSTEM,
    "user": USER,
    "human": USER,
    "assistant": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}

_RENDERED_SCHEMA = "text string, roles array<string>, n_merged int, n_relabelled int, n_inserted int, cost long"
_TRANSITIONS_SCHEMA = "array<struct<before: string, after: string, cost: long>>"


class RepairStep(NamedTuple):
    """The repair for one turn: the empty messages ``inserted`` before it, its ``role``, and whether it is merged."""

    inserted: tuple[str, ...]
    role: str
    merged: bool = False


@dataclass(frozen=True)
class RepairPolicy:
    """Edit costs for role repair. ``guess`` is the cost of assigning a role to a turn whose role is unknown.

    A conversation must end with an assistant message unless ``may_end_on_user`` is set.
    """

    merge: int = 2
    insert: int = 3
    relabel: int = 4
    guess: int = 1
    may_end_on_user: bool = False

    def cheapest(
        self, roles: Sequence[str | None], state: str = START
    ) -> dict[str, tuple[int, list[RepairStep]]]:
        """Return the minimum cost and repair steps for each reachable final state. ``END`` terminates a conversation."""
        transitions_by_role = {role: list(self._moves(role)) for role in set(roles)}
        return find_min_cost_paths(state, [transitions_by_role[role] for role in roles])

    def _moves(
        self, observed_role: str | None
    ) -> Iterator[tuple[str, str, int, RepairStep]]:
        if observed_role == END:
            closing_roles = {
                SYSTEM: (USER, ASSISTANT),
                USER: (ASSISTANT,),
                ASSISTANT: (),
            }
            for state, missing_roles in closing_roles.items():
                missing_roles = (
                    missing_roles[:-1] if self.may_end_on_user else missing_roles
                )
                yield state, END, self.insert * len(missing_roles), RepairStep(
                    missing_roles, END
                )
            return
        for role in (USER, ASSISTANT, SYSTEM):
            label_cost = (
                0
                if role == observed_role
                else self.relabel if observed_role else self.guess
            )
            for state, next_roles in ROLE_TRANSITIONS.items():
                if role in next_roles:
                    yield state, role, label_cost, RepairStep((), role)
                if role == state:
                    yield state, role, label_cost + self.merge, RepairStep(
                        (), role, merged=True
                    )
                for inserted_role in next_roles:
                    if role in ROLE_TRANSITIONS[inserted_role]:
                        yield state, role, label_cost + self.insert, RepairStep(
                            (inserted_role,), role
                        )


@dataclass(frozen=True)
class ChatTemplate:
    """The message prefix and suffix, and the separator between merged turns.

    Any of the ``markers`` found in a text is escaped by inserting a space after its first character, which prevents
    the text from injecting message boundaries.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def render(
        self, steps: Sequence[RepairStep], texts: Sequence[str], state: str = START
    ) -> str:
        marker_pattern = re.compile("|".join(map(re.escape, self.markers)) or "(?!)")
        fragments = []
        for step, text in zip(steps, texts):
            for role in () if step.merged else (*step.inserted, step.role):
                fragments += [self.closing] if state != START else []
                fragments += [self.opening.format(role=role)] if role != END else []
                state = role
            fragments += [self.joint] if step.merged else []
            fragments.append(
                marker_pattern.sub(lambda match: f"{match[0][0]} {match[0][1:]}", text)
            )
        return "".join(fragments)


def find_min_cost_paths(
    start: str, layers: Sequence[Sequence[tuple[str, str, int, Move]]]
) -> dict[str, tuple[int, list[Move]]]:
    """Run Viterbi over layers of (source, target, cost, move) transitions. Ties go to the first transition listed."""
    costs, backpointers = {start: 0}, []
    for transitions in layers:
        next_costs, layer_backpointers = {}, {}
        for source, target, cost, move in transitions:
            if costs.get(source, math.inf) + cost < next_costs.get(target, math.inf):
                next_costs[target], layer_backpointers[target] = costs[source] + cost, (
                    source,
                    move,
                )
        costs = next_costs
        backpointers.append(layer_backpointers)

    def backtrack(state: str) -> list[Move]:
        path = []
        for layer_backpointers in reversed(backpointers):
            state, move = layer_backpointers[state]
            path.append(move)
        return path[::-1]

    return {state: (cost, backtrack(state)) for state, cost in costs.items()}


def format_chats(
    turns_df: DataFrame,
    policy: RepairPolicy = RepairPolicy(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per conversation and ``part``.

    Parts are numbered from 0 and hold at most ``part_turns`` turns; concatenating their ``text`` in order gives the full
    conversation. Each part includes ``n_turns``, the ``roles`` of the messages it starts, a count per edit type and the
    total ``cost``. Turns are sorted by ``turn`` (nulls last), then role (system, user, assistant, unknown), then text.
    Duplicate rows are dropped, null text is treated as empty, and a null or unknown role is assigned the lowest-cost
    role. Rows with a null ``conv_id`` form a single conversation. Other columns are ignored.
    """
    configure_text_session(turns_df.sparkSession)
    keyed_df = turns_df.select(
        F.struct("conv_id").alias("chat"), _sortable_turn_struct().alias("turn")
    )
    long_chats_df = materialize(
        keyed_df.groupBy("chat")
        .count()
        .filter(F.col("count") > part_turns)
        .select("chat")
    )
    if long_chats_df.isEmpty():
        parts_df = _group_single_part_chats(keyed_df)
    else:
        long_parts_df = _split_long_chats(
            keyed_df.join(long_chats_df, "chat", "left_semi"), policy, part_turns
        )
        parts_df = _group_single_part_chats(
            keyed_df.join(long_chats_df, "chat", "left_anti")
        ).unionByName(long_parts_df)

    @F.udf(_RENDERED_SCHEMA, useArrow=True)
    def render(
        roles: list[str | None], texts: list[str], start_state: str, end_state: str
    ) -> tuple:
        terminator = [END] if end_state == END else []
        cost, steps = policy.cheapest([*roles, *terminator], start_state)[end_state]
        return (
            template.render(steps, [*texts, ""], start_state),
            [
                role
                for step in steps
                if not step.merged
                for role in (*step.inserted, step.role)
                if role != END
            ],
            sum(step.merged for step in steps),
            sum(step.role != role for step, role in zip(steps, roles)),
            sum(len(step.inserted) for step in steps),
            cost,
        )

    rendered_df = parts_df.withColumn(
        "rendered", render("turns.role", "turns.text", "before", "after")
    )
    return rendered_df.select(
        "chat.conv_id", "part", F.size("turns").alias("n_turns"), "rendered.*"
    )


def _sortable_turn_struct() -> Column:
    role = F.create_map(
        *[F.lit(name) for pair in ROLE_ALIASES.items() for name in pair]
    )[F.lower(F.trim("role"))]
    precedence = (
        F.when(role == SYSTEM, 0)
        .when(role == USER, 1)
        .when(role == ASSISTANT, 2)
        .otherwise(3)
    )
    return F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").alias("number"),
        precedence.alias("precedence"),
        role.alias("role"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )


def _group_single_part_chats(turns_df: DataFrame) -> DataFrame:
    chats_df = turns_df.groupBy("chat").agg(
        F.sort_array(F.collect_set("turn")).alias("turns")
    )
    return chats_df.withColumns(
        {"part": F.lit(0).cast("long"), "before": F.lit(START), "after": F.lit(END)}
    )


def _split_long_chats(
    turns_df: DataFrame, policy: RepairPolicy, part_turns: int
) -> DataFrame:
    """Split chats into parts, each with its turns and its ``before`` and ``after`` states in the minimum-cost repair."""

    @F.udf(_TRANSITIONS_SCHEMA, useArrow=True)
    def compute_cost_table(roles: list[str | None], is_last: bool) -> list[tuple]:
        roles = [*roles, END] if is_last else roles
        return [
            (state, end, cost)
            for state in ROLE_TRANSITIONS
            for end, (cost, _) in policy.cheapest(roles, state).items()
        ]

    ranked_df = with_rank_and_running_weight(
        turns_df.distinct().withColumn("weight", F.lit(1)),
        ["chat"],
        [F.col("turn")],
        "weight",
    )
    parts_df = ranked_df.groupBy(
        "chat", F.expr(f"(place - 1) DIV {part_turns:d}").alias("part")
    ).agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.expr("bool_or(place = group_size)").alias("is_last"),
    )
    parts_df = materialize(
        parts_df.withColumn("crossings", compute_cost_table("turns.role", "is_last"))
    )
    boundaries_df = _resolve_boundary_states(parts_df, max(part_turns, 2))
    return lookup_join(parts_df, boundaries_df, ["chat", "part"]).select(
        "chat", "part", "turns", "before", "after"
    )


def _resolve_boundary_states(parts_df: DataFrame, bundle_size: int) -> DataFrame:
    """Return each part's ``before`` and ``after`` states on the shortest path through its chat's ``crossings`` tables.

    Parts are grouped into bundles. If a chat spans several bundles, their boundary states are resolved recursively first.
    """

    def to_layers(cost_tables: list[list[tuple]]) -> list[list[tuple]]:
        return [
            [(*transition, tuple(transition)) for transition in table]
            for table in cost_tables
        ]

    @F.udf(_TRANSITIONS_SCHEMA, useArrow=True)
    def compose_cost_tables(cost_tables: list[list[tuple]]) -> list[tuple]:
        layers = to_layers(cost_tables)
        return [
            (state, end, cost)
            for state in ROLE_TRANSITIONS
            for end, (cost, _) in find_min_cost_paths(state, layers).items()
        ]

    @F.udf(_TRANSITIONS_SCHEMA, useArrow=True)
    def find_best_path(
        cost_tables: list[list[tuple]], start_state: str, end_state: str
    ) -> list[tuple]:
        return find_min_cost_paths(start_state, to_layers(cost_tables))[end_state][1]

    sorted_tables = F.sort_array(F.collect_list(F.struct("part", "crossings")))[
        "crossings"
    ].alias("tables")
    bundles_df = materialize(
        parts_df.groupBy(
            "chat", F.expr(f"part DIV {bundle_size:d}").alias("bundle")
        ).agg(sorted_tables)
    )
    if bundles_df.filter("bundle > 0").isEmpty():
        bundles_df = bundles_df.withColumns(
            {"before": F.lit(START), "after": F.lit(END)}
        )
    else:
        bundle_costs_df = bundles_df.select(
            "chat",
            F.col("bundle").alias("part"),
            compose_cost_tables("tables").alias("crossings"),
        )
        bundle_states_df = _resolve_boundary_states(
            bundle_costs_df, bundle_size
        ).withColumnRenamed("part", "bundle")
        bundles_df = materialize(
            lookup_join(bundles_df, bundle_states_df, ["chat", "bundle"])
        )
    steps_df = bundles_df.select(
        "chat",
        "bundle",
        F.posexplode(find_best_path("tables", "before", "after")).alias(
            "place", "step"
        ),
    )
    return steps_df.selectExpr(
        "chat", f"bundle * {bundle_size:d} + place AS part", "step.before", "step.after"
    )
