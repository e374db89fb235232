"""Render conversations for training after a minimum-cost repair of their role sequence.

Most conversations are grouped in one shuffle and repaired whole. Oversized conversations are split
into parts using a distributed running total. Each part is reduced to a small cost matrix, and a
tree aggregation of those matrices determines the boundary states. Parts are then repaired and
rendered independently. This gives the same minimum cost, and no task holds more than one part.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
)

from martwright.llm.columns import null_to_empty
from martwright.llm.running_totals import add_running_totals
from martwright.llm.turn_automaton import (
    END,
    START_STATE,
    STATES,
    RepairCosts,
    min_plus_product,
    cheapest_repair,
    find_min_cost_path,
    insertions,
    normalize_role,
    turn_matrix,
)
from martwright.llm.workers import apply_to_rows
from martwright.operators.joins import join_lookup
from martwright.sources.scratch import Scratch, materialize

# Per-turn overhead, in characters, added to the text length when sizing parts.
TURN_CHARS = 100
# Maximum number of cost matrices collected into one row during tree aggregation.
FAN_IN = 1000

_RENDERED = """
    text string, roles array<string>, assistant_spans array<struct<start: int, end: int>>,
    n_turns int, merges int, relabels int, insertions int, cost double
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, defaulting to ChatML. Merged turns are separated by ``joiner``."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escaped(self, text: str) -> str:
        """Escape each marker in ``text`` with a zero-width space to prevent message injection."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]}\u200b{marker[1:]}")
        return text


@dataclass(frozen=True)
class _Renderer:
    template: ChatTemplate
    costs: RepairCosts

    def render(self, turns: Sequence[dict], first: int, last: int) -> dict:
        """Repair and render ``turns``, starting in state ``first`` and ending in ``last``."""
        template, costs = self.template, self.costs
        roles = [normalize_role(turn["role"]) for turn in turns]
        path = find_min_cost_path(
            costs, [turn_matrix(costs, role) for role in roles], first, last
        )
        states = [STATES[state] for state in path]
        repairs = [
            cheapest_repair(costs, r, *arc) for r, arc in zip(roles, pairwise(states))
        ]
        message_roles: list[str] = []

        def open_messages(*names: str) -> str:
            closing = template.closing if message_roles or first != START_STATE else ""
            message_roles.extend(names)
            return closing + template.closing.join(
                template.opening.format(role=n) for n in names
            )

        segments, spans, length = [], [], 0
        for turn, repair, role in zip(turns, repairs, states[1:]):
            prefix = (
                template.joiner
                if repair.merged
                else open_messages(*repair.inserted, role)
            )
            content = template.escaped(turn["text"])
            segments += [prefix, content]
            length += len(prefix) + len(content)
            if role == "assistant" and content:
                spans.append({"start": length - len(content), "end": length})

        trailing_roles = insertions(states[-1], "end") if last == END else ()
        if last == END:
            segments += [
                open_messages(*trailing_roles) if trailing_roles else "",
                template.closing,
            ]
        return {
            "text": "".join(segments),
            "roles": message_roles,
            "assistant_spans": spans,
            "n_turns": len(turns),
            "merges": sum(repair.merged for repair in repairs),
            "relabels": sum(repair.relabelled for repair in repairs),
            "insertions": sum(len(repair.inserted) for repair in repairs)
            + len(trailing_roles),
            "cost": sum(repair.cost for repair in repairs)
            + costs.insert * len(trailing_roles),
        }

    def part_matrix(self, roles: Sequence[str | None]) -> list[list[float]]:
        """Compute the state-to-state minimum cost matrix for a sequence of roles."""
        return min_plus_product(
            [turn_matrix(self.costs, normalize_role(role)) for role in roles]
        ).tolist()

    def group_matrix(self, blocks: Sequence[dict]) -> list[list[float]]:
        """Combine the cost matrices of consecutive blocks."""
        return min_plus_product(
            [np.array(block["matrix"]) for block in blocks]
        ).tolist()

    def route(
        self, blocks: Sequence[dict], first: int, last: int
    ) -> list[tuple[int, int, int]]:
        """Return each block's part number, start state and end state on the minimum-cost path."""
        matrices = [np.array(block["matrix"]) for block in blocks]
        states = [*find_min_cost_path(self.costs, matrices, first, last)[:-1], last]
        return [(block["part"], *arc) for block, arc in zip(blocks, pairwise(states))]


def format_chats(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_chars: int = 2_000_000,
) -> DataFrame:
    """Render conversations from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    A valid conversation starts with an optional system message, alternates between user and
    assistant (which may call tools), and ends with the assistant. Repairs merge a turn into the
    previous message, relabel it, or insert empty messages, minimizing the total ``cost`` without
    dropping text. Each output row has the rendered ``text``, its message ``roles``, the assistant's
    character spans for loss masking, and a count of each edit type.

    Each conversation produces one row with ``part`` 0, unless it exceeds roughly ``part_chars``; in
    that case, concatenate its texts in ``part`` order. Turns are sorted by number (nulls last),
    role and text, and duplicate rows are removed. Null text is treated as empty, null or unknown
    roles are inferred, and rows with a null id form one conversation. Other columns are ignored,
    and empty input produces an empty result.
    """
    spark = df.sparkSession
    renderer = _Renderer(template, costs)
    turn = struct(
        isnull("turn").alias("late"),
        "turn",
        "role",
        null_to_empty("text").alias("text"),
    )
    keyed_df = df.select(struct("conv_id").alias("chat"), turn.alias("turn"))
    keyed_df = keyed_df.withColumn("chars", F.length("turn.text") + TURN_CHARS)

    sizes_df = keyed_df.groupBy("chat").agg(F.sum("chars").alias("chars"))
    long_chats_df = materialize(
        sizes_df.filter(col("chars") > part_chars).select("chat")
    )
    parts_df = (
        join_lookup(keyed_df, long_chats_df, "chat", "left_anti")
        .groupBy("chat")
        .agg(sort_array(collect_set("turn")).alias("turns"))
        .withColumns(
            {"part": lit(0).cast("bigint"), "first": lit(START_STATE), "last": lit(END)}
        )
    )
    if not long_chats_df.isEmpty():
        long_chat_turns_df = join_lookup(
            keyed_df, long_chats_df, "chat", "left_semi"
        ).distinct()
        parts_df = parts_df.unionByName(
            _split_into_parts(long_chat_turns_df, renderer, part_chars)
        )

    rendered = apply_to_rows(
        spark, renderer.render, ["turns", "first", "last"], _RENDERED
    )
    return parts_df.withColumn("rendered", rendered).select(
        "chat.conv_id", "part", "rendered.*"
    )


def _split_into_parts(df: DataFrame, renderer: _Renderer, part_chars: int) -> DataFrame:
    spark = df.sparkSession
    with Scratch(spark) as scratch:
        totals_df = add_running_totals(
            df, ["chat", "turn"], {"end": col("chars")}, scratch
        ).rows
        offsets_df = scratch.materialize(
            totals_df.selectExpr("chat", "turn", "end - chars AS start")
        )
        chat_starts_df = offsets_df.groupBy("chat").agg(F.min("start").alias("origin"))
        parts_df = scratch.materialize(
            join_lookup(offsets_df, chat_starts_df, "chat", "inner", row_id="start")
            .groupBy("chat", expr(f"(start - origin) div {part_chars:d}").alias("part"))
            .agg(sort_array(collect_list("turn")).alias("turns"))
        )
        matrix = apply_to_rows(
            spark, renderer.part_matrix, ["turns.role"], "array<array<double>>"
        )
        states_df = _resolve_block_states(
            parts_df.select("chat", "part", matrix.alias("matrix")), renderer, scratch
        )
        return materialize(parts_df.join(states_df, ["chat", "part"]))


def _resolve_block_states(
    blocks_df: DataFrame, renderer: _Renderer, scratch: Scratch
) -> DataFrame:
    """Find each block's ``first`` and ``last`` states with bottom-up and top-down tree passes."""
    spark = blocks_df.sparkSession
    groups_df = scratch.materialize(
        blocks_df.select("chat", struct("part", "matrix").alias("block"))
        .groupBy("chat", expr(f"block.part div {FAN_IN}").alias("part"))
        .agg(sort_array(collect_list("block")).alias("blocks"))
    )
    if groups_df.filter("part > 0").isEmpty():
        resolved_df = groups_df.withColumns(
            {"first": lit(START_STATE), "last": lit(END)}
        )
    else:
        matrix = apply_to_rows(
            spark, renderer.group_matrix, ["blocks"], "array<array<double>>"
        )
        group_states_df = _resolve_block_states(
            groups_df.select("chat", "part", matrix.alias("matrix")), renderer, scratch
        )
        resolved_df = groups_df.join(group_states_df, ["chat", "part"])
    route_type = "array<struct<part: bigint, first: int, last: int>>"
    route = apply_to_rows(
        spark, renderer.route, ["blocks", "first", "last"], route_type
    )
    return resolved_df.withColumn("route", route).select("chat", inline("route"))
