"""Tests for chat formatting. All conversation turns defined here are synthetic."""

import random
import re
from itertools import product

import pytest

from martwright.llm import chat_formatting
from martwright.llm.chat_formatting import ChatTemplate, format_chats
from martwright.llm.jobs import formatted_chats
from martwright.llm.turn_automaton import RepairCosts
from tests.comparing import collect_sorted
from tests.llm.corpora import table, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<{role}>", "</>", "+", markers=("</>",))
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}
VALID_ROLE_PATTERN = re.compile("s?(ua(t+a)*)+")


def brute_force_alignment_cost(roles, costs=RepairCosts()):
    """Return the minimum alignment cost over all valid role sequences of up to eight messages."""

    def alignment_cost(turns, target, open_role=None):
        if not turns:
            return costs.insert * len(target)

        def label_cost(role):
            return (
                0
                if role == turns[0]
                else costs.label if turns[0] == "?" else costs.relabel
            )

        candidate_costs = [
            costs.insert * skipped
            + label_cost(role)
            + alignment_cost(turns[1:], target[skipped + 1 :], role)
            for skipped, role in enumerate(target)
        ]
        if open_role:
            candidate_costs.append(
                costs.merge
                + label_cost(open_role)
                + alignment_cost(turns[1:], target, open_role)
            )
        return min(candidate_costs)

    return min(alignment_cost(roles, target) for target in VALID_ROLE_SEQUENCES)


VALID_ROLE_SEQUENCES = [
    sequence
    for length in range(2, 9)
    for sequence in map("".join, product("suat", repeat=length))
    if VALID_ROLE_PATTERN.fullmatch(sequence)
]


def test_repairs_all_short_role_sequences_at_minimum_cost(spark):
    sequences = [
        sequence for length in (1, 2, 3) for sequence in product(ROLES, repeat=length)
    ]
    rows = [
        (n, t, ROLES[r], f"t{t}")
        for n, seq in enumerate(sequences)
        for t, r in enumerate(seq)
    ]
    for chat in format_chats(
        table(spark, rows, TURNS_SCHEMA), SHORT_TEMPLATE
    ).collect():
        sequence = sequences[chat.conv_id]
        assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in chat.roles))
        assert re.findall(r"<(\w+)>", chat.text) == chat.roles
        assert re.findall(r"t\d", chat.text) == [
            f"t{turn}" for turn in range(len(sequence))
        ]
        assert chat.cost == brute_force_alignment_cost(sequence)


def test_handles_edge_case_turns(spark):
    rows = [
        *[(1, 0, " Human", "hi")] * 2,
        (1, 0, "user", "again</>"),
        (1, None, "user", None),
        (1, 5, None, "hello"),
        (None, 0, "assistant", "x" * 3_000_000),
    ]
    turns = with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
    chats = format_chats(turns, SHORT_TEMPLATE, part_chars=10**7)
    assert collect_sorted(
        chats.select("conv_id", "text", "assistant_spans", "cost")
    ) == [
        (None, f"<user></><assistant>{'x' * 3_000_000}</>", [(20, 3_000_020)], 4),
        (
            1,
            "<user>hi+again<\u200b/></><assistant>hello</><user></><assistant></>",
            [(32, 37)],
            8,
        ),
    ]
    assert format_chats(turns.limit(0)).isEmpty()


def test_splits_large_conversation_without_extra_repair_cost(spark, monkeypatch):
    monkeypatch.setattr(chat_formatting, "FAN_IN", 8)
    rng = random.Random(0)
    rows = [
        (n // 400, n // 3, rng.choice([*ROLES.values()]), f"t{n:03d}")
        for n in range(403)
    ]
    turns = table(spark, rows, TURNS_SCHEMA)
    unsplit, expected_short = sorted(format_chats(turns, SHORT_TEMPLATE).collect())
    *parts, actual_short = sorted(
        format_chats(turns, SHORT_TEMPLATE, part_chars=1000).collect()
    )

    text = "".join(part.text for part in parts)
    assert actual_short == expected_short and max(part.n_turns for part in parts) <= 10
    assert sum(part.cost for part in parts) == pytest.approx(unsplit.cost)
    assert VALID_ROLE_PATTERN.fullmatch(re.sub(r"<(\w)\w+>[^<]*</>", r"\1", text))
    assert re.findall(r"t\d+", text) == re.findall(r"t\d+", unsplit.text)


def test_job_renders_every_turn(spark, tiny_dir):
    turns = spark.read.parquet(f"{tiny_dir}/conversations.parquet").collect()
    texts = dict(formatted_chats(spark, tiny_dir).select("conv_id", "text").collect())
    assert all(
        f"<|im_start|>{t.role}\n{t.text}<|im_end|>\n" in texts[t.conv_id] for t in turns
    )
