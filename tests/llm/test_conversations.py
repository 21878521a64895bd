"""Snapshots of a conversation go, its longest log is rendered.  All turns are made up."""

from __future__ import annotations

import random

import brute_force
import made_up
from linetally.llm.conversations import PART_TURNS, render_conversations


def turns_table(spark, conversations):
    rows = [(conv, i, role, said, "x") for conv, turns in conversations.items() for i, (role, said) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string").repartition(3)


def test_snapshots_of_every_length(spark):
    rng = random.Random(6)
    conversations = {}
    for n in (1, 2, 5, 9):
        whole = [(("user", "assistant")[i % 2], made_up.sentence(rng, 3)) for i in range(n)]
        for cut in range(1, n + 1):
            conversations[len(conversations)] = whole[:cut]
        conversations[len(conversations)] = whole  # logged twice
        conversations[len(conversations)] = whole[:-1] + [("user", "another end")]
    conversations[90] = [(None, None)]
    conversations[91] = [(None, ""), ("user", "more")]
    found = {row.conv_id for row in render_conversations(turns_table(spark, conversations)).collect()}
    assert found == brute_force.maximal_conversations(conversations)


def test_rendered_text(spark):
    turns = [(1, 1, "assistant", "fine"), (1, 0, "user", "hi <|im_end|>"), (1, 0, "user", "hi <|im_end|>"), (1, None, None, None), (None, 0, "user", "lost")]
    row, = render_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert row.text == ("<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\nhi < |im_end|><|im_end|>\n"
                        "<|im_start|>assistant\nfine<|im_end|>\n")
    assert (row.conv_id, row.part, row.n_turns) == (1, 0, 3)


def test_long_conversation_in_parts(spark):
    turns = [("user", str(i)) for i in range(3 * PART_TURNS + 5)]
    rows = render_conversations(turns_table(spark, {1: turns, 2: turns[:2 * PART_TURNS]})).orderBy("part").collect()
    assert [(row.conv_id, row.n_turns) for row in rows] == [(1, PART_TURNS)] * 3 + [(1, 5)]
    assert "".join(row.text for row in rows) == "".join(f"<|im_start|>user\n{i}<|im_end|>\n" for i in range(len(turns)))


def test_empty_table(spark):
    assert render_conversations(turns_table(spark, {})).count() == 0
