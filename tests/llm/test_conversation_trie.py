"""The trie of turns equals one built node by node in plain Python.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from linetally.llm import conversation_trie
from linetally.llm.conversation_trie import prefix_trie

COLUMNS = "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below = [sums[child] for child in children[node]]
        sums[node] = (sum(leaves for leaves, _ in below) or 1, saved + sum(words for _, words in below))
    ends = lambda node: hashlib.sha256(",".join(str(conv) for conv in members[node] if len(conversations[conv]) == len(node)).encode()).hexdigest()
    return {(members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), *sums[node], ends(node)) for node in members}


def found(spark, conversations):
    rng = random.Random(1)
    rows = [(conv, at * 3, role, text, "x") for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(3)
    names = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    rows = prefix_trie(turns, names).select(*COLUMNS).collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


def branching(rng, n, longest):
    conversations = {}
    for conv in rng.sample(range(-50, 20_000), n):
        start = rng.choice(list(conversations.values()) or [[]])
        conversations[conv] = start[:rng.randrange(len(start) + 1)] + [(rng.choice("ab"), rng.choice(["", "one", "two words", "\tthree  such words"])) for _ in range(rng.randrange(longest))]
    return conversations


@pytest.mark.parametrize("longest, span, children", [(4, 1024, 10_000), (30, 2, 1)])
def test_branching_conversations(spark, monkeypatch, longest, span, children):
    monkeypatch.setattr(conversation_trie, "SPAN", span)
    monkeypatch.setattr(conversation_trie, "MANY_CHILDREN", children)
    conversations = branching(random.Random(longest), 150, longest)
    assert found(spark, conversations) == plain_trie(conversations)


def test_one_very_long_conversation_and_many_copies(spark):
    long = [("user", str(i)) for i in range(3000)]
    conversations = {7: long, 3: long[:2999], 5: long[:1500] + [("user", "other")], **{i: long[:9] for i in range(100, 5000)}}
    assert found(spark, conversations) == plain_trie(conversations)


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a b"), (1, 0, "user", "a b"), (2, 5, "", ""), (2, 6, "user", "a b"), (None, 1, "user", "lost")]
    trie = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    said = ("user", "a b")
    assert set(map(tuple, trie.collect())) == plain_trie({1: [("", ""), said, said], 2: [("", ""), said]})


def test_conversations_without_turns(spark):
    assert found(spark, {4: [], 2: []}) == plain_trie({4: [], 2: []})
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(empty).count() == 0
