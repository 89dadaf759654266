"""The conversation prefix tree against a tree grown in plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from quarry.llm.prefix_tree import TurnTree, medians_first, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def grown(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (
            (len(members[path]) - 1) * len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        rows.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None,
                     len(members[path]), len(children[path]), leaves[path], saved[path],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(conversations):
    return [(c, i, role, text, "clash") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("shards", [None, 1, 7, 40])
def test_equals_a_plain_tree(spark, shards):
    """Made-up turns: many copies, one very common opening and one long conversation."""
    draw = random.Random(5)
    turns = [("user", "hello"), ("assistant", "hello"), ("user", "é" * 9), ("user", ""), ("", "user")]
    conversations = {i: tuple(draw.choices(turns, [6, 2, 1, 1, 1], k=draw.randrange(1, 6))) for i in range(150)}
    conversations |= {i: (turns[0], turns[1]) for i in range(150, 260)}
    conversations[300] = tuple(turns * 60)
    conversations |= {-4: (), 400: ()}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    rows = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(5)
    assert result(prefix_tree(rows, ids, shards)) == grown(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, 2, "user", "b", ""), (1, None, None, "a", ""), (1, 2, "user", "b", ""), (1, 2, "ai", "c", ""),
            (2, 0, "", "a", ""), (2, 1, "ai", "c", ""), (2, 2, "user", None, ""), (None, 0, "user", "b", "")]
    want = grown({1: (("", "a"), ("ai", "c"), ("user", "b"), ("user", "b")),
                  2: (("", "a"), ("ai", "c"), ("user", ""))})
    assert result(prefix_tree(spark.createDataFrame(rows, SCHEMA))) == want


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_search_tree_stays_shallow():
    tree = TurnTree()
    for turn in medians_first(1000):
        tree.insert([turn], [1])
    deepest, level = 0, [tree.inner[0]]
    while level:
        deepest += 1
        level = [side[at] for at in level for side in (tree.lower, tree.higher) if side[at]]
    assert deepest == 10
