"""Prefix tries against a version that walks every conversation. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from tillstar.llm.prefix_trie import prefix_trie, turn_positions

TURNS = "conv_id long, turn long, role string, text string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Nodes of the trie by brute force: {conv_id: [(role, text), ...]} in, result rows out."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = own + sum(saved[c] for c in below)
    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(convs), len(node), parent, len(convs), len(children.get(node, [])), leaves[node], saved[node], digest))
    return rows


def trie(spark, rows) -> list[tuple]:
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    ids = turns.where("conv_id is not null").select("conv_id").distinct()
    return [tuple(r) for r in prefix_trie(turn_positions(turns), ids).collect()]


def test_shared_beginnings(spark):
    rng = random.Random(6)
    made = {}
    for conv in range(1, 90):
        begin = made[rng.choice(list(made))][: rng.randint(0, 9)] if made and rng.random() < 0.7 else []
        made[conv * 37] = begin + [(rng.choice(["user", "assistant"]), rng.choice(["yes", "né", "", "go on"])) for _ in range(rng.randint(0 if begin else 1, 4))]
    made[5000] = made[37] + [("user", str(k % 3)) for k in range(70)]  # one much longer than all others
    made[5001] = made[5000][:50]
    rows = [(c, t, *turn) for c, turns in made.items() for t, turn in enumerate(turns)]
    found = trie(spark, rows)
    assert len(found) == len(set(found)) and set(found) == expected(made)


def test_odd_rows(spark):
    rows = [
        (1, 0, None, "a"), (1, None, "user", None),  # a turn without a number comes first
        (2, 7, "user", ""), (2, 9, "", "a"), (2, 9, "", "a"),  # numbers with gaps, and a repeated turn
        (None, 0, "user", "no conversation"),
        (-3, 1, "b", "x"), (-3, 1, "a", "y"),  # turns of one number follow their roles
    ]
    made = {1: [("user", ""), ("", "a")], 2: [("user", ""), ("", "a"), ("", "a")], -3: [("a", "y"), ("b", "x")]}
    assert set(trie(spark, rows)) == expected(made)


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    ids = spark.range(3).withColumnRenamed("id", "conv_id")
    assert {tuple(r) for r in prefix_trie(turn_positions(none), ids).collect()} == expected({0: [], 1: [], 2: []})
    assert prefix_trie(turn_positions(none), ids.limit(0)).count() == 0


def test_many_equal_conversations(spark):
    made = {c: [("user", "hello"), ("assistant", "hi")] for c in range(5000)}
    rows = [(c, t, *turn) for c, turns in made.items() for t, turn in enumerate(turns)]
    assert set(trie(spark, rows)) == expected(made)
