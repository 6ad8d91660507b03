"""The prefix trie against openings gathered in Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from stationlake.llm.conversation_trie import prefix_trie, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth int"


@pytest.fixture(scope="module")
def made_up():
    """Made-up chat turns: shared openings, copies, null and repeated turns, a long conversation."""
    draw = random.Random(5)
    turns = [(conv, turn, draw.choice(["user", None]), draw.choice(["a", "é", "", None]), "k", 1)
             for conv in range(120) for turn in range(draw.randint(1, 6))]
    turns += [(conv, turn, "user", "copied", None, None) for conv in range(200, 260) for turn in range(3)]
    turns += [(300, turn, "user", f"line {turn % 7}", None, None) for turn in range(900)]
    turns += [(400, None, "user", "first", None, None), (400, 1, "user", "same", None, None), (400, 1, "user", "same", None, None),
              (None, 1, "user", "nobody", None, None)]
    return turns


def gathered(turns, silent=()):
    """Every opening with its totals, by brute force."""
    logs = {conv: [] for conv in silent}
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            logs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {conv: tuple(turn[2:] for turn in sorted(log)) for conv, log in logs.items()}
    members, children, leaves, saved = (defaultdict(kind) for kind in (list, int, int, int))
    for conv, log in said.items():
        for depth in range(len(log) + 1):
            members[log[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    checksum = lambda node: hashlib.sha256(",".join(str(conv) for conv in sorted(members[node]) if said[conv] == node).encode()).hexdigest()
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
                   checksum(node)) for node, convs in members.items())


def collected(trie):
    return sorted(tuple(-1 if value is None else value for value in row) for row in trie.collect())


@pytest.mark.parametrize("task_turns", [1, 500, 200_000])
def test_trie_matches_brute_force(spark, made_up, task_turns):
    turns = spark.createDataFrame(made_up, SCHEMA).repartition(4)
    assert collected(prefix_trie(turns, task_turns=task_turns)) == gathered(made_up)


def test_conversations_without_turns(spark, made_up):
    turns, ids = spark.createDataFrame(made_up, SCHEMA), spark.createDataFrame([(7,), (900,), (901,)], "conv_id long")
    assert collected(prefix_trie(turns, ids)) == gathered(made_up, silent=(900, 901))
    assert collected(prefix_trie(turns.limit(0), ids)) == gathered([], silent=(7, 900, 901))
    assert prefix_trie(turns.limit(0)).collect() == []


def test_sums_over_chains_stars_and_forests():
    draw = random.Random(1)
    shapes = {"chain": [-1, *range(5000)], "star": [-1, *[0] * 5000], "forest": [-1 if place % 50 == 0 else place - draw.randint(1, place % 50) for place in range(2000)]}
    for parents in shapes.values():
        values = [(draw.randint(0, 9), 1) for _ in parents]
        want = [list(value) for value in values]
        for node in range(len(parents) - 1, -1, -1):
            if parents[node] >= 0:
                want[parents[node]] = [above + own for above, own in zip(want[parents[node]], want[node])]
        assert subtree_sums(parents, [size for _, size in want], values) == want
