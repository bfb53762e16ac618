"""The tree of conversation beginnings against one that lists every beginning."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reliefmap.llm.conversation_tree import conversation_tree, find_close


def test_partners_of_parentheses():
    rng = random.Random(1)
    for size in (1, 2, 40, 3000, 20_000):
        bits, depth = [1], 1
        while len(bits) < size or depth:
            up = len(bits) < size and (depth == 0 or rng.random() < 0.5)
            bits.append(1 if up else -1)
            depth += bits[-1]
        stack, want = [], {}
        for i, bit in enumerate(bits):
            if bit > 0:
                stack.append(i)
            else:
                want[stack.pop()] = i
        opens = np.flatnonzero(np.array(bits) > 0)
        assert find_close(np.cumsum(bits), opens).tolist() == [want[i] for i in opens]


def every_beginning(paths):
    members = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    rows = []
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(paths[c]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        above = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), above, len(convs), children[node], leaves[node], saved[node], digest))
    return sorted(rows, key=str)


SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


@pytest.mark.parametrize("shard_nodes", [1, 7, 500_000])
def test_tree_counts_every_beginning(spark, shard_nodes):
    # Made-up chats over few words, so that many begin alike; a third are the same one.
    rng = random.Random(shard_nodes)
    paths = {c: tuple((rng.choice("ua"), rng.choice(["", "é", "yes"])) for _ in range(rng.randint(1, 6))) for c in range(-40, 80)}
    paths |= {c: paths[0] for c in range(100, 160)}
    rows = [(c, i, r or None, t or None, "x") for c, path in paths.items() for i, (r, t) in enumerate(path)]
    rng.shuffle(rows)
    rows += [(None, 0, "u", "lost", "x")]
    paths |= {500: (), 501: ()}
    ids = spark.createDataFrame([(500,), (501,), (0,), (None,)], "conv_id long")
    got = conversation_tree(spark.createDataFrame(rows, SCHEMA), ids, shard_nodes).collect()
    assert sorted(map(tuple, got), key=str) == every_beginning(paths)


def test_null_turns_come_first_and_long_conversations_fit(spark):
    rows = [(1, None, "u", "a", ""), (1, 5, "u", "b", ""), (2, 1, "u", "a", ""), (2, 2, "u", "b", "")]
    rows += [(3, i, "u", "a" * (i % 7), "") for i in range(3000)]
    got = {(r.conv_id, r.depth): r for r in conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 3003 and got[(1, 2)].n_convs == 2 and got[(1, 1)].saved_tokens == 2
    assert got[(3, 3000)].n_leaves == 1 and got[(1, 0)].n_leaves == 2


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
