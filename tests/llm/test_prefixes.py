"""Subtree sums and the tree of shared beginnings, against plain versions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from shelfsync.llm.prefixes import prefix_tree
from shelfsync.llm.trees import subtree_sums

SHAPES = {
    "chain": lambda i, rng: i - 1, "star": lambda i, rng: 0, "random": lambda i, rng: rng.randrange(i),
    "comb": lambda i, rng: i - 1 if i % 2 else max(i - 2, 0), "forest": lambda i, rng: None if i % 7 == 0 else i - 1,
}


@pytest.mark.parametrize("shape", SHAPES)
def test_sums_of_all_subtrees(spark, shape):
    rng = random.Random(2)
    parents = [None, *(SHAPES[shape](i, rng) for i in range(1, 60))]
    values = [(rng.randrange(9), rng.randrange(-5, 5)) for _ in parents]
    want = [list(v) for v in values]
    for i in reversed(range(len(parents))):
        if parents[i] is not None:
            want[parents[i]] = [x + y for x, y in zip(want[parents[i]], want[i])]
    nodes = spark.createDataFrame([(i, p, *v) for i, (p, v) in enumerate(zip(parents, values))], "id bigint, parent bigint, x bigint, y bigint")
    assert {r["id"]: [r["x"], r["y"]] for r in subtree_sums(nodes, ["x", "y"]).collect()} == dict(enumerate(want))


def expected(conversations):
    members, kids = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                kids[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in kids[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[k] for k in kids[node])
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if conversations[c] == node)
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(kids[n]), leaves[n], saved[n], hashlib.sha256(ends(n).encode()).hexdigest())
            for n, m in members.items()}


def test_tree_of_made_up_conversations(spark):
    rng = random.Random(4)
    talks = {c: tuple((rng.choice(["user", ""]), rng.choice(["hi", "é", ""])) for _ in range(rng.choice([0, 1, 2, 3, 5]))) for c in range(-3, 90)}
    talks |= {200 + i: (("user", "same"), ("bot", "again")) for i in range(40)} | {900: tuple(("user", str(i % 3)) for i in range(70))}
    rows = [(c, i if i else None, r or None, t or None, "own") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "own"))
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id bigint")
    got = [tuple(r) for r in prefix_tree(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(talks)


def test_empty_tables(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_tree(turns, turns.select("conv_id")).count() == 0
    lone = prefix_tree(turns, spark.createDataFrame([(5,)], "conv_id bigint")).collect()
    assert [tuple(r)[:7] for r in lone] == [(5, 0, None, 1, 0, 1, 0)]
