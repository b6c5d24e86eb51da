"""Tries of conversation beginnings and tree contraction, against plain versions."""

import hashlib
import random

import pytest

from seastate.llm import prefix_trie as tries
from seastate.llm.tree_contraction import subtree_totals

TURNS = "conv_id long, turn long, role string, text string, node int, position int"


def plain_totals(parents, values):
    totals = dict(values)
    for node in sorted(parents, key=lambda n: -depth_of(n, parents)):
        if parents[node] in totals:
            totals[parents[node]] += totals[node]
    return totals


def depth_of(node, parents):
    n = 0
    while parents[node] is not None:
        node, n = parents[node], n + 1
    return n


@pytest.mark.parametrize("shape", ["chain", "star", "random", "forest"])
def test_subtree_totals(spark, shape):
    r = random.Random(4)
    above = {
        "chain": lambda k: k - 1,
        "star": lambda k: 0,
        "random": lambda k: r.randrange(max(0, k - 6), k),
        "forest": lambda k: None if k % 9 == 0 else k - r.randint(1, k % 9),
    }[shape]
    parents = {k: above(k) if k else None for k in range(120)}
    values = {k: r.randint(0, 50) for k in parents}
    tree = spark.createDataFrame([(k, parents[k], values[k], 1) for k in parents], "node long, parent long, w long, one long")
    got = subtree_totals(tree, ["w", "one"]).collect()
    assert {x.node: x.w for x in got} == plain_totals(parents, values)
    assert {x.node: x.one for x in got} == plain_totals(parents, dict.fromkeys(parents, 1))
    assert len(got) == len(parents)


def test_no_nodes(spark):
    assert subtree_totals(spark.createDataFrame([], "node long, parent long, w long"), ["w"]).count() == 0
    assert tries.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_beginnings_by_hand(spark, monkeypatch):
    monkeypatch.setattr(tries, "BLOCK", 2)  # so that few turns and ids fill several blocks
    # Made up for the test.
    rows = [
        (1, 0, "user", "hi"), (1, 1, "bot", "hello"), (1, 2, "user", "bye"), (1, 3, "bot", "ok"), (1, 4, "user", "so"),
        (2, 10, "user", "hi"), (2, 11, "bot", "hello"), (2, 12, "user", "bye"), (2, 13, "bot", "ok"), (2, 14, "user", "no"),
        (3, None, "user", "hi"), (3, 5, "bot", "hello"),
        (4, 1, None, None), (4, 1, None, None),
        (5, 0, "user", "hi"), (5, 1, "bot", "hello"), (9, 0, "user", "hi"), (9, 1, "bot", "hello"),
        (None, 0, "user", "lost"),
    ]
    turns = spark.createDataFrame([(*r, 7, 7) for r in rows], TURNS)
    everyone = spark.createDataFrame([(c,) for c in (1, 2, 3, 4, 5, 9, 12)], "conv_id long")
    ids = lambda *c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    want = [
        # conv_id, depth, parent, n_convs, n_children, n_leaves, saved_tokens, ends
        (1, 0, None, 7, 2, 3, 8 + 20 + 5, ids(12)),
        (1, 1, 1, 5, 1, 2, 8 + 20 + 5, ids()),
        (1, 2, 1, 5, 1, 2, 20 + 5, ids(3, 5, 9)),
        (1, 3, 1, 2, 1, 2, 3 + 2, ids()),
        (1, 4, 1, 2, 2, 2, 2, ids()),
        (1, 5, 1, 1, 0, 1, 0, ids(1)),
        (2, 5, 1, 1, 0, 1, 0, ids(2)),
        (4, 1, 1, 1, 1, 1, 0, ids()),
        (4, 2, 4, 1, 0, 1, 0, ids(4)),
    ]
    got = sorted(map(tuple, tries.prefix_trie(turns, everyone).collect()), key=lambda r: r[:2])
    assert got == want
