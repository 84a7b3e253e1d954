import hashlib
import random
import re
from collections import defaultdict

import pytest

from quillgrid.llm import prefix_trie
from quillgrid.llm.prefix_trie import collect_turns, prefix_nodes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [sums[child] for child in children[node]]
        sums[node] = (sum(s[0] for s in below) or 1, (len(members[node]) - 1) * words + sum(s[1] for s in below))
    out = set()
    for node, ids in members.items():
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


# Turns made up for the test
def made_up(seed):
    rng = random.Random(seed)
    turns = [("user", "hi there"), ("user", "hi"), ("", "user:hi"), ("assistant", "a b\tc"), ("system", ""), ("user", "é ü")]
    rows = {i: [rng.choice(turns[:2 + i % 5]) for _ in range(rng.randrange(6))] for i in range(-5, 150)}
    rows |= {1000 + i: [turns[0], turns[3], turns[3]] for i in range(120)}  # many copies
    rows |= {3000 + i: [turns[i % 2]] * 70 + [turns[3]] * (i % 3) for i in range(8)}  # long ones
    return rows


@pytest.mark.parametrize("cells,turns", [(1 << 21, 1 << 14), (40, 100), (1, 30), (300, 1 << 14)])
def test_any_way_of_slicing_gives_the_whole_tree(spark, monkeypatch, cells, turns):
    monkeypatch.setattr(prefix_trie, "SLICE_CELLS", cells)
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", turns)
    rows = made_up(cells)
    frame = spark.createDataFrame([(*row, 1) for row in rows.items()], "conv_id long, turns array<struct<role string, text string>>, key int")
    found = prefix_nodes(frame)
    assert found.columns == COLUMNS
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == brute(rows)


def test_odd_rows(spark):
    rows = [(1, 1, None, "b"), (1, None, "user", None), (1, 1, None, "b"), (None, 1, "user", "x"), (2, 5, "user", "")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id int, turn int, role string, text string, words string")
    expected = brute({1: [("user", ""), ("", "b"), ("", "b")], 2: [("user", "")]})
    assert {tuple(r) for r in prefix_nodes(collect_turns(turns)).collect()} == expected
    assert prefix_nodes(collect_turns(turns.limit(0))).count() == 0
