"""The prefix tree of conversations compared with one built from Python tuples.  All turns are made up for these tests."""

import hashlib
import random

import pytest

from panelspark.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int"


def plain_tree(rows, ids=()):
    turns = {c: [] for c in ids}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members, children = {}, {}
    for conv, ts in turns.items():
        for depth in range(len(ts) + 1):
            members.setdefault(tuple(ts[:depth]), set()).add(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        ends = ",".join(str(c) for c in sorted(members[node]) if len(turns[c]) == len(node))
        out[node] = (
            min(members[node]),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(members[node]),
            len(below),
            sum(out[b][5] for b in below) if below else 1,
            saved + sum(out[b][6] for b in below),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(out.values(), key=lambda r: r[:2])


def tree(df, ids=None):
    return sorted((tuple(r) for r in conversation_trie.conversation_tree(df, ids).collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("part", [4096, 3])
def test_tree_of_random_conversations(spark, monkeypatch, part):
    monkeypatch.setattr(conversation_trie, "PART", part)  # with 3, most conversations are put together from parts
    draw = random.Random(part)
    rows = [(c, t, "user", draw.choice(["yes", "no", "é"]), "x", 1) for c in range(60) for t in range(draw.randint(1, 7))]
    rows += [(100, t, "user", f"step {t}", None, None) for t in range(40)] + [(101, t, "user", f"step {t}", None, None) for t in range(25)]
    rows += [(200, None, None, None, None, None), (201, 0, "", "", None, None), (None, 0, "user", "no conversation", None, None)]
    rows += [(300, 0, "user", "twice", None, None)] * 2
    ids = spark.createDataFrame([(7,), (900,), (901,), (901,), (None,)], "conv_id long")
    assert tree(spark.createDataFrame(rows, SCHEMA), ids) == plain_tree(rows, [7, 900, 901])


def test_no_conversations(spark):
    assert tree(spark.createDataFrame([], SCHEMA)) == []


def test_totals_of_a_comb(spark):
    """A spine whose every node has a leaf leaves unary chains only after leaves are raked."""
    n = 30
    rows = [(i, i - 1 if i else None, 1) for i in range(n)] + [(n + i, i, 10) for i in range(n)]
    nodes = spark.createDataFrame(rows, "node long, parent long, value long")
    totals = dict(tuple(r) for r in conversation_trie.subtree_totals(nodes, ["value"]).collect())
    assert totals == {i: 11 * (n - i) for i in range(n)} | {n + i: 10 for i in range(n)}
