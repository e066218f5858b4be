"""The conversation trie against a plain one, on conversations made up here."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from waybill.llm.conversations import end_checksums, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def plain_trie(turns, ids):
    """{(smallest member, depth): figures} by walking every conversation."""
    members, ends = {}, {}
    for conv in ids:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        sequence = tuple((t[2] or "", t[3] or "") for t in own)
        for depth in range(len(sequence) + 1):
            members.setdefault(sequence[:depth], set()).add(conv)
        ends.setdefault(sequence, []).append(conv)
    result = {}
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        listed = ",".join(map(str, sorted(ends.get(node, []))))
        result[min(own), len(node)] = (min(members[node[:-1]]) if node else None, len(own), len(children),
                                       len(leaves), saved, hashlib.sha256(listed.encode()).hexdigest())
    return result


def computed(spark, turns, ids):
    df = spark.createDataFrame([(*t, "kept apart", 5) for t in turns], SCHEMA).repartition(3)
    nodes, ends = prefix_trie(df, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    rows = nodes.join(end_checksums(ends), "node", "left").collect()
    result = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved,
                                     r.ends_sha256 or hashlib.sha256(b"").hexdigest()) for r in rows}
    assert len(result) == len(rows)
    return result


def test_hand_made_conversations(spark):
    turns = [(3, 1, "user", "hi"), (3, 2, "bot", "hello"), (5, 1, "user", "hi"), (2, 7, "user", "hi"),
             (2, None, "user", "first"), (9, 1, None, "hi"), (8, 1, "", "hi"), (8, 2, "bot", None),
             (7, 4, "user", "hi"), (7, 9, "bot", "hello"), (6, 0, "user", ""), (6, 1, "user", "")]
    ids = [1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    assert computed(spark, turns, ids) == plain_trie(turns, set(ids))


@pytest.mark.parametrize("seed", range(2))
def test_random_conversations(spark, seed):
    draw = random.Random(seed)
    turns = [(conv, turn, draw.choice("ab"), draw.choice(["x", "yy", "é東"]))
             for conv in range(150) for turn in range(draw.choice([0, 1, 2, 2, 3, 5]))]
    turns += [(conv, turn, "a", "x") for conv in range(200, 300) for turn in range(4)]  # many copies
    ids = {*range(150), *range(200, 300)}
    assert computed(spark, turns, ids) == plain_trie(turns, ids)


def test_no_conversations_and_own_sizes(spark):
    empty = spark.createDataFrame([], SCHEMA)
    nodes, ends = prefix_trie(empty)
    assert nodes.isEmpty() and end_checksums(ends).isEmpty()
    turns = spark.createDataFrame([(i, 1, "a", "long text", "", 0) for i in (1, 2)] + [(None, 1, "a", "b", "", 0)], SCHEMA)
    nodes, _ = prefix_trie(turns, size=F.lit(10))
    assert sorted((r.depth, r.n_convs, r.saved) for r in nodes.collect()) == [(0, 2, 10), (1, 2, 10)]
