"""The prefix tree of conversations against a version that builds every beginning; all turns are made up."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from inkframe.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id bigint, turn int, role string, text string, block int, node string, sizes string"


def expected(sequences):
    """The tree of {conv_id: [(role, text), ...]}, node by node."""
    members = defaultdict(list)
    for conv, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    below, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            below[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in below
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    ends = {node: ",".join(str(c) for c in sorted(convs) if len(sequences[c]) == len(node)) for node, convs in members.items()}
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), below[node], leaves[node],
                   saved[node], hashlib.sha256(ends[node].encode()).hexdigest()) for node, convs in members.items())


def found(spark, rows, ids=(), **options):
    turns = spark.createDataFrame([(*row, 1, "x", "y") for row in rows], SCHEMA)
    also = spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
    tree = prefix_tree(turns, also, **options)
    assert tree.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(tuple(r) for r in tree.fillna(-1, "parent_conv_id").collect())


def test_equals_all_beginnings(spark):
    rng = random.Random(5)
    texts = ["", "é𝄞", "hello", "a b"]
    sequences = {c: [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 9]))] for c in rng.sample(range(10**6), 400)}
    sequences |= {c: [("u", "hello"), ("a", "a b")] for c in range(-300, 0)}  # one conversation many times
    sequences[7] = [("u", "hello")] * 300
    sequences[8] = [("u", "hello")] * 299
    rows = [(c, t, *turn) for c, turns in sequences.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    want = expected(sequences)
    assert found(spark, rows, sequences) == want
    assert found(spark, rows, sequences, turns_per_block=20) == want  # runs over many blocks


def test_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 2, "u", None), (2, None, "", "first"), (2, 2, "u", ""), (None, 1, "u", "x"),
            (3, 1, "u", "twice"), (3, 1, "u", "twice"), (4, 1, "ab", "c"), (5, 1, "a", "bc")]
    sequences = {1: [("", "first"), ("u", "")], 2: [("", "first"), ("u", "")], 3: [("u", "twice")] * 2,
                 4: [("ab", "c")], 5: [("a", "bc")], 6: []}
    assert found(spark, rows, [6, 6, None]) == expected(sequences)
    assert found(spark, [], [3, 9]) == expected({3: [], 9: []})
    assert found(spark, []) == []


def test_turns_alone(spark):
    turns = spark.createDataFrame([(1, 1, "u", "x")], "conv_id long, turn int, role string, text string")
    assert prefix_tree(turns).agg(F.sum("n_convs")).first()[0] == 2
