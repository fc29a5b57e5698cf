"""Hard negatives against a version that ranks all rows for each anchor; all vectors are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkframe.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, score double, slot int"


def expected(rows, is_anchor, positives=5, negatives=10, lowest=30, highest=90, scale=256):
    width = max((len(v) for _, v, _ in rows if v), default=0)
    rows = [(i, [int(np.floor(scale * float(np.float32(x)))) for x in v] + [0] * (width - len(v)), label)
            for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    anchors = {}
    for i, v, label in rows:
        if is_anchor(i):
            anchors[i] = min(anchors.get(i, (label, v)), (label, v))
    out = []
    for a, (label, v) in anchors.items():
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, w, other in rows if i != a)
        for p, positive, _ in [r for r in ranked if r[2]][:positives]:
            inside = [r for r in ranked if not r[2] and lowest * -p <= 100 * -r[0] <= highest * -p]
            out += [(a, positive, rank, r[1], -p, -r[0]) for rank, r in enumerate(inside[:negatives], 1)]
    return sorted(out)


def found(spark, rows, is_anchor="vec_id % 7 = 0", **options):
    table = spark.createDataFrame([(*row, "x", 0.0, 1) for row in rows], SCHEMA).repartition(5)
    mined = H.hard_negatives(table, F.expr(is_anchor), **options)
    assert mined.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(r) for r in mined.collect())


@pytest.mark.parametrize("spread", [0.05, 0.6])  # few distinct scores: many ties
def test_equals_full_ranking(spark, monkeypatch, spread):
    monkeypatch.setattr(H, "ANCHOR_ROWS", 9)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(3, 6))
    rows = [(i, (centre[i % 3] + rng.normal(size=6) * spread).round(1).tolist(), int(rng.integers(4))) for i in range(500)]
    random.Random(1).shuffle(rows)
    want = expected(rows, lambda i: i % 7 == 0)
    assert len(want) > 1000 and found(spark, rows) == want
    assert found(spark, rows, positives=2, negatives=3, lowest=-50, highest=99) == \
        expected(rows, lambda i: i % 7 == 0, 2, 3, -50, 99)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1), (0, [1.0, 0.5], 1), (0, [0.5, 0.5], 2), (1, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, [0.5], 2),
            (3, [0.5], 2), (3, [0.5], 2), (4, None, 2), (5, [nan, 1.0], 2), (6, [inf], 2), (7, [None, 1.0], 1), (8, [], 2),
            (9, [0.6, 0.1], None), (None, [0.6, 0.1], 2), (14, [-1.0, -1.0], 3), (15, [1.0, 1.0], 3), (21, [0.0], 4), (22, [3.0], 4)]
    want = expected(rows, lambda i: i % 7 == 0)
    assert want and found(spark, rows) == want
    assert found(spark, rows, "false") == []
    assert found(spark, []) == []
