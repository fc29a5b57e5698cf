"""The range join of vectors against all pairs; all vectors are made up."""

import numpy as np
import pytest

from inkframe.llm import embedding_join as J

SCHEMA = "vec_id bigint, embedding array<double>, label string, id string, key int, cell int, angle string"


def expected(rows, cosine):
    """Links between all pairs, and groups by searching from each vector."""
    units = []
    for _, v, label in rows:
        v = np.array([np.nan if x is None else x for x in v or []], float)
        ok = label is not None and len(v) and np.isfinite(v).all() and v.any()
        v = v / np.abs(v).max() if ok else v
        units.append(v / np.linalg.norm(v) if ok else None)
    linked = [[] for _ in rows]
    for i, a in enumerate(units):
        for j, b in enumerate(units[:i]):
            if a is not None and b is not None and rows[i][2] == rows[j][2] and a[: len(b)] @ b[: len(a)] >= cosine:
                linked[i].append(j)
                linked[j].append(i)
    out, group = [], [None] * len(rows)
    for i in sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0])):
        if group[i] is None:
            ahead = [i]
            while ahead:
                j = ahead.pop()
                if group[j] is None:
                    group[j] = rows[i][0]
                    ahead += linked[j]
    for i, row in enumerate(rows):
        out.append((row[0], len(linked[i]), group[i], row[0] == group[i]))
    return sorted(out, key=str)


def found(spark, rows, cosine=0.93, **options):
    table = spark.createDataFrame([(*row, "x", 1, 2, "y") for row in rows], SCHEMA).repartition(3)
    return sorted((tuple(r) for r in J.embedding_components(table, cosine, **options).collect()), key=str)


@pytest.mark.parametrize("cosine", [0.93, 0.6])
def test_equals_all_pairs(spark, cosine):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(8, 5))
    loose = [(i, (centre[i % 8] + rng.normal(size=5) * 0.5).tolist(), "ab"[i % 2]) for i in range(500)]
    tight = [(i, (centre[0] + rng.normal(size=5) * 0.05).tolist(), "a") for i in range(500, 800)]
    copies = [(i, [1.0, 2.0, 3.0, 4.0, 5.0], "b") for i in range(800, 900)]
    rows = loose + tight + copies
    rng.shuffle(rows := [tuple(r) for r in rows])
    want = expected(rows, cosine)
    assert found(spark, rows, cosine, cell_rows=100) == want
    assert found(spark, rows, cosine) == want


def test_only_near_cells_are_compared():
    angle = np.linspace(0, np.pi, 500)
    vectors = np.stack([np.cos(angle), np.sin(angle)], 1)
    pivots, dense = J.choose_pivots(vectors, 0.01, 10)
    assert dense >= 1 and len(pivots) <= dense + 10
    table = J.pa.table({"vector": vectors.tolist()}).to_batches()
    members = J.pa.Table.from_batches(J._assign(pivots, dense, 0.01)(table))
    low, high = (members.group_by("cell").aggregate([("angle", how)]).sort_by("cell") for how in ("min", "max"))
    nearest, furthest = np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
    nearest[low["cell"]], furthest[high["cell"]] = low["angle_min"], high["angle_max"]
    others = J.pa.Table.from_batches(J._reachable(pivots, dense, nearest, furthest, 0.02)(members.to_batches()))["others"]
    assert np.mean([len(o) for o in others.to_pylist()]) < len(pivots) / 3


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 0.0], "a"), (5, [1.0, 0.0], "a"), (4, [1e200, 0.0], "a"), (3, [1.0], "a"), (2, [1.0, 0.0], "b"),
            (1, [1.0, 0.0], None), (6, None, "a"), (7, [], "a"), (8, [0.0, 0.0], "a"), (9, [1.0, None], "a"),
            (10, [1.0, nan], "a"), (11, [inf, 0.0], "a"), (12, [-1.0, 0.0], "a")]
    assert found(spark, rows) == expected(rows, 0.93)
    assert found(spark, [(1, None, "a"), (2, [0.0], "a")]) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert found(spark, []) == []
    assert found(spark, [(None, [1.0], "a"), (3, [2.0], "a")]) == [(3, 1, 3, True), (None, 1, 3, False)]
