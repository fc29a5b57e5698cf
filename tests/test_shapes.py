"""Shapes of strokes, their neighbours and styles, against plain versions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from plain_strokes import Corpus

from inkframe.operators import shapes as S
from inkframe.plans import shapes as P


def plain_shape(points):
    """16 points at equal steps along the line, centred and scaled by the box; None if all points coincide."""
    xy = [(float(x), float(y)) for _, x, y in points]
    low, high = [min(v) for v in zip(*xy)], [max(v) for v in zip(*xy)]
    side = max(b - a for a, b in zip(low, high))
    if not side:
        return None
    ends = [0.0]
    for a, b in zip(xy, xy[1:]):
        ends.append(ends[-1] + math.dist(a, b))
    out = []
    for k in range(16):
        at = ends[-1] * k / 15
        i = next((i for i in range(1, len(xy)) if ends[i] >= at - 1e-12), len(xy) - 1)
        part = (at - ends[i - 1]) / (ends[i] - ends[i - 1]) if ends[i] > ends[i - 1] else 0
        out += [((1 - part) * a + part * b - (lo + hi) / 2) / side for a, b, lo, hi in zip(xy[i - 1], xy[i], low, high)]
    return out


@pytest.fixture(scope="module")
def labelled(data_root):
    c = Corpus(f"{data_root}/sf0.1")
    found = {s: (c.resolved[s][0], plain_shape(stroke.points)) for s, stroke in c.strokes.items() if s in c.resolved}
    return c, {s: (label, np.array(shape)) for s, (label, shape) in found.items() if shape}


def test_shapes_equal_plain_version(spark, labelled):
    c, want = labelled
    got = {r.stroke_id: r.shape for r in P.labelled_shapes(spark, c.folder).collect()}
    assert got.keys() == want.keys()
    assert max(np.abs(np.array(got[s]) - shape).max() for s, (_, shape) in want.items()) < 1e-6


def suspects(shapes):
    ids = sorted(shapes)
    rows = np.array([shapes[s][1] for s in ids])
    out = set()
    for i, s in enumerate(ids):
        away = ((rows - rows[i]) ** 2).sum(axis=1).round(12)
        away[i] = np.inf
        label, votes = Counter(shapes[ids[j]][0] for j in np.argsort(away, kind="stable")[:10]).most_common(1)[0]
        if votes >= 6 and label != shapes[s][0]:
            out.add((s, shapes[s][0], label))
    return out


def test_audit_equals_all_pairs(spark, labelled):
    c, shapes = labelled
    want = suspects(shapes)
    found = {tuple(r)[:3] for r in P.audit_labels(spark, c.folder).collect()}
    assert len(want) > 20 and len(found & want) >= 0.95 * max(len(found), len(want))


def test_neighbours_across_cells_and_blocks(spark, labelled):
    """Small cells: some neighbours may be missed, but few; searching all cells finds them all."""
    c, _ = labelled
    shapes = P.labelled_shapes(spark, c.folder)
    pairs = lambda found: {(r.stroke_id, r.other) for r in found.collect()}
    exact = pairs(S.nearest_strokes(shapes))
    assert pairs(S.nearest_strokes(shapes, cell_rows=100, searched=100)) == exact
    assert len(pairs(S.nearest_strokes(shapes, cell_rows=100)) & exact) > 0.95 * len(exact)
    assert S.nearest_strokes(shapes.limit(0)).count() == 0


def test_styles_keep_their_laws(spark, labelled):
    c, shapes = labelled
    styles = defaultdict(list)
    for r in P.writing_styles(spark, c.folder).collect():
        styles[r.label].append((r.style, np.array([v for p in r.shape for v in (p.x, p.y)]), r.strokes, r.read, r.example))
    by = defaultdict(dict)
    for s, (label, shape) in shapes.items():
        by[label][s] = shape
    assert styles.keys() == by.keys()
    for label, strokes in by.items():
        found = sorted(styles[label], key=lambda r: r[0])
        distinct = len({tuple(s.round(9)) for s in strokes.values()})
        assert [r[0] for r in found] == list(range(1, min(3, distinct) + 1))
        assert [r[2] for r in found] == sorted((r[2] for r in found), reverse=True)
        ids = list(strokes)
        away = np.array([[np.linalg.norm(strokes[s] - r[1]) for r in found] for s in ids])
        home = away.argmin(axis=1)
        for k, (_, shape, n, read, example) in enumerate(found):
            own = [s for s, h in zip(ids, home) if h == k]
            assert n == len(own) and read == sum(c.classify(c.strokes[s])[0] == label for s in own)
            assert np.abs(np.mean([strokes[s] for s in own], axis=0) - shape).max() < 1e-3
            assert away[ids.index(example), k] == pytest.approx(min(away[ids.index(s), k] for s in own))


def test_few_strokes_have_few_styles(spark):
    rows = [(1, "a", [0.0] * 32), (2, "a", [0.0] * 32), (3, "b", [0.0] * 32), (4, "b", [0.5] * 32), (5, "b", [0.5] * 32)]
    found = {r.label: r.centres for r in S.find_styles(spark.createDataFrame(rows, "stroke_id long, label string, shape array<double>")).collect()}
    assert {label: len(centres) for label, centres in found.items()} == {"a": 1, "b": 2}
