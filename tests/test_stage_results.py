"""Every stage and report over the stored strokes against plain Python versions."""

from collections import Counter, defaultdict

import pytest
from compare import _close, rows_of_spark
from plain_strokes import Corpus, cell, thin

from inkframe.plans import evaluation as V
from inkframe.plans import recognition as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(data_root, request):
    return Corpus(f"{data_root}/{request.param}")


def per_stroke(give):
    """Expected rows from a function of a stroke that gives one row or a list of rows."""
    def rows(c):
        found = [(s, give(stroke)) for s, stroke in c.strokes.items()]
        return [(s, *row) for s, some in found for row in (some if isinstance(some, list) else [some])]
    return rows


def centred(stroke):
    x, y, w, h = stroke.box
    return [(p[0], p[1] - x - w / 2, p[2] - y - h / 2) for p in stroke.points]


def with_first(stroke, values):
    return list(zip([p[0] for p in stroke.kept], [None, *values]))


def evaluated(c):
    return [(r["stroke_id"], r["annotator"], r["label"], c.actual[r["stroke_id"]], r["label"] == c.actual[r["stroke_id"]])
            for r in c.labels]


def per_char(c):
    rows, out = evaluated(c), []
    sole = [r[3] for r in rows if r[3] and "," not in r[3]]
    for char in {r[2] for r in rows} | set(sole):
        support, predicted, hits = sum(r[2] == char for r in rows), sole.count(char), sum(r[2] == char and r[4] for r in rows)
        out.append((char, support, predicted, hits, hits / predicted if predicted else None, hits / support if support else None))
    return out


def conflicts(c):
    found = {}
    for a, p in c.rules:
        for b, q in c.rules:
            if a != b and q[: len(p)] == p and found.get((a, b)) != "same":
                found[a, b] = "same" if p == q else "shadows"
    return [(*pair, kind) for pair, kind in found.items()]


def disagreements(c):
    by, count = defaultdict(dict), Counter(r["stroke_id"] for r in c.labels)
    for r in c.labels:
        by[r["stroke_id"]][r["annotator"]] = r["label"]
    shared, differs = Counter(), Counter()
    for s, given in by.items():
        for who, label in given.items():
            if count[s] > 1:
                shared[who] += 1
                differs[who] += any(label != other for them, other in given.items() if them != who)
    return [(who, n, differs[who], differs[who] / n) for who, n in shared.items()]


def unmatched(c):
    n = Counter(",".join(s.dirs) for s in c.strokes.values() if s.dirs and not c.matches(s))
    return [(i, *row) for i, row in enumerate(sorted(n.items(), key=lambda r: (-r[1], r[0]))[:20], 1)]


def labelled_strokes(c):
    """Each valid stroke once under each label it has."""
    return [(label, c.strokes[s]) for s, label in {(r["stroke_id"], r["label"]) for r in c.labels} if s in c.strokes]


def top_sequences(c):
    n = defaultdict(Counter)
    for label, s in labelled_strokes(c):
        if s.dirs:
            n[label][",".join(s.dirs[:6])] += 1
    return [(label, i, *row) for label, groups in n.items()
            for i, row in enumerate(sorted(groups.items(), key=lambda r: (-r[1], r[0]))[:5], 1)]


def corner_counts(c):
    n = Counter((label, len(s.corners)) for label, s in labelled_strokes(c))
    total = Counter(label for label, _ in labelled_strokes(c))
    return [(*key, k, k / total[key[0]]) for key, k in n.items()]


def coverage(c):
    out = []
    for r in c.char_rules:
        p = c.prefix(r)
        hit = [s for s, stroke in c.strokes.items() if p and stroke.dirs[: len(p)] == p]
        out.append((r["rule_id"], r["char"], len(hit), sum(len(c.matches(c.strokes[s])) == 1 for s in hit)))
    return out


def by_device(c, give):
    device = {r["stroke_id"]: r["device_id"] for r in c.table("strokes")}
    return Counter(key for s in c.reasons for key in [(device[s], give(c, s))] if s in device)


def ambiguity(c):
    names = {0: "none", 1: "one"}
    return [(*key, n) for key, n in by_device(c, lambda c, s: names.get(len(c.actual[s].split(",")) if c.actual[s] else 0, "several")).items()]


def device_counts(c):
    sums = defaultdict(lambda: [0, 0, 0])
    device = {r["stroke_id"]: r["device_id"] for r in c.table("strokes")}
    for s, stroke in c.strokes.items():
        if s in device:
            sums[device[s]] = [a + b for a, b in zip(sums[device[s]], (1, len(stroke.points), len(stroke.kept)))]
    return [(d, *n, n[2] / n[1]) for d, n in sums.items()]


def against_candidates(c):
    rows = [(r[4], r[0] in c.strokes and c.classify(c.strokes[r[0]])[0] == r[2]) for r in evaluated(c)]
    return [(len(rows), sum(a for a, _ in rows), sum(b for _, b in rows), sum(not a and not b for a, b in rows))]


def totals(c):
    passed = [r[4] for r in evaluated(c)]
    return [(sum(passed), len(passed) - sum(passed), len(passed), all(passed))]


EXPECTED = {
    "validate_points": (R, lambda c: [(s, len({(r["pos"], r["x"], r["y"]) for r in rows}), c.reasons[s] is None, c.reasons[s])
                                      for s, rows in grouped(c).items()]),
    "smooth_points": (R, per_stroke(lambda s: s.smoothed)),
    "thin_points": (R, per_stroke(lambda s: s.kept)),
    "thin_square": (R, per_stroke(lambda s: thin(s.smoothed, square=True))),
    "cardinal_directions": (R, per_stroke(lambda s: with_first(s, s.directions))),
    "direction_changes": (R, per_stroke(lambda s: s.changes)),
    "direction_sequence": (R, lambda c: [(i, s.dirs, len(s.dirs)) for i, s in c.strokes.items() if s.dirs]),
    "sector_directions": (R, per_stroke(lambda s: with_first(s, s.sectors))),
    "sector_floor": (R, per_stroke(lambda s: with_first(s, [int(q) for q in s.headings]))),
    "find_corners": (R, per_stroke(lambda s: s.corners)),
    "sector_histogram": (R, per_stroke(lambda s: list(Counter(s.sectors).items()))),
    "grid_cell": (R, per_stroke(lambda s: [(p[0], cell(*p[1:], s.box)) for p in s.points])),
    "center_strokes": (R, per_stroke(centred)),
    "stroke_bounds": (R, per_stroke(lambda s: (*s.box, s.aspect))),
    "endpoint_cells": (R, per_stroke(lambda s: (s.start_cell, s.end_cell))),
    "corner_features": (R, per_stroke(lambda s: (len(s.corners), s.corner_cells))),
    "stage_counts": (R, per_stroke(lambda s: (len(s.points), len(s.points), len(s.kept), len(s.changes)))),
    "stroke_features": (R, per_stroke(lambda s: (len(s.points), len(s.kept), *s.box[2:], s.aspect, s.start_cell, s.end_cell,
                                                 len(s.corners), len(s.dirs), ",".join(s.dirs)))),
    "recognize_points": (R, lambda c: [(i, char) for i, s in c.strokes.items() for char in c.matches(s)]),
    "direction_rules": (R, lambda c: list(c.rules)),
    "classify_strokes": (R, lambda c: [(i, *c.classify(s)) for i, s in c.strokes.items()]),
    "candidate_list": (R, lambda c: [(i, text, len(text.split(",")) if text else 0) for i, text in c.actual.items()]),
    "rule_conflicts": (R, conflicts),
    "evaluate_strokes": (V, evaluated),
    "accuracy_summary": (V, totals),
    "confusion_matrix": (V, lambda c: [(*key, n) for key, n in Counter(r[2:4] for r in evaluated(c)).items()]),
    "per_char_accuracy": (V, per_char),
    "candidate_ambiguity": (V, ambiguity),
    "device_stage_counts": (V, device_counts),
    "rule_coverage": (V, coverage),
    "unmatched_sequences": (V, unmatched),
    "top_sequences_per_label": (V, top_sequences),
    "resolved_labels": (V, lambda c: [(s, *row) for s, row in c.resolved.items()]),
    "label_disagreements": (V, disagreements),
    "corner_counts_by_label": (V, corner_counts),
    "classify_vs_candidates": (V, against_candidates),
}


def grouped(c):
    rows = defaultdict(list)
    for r in c.table("stroke_points"):
        rows[r["stroke_id"]].append(r)
    return rows


def plain(value):
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    return float(value) if type(value).__name__ in ("Decimal", "float") else value


@pytest.mark.parametrize("name", EXPECTED)
def test_equals_plain_version(spark, corpus, name):
    module, expected = EXPECTED[name]
    got = sorted(rows_of_spark(getattr(module, name)(spark, corpus.folder)).elements(), key=repr)
    want = sorted((plain(row) for row in expected(corpus)), key=repr)
    assert len(got) == len(want) and (want or corpus.folder.endswith("odd"))
    odd = [pair for pair in zip(got, want) if not _close(*pair)]
    assert not odd, odd[:3]
