"""Estimates, samples and learned rules against exact computations."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel

from inkframe.plans import classifier as C
from inkframe.plans import evaluation as V
from inkframe.plans import events as E
from inkframe.plans import recognition as R


def test_parameter_sweep_default_row_equals_summary(spark, sf001):
    sweep = {(str(r.alpha), r.tau): r for r in V.parameter_sweep(spark, sf001).collect()}
    assert len(sweep) == 25
    s = V.accuracy_summary(spark, sf001).first()
    assert (sweep[("0.8", 2)].passed, sweep[("0.8", 2)].total) == (s.passed, s.total)


def test_tune_parameters_only_climbs(spark, sf001):
    steps = V.tune_parameters(spark, sf001).orderBy("step").collect()
    assert (str(steps[0].alpha), steps[0].tau) == ("0.8", 2)
    accs = [r.accuracy for r in steps]
    assert all(b > a for a, b in zip(accs, accs[1:]))


def test_approx_distinct_sequences_within_ten_percent(spark, sf001):
    seqs = R.sequences_of(R.analyze(R.valid_strokes(spark, sf001)))
    lab = V.resolved_labels(spark, sf001).select("stroke_id", "label")
    exact = defaultdict(set)
    for r in lab.join(seqs, "stroke_id").collect():
        exact[r.label].add(tuple(r.dirs))
    got = {r.label: r.est_sequences for r in V.approx_distinct_sequences(spark, sf001).collect()}
    assert set(got) == set(exact)
    for label, est in got.items():
        assert abs(est - len(exact[label])) <= 0.1 * len(exact[label])


def test_points_quantiles_within_five_percent(spark, sf001):
    counts = defaultdict(list)
    for r in E.closed_strokes(E.pen_events(spark, sf001)).collect():
        counts[r.device_id].append(r.n_points)
    for r in E.approx_points_quantiles(spark, sf001).collect():
        vals = sorted(counts[r.device_id])
        assert r.strokes == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = vals[math.ceil(q * len(vals)) - 1]
            assert abs(est - exact) <= 0.05 * exact


def test_heavy_devices(spark, sf001):
    rows = E.pen_events(spark, sf001).select("device_id").collect()
    share = {k: v / len(rows) for k, v in Counter(r.device_id for r in rows).items()}
    got = {r.device_id: r.est_share for r in E.approx_heavy_devices(spark, sf001).collect()}
    assert {d for d, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[d] >= 0.009 and abs(got[d] - share[d]) <= 0.001 for d in got)


def test_sample_sizes_and_repeatability(spark, sf001):
    a = V.sample_strokes_per_label(spark, sf001, m=3, seed=11)
    b = V.sample_strokes_per_label(spark, sf001, m=3, seed=11)
    assert sorted(a.collect()) == sorted(b.collect())
    valid = R.valid_strokes(spark, sf001).select("stroke_id")
    sizes = Counter(r.label for r in V.resolved_labels(spark, sf001).join(valid, "stroke_id").collect())
    got = Counter(r.label for r in a.collect())
    assert got == Counter({k: min(3, v) for k, v in sizes.items()})


def test_induced_rules_match_brute_force(spark, sf001):
    train = V.training_sequences(spark, sf001).collect()
    by_label = defaultdict(list)
    for r in train:
        by_label[r.label].append(tuple(r.dirs))
    want = {}
    for label, seqs in by_label.items():
        best = None
        for s in seqs:
            for n in range(1, min(6, len(s)) + 1):
                p = s[:n]
                sup = sum(1 for t in seqs if t[:n] == p) / len(seqs)
                if sup >= 0.5:
                    key = (-n, -sup, ",".join(p))
                    if best is None or key < best[0]:
                        best = (key, list(p), sup)
        if best:
            others = [t for lab, ss in by_label.items() if lab != label for t in ss]
            conf = (sum(1 for t in others if t[:len(best[1])] == tuple(best[1])) / len(others)
                    if others else None)
            want[label] = (best[1], round(best[2], 9), None if conf is None else round(conf, 9), len(seqs))
    got = {r.label: (r.prefix, round(r.support, 9), None if r.confusion is None else round(r.confusion, 9),
                     r.strokes) for r in V.induce_rules(spark, sf001).collect()}
    assert got == want


def test_char_ranges_are_nearest_rank(spark, sf001):
    feats = V.labelled_features(spark, sf001).collect()
    by = defaultdict(list)
    for f in feats:
        by[f.label].append(f)
    got = {r.label: r for r in V.learn_char_ranges(spark, sf001).collect()}
    assert set(got) == {k for k, v in by.items() if len(v) >= 5}
    for label, r in got.items():
        vals = sorted(f.n_dirs for f in by[label])
        assert r.min_dirs == vals[math.ceil(0.05 * len(vals)) - 1]
        assert r.max_dirs == vals[math.ceil(0.95 * len(vals)) - 1]
        vals = sorted(f.aspect for f in by[label] if f.aspect is not None)
        assert r.min_aspect == (vals[math.ceil(0.05 * len(vals)) - 1] if vals else None)
        assert r.max_aspect == (vals[math.ceil(0.95 * len(vals)) - 1] if vals else None)


def test_value_ranks_equal_sorting(spark):
    rng = random.Random(8)
    rows = [(rng.choice("ab"), rng.choice([None, -2.0, 0.0, rng.random(), rng.randrange(9) / 4, 1e9])) for _ in range(2000)]
    got = {(r.label, r.value): (r.at_most, r.total)
           for r in V.value_ranks(spark.createDataFrame(rows, "label string, value double"), ["label"]).collect()}
    by = {label: [v for k, v in rows if k == label and v is not None] for label in "ab"}
    assert got == {(label, v): (sum(w <= v for w in values), len(values)) for label, values in by.items() for v in values}


def test_classifier_reads_later_strokes(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.1"
    rows = C.train_char_classifier(spark, folder, str(tmp_path)).collect()
    feats = V.labelled_features(spark, folder).select("stroke_id", "label")
    dated = spark.read.parquet(f"{folder}/strokes.parquet").select("stroke_id", "captured_at").where("captured_at is not null")
    test = {r.stroke_id: r.label for r in feats.join(dated, "stroke_id").where("captured_at >= '2026-03-01'").collect()}
    assert {r.stroke_id: r.label for r in rows} == test
    chars = {r.stroke_id: r.char for r in R.classify_strokes(spark, folder).collect()}
    assert all(r.rule_char == chars[r.stroke_id] for r in rows)
    right = sum(r.predicted == r.label for r in rows) / len(rows)
    report = spark.read.json(f"{tmp_path}/accuracy").first()
    assert right >= 0.75 and right > report.rules and report.classifier == pytest.approx(right)
    # The stored classifier gives the same answers, whatever else it reads along.
    some = C.with_shape(R.analyze(R.valid_strokes(spark, folder).where("stroke_id % 3 = 0")))
    again = {r.stroke_id: r.predicted for r in C.predict(some, PipelineModel.load(f"{tmp_path}/model")).collect()}
    assert all(again[r.stroke_id] == r.predicted for r in rows if r.stroke_id in again)


def test_classifier_without_training_strokes(spark):
    one = spark.createDataFrame([(1, "a", [(1, 0.0, 0.0)])], "stroke_id long, label string, kept array<struct<pos:int,x:double,y:double>>")
    assert C.train(C.with_shape(one).limit(0)) is None
    assert C.predict(C.with_shape(one), None).first().predicted is None
    assert C.predict(C.with_shape(one), C.train(C.with_shape(one))).first().predicted == "a"


def test_parameter_sweep_row_equals_direct_evaluation(spark, sf001):
    from decimal import Decimal
    row = [r for r in V.parameter_sweep(spark, sf001).collect()
           if str(r.alpha) == "0.6" and r.tau == 4][0]
    direct = V.summarize(V.evaluate_with(V.labels(spark, sf001).select("stroke_id", "annotator", "label"),
                                         V.candidate_table(spark, sf001, Decimal("0.6"), 4))).first()
    assert (row.passed, row.total) == (direct.passed, direct.total)


def test_sweep_keeps_every_decimal_of_alpha(spark, sf001):
    from decimal import Decimal
    row, = V.parameter_sweep(spark, sf001, alphas=("0.85",), taus=(2,)).collect()
    direct = V.summarize(V.evaluate_with(V.labels(spark, sf001).select("stroke_id", "annotator", "label"),
                                         V.candidate_table(spark, sf001, Decimal("0.85"), 2))).first()
    assert (row.alpha, row.passed, row.total) == (Decimal("0.85"), direct.passed, direct.total)


def test_rule_precision_matches_brute_force(spark, data_root, sf001):
    for folder in (sf001, f"{data_root}/odd"):
        train = V.training_sequences(spark, folder).collect()
        want = []
        for rule in V.read_table(spark, folder, "char_rules").collect():
            prefix = [(word or "?").strip(" ").lower() for word in rule.prefix or []]
            hits = [s.label for s in train if prefix and s.dirs[:len(prefix)] == prefix]
            correct = hits.count(rule.char)
            want.append((rule.rule_id, rule.char, len(hits), correct, correct / len(hits) if hits else None))
        got = [tuple(r) for r in V.rule_precision(spark, folder).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_corner_cells_match_brute_force(spark, data_root, sf001):
    for folder in (sf001, f"{data_root}/odd"):
        cells = {r.stroke_id: r.corner_cells for r in R.corner_features(spark, folder).collect()}
        strokes, corners, total = Counter(), Counter(), Counter()
        for stroke, label in {(r.stroke_id, r.label) for r in V.labels(spark, folder).collect()}:
            if stroke in cells:
                total[label] += 1
                corners.update((label, c) for c in cells[stroke])
                strokes.update((label, c) for c in set(cells[stroke]))
        want = {k: (corners[k], n, n / total[k[0]]) for k, n in strokes.items()}
        assert {(r.label, r.cell): (r.corners, r.strokes, r.share)
                for r in V.corner_cells_by_label(spark, folder).collect()} == want


def test_classification_against_sole_candidates(spark, sf001):
    chosen = {r.stroke_id: r.char for r in R.classify_strokes(spark, sf001).collect()}
    rows = [(r.passed, chosen.get(r.stroke_id) == r.expected) for r in V.evaluate_strokes(spark, sf001).collect()]
    assert tuple(V.classify_vs_candidates(spark, sf001).first()) == (
        len(rows), sum(p for p, _ in rows), sum(c for _, c in rows), sum(not p and not c for p, c in rows))
