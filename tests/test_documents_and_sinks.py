"""Document parsing, sinks and classification against plain-Python versions."""

import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from inkframe.operators.features import classify, feature_table
from inkframe.operators.points import number_points, validate_points
from inkframe.operators.rules import normalize_rules
from inkframe.plans import documents as Dc
from inkframe.plans import recognition as R
from inkframe.sources import sinks
from inkframe.sources.documents import check_documents, parse_documents, read_document_folder
from inkframe.sources.tables import read_table

Q4 = Decimal("0.0001")


def python_check(path, body):
    """Reason and points of one document, decided in plain Python."""
    try:
        doc = json.loads(body, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return "unreadable", None
    if not body.lstrip().startswith("[") or not isinstance(doc, list) \
            or any(not isinstance(e, dict) for e in doc):
        return "unreadable", None
    if not doc:
        return "empty", None

    def num(v):
        return v if isinstance(v, Decimal) else None

    pts = [(num(e.get("x")), num(e.get("y"))) for e in doc]
    if any(x is None or y is None for x, y in pts):
        return "null_coordinate", None
    if any(abs(x) >= 10000 or abs(y) >= 10000 for x, y in pts):
        return "out_of_range", None
    return None, [(i + 1, x.quantize(Q4, ROUND_HALF_UP), y.quantize(Q4, ROUND_HALF_UP))
                  for i, (x, y) in enumerate(pts)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_checks_match_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = read_table(spark, d, "stroke_files").select("path", "body").collect()
    want = {r.path: python_check(r.path, r.body) for r in rows}
    got = {r.path: (r.reason, None if r.reason else [(p.pos, p.x, p.y) for p in r.pts])
           for r in Dc.checked_documents(spark, d).collect()}
    assert got == want
    assert any(v[0] is None for v in want.values())


def test_label_from_path_job(spark, sf001):
    for r in Dc.label_from_path(spark, sf001).collect():
        name = r.path.rsplit("/", 1)[-1]
        stem = name[:-5] if name.endswith(".json") else name
        assert r.label == stem.split("_", 1)[0]


def test_score_corpus_keeps_every_document(spark, sf001):
    scored = Dc.score_corpus(spark, sf001)
    assert scored.count() == read_table(spark, sf001, "stroke_files").count()
    assert scored.where(F.col("actual").isNull()).count() == 0


def test_points_table_overwrite_and_upsert(spark, tmp_path):
    # made-up strokes for the round trip
    first = spark.createDataFrame([(1, 1, 1.0, 2.0), (1, 2, 3.0, 4.0), (2, 1, 5.0, 6.0)],
                                  "stroke_id long, pos int, x double, y double")
    second = spark.createDataFrame([(3, 1, 7.0, 8.0)], "stroke_id long, pos int, x double, y double")
    path = str(tmp_path / "points")
    sinks.write_points(first, path)
    back = sinks.write_points(second, path)
    assert [(r.stroke_id, r.pos) for r in back.collect()] == [(3, 1)]
    sinks.write_points(first, path)
    batch = spark.createDataFrame([(1, 1, 9.0, 9.0)], "stroke_id long, pos int, x double, y double")
    once = sorted(tuple(r) for r in sinks.upsert_points(batch, path).collect())
    twice = sorted(tuple(r) for r in sinks.upsert_points(batch, path).collect())
    assert once == twice
    assert [(s, p) for s, p, _, _ in once] == [(1, 1), (2, 1)]


def test_stroke_json_round_trip(spark, sf001, tmp_path):
    packed = R.valid_strokes(spark, sf001)
    back = sinks.write_stroke_documents(packed, str(tmp_path / "docs"))
    want = {r.stroke_id: [(p.x, p.y) for p in r.pts] for r in packed.collect()}
    got = {r.stroke_id: [(Decimal(str(e["x"])).quantize(Q4), Decimal(str(e["y"])).quantize(Q4))
                         for e in json.loads(r.json)] for r in back.collect()}
    assert got == want


def test_candidate_csv_keeps_non_ascii(spark, tmp_path):
    # made-up candidates, including characters that need quoting or are non-ASCII
    rows = [(1, "ß"), (2, "Ω"), (3, ","), (4, '"')]
    df = spark.createDataFrame(rows, "stroke_id long, char string")
    back = sinks.write_candidates_csv(df, str(tmp_path / "csv"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def python_classify(feat, rules):
    best = None
    for r in rules:
        p = r["prefix"]
        if len(feat.dirs) < len(p) or list(feat.dirs[:len(p)]) != p:
            continue
        vals = {"dirs": feat.n_dirs, "corners": feat.n_corners, "aspect": feat.aspect,
                "end_col": feat.end_cell // 4, "end_row": feat.end_cell % 4}
        ok = True
        for name, v in vals.items():
            lo, hi = r[f"min_{name}"], r[f"max_{name}"]
            if lo is not None and (v is None or v < lo):
                ok = False
            if hi is not None and (v is None or v > hi):
                ok = False
        if r["corner_cell"] is not None and r["corner_cell"] not in feat.corner_cells:
            ok = False
        if ok:
            key = (-len(p), r["char"].encode("utf-8"), r["rule_id"])
            if best is None or key < best[0]:
                best = (key, r["char"], r["rule_id"], len(p))
    return (best[1], best[2], best[3]) if best else (None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classify_matches_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    feats = feature_table(R.analyze(R.valid_strokes(spark, d)))
    raw = read_table(spark, d, "char_rules")
    keep = ("rule_id", "min_dirs", "max_dirs", "min_end_col", "max_end_col", "min_end_row",
            "max_end_row", "min_corners", "max_corners", "min_aspect", "max_aspect", "corner_cell")
    rules = [r.asDict() for r in normalize_rules(raw, keep=keep).collect()]
    want = {f.stroke_id: python_classify(f, rules) for f in feats.collect()}
    got = {r.stroke_id: (r.char, r.rule_id, r.prefix_len) for r in classify(feats, raw).collect()}
    assert got == want
    assert any(v[0] is not None for v in want.values()) or folder == "odd"


def test_document_folder_equals_table(spark, data_root, tmp_path):
    from inkframe.operators.rules import default_rules
    d = os.path.join(data_root, "sf0.001")
    table = read_table(spark, d, "stroke_files").select("path", "body")
    for r in table.collect():
        target = tmp_path / "in" / r.path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(r.body, encoding="utf-8")
    prefix = f"file:{tmp_path}/in/"
    folder = read_document_folder(spark, str(tmp_path / "in"))
    assert folder.count() == table.count()
    via_files = Dc.document_candidates(check_documents(folder), default_rules(spark)).collect()
    via_table = Dc.document_candidates(check_documents(table), default_rules(spark)).collect()
    assert sorted((r.path.replace(prefix, ""), r.char) for r in via_files) == \
        sorted((r.path, r.char) for r in via_table)


def test_malformed_documents_are_told_apart(spark):
    # made-up bodies, each wrong in one way
    bodies = {
        '[{"x": 1, "y": 2.00005}]': None,
        ' \n[{"x": 1, "y": 2, "t": "late"}] \n': None,
        '[{"x": "12", "y": 2}]': "null_coordinate",
        '[{"x": true, "y": 2}]': "null_coordinate",
        '[{"y": 2}]': "null_coordinate",
        '[{"x": 1e25, "y": 2}]': "out_of_range",
        '[{"x": 9999.99996, "y": 2}]': "out_of_range",
        '[{"x": 1, "y": 2}] junk': "unreadable",
        '[{"x": 1, "y": 2}][': "unreadable",
        '[{"x": 1, "y": 2}]}x': "unreadable",
        '[{"x": 1, "y": 2}],"z":1': "unreadable",
        '[null, {"x": 1, "y": 2}]': "unreadable",
        '{"x": 1, "y": 2}': "unreadable",
        "": "unreadable",
        "[]": "empty",
    }
    docs = spark.createDataFrame([(b, b) for b in bodies] + [("none", None)], "path string, body string")
    got = {r.path: r for r in check_documents(docs).collect()}
    assert {k: r.reason for k, r in got.items()} == bodies | {"none": "unreadable"}
    assert got['[{"x": 1, "y": 2.00005}]'].pts[0].y == Decimal("2.0001")


def test_numbered_points_have_no_gaps(spark):
    # made-up bodies
    docs = spark.createDataFrame([("a", '[null, {"x": 1, "y": 2}]'), ("b", "[]"), ("c", "[{}] x")],
                                 "path string, body string")
    rows = number_points(parse_documents(docs)).collect()
    assert sorted((r.path, r.pos, r.x, r.y) for r in rows if r.pos == 2) == [("a", 2, 1, 2)]
    assert [(r.x, r.y) for r in rows if r.pos == 1] == [(None, None)]


def test_one_bad_value_rejects_one_stroke(spark):
    # made-up strokes: valid, out of range only after rounding, without a coordinate, not a number
    rows = [(1, 1, 1.0, 2.0), (1, 2, 3.0, 4.0), (2, 1, 9999.99996, 0.0), (3, 1, None, 0.0),
            (4, 1, float("nan"), 0.0), (5, 1, float("inf"), 0.0)]
    valid, rejected = validate_points(spark.createDataFrame(rows, "stroke_id long, pos int, x double, y double"))
    assert sorted((r.stroke_id, r.pos) for r in valid.collect()) == [(1, 1), (1, 2)]
    assert {r.stroke_id: r.reason for r in rejected.collect()} == {
        2: "out_of_range", 3: "null_coordinate", 4: "null_coordinate", 5: "out_of_range"}


def test_empty_point_table_round_trip(spark, tmp_path):
    none = spark.createDataFrame([], "stroke_id long, pos int, x double, y double")
    back = sinks.write_points(none, str(tmp_path / "points"))
    assert back.columns == ["stroke_id", "pos", "x", "y"] and back.count() == 0


def test_candidate_csv_keeps_white_space(spark, tmp_path):
    # made-up candidates
    rows = [(1, " a"), (2, "a "), (3, " "), (4, "\n"), (5, 'a"\nb'), (6, "\t"), (7, "\\")]
    back = sinks.write_candidates_csv(spark.createDataFrame(rows, "stroke_id long, char string"), str(tmp_path / "csv"))
    assert sorted(tuple(r) for r in back.collect()) == rows
