"""Edge cases of the operators on small strokes built in the test.

All points, events and paths here are made up for the tests.
"""

from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inkframe.functions.geometry import grid_cell, label_from_path, quantize_xy, register_sql
from inkframe.operators import directions as D
from inkframe.plans import events as E
from inkframe.operators.points import check_strokes, pack_points, unpack, validation_report
from inkframe.operators.rules import default_rules, match_prefix, normalize_rules
from inkframe.operators.scans import smoothed_array, thin_with_arrow, thinned_array
from inkframe.plans import recognition as R

PT = "stroke_id long, pos int, x double, y double"


def points(spark, coords, sid=1):
    return spark.createDataFrame([(sid, i + 1, float(x), float(y)) for i, (x, y) in enumerate(coords)], PT)


def packed(spark, coords, sid=1):
    return pack_points(points(spark, coords, sid))


def xs(rows):
    return [float(r["x"]) for r in rows]


def test_smoothing_rounds_every_step(spark):
    df = packed(spark, [(v, 0) for v in [0, 1, 1, 1, 1, 1, 1, 1]])
    out = unpack(df.select("stroke_id", smoothed_array(F.col("pts")).alias("pts"))).orderBy("pos").collect()
    assert xs(out) == [0, 0.2, 0.36, 0.488, 0.5904, 0.6723, 0.7378, 0.7902]


def test_smoothing_negative_ties_round_away_from_zero(spark):
    # alpha 0.5 on odd sums creates exact ties; -0.00005 must round to -0.0001.
    df = packed(spark, [(0, 0), (-0.0001, 0), (0.0001, 0)])
    out = unpack(df.select("stroke_id", smoothed_array(F.col("pts"), "0.5").alias("pts"))) \
        .orderBy("pos").collect()
    assert xs(out) == [0.0, -0.0001, 0.0]


def test_alpha_zero_is_identity(spark):
    coords = [(1.5, 2), (3.25, -4), (7, 7)]
    df = packed(spark, coords)
    out = unpack(df.select("stroke_id", smoothed_array(F.col("pts"), 0).alias("pts"))).orderBy("pos")
    assert [(float(r.x), float(r.y)) for r in out.collect()] == [(1.5, 2.0), (3.25, -4.0), (7.0, 7.0)]


@pytest.mark.parametrize("metric,kept", [("euclid", [1, 3, 5]), ("square", [1, 2, 4, 6])])
def test_thinning(spark, metric, kept):
    df = packed(spark, [(v, 0) for v in [0, 2, 3, 5, 6, 7]])
    out = unpack(df.select("stroke_id", thinned_array(F.col("pts"), 0, 2, metric).alias("pts")))
    assert sorted(r.pos for r in out.collect()) == kept


def test_thinning_is_idempotent(spark):
    df = packed(spark, [(i * 0.7, (i % 5) * 1.3) for i in range(60)])
    once = df.select("stroke_id", thinned_array(F.col("pts")).alias("pts"))
    twice = once.select("stroke_id", thinned_array(F.col("pts"), 0).alias("pts"))
    assert once.collect() == twice.collect()


def test_long_stroke_blocked_scan_matches_plain_fold(spark):
    coords = [((i * 37) % 101, (i * 53) % 89) for i in range(700)]
    df = packed(spark, coords)
    got = df.select(smoothed_array(F.col("pts")).alias("s")).first()["s"]
    sx = Decimal(coords[0][0])
    expected = [sx]
    for x, _ in coords[1:]:
        sx = (Decimal("0.8") * sx + Decimal("0.2") * Decimal(x)).quantize(Decimal("0.0001"), "ROUND_HALF_UP")
        expected.append(sx)
    assert [p["x"] for p in got] == expected


def test_directions_and_changes(spark):
    kept = packed(spark, [(0, 0), (3, 3), (0, 6)]).withColumnRenamed("pts", "kept")
    rows = D.cardinal_direction_rows(kept).orderBy("pos").collect()
    assert [r.direction for r in rows] == [None, "right", "left"]
    kept2 = packed(spark, [(0, 0), (1, 0), (2, 0), (2, 1), (3, 1)]).withColumnRenamed("pts", "kept")
    assert D.direction_sequences(kept2).first().dirs == ["right", "up", "right"]


def test_single_point_has_no_sequence(spark):
    kept = packed(spark, [(5, 5)]).withColumnRenamed("pts", "kept")
    assert D.direction_sequences(kept).count() == 0


@pytest.mark.parametrize("mode,expected", [("round", [None, 0, 1, 0, 16]),
                                           ("floor", [None, 0, 0, 0, 15])])
def test_sectors(spark, mode, expected):
    kept = packed(spark, [(0, 0), (10, 0), (20, 1), (30, 0), (40, -3)]).withColumnRenamed("pts", "kept")
    rows = D.sector_rows(kept, mode).orderBy("pos").collect()
    assert [r.sector for r in rows] == expected


def test_corner_of_a_right_angle_flags_two_rows(spark):
    kept = packed(spark, [(0, 9), (0, 6), (0, 3), (0, 0), (3, 0), (6, 0), (9, 0)]) \
        .withColumnRenamed("pts", "kept")
    assert sorted(r.pos for r in D.corner_rows(kept).collect()) == [4, 5]


def test_matching_returns_every_rule(spark):
    seqs = spark.createDataFrame([(1, ["down", "right"]), (2, ["up", "down"])],
                                 "stroke_id long, dirs array<string>")
    got = sorted((r.stroke_id, r.char) for r in match_prefix(seqs, default_rules(spark)).collect())
    assert got == [(1, "I"), (1, "L")]


def test_rule_normalization(spark):
    rules = spark.createDataFrame(
        [("K", [" Down", "UP "]), ("x", []), ("y", ["up", "sideways"]), ("K", ["down", "up"])],
        "char string, prefix array<string>")
    got = [(r.char, r.prefix) for r in normalize_rules(rules).collect()]
    assert got == [("K", ["down", "up"])]


def test_grid_cells(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 8.0), (8.0, 0.0), (8.0, 8.0)], "px double, py double")
    cell = grid_cell(F.col("px"), F.col("py"), F.lit(0.0), F.lit(0.0), F.lit(8.0), F.lit(8.0))
    assert [r.c for r in df.select(cell.alias("c")).collect()] == [0, 3, 12, 15]
    zero_w = grid_cell(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(8.0))
    assert spark.range(1).select(zero_w.alias("c")).first().c == 12


def test_sql_grid_cell_matches_column_function(spark):
    register_sql(spark)
    assert spark.sql("SELECT grid_cell(8, 0, 0, 0, 8, 8) AS c").first().c == 12
    assert spark.sql("SELECT grid_cell(0, 0, 0, 0, 0, 8) AS c").first().c == 12


def test_quantize(spark):
    df = spark.createDataFrame([(0.0, 0.0), (252.9, 100.0), (500.0, 350.0)], "x double, y double")
    qx, qy = quantize_xy(F.col("x"), F.col("y"), F.lit(500))
    assert [(r.qx, r.qy) for r in df.select(qx.alias("qx"), qy.alias("qy")).collect()] == \
        [(0, 140), (100, 100), (199, 0)]


def test_label_from_path(spark):
    df = spark.createDataFrame([("a_b/Z_problem.json",), ("2.json",), ("k_12.json",), ("M000123.json",)],
                               "path string")
    assert [r.l for r in df.select(label_from_path(F.col("path")).alias("l")).collect()] == \
        ["Z", "2", "k", "M000123"]


def test_validation_reasons(spark):
    rows = [(1, 1, 0.0, 0.0), (1, 2, 1.0, 1.0), (1, 2, 1.0, 1.0),      # exact duplicate is fine
            (2, 1, 0.0, 0.0), (2, 1, 5.0, 0.0),                        # repeated pos
            (3, 1, 0.0, 0.0), (3, 3, 1.0, 1.0),                        # gap
            (4, 1, 0.0, None),                                         # null coordinate
            (5, 1, 10000.0, 0.0),                                      # out of range
            (6, 1, 3.0, 4.0)]                                          # one point is valid
    df = spark.createDataFrame(rows, PT)
    got = {r.stroke_id: (r.valid, r.reason, r.n_points) for r in validation_report(df).collect()}
    assert got == {1: (True, None, 2), 2: (False, "repeated_pos", 2), 3: (False, "pos_gap", 2),
                   4: (False, "null_coordinate", 1), 5: (False, "out_of_range", 1), 6: (True, None, 1)}


def test_strokes_do_not_affect_each_other(spark):
    a = [(i, (i * 7) % 13) for i in range(40)]
    b = [(i * 2, -i) for i in range(30)]
    both = points(spark, a, 1).unionByName(points(spark, b, 2))
    alone = check_strokes(points(spark, a, 1)).select(thinned_array(F.col("pts")).alias("k")).first().k
    mixed = check_strokes(both).where("stroke_id = 1").select(thinned_array(F.col("pts")).alias("k")).first().k
    assert alone == mixed


EV = "device_id long, seq long, ts timestamp, kind string, x double, y double"


def events(spark, kinds, device=7):
    import datetime as dt
    base = dt.datetime(2026, 1, 5, 12, 0, 0)
    return spark.createDataFrame(
        [(device, i + 1, base + dt.timedelta(seconds=i), k, float(i), float(i)) for i, k in enumerate(kinds)], EV)


def test_segmentation_state_machine(spark):
    ev = events(spark, ["move", "down", "move", "down", "move", "up", "up", "down"])
    pts = E.segment_events(ev).orderBy("pos").collect()
    assert [(r.start_seq, r.pos) for r in pts] == [(2, 1), (2, 2), (2, 3), (2, 4)]


def test_segmentation_across_time_chunks_and_copies(spark):
    import datetime as dt
    base = dt.datetime(2026, 1, 5, 0, 0, 0)
    kinds = ["down"] + ["move"] * 6 + ["up"]
    rows = [(9, i + 1, base + dt.timedelta(minutes=25 * i), k, 1.0, 2.0) for i, k in enumerate(kinds)]
    ev = spark.createDataFrame(rows + rows[2:4], EV)   # two re-delivered copies
    pts = E.segment_events(ev).collect()
    assert sorted(r.pos for r in pts) == list(range(1, 8))
    assert {r.start_seq for r in pts} == {1}


def test_recognize_end_to_end_vertical_stroke(spark):
    pts = points(spark, [(5, 100 - 3 * i) for i in range(20)])
    cands = R.candidates(check_strokes(pts).select("stroke_id", "pts"), default_rules(spark))
    assert [r.char for r in cands.collect()] == ["I"]


@pytest.mark.parametrize("alpha,tau,metric", [("0.8", 2, "euclid"), ("0.5", 3, "square"), ("0", 1, "euclid")])
def test_arrow_kernel_equals_jvm_fold(spark, alpha, tau, metric):
    from inkframe.operators.scans import thin_with_arrow
    coords = [((i * 37) % 101 - 50.25, (i * 53) % 89 - 0.5) for i in range(300)]
    df = packed(spark, coords).unionByName(packed(spark, [(1, 1)], sid=2))
    jvm = {r.stroke_id: r.k for r in df.select("stroke_id", thinned_array(F.col("pts"), alpha, tau, metric)
                                               .alias("k")).collect()}
    arrow = {r.stroke_id: r.kept for r in thin_with_arrow(df, alpha, tau, metric).collect()}
    assert jvm == arrow


def test_long_strokes_reach_python_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    point = F.struct(F.lit(1).alias("pos"), F.lit("1.5").cast("decimal(8,4)").alias("x"), F.lit("2.5").cast("decimal(8,4)").alias("y"))
    strokes = spark.range(0, 400, 1, 1).select(F.col("id").alias("stroke_id"), F.array_repeat(point, 5_000).alias("pts"))

    def points_of(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch.column("pts").flatten())])], ["n"])

    sizes = [r.n for r in thin_with_arrow(strokes).select("pts").mapInArrow(points_of, "n long").collect()]
    assert sum(sizes) == 2_000_000 and max(sizes) < 500_000
