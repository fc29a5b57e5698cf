"""Readings of the pointer log against plain Python versions."""

import datetime as dt
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from compare import _close, rows_of_spark
from plain_strokes import Corpus, Stroke, cut, quantize
from pyspark.sql import functions as F

from inkframe.functions.geometry import quantize_xy
from inkframe.operators.features import RULE_BOUNDS
from inkframe.operators.rules import default_rules
from inkframe.plans import events as E


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def corpus(data_root, request):
    return Corpus(f"{data_root}/{request.param}")


def same(got, want):
    got, want = sorted(rows_of_spark(got).elements(), key=repr), sorted(want, key=repr)
    assert want and len(got) == len(want)
    assert [pair for pair in zip(got, want) if not _close(*pair)] == []


def test_speed_profile(spark, corpus):
    want = []
    for (device, seq), points in cut(corpus.table("pen_events")).items():
        speeds = []
        for a, b in zip(points, points[1:]):
            seconds = (b["ts"] - a["ts"]).total_seconds()
            if seconds and None not in (a["x"], a["y"], b["x"], b["y"]):
                speeds.append(((b["x"] - a["x"]) ** 2 + (b["y"] - a["y"]) ** 2) ** 0.5 / seconds)
        want.append((device, seq, points[0]["pointer"], tuple(round(s, 9) for s in speeds),
                     statistics.median(speeds) if speeds else None, max(speeds, default=None)))
    same(E.stroke_speed_profile(spark, corpus.folder), want)


def captured(corpus):
    """Each stroke's time of start and quantized points; None stands for a point without a coordinate."""
    width = {d["device_id"]: d["client_width"] for d in corpus.table("devices") if d["client_width"]}
    return {key: (points[0]["ts"], [None if None in (p["x"], p["y"]) else quantize(p["x"], p["y"], width[key[0]]) for p in points])
            for key, points in cut(corpus.table("pen_events")).items() if key[0] in width}


def test_daily_transcripts(spark, corpus):
    days = defaultdict(list)
    for (device, seq), (start, points) in captured(corpus).items():
        char = None if None in points else corpus.classify(Stroke([(i, *map(Decimal, p)) for i, p in enumerate(points, 1)]))[0]
        days[device, start.date()].append((start, seq, char or "�"))
    want = [(*key, "".join(c for *_, c in sorted(chars)), len(chars), Counter(c for *_, c in chars)["�"]) for key, chars in days.items()]
    same(E.daily_transcripts(spark, corpus.folder), want)


def test_characters_of_several_strokes(spark, corpus):
    events = {key: points[-1]["ts"] for key, points in cut(corpus.table("pen_events")).items()}
    characters = []
    for (device, seq), (start, points) in sorted(captured(corpus).items(), key=lambda r: (r[0][0], r[1][0], r[0][1])):
        last = characters[-1] if characters else None
        if not last or last[0] != device or (start - events[device, last[1][-1]]).total_seconds() > 1:
            characters.append(last := (device, [], []))
        last[1].append(seq)
        last[2].extend(points)
    want = [(device, seqs[0], tuple(seqs), None if None in points else
             corpus.classify(Stroke([(i, *map(Decimal, p)) for i, p in enumerate(points, 1)]))[0]) for device, seqs, points in characters]
    same(E.recognize_multistroke(spark, corpus.folder), want)


def test_lifting_the_pen_shortly_changes_no_character(spark):
    """Made-up events: a line down and one to the right, drawn at once, with a short lift, and with a long one."""
    start, rows = dt.datetime(2026, 1, 5, 12), []
    for device, lift in enumerate([None, 0.9, 1.1]):
        at = start
        for i in range(40):
            if i == 20 and lift:
                rows.append((device, 100 + i, at, "up", None, None))
                at += dt.timedelta(seconds=lift - 0.01)
            at += dt.timedelta(seconds=0.01)
            x, y = (50.0, 50.0 + 5 * i) if i < 20 else (50.0 + 5 * (i - 19), 145.0)
            rows.append((device, i, at, "down" if not i or i == 20 and lift else "move", x, y))
        rows.append((device, 200, at, "up", None, None))
    events = spark.createDataFrame(rows, "device_id long, seq long, ts timestamp, kind string, x double, y double")
    devices = spark.createDataFrame([(k, 500) for k in range(3)], "device_id long, client_width int")
    rules = spark.createDataFrame([(1, "L", ["down", "right"]), (2, "I", ["down"]), (3, "-", ["right"])], "rule_id long, char string, prefix array<string>")
    bounds = [c for low, high, _ in RULE_BOUNDS for c in (low, high)]
    rules = rules.select("*", *[F.lit(None).cast("double").alias(c) for c in [*bounds, "corner_cell"]])
    found = E.read_together(E.capture_events(events, devices, keep_end=True), rules).collect()
    assert sorted(map(tuple, found)) == [(0, 0, [0], "L"), (1, 0, [0, 20], "L"), (2, 0, [0], "I"), (2, 20, [20], "-")]


def test_strokes_without_a_coordinate_are_unread(spark):
    """Made-up strokes: a vertical line, the same with a missing coordinate, and a dot."""
    line = [(5, 100 - 3 * i) for i in range(20)]
    rows = [(1, 10, line), (1, 20, [*line[:5], (5, None), *line[5:]]), (1, 30, [(3, 3)])]
    table = spark.createDataFrame(rows, "device_id long, start_seq long, points array<struct<x:int,y:int>>") \
        .withColumn("started_at", F.timestamp_seconds("start_seq"))
    assert [tuple(r) for r in E.recognize_captured(table, default_rules(spark)).collect()] == [(1, 10, "I")]


def test_point_on_the_border_of_two_steps(spark):
    """Worked in double, as browsers do, 0.7 * 412 - 206 lies just below the 40th step."""
    x, y = quantize_xy(F.lit(206.9), F.lit(206.0), F.lit(412))
    assert tuple(spark.range(1).select(x, y).first()) == quantize(206.9, 206.0, 412) == (100, 39)
