"""Pointer-log jobs against their DuckDB oracle statements."""

import os

import pytest
from compare import assert_same, duck_connection

from inkframe.plans import documents as Dc
from inkframe.plans import events as E
from inkframe.plans import events_sql as Q

CASES = [
    ("segment_strokes", E.segment_strokes, Q.SEGMENT_STROKES_SQL),
    ("open_strokes", E.open_strokes, Q.OPEN_STROKES_SQL),
    ("stray_ups", E.stray_ups, Q.STRAY_UPS_SQL),
    ("device_daily_activity", E.device_daily_activity, Q.DEVICE_DAILY_ACTIVITY_SQL),
    ("stroke_timing", E.stroke_timing, Q.STROKE_TIMING_SQL),
    ("device_sessions", E.device_sessions, Q.DEVICE_SESSIONS_SQL),
    ("late_events", E.late_events, Q.LATE_EVENTS_SQL),
    ("quantize_points", E.quantize_points, Q.QUANTIZE_POINTS_SQL),
    ("dedupe_events", E.dedupe_events, Q.DEDUPE_EVENTS_SQL),
    ("label_from_path", Dc.label_from_path, Q.LABEL_FROM_PATH_SQL),
    ("capture_strokes", E.capture_strokes, Q.CAPTURE_STROKES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, folder, con, name, job, sql):
    n = assert_same(job(spark, folder), con, sql, name)
    if folder.endswith("sf0.01"):
        assert n > 0
