"""Physical-plan shape of the main jobs."""

import re

from inkframe.operators import segmentation as S
from inkframe.plans import events as E
from inkframe.plans import recognition as R


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recognition_shuffles_points_once(spark, sf001):
    df = R.recognize_points(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    point_exchanges = re.findall(r"Exchange hashpartitioning\(stroke_id#\d+L?, \d+\)", text)
    assert len(point_exchanges) <= 2  # the packing shuffle (and the small candidate distinct)
    assert "SortMergeJoin" not in text
    assert text.count("Scan parquet") >= 1


def test_point_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(R.valid_strokes(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(set(s.split(",")) <= {"stroke_id:bigint", "pos:int", "x:double", "y:double"}
                           for s in schemas)


def test_segmentation_windows_are_chunked(spark, sf001):
    text = plan_text(S.stroke_pieces(E.pen_events(spark, sf001)))
    specs = re.findall(r"windowspecdefinition\(([^)]*)", text)
    # event rows are only ever ordered inside a (device, bucket) chunk, and shuffled once to get there
    assert specs and all(re.match(r"device_id#\d+L, bucket#\d+L, ts#", s) for s in specs)
    assert re.findall(r"Exchange (\w+)\(([^)]*)", text.split("Initial Plan")[-1]) and text.count("Exchange hashpartitioning") == 1
    # per-device windows run over chunk summaries, ordered by bucket, and nothing is joined on the device alone
    whole = plan_text(S.cut_strokes(E.pen_events(spark, sf001)))
    specs = re.findall(r"windowspecdefinition\(([^)]*)", whole)
    assert specs and all(re.match(r"device_id#\d+L, bucket#\d+L ASC", s) for s in specs)
    assert "kind" not in whole and not re.search(r"Join \[device_id#\d+L\], ", whole)


def test_no_python_row_udfs(spark, sf001):
    for df in (R.recognize_points(spark, sf001), E.segment_strokes(spark, sf001)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
