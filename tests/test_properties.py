"""Property tests: the scan kernels against a plain decimal loop, and
invariance of recognition under row order and partitioning.

All strokes here are generated for the tests.
"""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkframe.operators.points import pack_points
from inkframe.operators.rules import default_rules
from inkframe.operators.scans import thin_with_arrow, thinned_array
from inkframe.plans import recognition as R

Q4 = Decimal("0.0001")
coord = st.integers(min_value=-99999, max_value=99999).map(lambda v: Decimal(v) / 10000)
strokes = st.lists(st.tuples(coord, coord), min_size=1, max_size=60)


def decimal_thin(points, alpha, tau):
    """Smoothing rounded at every step, then thinning against the last kept point."""
    a = Decimal(alpha)
    sx, sy = points[0]
    kx, ky = sx, sy
    kept = [(1, sx, sy)]
    for i, (x, y) in enumerate(points[1:], start=2):
        sx = (a * sx + (1 - a) * x).quantize(Q4, ROUND_HALF_UP)
        sy = (a * sy + (1 - a) * y).quantize(Q4, ROUND_HALF_UP)
        dx, dy = float(sx - kx), float(sy - ky)
        if (dx * dx + dy * dy) ** 0.5 > tau:
            kx, ky = sx, sy
            kept.append((i, sx, sy))
    return kept


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(strokes, min_size=1, max_size=5), st.sampled_from(["0.8", "0.5", "0.3"]),
       st.sampled_from([1, 2, 3]))
def test_kernels_equal_decimal_loop(spark, batch, alpha, tau):
    rows = [(sid, i + 1, float(x), float(y)) for sid, pts in enumerate(batch) for i, (x, y) in enumerate(pts)]
    packed = pack_points(spark.createDataFrame(rows, "stroke_id long, pos int, x double, y double"))
    want = {sid: decimal_thin(pts, alpha, tau) for sid, pts in enumerate(batch)}
    arrow = {r.stroke_id: [(p.pos, p.x, p.y) for p in r.kept]
             for r in thin_with_arrow(packed, alpha, tau).collect()}
    jvm = {r.stroke_id: [(p.pos, p.x, p.y) for p in r.k]
           for r in packed.select("stroke_id", thinned_array(F.col("pts"), alpha, tau).alias("k")).collect()}
    assert arrow == want
    assert jvm == want


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_recognition_ignores_row_order_and_partitioning(spark, sf001, partitions):
    from inkframe.operators.points import check_strokes
    from inkframe.sources.tables import read_table
    pts = read_table(spark, sf001, "stroke_points").select("stroke_id", "pos", "x", "y")
    shuffled = pts.orderBy(F.rand(partitions)).repartition(partitions)
    base = R.candidates(check_strokes(pts).where("valid").select("stroke_id", "pts"), default_rules(spark))
    moved = R.candidates(check_strokes(shuffled).where("valid").select("stroke_id", "pts"),
                         default_rules(spark))
    assert sorted(base.collect()) == sorted(moved.collect())
