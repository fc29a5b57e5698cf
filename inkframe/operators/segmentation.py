"""Cutting pointer logs into strokes, without one task per device.

The natural formulation -- a window over each device's log in time order -- puts
a whole device in one task, and one shared kiosk can hold a tenth of all rows.
Instead each device's log is cut into time chunks ``(device, bucket)`` and read once:

1. within its chunk, an event knows how many ups came before it and whether the
   last down or up left the pen down; only moves before the first of these depend
   on earlier chunks;
2. each chunk is packed into pieces, the points between two ups, and stored;
3. a chunk sums up to its number of ups and the pen's state at its end.  These
   summaries combine over a device's earlier chunks, one small row for each chunk;
4. pieces of the same stroke, mostly one, are put together.

A chunk is bounded by how many events one device can physically produce in
one bucket width, so no task grows with the device's total history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkframe.session import store

# Width of a time chunk of one device's log, in microseconds (one hour).
DEFAULT_BUCKET_US = 3_600_000_000
EVENT_KINDS = ("down", "move", "up")


@dataclass(frozen=True)
class Running:
    """A running aggregate: ``op`` is 'sum' or 'max', over rows before (and at) each row."""
    name: str
    expr: Column
    op: str
    inclusive: bool


def _agg(op: str, c: Column) -> Column:
    return F.sum(c) if op == "sum" else F.max(c)


def _combine(op: str, before: Column, inside: Column) -> Column:
    if op == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))
    return F.greatest(before, inside)


def chunked_running(df: DataFrame, part: list[str], bucket: str, order: list[Column],
                    specs: list[Running]) -> DataFrame:
    """Add running sums/maxima per ``part`` in ``order``, chunked by ``bucket``.

    ``bucket`` must be non-decreasing in ``order`` within a partition.
    """
    staged = df.select("*", *[s.expr.alias(f"_v_{s.name}") for s in specs])
    summary = staged.groupBy(*part, bucket).agg(
        *[_agg(s.op, F.col(f"_v_{s.name}")).alias(f"_c_{s.name}") for s in specs])
    before_w = Window.partitionBy(*part).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.select(*part, bucket, *[
        _agg(s.op, F.col(f"_c_{s.name}")).over(before_w).alias(f"_p_{s.name}") for s in specs])
    joined = staged.join(summary, [*part, bucket])
    out = joined
    for s in specs:
        frame = Window.partitionBy(*part, bucket).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, 0 if s.inclusive else -1)
        inside = _agg(s.op, F.col(f"_v_{s.name}")).over(frame)
        out = out.withColumn(s.name, _combine(s.op, F.col(f"_p_{s.name}"), inside))
    return out.drop(*[f"_v_{s.name}" for s in specs], *[f"_p_{s.name}" for s in specs])


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``(device_id, seq)`` with ``copies``, the times it was delivered.

    Copies are identical, so any one of them stands for the event; the
    aggregation combines copies map-side before the shuffle.
    """
    cols = [c for c in events.columns if c not in ("device_id", "seq")]
    return events.groupBy("device_id", "seq").agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).cast("int").alias("copies"))


def bucket_column(ts: Column, width_us: int = DEFAULT_BUCKET_US) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("long")


def stroke_pieces(events: DataFrame, width_us: int = DEFAULT_BUCKET_US, extra: tuple[str, ...] = ()) -> DataFrame:
    """The points between two ups of each time chunk, one row each, counted from 0 by ``piece``.

    ``sure`` holds the downs and the moves after them, ``unsure`` the moves before the
    chunk's first down or up, which count only if the pen was down before.  ``closed``
    says whether an up ended the piece, and ``pen`` whether it left the pen down, null
    when the piece doesn't tell.  Points are ``struct(ts, seq, x, y, *extra)`` in order.
    Copies of an event count once; all events of a chunk meet in one shuffle.
    """
    in_order = Window.partitionBy("device_id", "bucket").orderBy("ts", "seq")
    is_up = F.col("kind") == "up"
    turn = F.when(is_up | (F.col("kind") == "down"), F.col("kind"))
    point = F.struct("ts", "seq", "x", "y", *extra)
    fresh = (events.where(F.col("kind").isin(*EVENT_KINDS)).select("device_id", "seq", "ts", "kind", "x", "y", *extra)
             .withColumn("bucket", bucket_column(F.col("ts"), width_us))
             .withColumn("copy", F.lag("seq").over(in_order).eqNullSafe(F.col("seq"))).where(~F.col("copy")))
    placed = fresh.select(
        "device_id", "bucket", is_up.alias("up"), point.alias("point"), F.last(turn, ignorenulls=True).over(in_order).alias("turn"),
        F.coalesce(F.sum(is_up.cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("piece"))
    return placed.groupBy("device_id", "bucket", "piece").agg(
        F.sort_array(F.collect_list(F.when(F.col("turn") == "down", F.col("point")))).alias("sure"),
        F.sort_array(F.collect_list(F.when(F.col("turn").isNull(), F.col("point")))).alias("unsure"),
        F.max("up").alias("closed")
    ).withColumn("pen", F.when(F.col("closed"), False).when(F.size("sure") > 0, True).when(F.col("piece") > 0, False))


def cut_strokes(events: DataFrame, width_us: int = DEFAULT_BUCKET_US, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per up of each device, and one for what follows its last up: ``(device_id, g, closed, pts)``.

    ``g`` counts the ups before; ``closed`` is false without an up at the end, and only
    closed rows with points are strokes.  ``pts`` are the points in drawing order, none
    for an up that closes nothing.
    """
    pieces = store(stroke_pieces(events, width_us, extra), "stroke-pieces")
    earlier = Window.partitionBy("device_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    chunks = pieces.groupBy("device_id", "bucket").agg(
        F.count_if("closed").alias("ups"), F.max(F.struct("piece", "pen")).alias("last")).select(
        "device_id", "bucket", F.coalesce(F.sum("ups").over(earlier), F.lit(0)).alias("ups_before"),
        F.coalesce(F.last("last.pen", ignorenulls=True).over(earlier), F.lit(False)).alias("pen_down"))
    pts = F.when(F.col("pen_down") & (F.size("unsure") > 0), F.concat("unsure", "sure")).otherwise(F.col("sure"))
    return pieces.join(chunks, ["device_id", "bucket"]).groupBy("device_id", (F.col("ups_before") + F.col("piece")).alias("g")).agg(
        F.max("closed").alias("closed"), F.sort_array(F.collect_list(F.struct("bucket", pts.alias("pts")))).alias("parts")) \
        .select("device_id", "g", "closed", F.flatten("parts.pts").alias("pts"))


def neighbours(pts: Column, combine) -> Column:
    """``combine(point, next point)`` for each pair of points in a row."""
    pairs = F.greatest(F.size(pts) - 1, F.lit(0))
    return F.zip_with(F.slice(pts, 1, pairs), F.slice(pts, 2, pairs), combine)


def distance(a: Column, b: Column) -> Column:
    return F.sqrt(F.pow(b["x"] - a["x"], 2) + F.pow(b["y"] - a["y"], 2))
