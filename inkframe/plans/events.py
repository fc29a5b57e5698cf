"""Jobs over the raw pointer log: deduplication, segmentation, capture, recognition.

The log is the largest table and arrives dirty (re-deliveries, late devices,
lost pen-ups, one very busy shared device).  Everything here is built from
per-event aggregations and the chunked prefix scans of
:mod:`inkframe.operators.segmentation`, so no device is ever processed as one
window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.functions.geometry import COORD_TYPE, quantize_xy
from inkframe.operators import segmentation as S
from inkframe.operators.features import classify, feature_table
from inkframe.plans import recognition as R
from inkframe.session import scratch_path, store
from inkframe.sources.tables import read_table

HOUR_S = 3600
# Timestamps in written JSON keep microseconds and the UTC offset.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
SESSION_GAP_S = 300
CHARACTER_GAP_S = 1


def pen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pen_events")


def dedupe_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per device event with its delivery count; writes the clean log."""
    out = out_dir or scratch_path(spark, "clean-events")
    S.dedupe_events(pen_events(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("device_id", "seq", "ts", "kind", "x", "y",
                                          "pointer", "received_at", "copies")


def quantize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located event mapped to the 200-step capture grid (y up)."""
    dev = read_table(spark, data_dir, "devices").where(F.col("client_width").isNotNull()) \
        .select("device_id", "client_width")
    ev = pen_events(spark, data_dir).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    qx, qy = quantize_xy(F.col("x"), F.col("y"), F.col("client_width"))
    return ev.join(dev, "device_id").select("device_id", "seq", "kind", qx.alias("qx"), qy.alias("qy"))


def completed(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Packed strokes that an up closed: ``(device_id, start_seq, pts)``, points in drawing order."""
    return S.cut_strokes(events, extra=extra).where(F.col("closed") & (F.size("pts") > 0)).select(
        "device_id", F.col("pts")[0].seq.alias("start_seq"), "pts")


def segment_events(events: DataFrame) -> DataFrame:
    return completed(events).select("device_id", "start_seq", F.posexplode("pts").alias("pos", "p")).select(
        "device_id", "start_seq", (F.col("pos") + 1).alias("pos"), "p.ts", "p.x", "p.y")


def segment_strokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of every completed stroke: ``(device_id, start_seq, pos, ts, x, y)``."""
    return segment_events(pen_events(spark, data_dir))


def closed_strokes(events: DataFrame) -> DataFrame:
    """One row per completed stroke with its first/last point times and size."""
    return completed(events).select(
        "device_id", "start_seq", F.col("pts")[0].ts.alias("first_ts"),
        F.element_at("pts", -1).ts.alias("last_ts"), F.size("pts").cast("long").alias("n_points"))


def capture_events(events: DataFrame, devices: DataFrame, keep_end: bool = False) -> DataFrame:
    """Quantized point arrays of completed strokes, as the capture app emits them; with ``last_ts`` if asked for."""
    dev = devices.where(F.col("client_width").isNotNull()).select("device_id", "client_width")

    def quantized(p: Column) -> Column:
        qx, qy = quantize_xy(p["x"], p["y"], F.col("client_width"))
        return F.struct(qx.alias("x"), qy.alias("y"))

    return completed(events).join(dev, "device_id").select(
        "device_id", "start_seq", F.col("pts")[0].ts.alias("started_at"),
        F.size("pts").alias("n_points"), F.transform("pts", quantized).alias("points"),
        *([F.element_at("pts", -1).ts.alias("last_ts")] if keep_end else []))


def capture_strokes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Completed strokes as quantized point arrays; one JSON line each is written."""
    captured = capture_events(pen_events(spark, data_dir), read_table(spark, data_dir, "devices"))
    out = out_dir or scratch_path(spark, "captured")
    captured.write.mode("overwrite").option("timestampFormat", TS_FORMAT).json(out)
    schema = ("device_id bigint, start_seq bigint, started_at timestamp, n_points int, "
              "points array<struct<x:int,y:int>>")
    return spark.read.schema(schema).option("timestampFormat", TS_FORMAT).json(out)


def captured_as_points(captured: DataFrame, *key: str) -> DataFrame:
    """Captured strokes as packed recognition input keyed by a struct, ``(device_id, start_seq)`` by default."""
    pts = F.transform("points", lambda p, i: F.struct(
        (i + 1).cast("int").alias("pos"), p["x"].cast(COORD_TYPE).alias("x"),
        p["y"].cast(COORD_TYPE).alias("y")))
    return captured.select(F.struct(*(key or ("device_id", "start_seq"))).alias("_sk"), pts.alias("pts"))


def recognize_captured(captured: DataFrame, rules: DataFrame) -> DataFrame:
    cands = R.candidates(captured_as_points(captured), rules, key="_sk")
    return cands.select("_sk.device_id", "_sk.start_seq", "char")


def recognize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of every completed stroke of the pointer log under char_rules."""
    captured = capture_events(pen_events(spark, data_dir), read_table(spark, data_dir, "devices"))
    return recognize_captured(captured, R.rules_table(spark, data_dir))


UNREAD = "\N{REPLACEMENT CHARACTER}"


def transcripts(captured: DataFrame, rules: DataFrame) -> DataFrame:
    """What captured strokes say, by device and UTC day of their start: ``(device_id, day, text, strokes, unread)``.

    Each stroke is read as the one character that its direction prefix and features fit best;
    one that fits none, or lacks a coordinate, stands as U+FFFD.
    """
    unclear = F.exists("points", lambda p: p["x"].isNull() | p["y"].isNull())
    packed = captured_as_points(captured.select("device_id", "start_seq", "started_at", "points", unclear.alias("unclear")),
                                "device_id", "start_seq", "started_at", "unclear")
    read = classify(feature_table(R.analyze(packed), key="_sk"), rules, key="_sk")
    char = F.when(~F.col("_sk.unclear"), F.col("char"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("_sk.started_at") / F.lit(86_400_000_000)).cast("int"))
    return read.groupBy("_sk.device_id", day.alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("_sk.started_at", "_sk.start_seq", F.coalesce(char, F.lit(UNREAD)).alias("char"))))
        .alias("chars"), F.count(F.lit(1)).alias("strokes"), F.count_if(char.isNull()).alias("unread")) \
        .select("device_id", "day", F.array_join("chars.char", "").alias("text"), "strokes", "unread")


def daily_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pointer log as text: what was written on each device each day."""
    captured = capture_events(pen_events(spark, data_dir), read_table(spark, data_dir, "devices"))
    return transcripts(captured, read_table(spark, data_dir, "char_rules"))


def open_strokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, the points collected after its last up that no up closed."""
    return S.cut_strokes(pen_events(spark, data_dir)).where(~F.col("closed") & (F.size("pts") > 0)).select(
        "device_id", F.col("pts")[0].seq.alias("start_seq"), F.size("pts").cast("long").alias("n_points"),
        F.element_at("pts", -1).ts.alias("last_ts"))


def stray_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: its ups, and those that closed no collected point."""
    return S.cut_strokes(pen_events(spark, data_dir)).where("closed").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("ups"), F.count_if(F.size("pts") == 0).alias("stray"))


def _seconds(a: Column, b: Column) -> Column:
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)


def device_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC day of a stroke's start: strokes, points, drawing seconds."""
    st = closed_strokes(pen_events(spark, data_dir))
    day = F.date_from_unix_date(F.floor(F.unix_micros("first_ts") / F.lit(86_400_000_000)).cast("int"))
    return st.groupBy("device_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("strokes"), F.sum("n_points").alias("points"),
        F.sum(_seconds(F.col("last_ts"), F.col("first_ts"))).alias("draw_seconds"))


def stroke_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, ink length and mean sampling interval of each completed stroke."""
    st = completed(pen_events(spark, data_dir))
    duration = _seconds(F.element_at("pts", -1).ts, F.col("pts")[0].ts) * 1000.0
    # A pair with a missing coordinate adds no length.
    lengths = S.neighbours(F.col("pts"), lambda a, b: F.coalesce(S.distance(a, b), F.lit(0.0)))
    return st.select("device_id", "start_seq", F.size("pts").cast("long").alias("n_points"), duration.alias("duration_ms"),
                     F.aggregate(lengths, F.lit(0.0), lambda total, length: total + length).alias("path_px"),
                     F.when(F.size("pts") > 1, duration / (F.size("pts") - 1)).alias("mean_interval_ms"))


def stroke_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeds between the points of each completed stroke, in pixels per second, with their median and maximum.

    Tells pen, touch and mouse input apart.  A pair of points with a missing coordinate or
    equal times has no speed; a stroke without any has an empty list and null for the rest.
    """
    speed = S.neighbours(F.col("pts"), lambda a, b: S.distance(a, b) / F.nullif(_seconds(b["ts"], a["ts"]), F.lit(0.0)))
    profile = completed(pen_events(spark, data_dir), extra=("pointer",)).select(
        "device_id", "start_seq", F.col("pts")[0].pointer.alias("pointer"), F.array_compact(speed).alias("speeds"))
    ranked = profile.withColumn("_ranked", F.sort_array("speeds"))
    upper = F.floor(F.size("speeds") / 2).cast("int")
    lower = F.floor((F.size("speeds") - 1) / 2).cast("int")
    return ranked.select("device_id", "start_seq", "pointer", "speeds",
                         ((F.get("_ranked", lower) + F.get("_ranked", upper)) / 2).alias("median_speed"),
                         F.array_max("speeds").alias("max_speed"))


def with_runs(strokes: DataFrame, gap_s: float, width_us: int = 86_400_000_000) -> DataFrame:
    """Strokes ``(device_id, start_seq, first_ts, last_ts, ...)`` with ``run``, the time and seq at which their run began.

    A run starts at a device's first stroke and whenever a stroke begins more than
    ``gap_s`` after the previous stroke ended.  Both the previous end and the current
    run's start are running maxima, computed with the chunked scan (day-wide chunks)
    instead of one window per device.
    """
    st = strokes.withColumn("bucket", S.bucket_column(F.col("first_ts"), width_us))
    order = [F.col("first_ts"), F.col("start_seq")]
    prev = S.chunked_running(st, ["device_id"], "bucket", order, [
        S.Running("prev_end", F.col("last_ts"), "max", inclusive=False)])
    starts = prev.withColumn("_start", F.col("prev_end").isNull() | (
        _seconds(F.col("first_ts"), F.col("prev_end")) > gap_s))
    return S.chunked_running(starts, ["device_id"], "bucket", order, [
        S.Running("run", F.when(F.col("_start"), F.struct("first_ts", "start_seq")), "max", inclusive=True)]) \
        .drop("bucket", "prev_end", "_start")


def sessions_of(strokes: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Drawing sessions from ``(device_id, start_seq, first_ts, last_ts, n_points)``, parted by pauses over ``gap_s``."""
    return with_runs(strokes, gap_s).groupBy("device_id", F.col("run.first_ts").alias("session_start")).agg(
        F.max("last_ts").alias("session_end"), F.count(F.lit(1)).alias("strokes"),
        F.sum("n_points").alias("points"))


def read_together(captured: DataFrame, rules: DataFrame, gap_s: float = CHARACTER_GAP_S) -> DataFrame:
    """Characters of one or more captured strokes: ``(device_id, start_seq, stroke_seqs, char)``.

    A stroke that begins at most ``gap_s`` after the one before it ended belongs to the same
    character.  The character's points are read one stroke after another, as if the pen had
    never been lifted; ``char`` is null when no rule fits or a coordinate is missing.
    """
    runs = with_runs(captured.select("device_id", "start_seq", F.col("started_at").alias("first_ts"), "last_ts", "points"), gap_s)
    parts = F.sort_array(F.collect_list(F.struct("first_ts", "start_seq", "points")))
    characters = store(runs.groupBy("device_id", "run").agg(parts.alias("parts")).select(
        "device_id", F.col("run.start_seq").alias("start_seq"), F.col("parts.start_seq").alias("stroke_seqs"),
        F.flatten("parts.points").alias("points")), "characters")
    clear = characters.where(~F.exists("points", lambda p: p["x"].isNull() | p["y"].isNull()))
    read = classify(feature_table(R.analyze(captured_as_points(clear)), key="_sk"), rules, key="_sk") \
        .select("_sk.device_id", "_sk.start_seq", "char")
    return characters.drop("points").join(read, ["device_id", "start_seq"], "left")


def recognize_multistroke(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters of the pointer log, drawn in one stroke or in several that follow each other closely."""
    captured = capture_events(pen_events(spark, data_dir), read_table(spark, data_dir, "devices"), keep_end=True)
    return read_together(captured, read_table(spark, data_dir, "char_rules"))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_of(closed_strokes(pen_events(spark, data_dir))).select(
        "device_id", "session_start", "session_end", "strokes", "points")


def delay_seconds() -> Column:
    """How long after it happened an event arrived."""
    return _seconds(F.col("received_at"), F.col("ts"))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: distinct events, those received over an hour late, largest delay."""
    ev = S.dedupe_events(pen_events(spark, data_dir).select("device_id", "seq", "ts", "received_at"))
    delay = delay_seconds()
    return ev.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(delay > HOUR_S).alias("late"),
        F.max(delay).alias("max_delay_s"))


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of stroke length per device (exact stroke count)."""
    st = closed_strokes(pen_events(spark, data_dir))
    q = F.percentile_approx("n_points", [0.5, 0.9, 0.99], 10000)
    agg = st.groupBy("device_id").agg(F.count(F.lit(1)).alias("strokes"), q.alias("_q"))
    return agg.select("device_id", "strokes", *[F.col("_q")[i].cast("double").alias(n)
                                                for i, n in enumerate(("p50", "p90", "p99"))])


def approx_heavy_devices(spark: SparkSession, data_dir: str, threshold: float = 0.0095) -> DataFrame:
    """Devices sending at least about 1% of all pointer events.

    Counts are combined map-side per device, so the result costs one small
    shuffle however skewed the log is; the share uses a scalar total.
    """
    ev = pen_events(spark, data_dir).select("device_id")
    total = ev.select(F.count(F.lit(1))).scalar()
    per = ev.groupBy("device_id").agg(F.count(F.lit(1)).alias("_n"))
    return per.select("device_id", (F.col("_n") / total).alias("est_share")) \
        .where(F.col("est_share") >= threshold)
