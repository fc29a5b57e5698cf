"""Oracle SQL (DuckDB dialect) for the pointer-log jobs, used by the tests.

These state the segmentation the direct way -- one window over each device's
whole log -- which is simple but puts a device in one task; the Spark jobs
compute the same rows with chunked prefix scans.
"""

# Deduplicated events with their stroke bookkeeping, per device in (ts, seq) order.
MARKED_SQL = """
WITH ev AS (
    SELECT DISTINCT device_id, seq, ts, kind, x, y FROM pen_events
    WHERE kind IN ('down', 'move', 'up')),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS rn FROM ev),
running AS (
    SELECT *,
           coalesce(sum(CASE WHEN kind = 'up' THEN 1 ELSE 0 END) OVER (
               PARTITION BY device_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS g,
           max(CASE WHEN kind = 'down' THEN rn END) OVER (
               PARTITION BY device_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_down,
           max(CASE WHEN kind = 'up' THEN rn END) OVER (
               PARTITION BY device_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_up,
           sum(CASE WHEN kind = 'up' THEN 1 ELSE 0 END) OVER (PARTITION BY device_id) AS total_ups
    FROM ordered),
points AS (
    SELECT * FROM running
    WHERE kind IN ('down', 'move') AND last_down IS NOT NULL AND (prev_up IS NULL OR last_down > prev_up)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, g ORDER BY rn) AS pos,
           first_value(seq) OVER (PARTITION BY device_id, g ORDER BY rn) AS start_seq,
           count(*) OVER (PARTITION BY device_id, g) AS n_points
    FROM points),
strokes AS (
    SELECT device_id, g, start_seq, any_value(total_ups) AS total_ups, count(*) AS n_points,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM numbered GROUP BY device_id, g, start_seq)
"""

SEGMENT_STROKES_SQL = MARKED_SQL + """
SELECT device_id, start_seq, CAST(pos AS INTEGER) AS pos, ts, x, y FROM numbered WHERE g < total_ups"""

OPEN_STROKES_SQL = MARKED_SQL + """
SELECT device_id, start_seq, n_points, last_ts FROM strokes WHERE g >= total_ups"""

STRAY_UPS_SQL = MARKED_SQL + """
SELECT r.device_id, count(*) AS ups,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM strokes s WHERE s.device_id = r.device_id AND s.g = r.g)) AS stray
FROM running r WHERE r.kind = 'up' GROUP BY r.device_id"""

DEVICE_DAILY_ACTIVITY_SQL = MARKED_SQL + """
SELECT device_id, CAST(first_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS strokes,
       sum(n_points) AS points,
       sum(epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS draw_seconds
FROM strokes WHERE g < total_ups GROUP BY ALL"""

STROKE_TIMING_SQL = MARKED_SQL + """,
steps AS (
    SELECT device_id, start_seq, g, total_ups, pos, ts,
           sqrt(pow(x - lag(x) OVER s, 2) + pow(y - lag(y) OVER s, 2)) AS step
    FROM numbered WINDOW s AS (PARTITION BY device_id, g ORDER BY pos))
SELECT device_id, start_seq, count(*) AS n_points,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e3 AS duration_ms,
       coalesce(sum(step), 0) AS path_px,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e3 / (count(*) - 1) END
           AS mean_interval_ms
FROM steps WHERE g < total_ups GROUP BY device_id, start_seq"""

DEVICE_SESSIONS_SQL = MARKED_SQL + """,
closed AS (SELECT * FROM strokes WHERE g < total_ups),
flagged AS (
    SELECT *, CASE WHEN lag(last_ts) OVER d IS NULL
                     OR epoch_us(first_ts) - epoch_us(lag(last_ts) OVER d) > 300000000 THEN 1 ELSE 0 END AS s
    FROM closed WINDOW d AS (PARTITION BY device_id ORDER BY first_ts, start_seq)),
numbered_sessions AS (
    SELECT *, sum(s) OVER (PARTITION BY device_id ORDER BY first_ts, start_seq) AS sid FROM flagged)
SELECT device_id, min(first_ts) AS session_start, max(last_ts) AS session_end,
       count(*) AS strokes, sum(n_points) AS points
FROM numbered_sessions GROUP BY device_id, sid"""

LATE_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT device_id, seq, ts, received_at FROM pen_events)
SELECT device_id, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_s
FROM ev GROUP BY device_id"""

QUANTIZE_POINTS_SQL = """
WITH d AS (SELECT device_id, least(CAST(client_width AS DOUBLE), 500.0) AS w FROM devices
           WHERE client_width IS NOT NULL)
SELECT e.device_id, e.seq, e.kind,
       CAST(least(greatest(floor(trunc(e.x) * 200.0 / d.w), 0), 199) AS INTEGER) AS qx,
       CAST(least(greatest(floor((d.w * 0.7 - trunc(e.y)) * 200.0 / d.w), 0), 199) AS INTEGER) AS qy
FROM pen_events e JOIN d USING (device_id)
WHERE e.x IS NOT NULL AND e.y IS NOT NULL"""

DEDUPE_EVENTS_SQL = """
SELECT device_id, seq, any_value(ts) AS ts, any_value(kind) AS kind, any_value(x) AS x,
       any_value(y) AS y, any_value(pointer) AS pointer, any_value(received_at) AS received_at,
       CAST(count(*) AS INTEGER) AS copies
FROM pen_events GROUP BY device_id, seq"""

# Label of each uploaded document from its file name.
LABEL_FROM_PATH_SQL = r"""
SELECT path, split_part(regexp_replace(regexp_replace(path, '^.*/', ''), '\.json$', ''), '_', 1) AS label
FROM stroke_files"""

# Completed strokes quantized to the 200-step capture grid (y up), per point.
CAPTURED_POINTS = """
captured AS (
    SELECT n.device_id, n.start_seq, n.pos, n.ts,
           CASE WHEN n.x IS NOT NULL THEN
               CAST(least(greatest(floor(trunc(n.x) * 200.0 / w.w), 0), 199) AS INTEGER) END AS qx,
           CASE WHEN n.y IS NOT NULL THEN
               CAST(least(greatest(floor((w.w * 0.7 - trunc(n.y)) * 200.0 / w.w), 0), 199) AS INTEGER) END AS qy
    FROM numbered n
    JOIN (SELECT device_id, least(CAST(client_width AS DOUBLE), 500.0) AS w FROM devices
          WHERE client_width IS NOT NULL) w USING (device_id)
    WHERE n.g < n.total_ups)"""

CAPTURE_STROKES_SQL = MARKED_SQL + "," + CAPTURED_POINTS + """
SELECT device_id, start_seq, min(ts) AS started_at, CAST(count(*) AS INTEGER) AS n_points,
       list({'x': qx, 'y': qy} ORDER BY pos) AS points
FROM captured GROUP BY device_id, start_seq"""


def _on_time(sql: str) -> str:
    """The same statement over events delivered at most one hour after they happened."""
    marker = "FROM pen_events\n    WHERE kind IN"
    assert marker in sql
    return sql.replace(marker, "FROM pen_events\n    WHERE epoch_us(received_at) - epoch_us(ts) <= 3600000000"
                               " AND kind IN", 1)


# Final results of the stream jobs: the batch statements over on-time events.
STREAM_SEGMENT_SQL = _on_time(CAPTURE_STROKES_SQL)
STREAM_SESSIONS_SQL = _on_time(DEVICE_SESSIONS_SQL)
STREAM_DEVICE_MINUTES_SQL = _on_time(MARKED_SQL) + """
SELECT device_id, time_bucket(INTERVAL 1 minute, first_ts) AS window_start,
       count(*) AS strokes, sum(n_points) AS points
FROM strokes WHERE g < total_ups GROUP BY ALL"""
STREAM_LATE_EVENTS_SQL = """
SELECT DISTINCT device_id, seq, ts, received_at, kind, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay_s
FROM pen_events WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000"""
STREAM_DEDUPE_EVENTS_SQL = """
SELECT device_id, seq, any_value(ts) AS ts, any_value(kind) AS kind, any_value(x) AS x, any_value(y) AS y,
       any_value(pointer) AS pointer, any_value(received_at) AS received_at
FROM pen_events GROUP BY device_id, seq"""
