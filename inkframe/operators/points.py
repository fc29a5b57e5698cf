"""Point tables: validation, packing into per-stroke arrays and back.

A *long* point table has one row per point: ``(<key>, pos, x, y)``.  A *packed*
table has one row per stroke with ``pts``, an array of ``struct(pos, x, y)``
sorted by ``pos``.  Validation and packing share one aggregation, so a point
table is shuffled once by its stroke key; every later per-stroke step is a
narrow projection over the packed row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkframe.functions.geometry import COORD_TYPE

# Rejection reasons, in the order they are tested; the first that applies wins.
REJECT_REASONS = ("repeated_pos", "pos_gap", "null_coordinate", "out_of_range")


def _is_missing(v: Column) -> Column:
    return v.isNull() | F.isnan(v.cast("double"))


def check_strokes(points: DataFrame, key: str = "stroke_id") -> DataFrame:
    """One row per stroke with its verdict and its packed, typed points.

    Exact duplicate rows count once.  ``reason`` is the first of
    repeated_pos (a position with two different values), pos_gap (distinct
    positions are not exactly 1..n), null_coordinate, out_of_range (magnitude
    of 10,000 or more once rounded); it is null for a valid stroke.  ``pts`` holds the
    stroke's points as decimal(8,4), rounded half away from zero, in ``pos``
    order; it is only meaningful when the stroke is valid.
    """
    grouped = points.groupBy(key).agg(
        F.collect_set(F.struct("pos", "x", "y")).alias("_rows"))
    rows = F.col("_rows")
    positions = F.transform(rows, lambda p: p["pos"])
    n_rows = F.size(rows)
    n_pos = F.size(F.array_distinct(positions))
    reason = (
        F.when(n_pos < n_rows, F.lit("repeated_pos"))
        .when((F.array_min(positions) != 1) | (F.array_max(positions) != n_pos),
              F.lit("pos_gap"))
        .when(F.exists(rows, lambda p: _is_missing(p["x"]) | _is_missing(p["y"])),
              F.lit("null_coordinate"))
        .when(F.exists(rows, lambda p: p["x"].try_cast(COORD_TYPE).isNull()
                       | p["y"].try_cast(COORD_TYPE).isNull()),
              F.lit("out_of_range"))
    )
    typed = F.array_sort(F.transform(rows, lambda p: F.struct(
        p["pos"].cast("int").alias("pos"),
        p["x"].try_cast(COORD_TYPE).alias("x"),
        p["y"].try_cast(COORD_TYPE).alias("y"))))
    return grouped.select(
        F.col(key),
        n_rows.cast("long").alias("n_points"),
        reason.alias("reason"),
        typed.alias("pts"),
    ).withColumn("valid", F.col("reason").isNull())


def validation_report(points: DataFrame, key: str = "stroke_id") -> DataFrame:
    """``(key, n_points, valid, reason)``: one verdict per stroke."""
    return check_strokes(points, key).select(key, "n_points", "valid", "reason")


def pack_valid(points: DataFrame, key: str = "stroke_id") -> DataFrame:
    """Packed valid strokes ``(key, pts)`` of a raw long point table."""
    return check_strokes(points, key).where(F.col("valid")).select(key, "pts")


def unnest(df: DataFrame, keep, arr) -> DataFrame:
    """One row per element of the struct array ``arr``, with the ``keep`` columns.

    Null and empty arrays give no rows.  ``explode_outer`` followed by a null
    filter is used on purpose: the optimizer adds a size filter in front of a
    plain generator, which would evaluate an expensive array expression twice.
    """
    keep = [keep] if isinstance(keep, str) else list(keep)
    return (df.select(*keep, F.explode_outer(arr).alias("_e"))
            .where(F.col("_e").isNotNull()).select(*keep, "_e.*"))


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, tested after ``df`` is computed.

    A plain ``where`` on a column derived from a per-stroke fold is pushed by
    the optimizer below the projection that computes it, with the fold inlined
    into the predicate, so the fold would run several times per stroke.  A
    generator is a barrier to that pushdown: the condition becomes a one- or
    zero-element array that is exploded, then filtered on the generated value.
    """
    cols = df.columns
    flagged = df.select(*cols, F.explode_outer(
        F.when(condition, F.array(F.lit(True)))).alias("_keep"))
    return flagged.where(F.col("_keep")).select(*cols)


def unpack(packed: DataFrame, key: str = "stroke_id", col: str = "pts") -> DataFrame:
    """Long form ``(key, <struct fields>)`` of a packed array column."""
    return unnest(packed, key, F.col(col))


def validate_points(points: DataFrame, key: str = "stroke_id") -> tuple[DataFrame, DataFrame]:
    """Split a raw point table into valid points and rejected strokes.

    Returns ``(valid, rejected)``: valid is the long table
    ``(key, pos, x decimal(8,4), y decimal(8,4))`` of every valid stroke and
    rejected is ``(key, n_points, reason)``, one row per rejected stroke.
    Rejection is per stroke, so one bad point never drops a whole batch.
    """
    checked = check_strokes(points, key)
    valid = unpack(checked.where(F.col("valid")).select(key, "pts"), key)
    rejected = checked.where(~F.col("valid")).select(key, "n_points", "reason")
    return valid, rejected


def pack_points(points: DataFrame, key: str = "stroke_id") -> DataFrame:
    """Pack an already valid long point table into ``(key, pts)``.

    Use this for tables that passed :func:`validate_points` (for instance the
    stored point table); positions are assumed dense and unique.
    """
    return points.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("pos").cast("int").alias("pos"),
            F.col("x").cast(COORD_TYPE).alias("x"),
            F.col("y").cast(COORD_TYPE).alias("y")))).alias("pts"))


def number_points(packed: DataFrame, key: str = "path", col: str = "points") -> DataFrame:
    """Explode packed documents into ``(key, pos, x, y)``, pos 1..n in array order.

    Documents whose array is null or empty give no rows; repeated coordinates
    stay, and so do null elements, as null coordinates.
    """
    return (packed
            .select(key, F.posexplode_outer(F.col(col)).alias("_i", "_p"))
            .where(F.col("_i").isNotNull())
            .select(key, (F.col("_i") + 1).cast("int").alias("pos"),
                    F.col("_p.x").alias("x"), F.col("_p.y").alias("y")))


def center_strokes(packed: DataFrame, key: str = "stroke_id") -> DataFrame:
    """Move each stroke's bounding-box centre to the origin, exactly in decimal.

    Returns the long table ``(key, pos, x decimal(10,5), y decimal(10,5))``.
    """
    pts = F.col("pts")
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    cx = (F.array_min(xs) + F.array_max(xs)) / F.lit(2)
    cy = (F.array_min(ys) + F.array_max(ys)) / F.lit(2)
    centred = unnest(packed.select(key, cx.alias("_cx"), cy.alias("_cy"), pts.alias("pts")),
                     [key, "_cx", "_cy"], F.col("pts"))
    return centred.select(
        key, "pos",
        (F.col("x") - F.col("_cx")).cast("decimal(10,5)").alias("x"),
        (F.col("y") - F.col("_cy")).cast("decimal(10,5)").alias("y"))
