"""Direction features of thinned strokes, computed on packed arrays.

A stroke's kept points are already together in one row, so "previous point"
and "two rows ahead" are array neighbours: the features need no window, no
sort and no second shuffle.  Neighbours are paired by zipping shifted slices,
so no lambda reads a whole array per element; each stage is its own column so
the optimizer evaluates it once per stroke.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkframe.functions.geometry import cardinal_label, sector_of
from inkframe.operators.points import keep_rows, unnest


def _segments(kept: Column, make) -> Column:
    """Apply ``make(cur, prev)`` to each kept point after the first."""
    m = F.greatest(F.size(kept) - 1, F.lit(0))
    return F.zip_with(F.slice(kept, 2, m), F.slice(kept, 1, m), make)


def direction_array(kept: Column) -> Column:
    """``struct(pos, x, y, direction)`` for each kept point after the first.

    The label sits on the segment's end point: right or left when
    ``|dx| >= |dy|`` (exact diagonals are horizontal), else up or down.
    """
    return _segments(kept, lambda c, p: F.struct(
        c["pos"].alias("pos"), c["x"].alias("x"), c["y"].alias("y"),
        cardinal_label(c["x"] - p["x"], c["y"] - p["y"]).alias("direction")))


def change_array(directed: Column) -> Column:
    """Rows of a direction array whose label differs from the previous row's.

    The first labelled row always differs from the stroke's unlabelled first
    point, so it is kept; repeats of the previous label are dropped.
    ``directed`` must be a column reference.
    """
    labels = F.transform(directed, lambda d: d["direction"])
    prev = F.concat(F.array(F.lit(None).cast("string")),
                    F.slice(labels, 1, F.greatest(F.size(labels) - 1, F.lit(0))))
    marked = F.zip_with(directed, prev, lambda d, p: F.when(
        p.isNull() | (d["direction"] != p), d))
    return F.filter(marked, lambda d: d.isNotNull())


def sector_array(kept: Column, mode: str = "round") -> Column:
    """``struct(pos, x, y, sector)`` for each kept point after the first."""
    return _segments(kept, lambda c, p: F.struct(
        c["pos"].alias("pos"), c["x"].alias("x"), c["y"].alias("y"),
        sector_of(c["x"] - p["x"], c["y"] - p["y"], mode).alias("sector")))


def corner_array(sectored: Column, min_turn: int = 4) -> Column:
    """Rows of a sector array that sit between two straight runs with a sharp turn.

    Row i is a corner when d[i-2] = d[i-1], d[i+1] = d[i+2] and
    ``min(a, 16 - a) >= min_turn`` with ``a = |d[i+1] - d[i-1]|``; d[i] itself is
    not examined, so one clean right angle flags two adjacent rows, and rows
    without two neighbours on each side are never corners.  ``sectored`` must
    be a column reference.
    """
    d = F.transform(sectored, lambda s: s["sector"])
    m = F.greatest(F.size(sectored) - 4, F.lit(0))
    cur = F.slice(sectored, 3, m)
    b2, b1 = F.slice(d, 1, m), F.slice(d, 2, m)
    a1, a2 = F.slice(d, 4, m), F.slice(d, 5, m)
    straight_before = F.zip_with(b2, b1, lambda u, v: F.struct(
        (u == v).alias("same"), v.alias("d")))
    straight_after = F.zip_with(a1, a2, lambda u, v: F.struct(
        (u == v).alias("same"), u.alias("d")))

    def turn(b: Column, a: Column) -> Column:
        diff = F.abs(a["d"] - b["d"])
        return b["same"] & a["same"] & (F.least(diff, F.lit(16) - diff) >= min_turn)

    flags = F.zip_with(straight_before, straight_after, turn)
    marked = F.zip_with(cur, flags, lambda c, f: F.when(f, c))
    return F.filter(marked, lambda c: c.isNotNull())


def with_directions(kept_df: DataFrame, col: str = "kept") -> DataFrame:
    """Add ``_directed`` (labels per kept point), ``_changes`` and ``dirs``."""
    return (kept_df.withColumn("_directed", direction_array(F.col(col)))
            .withColumn("_changes", change_array(F.col("_directed")))
            .withColumn("dirs", F.transform("_changes", lambda d: d["direction"])))


def with_sectors(kept_df: DataFrame, mode: str = "round", col: str = "kept") -> DataFrame:
    """Add ``_sectored`` (sector per kept point after the first) and ``_corners``."""
    return (kept_df.withColumn("_sectored", sector_array(F.col(col), mode))
            .withColumn("_corners", corner_array(F.col("_sectored"))))


def _with_first(kept: Column, feature: Column, name: str, typ: str) -> Column:
    """Prepend the stroke's first kept point with a null feature value."""
    first = F.element_at(kept, 1)
    head = F.struct(first["pos"].alias("pos"), first["x"].alias("x"),
                    first["y"].alias("y"), F.lit(None).cast(typ).alias(name))
    return F.concat(F.array(head), feature)


def cardinal_direction_rows(kept: DataFrame, key: str = "stroke_id",
                            col: str = "kept") -> DataFrame:
    """Long form ``(key, pos, direction)``; the first kept point has null."""
    staged = with_directions(kept, col)
    arr = _with_first(F.col(col), F.col("_directed"), "direction", "string")
    return unnest(staged, key, arr).select(key, "pos", "direction")


def direction_change_rows(kept: DataFrame, key: str = "stroke_id",
                          col: str = "kept") -> DataFrame:
    """Long form ``(key, pos, direction)`` of the points where direction changes."""
    return unnest(with_directions(kept, col), key, F.col("_changes")).select(
        key, "pos", "direction")


def direction_sequences(kept: DataFrame, key: str = "stroke_id",
                        col: str = "kept") -> DataFrame:
    """``(key, dirs, n_dirs)`` for strokes with at least one direction change."""
    seqs = with_directions(kept, col).select(key, "dirs")
    return keep_rows(seqs, F.size("dirs") > 0).select(
        key, "dirs", F.size("dirs").alias("n_dirs"))


def sector_rows(kept: DataFrame, mode: str = "round", key: str = "stroke_id",
                col: str = "kept") -> DataFrame:
    """Long form ``(key, pos, sector)``; the first kept point has null."""
    staged = kept.withColumn("_sectored", sector_array(F.col(col), mode))
    arr = _with_first(F.col(col), F.col("_sectored"), "sector", "int")
    return unnest(staged, key, arr).select(key, "pos", "sector")


def corner_rows(kept: DataFrame, mode: str = "round", key: str = "stroke_id",
                col: str = "kept") -> DataFrame:
    """Long form ``(key, pos, x, y)`` of the corners of each thinned stroke."""
    return unnest(with_sectors(kept, mode, col), key, F.col("_corners")).select(
        key, "pos", "x", "y")


def sector_histogram(kept: DataFrame, mode: str = "round", key: str = "stroke_id",
                     col: str = "kept") -> DataFrame:
    """``(key, sector, n)``: segments per heading sector of each stroke.

    The data is still partitioned by stroke, so the count needs no shuffle.
    """
    staged = kept.withColumn("_sectored", sector_array(F.col(col), mode))
    sectors = staged.select(key, F.explode_outer(
        F.transform("_sectored", lambda s: s["sector"])).alias("sector"))
    return (sectors.where(F.col("sector").isNotNull())
            .groupBy(key, "sector").agg(F.count(F.lit(1)).alias("n")))
