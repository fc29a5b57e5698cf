"""Per-stroke shape features and feature-based classification.

Features are columns of the packed stroke row: box and aspect of the raw
points, grid cells of the end points, corners of the thinned points and the
direction sequence.  Because they all live on one row, a full feature vector
costs no join and no shuffle beyond the one that packed the stroke.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkframe.functions.geometry import grid_cell
from inkframe.operators.directions import with_directions, with_sectors
from inkframe.operators.points import unnest
from inkframe.operators.rules import normalize_rules


def box_columns(pts: Column) -> dict[str, Column]:
    """Bounding box of a packed point array, exactly in decimal."""
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    min_x, min_y = F.array_min(xs), F.array_min(ys)
    width = (F.array_max(xs) - min_x).cast("decimal(9,4)")
    height = (F.array_max(ys) - min_y).cast("decimal(9,4)")
    aspect = F.when(width != 0, height.cast("double") / width.cast("double"))
    return {"min_x": min_x, "min_y": min_y, "width": width, "height": height,
            "aspect": aspect}


def with_box(packed: DataFrame, col: str = "pts") -> DataFrame:
    """Add ``min_x, min_y, width, height, aspect`` of the raw points."""
    return packed.select("*", *[c.alias(n) for n, c in box_columns(F.col(col)).items()])


def cell_in_box(p: Column) -> Column:
    """Grid cell of point struct ``p`` in the row's box columns."""
    return grid_cell(p["x"], p["y"], F.col("min_x"), F.col("min_y"),
                     F.col("width"), F.col("height"))


def grid_cells(boxed: DataFrame, key: str = "stroke_id", col: str = "pts") -> DataFrame:
    """Long form ``(key, pos, cell)`` for every point of a boxed packed table."""
    cells = F.transform(F.col(col), lambda p: F.struct(
        p["pos"].alias("pos"), cell_in_box(p).alias("cell")))
    return unnest(boxed, key, cells)


def endpoint_columns(pts: Column | None = None) -> dict[str, Column]:
    """Grid cells of the first and last point of a packed array (default ``pts``)."""
    pts = F.col("pts") if pts is None else pts
    return {"start_cell": cell_in_box(F.element_at(pts, 1)),
            "end_cell": cell_in_box(F.element_at(pts, -1))}


def corner_columns(corners: Column | None = None) -> dict[str, Column]:
    """Corner count and the corners' grid cells (in the raw box), pos order.

    ``corners`` defaults to the ``_corners`` column of :func:`with_sectors`.
    """
    corners = F.col("_corners") if corners is None else corners
    return {"n_corners": F.size(corners).cast("int"),
            "corner_cells": F.transform(corners, cell_in_box)}


def feature_table(analyzed: DataFrame, key: str = "stroke_id") -> DataFrame:
    """One feature row per stroke of a table with raw ``pts`` and thinned ``kept``.

    Columns: ``n_raw, n_thinned, min_x, min_y, width, height, aspect,
    start_cell, end_cell, n_corners, corner_cells, dirs (array), n_dirs``.
    """
    staged = with_sectors(with_directions(with_box(analyzed)))
    cols = {
        "n_raw": F.size("pts").cast("long"),
        "n_thinned": F.size("kept").cast("long"),
        **endpoint_columns(F.col("pts")),
        **corner_columns(),
        "dirs": F.col("dirs"),
        "n_dirs": F.size("dirs").cast("int"),
    }
    return staged.select(key, "min_x", "min_y", "width", "height", "aspect",
                         *[c.alias(n) for n, c in cols.items()])


# Bound columns of a rule and the feature each one constrains.
RULE_BOUNDS = [
    ("min_dirs", "max_dirs", "n_dirs"),
    ("min_end_col", "max_end_col", "_end_col"),
    ("min_end_row", "max_end_row", "_end_row"),
    ("min_corners", "max_corners", "n_corners"),
    ("min_aspect", "max_aspect", "aspect"),
]


def classify(features: DataFrame, rules: DataFrame, key: str = "stroke_id") -> DataFrame:
    """Pick one character per stroke: ``(key, char, rule_id, prefix_len)``.

    A rule survives when its normalized prefix starts the stroke's direction
    sequence and every non-null bound holds (inclusive); a null aspect fails
    any set aspect bound, and ``corner_cell`` must be among the corner cells.
    Among survivors the longest prefix wins, then the lowest character by code
    point, then the lowest rule id.  Strokes without a survivor get nulls.

    One pass: every stroke emits its prefixes (or one empty row), left-joins
    the rules on ``(length, prefix)`` and keeps its best survivor, so the
    features are computed once and strokes stay where the packing put them.
    """
    bound_cols = [c for lo, hi, _ in RULE_BOUNDS for c in (lo, hi)]
    norm = normalize_rules(rules, keep=("rule_id", *bound_cols, "corner_cell"))
    keyed = norm.withColumn("_plen", F.size("prefix")).withColumn("_pkey", F.concat_ws(",", "prefix"))
    longest = norm.select(F.max(F.size("prefix"))).scalar()
    n = F.least(F.col("n_dirs"), F.coalesce(longest, F.lit(0)))
    feats = features.select(
        key, "n_dirs", "n_corners", "aspect", "corner_cells", "dirs",
        F.floor(F.col("end_cell") / 4).cast("int").alias("_end_col"),
        (F.col("end_cell") % 4).cast("int").alias("_end_row"))
    expanded = feats.select("*", F.explode_outer(F.when(n > 0, F.sequence(F.lit(1), n))).alias("_plen"))
    expanded = expanded.withColumn(
        "_pkey", F.when(F.col("_plen").isNotNull(),
                        F.concat_ws(",", F.slice("dirs", 1, F.coalesce(F.col("_plen"), F.lit(1))))))
    both = expanded.join(keyed, ["_plen", "_pkey"], "left")
    ok = F.col("rule_id").isNotNull()
    for lo, hi, feat in RULE_BOUNDS:
        ok = ok & (F.col(lo).isNull() | (F.col(feat) >= F.col(lo)))
        ok = ok & (F.col(hi).isNull() | (F.col(feat) <= F.col(hi)))
    ok = ok & (F.col("corner_cell").isNull()
               | F.array_contains(F.col("corner_cells"), F.col("corner_cell")))
    choice = F.when(F.coalesce(ok, F.lit(False)), F.struct(
        (-F.col("_plen")).alias("neg_len"), F.col("char"), F.col("rule_id")))
    best = both.groupBy(key).agg(F.min(choice).alias("_b"))
    return best.select(key, F.col("_b.char").alias("char"), F.col("_b.rule_id").alias("rule_id"),
                       (-F.col("_b.neg_len")).cast("int").alias("prefix_len"))
