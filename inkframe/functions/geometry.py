"""Column functions for stroke geometry.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

COORD_TYPE = "decimal(8,4)"
# The four direction words, in the form stored in rules and sequences.
DIRECTION_WORDS = ("up", "down", "left", "right")


def cardinal_label(dx: Column, dy: Column) -> Column:
    """Dominant axis of a segment: horizontal wins ties, y grows upward."""
    return (F.when(F.abs(dx) >= F.abs(dy),
                   F.when(dx >= 0, F.lit("right")).otherwise(F.lit("left")))
            .otherwise(F.when(dy >= 0, F.lit("up")).otherwise(F.lit("down"))))


def heading_quotient(dx: Column, dy: Column) -> Column:
    """Heading in units of 22.5 degrees, shifted so east is centred on 0.

    The order of operations is fixed: axis-aligned and diagonal headings land
    exactly on .5 ties, so a change in the last bit would flip a sector.
    """
    t = F.atan2(dy.cast("double"), dx.cast("double")) * F.lit(180.0) / F.lit(math.pi)
    return ((t + F.lit(360.0) + F.lit(11.25)) % F.lit(360.0)) / F.lit(22.5)


def sector_of(dx: Column, dy: Column, mode: str = "round") -> Column:
    """Quantized heading of a segment.

    ``round`` rounds half to even and yields 0..16 (headings just below east
    give 16); ``floor`` gives 16 equal sectors 0..15 centred on the compass
    directions.
    """
    q = heading_quotient(dx, dy)
    if mode == "round":
        return F.rint(q).cast("int")
    if mode == "floor":
        return F.floor(q).cast("int")
    raise ValueError(f"unknown sector mode {mode!r}")


def grid_cell(px: Column, py: Column, min_x: Column, min_y: Column,
              w: Column, h: Column) -> Column:
    """Cell 0..15 of a point in a 4x4 grid over a box, numbered column-major.

    0 is bottom-left, 3 top-left, 12 bottom-right and 15 top-right.  A zero
    extent (or a null input) makes that axis 3; there is no lower clamp.
    """
    def axis(v: Column, lo: Column, extent: Column) -> Column:
        frac = (v.cast("double") - lo.cast("double")) / F.nullif(extent.cast("double"), F.lit(0.0))
        return F.coalesce(F.least(F.floor(frac * F.lit(4.0)), F.lit(3)), F.lit(3)).cast("int")

    return axis(px, min_x, w) * 4 + axis(py, min_y, h)


# SQL text of the grid-cell function, registered for SQL callers.
GRID_CELL_SQL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION grid_cell(
    px DOUBLE, py DOUBLE, min_x DOUBLE, min_y DOUBLE, w DOUBLE, h DOUBLE)
RETURNS INT
RETURN CAST(
    4 * COALESCE(LEAST(FLOOR((px - min_x) / NULLIF(w, 0D) * 4D), 3), 3)
    + COALESCE(LEAST(FLOOR((py - min_y) / NULLIF(h, 0D) * 4D), 3), 3) AS INT)
"""


def register_sql(spark: SparkSession) -> None:
    """Make ``grid_cell(px, py, min_x, min_y, w, h)`` callable from SQL text."""
    spark.sql(GRID_CELL_SQL_FUNCTION)


def quantize(v: Column, canvas_width: Column, levels: int = 200) -> Column:
    """Map a whole-pixel value onto ``levels`` steps over the canvas width; null stays null."""
    scaled = F.floor(v.cast("double") * F.lit(float(levels)) / canvas_width.cast("double"))
    return F.when(v.isNotNull(), F.least(F.greatest(scaled, F.lit(0)), F.lit(levels - 1)).cast("int"))


def quantize_xy(x: Column, y: Column, client_width: Column, levels: int = 200,
                max_width: int = 500, aspect: float = 0.7) -> tuple[Column, Column]:
    """Pixel point (origin top-left, y down) to capture-grid point (y up).

    The canvas is ``min(client_width, max_width)`` wide and ``aspect`` of that
    high; both axes are scaled by the width so shapes keep their proportions.
    Pixels are truncated toward zero first, off-canvas points clamp to the edge.
    All steps are in double, as the browser takes them: a point that lies exactly on
    the border of two steps can fall below it, such as y 206 on a canvas 412 wide,
    where 288.4 - 206 is a little less than 82.4 and gives 39, not 40.
    """
    width = F.least(client_width.cast("double"), F.lit(float(max_width)))
    height = width * F.lit(aspect)
    tx = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double")
    ty = F.when(y >= 0, F.floor(y)).otherwise(F.ceil(y)).cast("double")
    return quantize(tx, width, levels), quantize(height - ty, width, levels)


def label_from_path(path: Column) -> Column:
    """Expected character from a document path.

    The file name after the last '/', without a final '.json', cut before its
    first underscore; case is kept.
    """
    name = F.substring_index(path, "/", -1)
    stem = F.regexp_replace(name, r"\.json$", "")
    return F.substring_index(stem, "_", 1)
