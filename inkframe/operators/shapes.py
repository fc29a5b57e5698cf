"""Shapes of strokes, whatever their place and size: comparing them and grouping them into styles.

A shape is 16 points at equal steps along the stroke, both ends included, with the centre of the
stroke's box at the origin and its longer side of length one.  The distance of two shapes is the
root of the summed squared distances between their points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkframe.operators.scans import decimal_units
from inkframe.session import store

POINTS = 16
SIZE = 2 * POINTS  # numbers in a shape: x and y of each point in turn
MOST_CELLS = 1000
SAME = 1e-9  # shapes that lie closer are equal


def shapes_of(starts: np.ndarray, lengths: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shape of each stroke, and which strokes have one; ``points`` holds x and y of all strokes in a row."""
    if not len(starts):
        return np.zeros((0, SIZE)), np.zeros(0, bool)
    low, high = (f.reduceat(points, starts, axis=1) for f in (np.minimum, np.maximum))
    side = (high - low).max(axis=0)
    owner = np.repeat(np.arange(len(starts)), lengths)
    step = np.hypot(*np.diff(points, axis=1, prepend=points[:, :1]))
    step[starts] = 0
    along = np.cumsum(step)
    along -= along[starts][owner]
    total = along[starts + lengths - 1]
    # All strokes lie on one line, stroke k from 2k to 2k + 1.
    along = 2 * owner + along / np.where(total > 0, total, 1)[owner]
    at = 2 * np.arange(len(starts))[:, None] + np.linspace(0, 1, POINTS)
    read = np.stack([np.interp(at, along, axis) for axis in points], axis=2)
    centred = read - ((low + high) / 2).T[:, None]
    return (centred / np.where(side > 0, side, 1)[:, None, None]).reshape(-1, SIZE), side > 0


def with_shapes(packed: DataFrame, col: str = "pts") -> DataFrame:
    """Packed strokes with ``shape`` instead of their points; strokes whose points all coincide are left out."""
    others = [name for name in packed.columns if name != col]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in packed.schema if f.name != col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column(col)), 0))
            points = batch.column(col).flatten()
            lengths = np.asarray(pc.list_value_length(batch.column(col)), dtype=np.int64)
            xy = np.stack([decimal_units(points.field(axis)) for axis in "xy"]) / 10_000
            shapes, found = shapes_of(np.cumsum(lengths) - lengths, lengths, xy)
            yield batch.select(others).append_column("shape", as_lists(shapes)).filter(pa.array(found))

    return packed.mapInArrow(read, f"{fields}, shape array<double>")


def as_lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def as_rows(column: pa.Array | pa.ChunkedArray, size: int = SIZE) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(-1, size)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    found = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.maximum(found, 0).round(12)  # equal shapes have no distance


def _nearest_in_block(k: int):
    """For each asking stroke of a block, its ``k`` nearest members there."""
    def nearest(block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        members = block.filter(pa.array(~asks)).sort_by("stroke_id")
        queries = block.filter(pa.array(asks))
        ids, own, shapes = members["stroke_id"].to_numpy(), queries["stroke_id"].to_numpy(), as_rows(members["shape"])
        found = []
        for start in range(0, len(own) if len(ids) else 0, 512):
            asking = slice(start, start + 512)
            away = squared_distances(as_rows(queries["shape"].slice(start, 512)), shapes)
            away[own[asking, None] == ids] = np.inf
            best = np.argsort(away, axis=1, kind="stable")[:, :k]  # ties by the lower stroke_id
            far = np.take_along_axis(away, best, 1)
            row, place = np.nonzero(np.isfinite(far))
            found.append(pa.table({"stroke_id": own[asking][row], "away": far[row, place], "other": ids[best[row, place]],
                                   "other_label": members["label"].take(pa.array(best[row, place]))}))
        return pa.concat_tables(found) if found else pa.table(
            {"stroke_id": own[:0], "away": np.zeros(0), "other": own[:0], "other_label": members["label"].slice(0, 0)})
    return nearest


def nearest_strokes(shapes: DataFrame, k: int = 10, cell_rows: int = 4000, searched: int = 8) -> DataFrame:
    """The ``k`` strokes whose shapes are nearest to each one's: ``(stroke_id, away, other, other_label)``.

    ``shapes`` has stroke_id, label and shape.  Sample shapes divide the strokes into cells of
    about ``cell_rows``, and each stroke is compared with those in the ``searched`` cells nearest
    to it; up to that many cells the result is exact.  Cells that many strokes share are cut into
    blocks, for those who ask as for those who answer.  ``away`` is the squared distance.
    """
    count = shapes.count()
    cells = min(MOST_CELLS, -(-count // cell_rows))
    pivots = as_rows(shapes.orderBy(F.xxhash64("stroke_id")).limit(cells).select("shape").toArrow()["shape"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(squared_distances(as_rows(batch.column("shape")), pivots), axis=1, kind="stable")
            yield batch.append_column("cells", as_lists(order[:, :searched].astype(np.int32)))

    placed = store(shapes.select("stroke_id", "label", "shape").mapInArrow(
        assign, "stroke_id bigint, label string, shape array<double>, cells array<int>"), "shape-cells")
    asking = placed.select("*", F.posexplode("cells").alias("rank", "cell"))
    sizes = F.broadcast(asking.groupBy("cell").agg(  # one row for each cell
        F.greatest(F.ceil(F.count_if(F.col("rank") == 0) / cell_rows), F.lit(1)).alias("member_blocks"),
        F.ceil(F.count(F.lit(1)) / (4 * cell_rows)).alias("asking_blocks")))
    sized = asking.join(sizes, "cell").withColumn("spot", F.xxhash64("stroke_id"))

    def blocks(rows: DataFrame, own: str, others: str, asks: bool) -> DataFrame:
        return rows.select("stroke_id", "label", "shape", "cell", F.lit(asks).alias("asks"), F.pmod("spot", own).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(others) - 1)).alias(others))

    units = blocks(sized, "asking_blocks", "member_blocks", True).unionByName(
        blocks(sized.where(F.col("rank") == 0), "member_blocks", "asking_blocks", False))
    found = units.groupBy("cell", "asking_blocks", "member_blocks").applyInArrow(
        _nearest_in_block(k), "stroke_id bigint, away double, other bigint, other_label string")
    best = Window.partitionBy("stroke_id").orderBy("away", "other")
    return found.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k).drop("_place")


_SUMS = "label string, style int, n bigint, sums array<double>, furthest double, seed array<double>"


def _style_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each label and style of a batch, how many strokes are nearest to it, their sum, and the furthest of them."""
    for batch in batches:
        shapes, (style, away) = as_rows(batch.column("shape")), nearest_styles(batch)
        label = batch.column("label").dictionary_encode()
        group, inverse = np.unique(np.asarray(label.indices) * 1000 + style, return_inverse=True)
        sums = np.zeros((len(group), SIZE))
        np.add.at(sums, inverse, shapes)
        order = np.lexsort((away, inverse))
        last = order[np.searchsorted(inverse[order], np.arange(len(group)), side="right") - 1]
        yield pa.RecordBatch.from_arrays(
            [label.dictionary.take(pa.array(group // 1000)), pa.array((group % 1000).astype(np.int32)), pa.array(np.bincount(inverse)),
             as_lists(sums), pa.array(away[last]), as_lists(shapes[last])], [f.split()[0] for f in _SUMS.split(", ")])


def nearest_styles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest of each row's ``centres``, and its squared distance."""
    shapes, centres = as_rows(batch.column("shape")), batch.column("centres")
    held = np.asarray(pc.list_value_length(centres), dtype=np.int64)
    row = np.repeat(np.arange(len(batch)), held)
    away = np.full((len(batch), held.max(initial=1)), np.inf)
    away[row, np.arange(len(row)) - (np.cumsum(held) - held)[row]] = (
        (as_rows(centres.flatten()) - shapes[row]) ** 2).sum(axis=1)
    style = away.argmin(axis=1)
    return style, away[np.arange(len(batch)), style]


def find_styles(shapes: DataFrame, styles: int = 3, rounds: int = 200) -> DataFrame:
    """The centres of each label's styles: ``(label, centres)``, at most ``styles`` of them.

    Strokes go to the nearest centre, and centres move to the mean of their strokes, until nothing
    moves.  A label starts with one centre; while it has too few, or one has lost all its strokes,
    the stroke furthest from its centre becomes a new one.  Each round sends one row for each
    batch, label and style between tasks, however many strokes a label has.
    """
    centres = store(shapes.groupBy("label").agg(F.array(F.min_by("shape", "stroke_id")).alias("centres")), "styles")
    mean = F.array(*[F.sum(F.get("sums", F.lit(i))) / F.sum("n") for i in range(SIZE)])
    for _ in range(rounds):
        sums = shapes.select("label", "shape").join(centres, "label").mapInArrow(_style_sums, _SUMS)
        moved = sums.groupBy("label", "style").agg(mean.alias("centre"), F.max(F.struct("furthest", "seed")).alias("far")) \
            .groupBy("label").agg(F.sort_array(F.collect_list(F.struct("style", "centre"))).centre.alias("centres"), F.max("far").alias("far"))
        grows = (F.size("centres") < styles) & (F.col("far.furthest") > SAME**2)
        fresh = store(moved.select("label", F.when(grows, F.concat("centres", F.array("far.seed"))).otherwise(F.col("centres")).alias("centres")), "styles")
        before = centres.withColumnRenamed("centres", "before")
        shift = F.aggregate(F.zip_with(F.flatten("centres"), F.flatten("before"), lambda a, b: F.abs(a - b)), F.lit(0.0), lambda a, b: F.greatest(a, b))
        still = fresh.join(before, "label").where((F.size("centres") != F.size("before")) | (shift > SAME)).isEmpty()
        centres = fresh
        if still:
            break
    return centres
