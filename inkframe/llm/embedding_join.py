"""Exact range join of vectors by their angle, within labels.

Angles keep the triangle inequality, and all pruning rests on it.  Pivots divide the vectors into
cells.  A vector is compared only with cells that can hold a vector within range: those whose nearest
and furthest members lie, seen from the pivot, no further from its own angle than the range.  Some
pivots stand in dense places; vectors within half the range of such a pivot are all in range of one
another, so a group of near copies is never compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkframe.llm.components import connected_components
from inkframe.llm.tables import limit_batches, stored
from inkframe.llm.vectors import matrix, parts, same_width

SAMPLE_ROWS = 4000  # pivots are chosen among so many vectors
MOST_PIVOTS = 1000
DENSE_SHARE = 200  # a dense place holds at least one in so many of the sample
SLACK = 1e-6  # far above the rounding errors of an angle
SLICE_ROWS = 256
PLACE = 1 << 32


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one as rows, and which of them have a direction at all."""
    vectors, whole = matrix(column)
    largest = np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    scaled = vectors / np.where(largest > 0, largest, 1)
    length = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(length > 0, length, 1), whole & (length[:, 0] > 0)


def _angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    a, b = same_width(vectors, pivots)
    return np.arccos(np.clip(a @ b.T, -1, 1))


def choose_pivots(sample: np.ndarray, reach: float, others: int) -> tuple[np.ndarray, int]:
    """Pivots from a sample: first those in dense places, then so many others; and the number of dense ones."""
    near = _angles(sample, sample) <= reach
    left, dense = np.ones(len(sample), bool), []
    while len(dense) < MOST_PIVOTS // 2:
        around = (near & left).sum(axis=1) * left
        best = int(around.argmax()) if len(sample) else 0
        if not len(sample) or around[best] < max(3, len(sample) // DENSE_SHARE):
            break
        dense.append(best)
        left &= ~near[best]
    rest = np.flatnonzero(left)[:others] if left.any() else np.arange(len(sample))[:1]
    pivots = sample[[*dense, *rest]]
    return (pivots, len(dense)) if len(pivots) else (np.zeros((1, 1)), 0)


def _assign(pivots: np.ndarray, dense: int, reach: float):
    """Each vector's cell: a dense place within reach, or else the nearest of the other pivots."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, 2000):
            vectors, valid = unit_vectors(part["vector"])
            angles = _angles(vectors, pivots)
            angles[:, :dense][angles[:, :dense] > reach] = np.inf
            inside = np.isfinite(angles[:, :dense]).any(axis=1)
            angles[inside, dense:] = np.inf
            cell = angles.argmin(axis=1)
            yield part.append_column("cell", pa.array(cell.astype(np.int32))) \
                .append_column("angle", pa.array(angles[np.arange(len(cell)), cell])).filter(pa.array(valid))
    return assign


def _reachable(pivots: np.ndarray, dense: int, nearest: np.ndarray, furthest: np.ndarray, within: float):
    """The cells that can hold a vector in range of each one; its own dense place needs no comparison."""
    def reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, 2000):
            angles, cell = _angles(unit_vectors(part["vector"])[0], pivots), part["cell"].to_numpy()
            may = (angles - furthest <= within + SLACK) & (nearest - angles <= within + SLACK)
            own = np.flatnonzero(cell < dense)
            may[own, cell[own]] = False
            row, other = np.nonzero(may)
            offsets = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
            yield part.append_column("others", pa.ListArray.from_arrays(pa.array(offsets), pa.array(other.astype(np.int32))))
    return reachable


def merge_roots(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Give the groups of linked rows x and y one root, the smallest."""
    while len(x):
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        apart = low != high
        x, y = x[apart], y[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def _compare(cosine: float):
    """How many links each vector has in a pair of blocks, and the smallest key it is joined with there."""
    def compare(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by("key").combine_chunks()
        vectors, _ = unit_vectors(unit["vector"].combine_chunks())
        own, other = unit["own"].to_numpy(), unit["other"].to_numpy()
        a, b = np.flatnonzero(own <= other), np.flatnonzero(own >= other)  # the same rows within one block
        links, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
        for start in range(0, len(a), SLICE_ROWS):
            rows = a[start : start + SLICE_ROWS]
            close = (vectors[rows] @ vectors[b].T >= cosine) & (rows[:, None] != b)
            x, y = np.nonzero(close)
            links[rows] += close.sum(axis=1)
            if own[0] != other[0]:
                links[b] += close.sum(axis=0)
            root = merge_roots(root, rows[x], b[y])
        linked = np.flatnonzero(links)
        keys = unit["key"].to_numpy()
        return pa.table({"key": keys[linked], "links": links[linked], "root": keys[root[linked]]})
    return compare


def embedding_components(vectors: DataFrame, cosine: float = 0.93, cell_rows: int = 4096) -> DataFrame:
    """Which vectors of the same label lie within a cosine of one another, and the groups that these links make.

    ``vectors`` has vec_id, label and embedding.  A vector that is null, zero or holds a null, infinite or
    undefined component, or whose label is null, links with nothing; missing components at a vector's end
    count as zero.  Rows that share a vec_id are vectors of their own.  Other columns are ignored.

    Returns one row per vector: vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable by links, itself included) and kept (vec_id = component_id).

    A sample of 4,000 vectors sets the pivots; they decide how much is compared, never the result.  Where
    vectors lie in no groups at all, angles rule out little, and the work grows with the square of a label.
    Cells of more than ``cell_rows`` vectors are cut into blocks, so that a task holds two blocks at most.
    """
    limit_batches(vectors.sparkSession)
    within = float(np.arccos(cosine))
    reach = within / 2 - SLACK
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("key"), F.col("vec_id").cast("bigint").alias("id"),
                                 "label", F.col("embedding").alias("vector")), "vectors")
    labelled = rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull()).drop("id")

    largest = labelled.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sample = labelled.orderBy(F.xxhash64("key")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    units, valid = unit_vectors(sample)
    pivots, dense = choose_pivots(units[valid], reach, min(MOST_PIVOTS // 2, -(-largest // cell_rows)))
    members = stored(labelled.mapInArrow(_assign(pivots, dense, reach), f"{_fields(labelled)}, cell int, angle double"), "cells")

    nearest, furthest = np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
    for cell, low, high in members.groupBy("cell").agg(F.min("angle"), F.max("angle")).collect():  # one row per pivot
        nearest[cell], furthest[cell] = low, high
    cells = members.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("least")) \
        .groupBy("label").agg(F.map_from_entries(F.collect_list(F.struct("cell", F.struct(
            "n", "least", F.ceil(F.col("n") / cell_rows).cast("int").alias("blocks"))))).alias("cells"))
    placed = members.mapInArrow(_reachable(pivots, dense, nearest, furthest, within), f"{_fields(members)}, others array<int>") \
        .join(cells, "label").withColumn("own", F.col("cell") * F.lit(PLACE) + F.pmod(F.xxhash64("key"), F.col("cells")[F.col("cell")].blocks))
    units = placed.select("key", "label", "vector", "own", "cells", F.explode("others").alias("cell")) \
        .where(F.map_contains_key("cells", F.col("cell"))) \
        .select("key", "label", "vector", "own", "cell", F.explode(F.sequence(F.lit(0), F.col("cells")[F.col("cell")].blocks - 1)).alias("block")) \
        .select("key", "label", "vector", "own", (F.col("cell") * F.lit(PLACE) + F.col("block")).alias("other"))
    compared = units.groupBy("label", F.least("own", "other"), F.greatest("own", "other")) \
        .applyInArrow(_compare(cosine), "key bigint, links bigint, root bigint")

    own = F.col("cells")[F.col("cell")]
    together = members.where(F.col("cell") < dense).drop("vector").join(cells, "label").where(own.n > 1) \
        .select("key", (own.n - 1).alias("links"), own.least.alias("root"))
    links = stored(compared.unionByName(together), "links")
    component = connected_components(links, "key", "root").withColumnRenamed("node", "key")
    counts = links.groupBy("key").agg(F.sum("links").alias("n_links"))
    ids = stored(rows.select("key", "id").join(counts, "key", "left").join(component, "key", "left"), "components")
    smallest = ids.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return ids.join(smallest, "component", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("smallest", "id").alias("component_id"),
        F.coalesce("smallest", "id").eqNullSafe(F.col("id")).alias("kept"))


def _fields(df: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in df.schema)
